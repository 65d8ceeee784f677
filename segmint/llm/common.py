"""Steps that several operators share: stored intermediate tables and distributed running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.sources.storage import job_dir

#: One white-space character, and a run of anything else: a word.
SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back.

    Later steps then start from files that outlive any executor, and the
    plan before them runs once.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(docs: DataFrame) -> Column:
    """The text of a document; a missing text is an empty one."""
    return F.coalesce(docs["text"], F.lit(""))


def running_total(rows: DataFrame, order: Sequence[str], value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one, within ``by``, in the order of ``order``.

    The rows are dealt out by ranges, so one large group spreads over many
    tasks.  Each task adds up its own range; the sums of the ranges (a row
    for each task and group) give where each range starts.  Rows equal in
    all of ``by`` and ``order`` follow each other in any order.
    """
    part = "_range"
    ranged = stored(rows.repartitionByRange(*by, *order).withColumn(part, F.spark_partition_id()), "ranges")
    group = F.struct(F.lit(0).alias("_0"), *by)
    starts = (
        ranged.groupBy(part, group.alias("_group"))
        .agg(F.sum(value).alias("_sum"))
        .select(
            F.col(part).alias("_start_range"),
            F.col("_group").alias("_start_group"),
            F.coalesce(
                F.sum("_sum").over(Window.partitionBy("_group").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_start"),
        )
    )
    before = Window.partitionBy(part, "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_group", group).withColumn("_before", F.coalesce(F.sum(value).over(before), F.lit(0)))
    joined = within.join(starts, (F.col(part) == F.col("_start_range")) & F.col("_group").eqNullSafe(F.col("_start_group")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_before")).alias(out))
