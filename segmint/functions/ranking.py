"""Numbering of values and rows without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from segmint.sources.storage import cut


def dense_index(values: DataFrame, col: str, out: str = "index", partitions: int | None = None) -> DataFrame:
    """``(col, out)``: each distinct value of ``col`` and its rank from 0 in ascending order.

    The values are range partitioned and ranked within their partition;
    the per-partition counts (one row per partition) give each partition's
    offset.  No task ever holds more than its own range.
    """
    distinct = values.select(col).distinct()
    parts = partitions or max(1, distinct.sparkSession.sparkContext.defaultParallelism)
    ranged = cut(distinct.repartitionByRange(parts, col).withColumn("_pid", F.spark_partition_id()))
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    if not offsets:
        return distinct.select(col, F.lit(0).cast("long").alias(out)).limit(0)
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1
    return ranged.select(col, (F.element_at(offset_map, F.col("_pid")) + local).cast("long").alias(out))


def row_number_within(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the place of each row, from 1, in its group by ``order``.

    Rows are dealt out by ranges of group and order, so a large group spreads
    over many tasks.  Each task numbers its own range; how many rows of the
    group lie in the ranges before comes from one row per task and group.
    NULL is a group like any other.
    """
    key = F.struct(F.lit(0).alias("_0"), *groups)
    ranged = cut(rows.repartitionByRange(*groups, *order).withColumns({"_range": F.spark_partition_id(), "_group": key}))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range", "_group").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("_range").alias("_at"), F.col("_group").alias("_of"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("_range", "_group").orderBy(*order))
    found = ranged.withColumn("_within", within).join(starts, (F.col("_range") == F.col("_at")) & F.col("_group").eqNullSafe(F.col("_of")))
    return found.withColumn(out, F.col("_start") + F.col("_within")).drop("_range", "_group", "_within", "_at", "_of", "_start")
