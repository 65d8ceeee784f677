"""Groups of equal texts: one row of each group stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import SPACE, text_of


def group_equal_texts(docs: DataFrame) -> DataFrame:
    """Add to every row of ``docs`` the group of equal texts it belongs to.

    Texts are equal when they are identical after each run of white space
    becomes one space; a null text counts as empty.  Added columns (input
    columns of these names are replaced):

    * ``keep_id`` - the smallest ``doc_id`` of the group; null ids only count
      where a group has no other
    * ``group_size`` - the rows of the group
    * ``kept`` - whether this row stays; rows that repeat the kept id are
      all marked, as nothing tells them apart
    * ``text_sha256`` - digest of the normalised text, in lowercase hex

    Grouping by a 128-bit hash and the text itself compares the bytes of all
    texts that share a hash, and adds up copies before they are shuffled.  Only
    digests are shuffled again to bring each row its group, in a join whose
    large keys Spark can split.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    text = F.regexp_replace(text_of(docs), f"{SPACE}+", " ")
    own = docs.drop(*added)
    rows = own.withColumn("_text", text).withColumn("_hash", F.unhex(F.md5("_text"))).withColumn("_sha", F.sha2("_text", 256))
    groups = (
        rows.groupBy("_hash", "_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.col("_hash").alias("_group_hash"), F.sha2("_text", 256).alias("_group_sha"), "keep_id", "group_size")
    )
    found = rows.join(groups, (F.col("_hash") == F.col("_group_hash")) & (F.col("_sha") == F.col("_group_sha")))
    return found.select(
        *[own[c] for c in own.columns],
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, as ``group_equal_texts`` tells them apart.

    The row with the smallest ``doc_id`` stays, one without id only where a group
    has no other; of rows that share both, one.
    """
    text = F.regexp_replace(text_of(docs), f"{SPACE}+", " ").alias("_text")
    order = F.struct(docs["doc_id"].isNull(), docs["doc_id"], docs["text"])
    groups = docs.groupBy(F.unhex(F.md5(text)).alias("_hash"), text).agg(F.min_by(F.struct(*[docs[c] for c in docs.columns]), order).alias("_first"))
    return groups.select("_first.*")
