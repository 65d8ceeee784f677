"""Shards of near-equal bytes whose documents lie close together in their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import running_total, stored


def text_position(text: Column, letters: int = 6) -> Column:
    """A number that orders texts as their first bytes do; null stays null."""
    head = F.rpad(F.hex(F.substring(F.encode(text, "UTF-8"), 1, letters)), 2 * letters, "0")
    return F.conv(head, 16, 10).cast("double")


def split_by_median(rows: DataFrame, size: str, dimensions: Sequence[str], ties: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``rows`` by a k-d tree with weighted medians.

    Every cell of the tree is split along the numeric column of ``dimensions``
    that is widest in it, relative to the width over all rows, at the point
    where the bytes left and right are as the shards due on each side.  Rows of
    equal value are told apart by ``ties``, so a frequent value can be split
    too.  Null counts as the smallest value.  All cells of a level are split by
    one running total; only the extent of each cell comes to the driver.
    """
    cells = {0: (0, shards)}
    rows = rows.withColumn("_cell", F.lit(0))
    overall = None
    while any(due > 1 for _, due in cells.values()):
        found = rows.groupBy("_cell").agg(
            F.sum(size).alias("_size"),
            *[f(c).cast("double").alias(f"{k}{i}") for i, c in enumerate(dimensions) for k, f in (("_min", F.min), ("_max", F.max))],
        ).collect()
        widths = {r["_cell"]: [(r[f"_max{i}"] or 0) - (r[f"_min{i}"] or 0) for i in range(len(dimensions))] for r in found}
        overall = overall or widths.get(0, [])
        value, half = F.lit(None).cast("double"), F.lit(None).cast("double")
        following = {}
        for r in found:
            cell = r["_cell"]
            first, due = cells[cell]
            widest = max(range(len(dimensions)), key=lambda i: widths[cell][i] / (overall[i] or 1))
            here = F.col("_cell") == cell
            value = F.when(here, F.col(dimensions[widest]).cast("double")).otherwise(value)
            half = F.when(here, F.lit(r["_size"] * (due // 2) / due)).otherwise(half)
            if due > 1:
                following[2 * cell + 1] = (first, due // 2)
            following[2 * cell + 2] = (first + due // 2, due - due // 2)
        placed = running_total(rows.withColumn("_value", value).withColumn("_half", half), ["_value", *ties], size, "_before", by=["_cell"])
        left = F.col("_before") + F.col(size) / 2 < F.col("_half")
        rows = placed.withColumn("_cell", 2 * F.col("_cell") + F.when(left, 1).otherwise(2)).drop("_value", "_half", "_before")
        cells = following
    shard = F.lit(0)
    for cell, (first, _) in cells.items():
        shard = F.when(F.col("_cell") == cell, first).otherwise(shard)
    return rows.withColumn("shard", shard.cast("int")).drop("_cell")


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the bytes of the text (0 for null) and one; the sizes of the
    shards differ by about one document at most.  ``slot`` numbers the rows of
    a shard from 0 in the order of ``doc_id``.  Shards gather documents of near
    length, language, source and id, each where it is widest.
    """
    text = F.encode(F.coalesce(docs["text"], F.lit("")), "UTF-8")
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.log2(F.octet_length(text) + 1).alias("_length"),
            text_position(docs["lang"]).alias("_lang"),
            text_position(docs["source"]).alias("_source"),
        ),
        "shard-rows",
    )
    split = split_by_median(rows, "size", ["_length", "_lang", "_source", "doc_id"], ["doc_id", "text_crc32"], shards)
    numbered = running_total(split.withColumn("_one", F.lit(1)), ["doc_id", "text_crc32"], "_one", "slot", by=["shard"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
