"""A Merkle manifest of a dataset: one root for all rows, and for each row the proof that it belongs to it.

Every row is a leaf.  The leaves of a source form a tree, and the roots of the
sources, in order, form the tree above them.  A parent's children lie side by
side in one column per slot: hashing them joined gives the parent, and leaving
out a child's own column gives its siblings.

Nodes are rows of ``_tree``, ``_place`` (from 0, gapless within a tree), ``_size``
(the nodes of the tree at this level) and ``_hash``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import running_total, stored

#: The columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

NO_STEPS = "array<struct<left: string, right: string>>"


def leaf(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that ``node`` leads to with the siblings of ``path``; it tells whether a row is as the manifest has it."""
    return F.aggregate(path, node, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of ``path`` joined, from the lowest level up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def grow(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The levels above ``nodes``, from the lowest up, each stored and a ``fanout``-th as large as the one below.

    A parent has the digests of its children in ``_slot0``, ``_slot1`` and so on; the last may have fewer.
    """
    slots = {f"_slot{i}": F.max(F.when(F.col("_place") % fanout == i, F.col("_hash"))) for i in range(fanout)}
    levels, below = [], nodes
    most = nodes.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        parent = [F.floor(F.col("_place") / fanout).alias("_place"), F.ceil(F.col("_size") / fanout).alias("_size")]
        parents = below.where("_size > 1").groupBy("_tree", *parent).agg(*[c.alias(name) for name, c in slots.items()])
        below = stored(parents.withColumn("_hash", F.sha2(F.concat_ws("", *slots), 256)), "manifest-level")
        levels.append(below)
        most = -(-most // fanout)
    return levels


def prove(nodes: DataFrame, levels: Sequence[DataFrame], fanout: int) -> DataFrame:
    """Add to every node its tree's ``_root`` and ``_path``, its siblings from the lowest level up.

    From the top down every level takes these from its parents, so what is
    joined to the lowest level is a ``fanout``-th as many rows.
    """
    none = F.array().cast(NO_STEPS)
    above = None
    for level in [*reversed(levels), nodes]:
        if above is None:
            above = level.withColumns({"_root": F.col("_hash"), "_path": none})
            continue
        slots = [f"_slot{i}" for i in range(fanout)]
        parents = above.select(
            F.col("_tree").alias("_up_tree"), F.col("_place").alias("_up_place"), F.col("_root").alias("_up_root"),
            F.col("_path").alias("_up_path"), *[F.col(s).alias(f"_up{s}") for s in slots],
        )
        own = F.col("_place") % fanout
        step = F.struct(
            F.concat_ws("", *[F.when(own > i, F.col(f"_up{s}")) for i, s in enumerate(slots)]).alias("left"),
            F.concat_ws("", *[F.when(own < i, F.col(f"_up{s}")) for i, s in enumerate(slots)]).alias("right"),
        )
        same = F.col("_tree").eqNullSafe(F.col("_up_tree")) & (F.floor(F.col("_place") / fanout) == F.col("_up_place"))
        path = F.when(F.col("_up_root").isNotNull(), F.concat(F.array(step), F.col("_up_path"))).otherwise(none)
        found = level.join(parents, same, "left").withColumns({"_path": path, "_root": F.coalesce("_up_root", "_hash")})
        above = found.select(*level.columns, "_root", "_path")
    return above


def manifest(docs: DataFrame, keep: Sequence[str] = ("doc_id",), fanout: int = 3) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with its proof.

    Added columns: ``leaf`` (digest of the row), ``subroot`` (of its source),
    ``root`` (of all rows) and ``path`` (see ``fold``).  The leaves of a source
    ascend by ``doc_id``, null first, then by digest, so equal rows are
    interchangeable; sources ascend by name, null first.  Every ``fanout``
    consecutive nodes have one parent, the last run may be shorter, and a tree
    of one node is its own root.  An empty table gives no rows.
    """
    rows = docs.select(F.struct(*keep).alias("_kept"), F.col("doc_id").alias("_id"), F.col("source").alias("_tree"), leaf([docs[c] for c in COVERED]).alias("_hash"))
    placed = running_total(rows.withColumn("_one", F.lit(1)), ["_id", "_hash"], "_one", "_place", by=["_tree"])
    placed = stored(placed.drop("_one", "_id"), "manifest-leaves")
    sizes = placed.groupBy(F.col("_tree").alias("_source")).agg(F.count(F.lit(1)).alias("_size"))
    leaves = placed.join(sizes, F.col("_tree").eqNullSafe(F.col("_source"))).drop("_source")
    levels = grow(leaves.drop("_kept"), fanout)
    roots = leaves.where("_size = 1").select("_tree", "_hash")
    for level in levels:
        roots = roots.union(level.where("_size = 1").select("_tree", "_hash"))
    roots = running_total(roots.withColumn("_one", F.lit(1)), ["_tree"], "_one", "_place")
    roots = stored(roots.select(F.lit(0).alias("_tree"), "_place", F.col("_tree").alias("_source"), "_hash"), "manifest-sources")
    sources = roots.withColumn("_size", F.lit(roots.count()))
    sources = prove(sources, grow(sources.drop("_source"), fanout), fanout)
    sources = stored(sources.select("_source", F.col("_root").alias("root"), F.col("_path").alias("_top")), "manifest-top")
    found = prove(leaves, levels, fanout).join(sources, F.col("_tree").eqNullSafe(F.col("_source")))
    path = F.concat("_path", "_top").alias("path")
    return found.select("_kept.*", F.col("_hash").alias("leaf"), F.col("_root").alias("subroot"), "root", path)
