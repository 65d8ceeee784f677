"""Groups of near-equal texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stored

#: Fingerprints that one task compares: a bucket with more is dealt out in parts of this size.
PART = 30_000

#: Over how many tasks the links of one fingerprint are dealt.
DEAL = 16


def simhash(text: Column, words: int = 4) -> Column:
    """The 64-bit SimHash of ``text`` as a signed long (null or no word: 0).

    Shingles are runs of ``words`` words, A-Z in lower case, joined by a space,
    or the whole of a shorter text; repeated ones count again.  A bit is 1 if it
    is set in over half of the shingles' XXH64 hashes (seed 42).
    """

    def fingerprint(text: bytes) -> int:
        from xxhash import xxh64_intdigest

        parts = text.lower().split()
        if not parts:
            return 0
        joined = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[: max(1, len(parts) - words + 1)].tolist()
        ends = ends[min(words, len(parts)) - 1 :].tolist()
        counts = np.zeros(64, np.int64)
        for at in range(0, len(starts), 20_000):
            spans = zip(starts[at : at + 20_000], ends[at : at + 20_000])
            hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints(text)


def join_near(points: np.ndarray, others: np.ndarray | None, distance: int) -> np.ndarray:
    """For each fingerprint of ``points`` and then ``others`` the place of one that it is linked to, through others too.

    Links lie within ``points``, or between ``points`` and ``others`` if these
    are given.  A vantage-point tree halves the points by their distance from
    one of them; a fingerprint is looked up only in the halves that its ball of
    radius ``distance`` touches.
    """
    own = len(points)
    everything = points if others is None else np.concatenate([points, others])
    labels = np.arange(len(everything))
    stack = [(np.arange(own), np.arange(own) if others is None else np.arange(own, len(everything)))]
    while stack:
        inside, asked = stack.pop()
        if not len(asked):
            continue
        far = np.bitwise_count(everything[inside] ^ everything[inside[0]]).astype(np.int16)
        middle = int(np.median(far)) if len(inside) > 64 else 0
        middle -= middle == far.max()
        if len(inside) > 64 and far.min() <= middle:
            asks = np.bitwise_count(everything[asked] ^ everything[inside[0]]).astype(np.int16)
            stack.append((inside[far <= middle], asked[asks <= middle + distance]))
            stack.append((inside[far > middle], asked[asks > middle - distance]))
            continue
        for at in range(0, len(inside), 64):
            some = inside[at : at + 64]
            near = np.bitwise_count(everything[some][:, None] ^ everything[asked][None, :]) <= distance
            for i in np.flatnonzero(near.sum(axis=1) > (others is None)):
                met = np.unique(labels[np.append(asked[near[i]], some[i])])
                if len(met) > 1:
                    labels[np.isin(labels, met)] = met[0]
    return labels


def bucket_keys(mark: Column, rows: int, distance: int, fill: int = 2000) -> list[Column]:
    """The buckets of a fingerprint, so many that about ``fill`` of ``rows`` fingerprints share one."""
    wanted = max(0, int(np.ceil(np.log2(max(1, rows) / fill))))
    agree = next((n for n in (1, 2, 3) if n * (64 // (distance + n)) >= wanted), 4)
    width = 64 // (distance + agree)
    bits = min(width, -(-wanted // agree))

    def key(blocks: tuple[int, ...]) -> Column:
        parts = [F.shiftleft(F.shiftrightunsigned(mark, b * width).bitwiseAND(F.lit((1 << bits) - 1)), i * bits) for i, b in enumerate(blocks)]
        return reduce(lambda a, b: a.bitwiseOR(b), parts)

    return [key(blocks) for blocks in combinations(range(distance + agree), agree)]


def near_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``marks.mark`` within ``distance`` bits, directly or through others.

    Cut into ``distance`` + n blocks of bits, two such fingerprints agree in at
    least n of them.  Each is put in one bucket for every choice of n blocks, where
    vantage-point trees find the exact pairs.  n is 1 while the bits of one block
    tell enough buckets apart, and 2 or more beyond, so buckets stay small however
    many rows there are.  One that is still large is cut into parts, and each two
    parts meet in one task.  ``marks`` holds each fingerprint once.
    """
    keys = F.array(*bucket_keys(F.col("mark"), marks.count(), distance))
    keyed = marks.select("mark", F.posexplode(keys).alias("block", "key"))
    parts = keyed.groupBy("block", "key").agg(F.ceil(F.count(F.lit(1)) / F.lit(PART)).cast("int").alias("parts"))
    dealt = keyed.join(parts, ["block", "key"]).withColumn("part", F.pmod(F.xxhash64("mark"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        marks, part = rows["mark"].to_numpy().view(np.uint64), rows["part"].to_numpy()
        first, second = marks[part == rows["low"][0].as_py()], marks[part != rows["low"][0].as_py()]
        apart = rows["low"][0].as_py() != rows["high"][0].as_py()
        labels = join_near(first, second if apart else None, distance) if len(first) else np.arange(len(second))
        both = np.concatenate([first, second]).view(np.int64)
        linked = labels != np.arange(len(labels))
        yield pa.record_batch([pa.array(both[linked]), pa.array(both[labels[linked]])], names=["a", "b"])

    return dealt.select("block", "key", low, high, "part", "mark").groupBy("block", "key", "low", "high").applyInArrow(link, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of ``links`` (``a``, ``b``) but the roots.

    Every round hangs the neighbours of each node on the smallest of them, first
    the larger neighbours and then the smaller, until nothing changes.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        if larger:
            both = both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least")).withColumnRenamed("a", "_a")
        # A node may have very many links: they are dealt over several tasks.
        dealt = least.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(DEAL - 1))))
        met = both.join(dealt, (F.col("a") == F.col("_a")) & (F.pmod(F.xxhash64("b"), F.lit(DEAL)) == F.col("_deal")))
        new = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
            met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select(F.col("_a").alias("a"), F.col("least").alias("b")))
        )
        return new.where("a != b").distinct()

    edges, before = stored(links.where("a != b"), "links"), None
    while True:
        edges = stored(hang(hang(edges, True), False), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_groups(rows: DataFrame, distance: int = 4) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over near fingerprints, to rows with ``doc_id`` and ``mark``.

    Rows of equal fingerprint are one node, so copies are never paired.  Null ids
    count only where a group has no other.
    """
    marks = stored(rows.groupBy("mark").agg(F.min("doc_id").alias("_first")), "marks")
    found = marks.join(components(near_links(marks.select("mark"), distance)), F.col("mark") == F.col("node"), "left")
    rooted = found.select("mark", "_first", F.coalesce("root", "mark").alias("_root"))
    least = rooted.groupBy("_root").agg(F.min("_first").alias("component_id")).withColumnRenamed("_root", "_top")
    named = stored(rooted.join(least, F.col("_root") == F.col("_top")).select(F.col("mark").alias("_mark"), "component_id"), "groups")
    return rows.join(named, F.col("mark") == F.col("_mark")).drop("_mark")


def group_near_texts(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``mark`` (its SimHash) and ``component_id`` of every row of ``docs``."""
    marked = docs.select("doc_id", F.xxhash64("text").alias("digest"), simhash(docs["text"], words).alias("mark"))
    return near_groups(stored(marked, "simhash"), distance)


def drop_near_texts(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near-equal texts: that with the smallest ``doc_id``; columns as in ``docs``."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    kept = group_near_texts(docs, words, distance).groupBy("component_id").agg(first)
    kept = stored(kept.select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")), "kept")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    return docs.join(kept, same).dropDuplicates(["_id", "_digest"]).select(*docs.columns)
