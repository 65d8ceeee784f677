"""Phrases whose words stand together more often than their parts suggest.

Texts are dealt into shards, each of one language and bounded size.  A shard is
kept as an FM-index over word numbers: for every suffix of its text, in sorted
order, the word before it.  All occurrences of a phrase are one interval of that
order, and stepping to the words before them gives the intervals of all longer
phrases at once.  So phrases grow a word at a time in every shard; after each
step their counts are summed over the shards, and only those that are frequent
everywhere taken together grow on.  A phrase of n words is the left extension of
its last n - 1 words and the right extension of its first n - 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import stored

#: Texts of one language are indexed together up to about this many bytes.
SHARD_BYTES = 12_000_000

#: An interval's id is the number of its shard and, in the lower bits, its first row.
ROW_BITS = 26

#: A byte that no UTF-8 text has, for the end of a piece, and the table that puts it there and lowers A-Z.
_END = b"\xff"
_SIGNS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def stable_order(values: np.ndarray) -> np.ndarray:
    """``argsort`` that keeps equal values in order, by two passes over 16 bits each, which numpy sorts by radix."""
    low = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return low[np.argsort((values >> 16).astype(np.uint16)[low], kind="stable")] if len(values) and values.max() > 0xFFFF else low


def index_words(texts: list[bytes], depth: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """The FM-index of ``texts`` with suffixes sorted by their first ``depth`` words.

    Returns the number of the word before each suffix, and for every word its
    text, its first row and its count.  Word 0 ends a piece of text.
    """
    whole = _END.join([b"", *texts, b""]).translate(_SIGNS).replace(_END, b" \xff ")
    coded = pa.array(whole.split(), pa.binary()).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int32)
    rows = stable_order(numbers)
    for _ in range(depth - 1):
        rows = (rows[stable_order(numbers[rows - 1])] - 1) % len(numbers)
    counts = np.bincount(numbers, minlength=1)
    return numbers[rows - 1], coded.dictionary.to_pylist(), np.cumsum(counts) - counts, counts


def extend(before: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases one word longer, made of two of the given ones that overlap in all but one word.

    ``first`` and ``count`` are the intervals of the given phrases, ``before`` the
    index.  Returns the intervals of the longer phrases and the positions, in
    ``first``, of the phrases that they begin and end with.
    """
    phrase = np.zeros(len(before), np.int32)
    phrase[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())] = np.repeat(np.arange(1, len(first) + 1), count)
    ending = phrase[stable_order(before)]  # a suffix and the word before it, in the order of these longer suffixes
    rows = np.flatnonzero((phrase > 0) & (ending > 0))
    begins, ends = phrase[rows], ending[rows]
    starts = np.flatnonzero((np.diff(begins, prepend=0) != 0) | (np.diff(ends, prepend=0) != 0))
    return rows[starts], np.diff(np.append(starts, len(rows))), begins[starts] - 1, ends[starts] - 1


def index_shards(docs: DataFrame, depth: int) -> DataFrame:
    """One row per shard: ``shard``, ``lang``, ``before`` (the FM-index) and ``words`` (text, first row and count)."""
    word = pa.struct([("word", pa.string()), ("first", pa.int64()), ("count", pa.int64())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        shard = TaskContext.get().partitionId() << 16

        def row(lang: str) -> pa.RecordBatch:
            before, words, first, count = index_words(held.pop(lang), depth)
            del sizes[lang]
            kept = np.array([i for i, w in enumerate(words) if w != _END], np.int64)
            columns = [pa.array([words[i] for i in kept], pa.binary()).cast(pa.string()), pa.array(first[kept]), pa.array(count[kept])]
            listed = pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(word)))
            return pa.record_batch([[shard], [lang], [before.astype("<i4").tobytes()], listed], names=["shard", "lang", "before", "words"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py()
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                if sizes[lang] >= SHARD_BYTES or sum(sizes.values()) >= 2 * SHARD_BYTES:
                    yield row(max(sizes, key=sizes.get))
                    shard += 1
        for lang in list(held):
            yield row(lang)
            shard += 1

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(build, "shard long, lang string, before binary, words array<struct<word string, first long, count long>>")


def frequent(rows: DataFrame, by: list[str], least: int) -> DataFrame:
    """The rows whose phrase, equal in ``by``, occurs ``least`` times or more over all shards, with its ``id`` and ``total``."""
    everywhere = Window.partitionBy(*by)
    own = F.shiftleft("shard", ROW_BITS) + F.col("first")
    found = rows.withColumns({"total": F.sum("count").over(everywhere), "id": F.min(own).over(everywhere)})
    return found.where(F.col("total") >= least)


def count_phrases(docs: DataFrame, most_words: int = 3, least: int = 10) -> DataFrame:
    """All phrases of one to ``most_words`` words that occur ``least`` times or more in a language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  Returns
    ``lang``, ``phrase`` (words joined by a space), ``words`` (how many) and
    ``count``.  Words are runs without space or tab, A-Z in lower case; no phrase
    crosses one of ``.,;:!?`` or a line break.  The empty phrase, of no word, has the
    count of all words.
    """
    shards = stored(index_shards(docs, max(1, most_words - 1)), "phrase-shards")
    words = shards.select("shard", "lang", F.inline("words"))
    all_words = words.groupBy("lang").agg(F.sum("count").alias("total")).select("lang", F.lit("").alias("phrase"), "total")
    alive = stored(frequent(words, ["lang", "word"], least), "phrase-words")
    own = F.col("id") == F.shiftleft("shard", ROW_BITS) + F.col("first")  # true in one shard for each phrase
    level = alive.where(own).select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "total")
    levels = [level]

    def grow(key: tuple, index: pa.Table, phrases: pa.Table) -> pa.Table:
        longer = [np.zeros(0, np.int64)] * 4
        if index.num_rows and phrases.num_rows:
            before = np.frombuffer(index["before"][0].as_buffer(), "<i4")
            ids = phrases["id"].to_numpy()
            first, count, begins, ends = extend(before, phrases["first"].to_numpy(), phrases["count"].to_numpy())
            longer = [first, count, ids[begins], ids[ends]]
        shard = np.full(len(longer[0]), key[0].as_py(), np.int64)
        return pa.table([shard, *longer], names=["shard", "first", "count", "begins", "ends"])

    for _ in range(1, most_words):
        texts = shards.select("shard", "before").groupBy("shard")
        found = texts.cogroup(alive.select("shard", "first", "count", "id").groupBy("shard")).applyInArrow(
            grow, "shard long, first long, count long, begins long, ends long"
        )
        alive = stored(frequent(found, ["begins", "ends"], least), "phrase-level")
        begins = level.select(F.col("id").alias("begins"), "lang", F.col("phrase").alias("_head"))
        ends = level.select(F.col("id").alias("ends"), "last")
        named = alive.where(own).select("id", "begins", "ends", "total").join(begins, "begins").join(ends, "ends")
        level = stored(named.select("id", "lang", F.concat_ws(" ", "_head", "last").alias("phrase"), "last", "total"), "phrase-names")
        levels.append(level)
    named = [rows.select("lang", "phrase", F.lit(n).alias("words"), F.col("total").alias("count")) for n, rows in enumerate([all_words, *levels])]
    return reduce(DataFrame.union, named)


def scored_phrases(counts: DataFrame, inner_percent: int) -> DataFrame:
    """The collocations among the phrases of ``counts``, as ``collocations`` describes them, without ``n``."""
    whole = counts.where("words >= 2").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("_parts"))

    def part(begin: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("_parts", begin, length), " ")

    def occurs(name: str, count: str) -> DataFrame:
        return counts.where("words >= 1").select("lang", F.col("phrase").alias(name), F.col("count").alias(count))

    cuts = whole.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"_head": part(1, F.col("_cut")), "_rest": part(F.col("_cut") + 1, F.col("words") - F.col("_cut"))})
    cuts = cuts.join(occurs("_head", "l"), ["lang", "_head"]).join(occurs("_rest", "r"), ["lang", "_rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}  # products may pass 64 bits
    cuts = cuts.withColumns({"_above": F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], "_below": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("_above div _below").alias("score"), "_cut", "l", "r")).alias("_weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    lengths = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_length")
    inner = whole.where("words > 2").select("lang", "a", "words", "_parts", lengths)
    inner = inner.withColumn("_begin", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("_length") + 1)))
    inner = inner.groupBy("lang", part(F.col("_begin"), F.col("_length")).alias("phrase")).agg(F.max("a").alias("_longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < inner_percent * F.col("a"), F.lit(True)))
    return kept.select("lang", "phrase", "a", "_weakest.l", "_weakest.r", "_weakest.score")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, inner_percent: int = 50) -> DataFrame:
    """Phrases of two to ``most_words`` words, each with how far its parts belong together.

    Cut into two parts that occur l and r times, a phrase that occurs a times
    scores floor(1,000,000 a a / (l r)); its weakest cut counts, of equal ones the
    first.  A phrase inside a longer one that occurs at least ``inner_percent``
    percent as often is left out.  Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.
    """
    counts = stored(count_phrases(docs, most_words, least), "phrase-counts")
    return with_size(scored_phrases(counts, inner_percent), counts)


def with_size(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``n``, how many words their language has."""
    return phrases.join(counts.where("words = 0").select("lang", F.col("count").alias("n")), "lang")


def best_collocations(docs: DataFrame, most: int = 2000, most_words: int = 3, least: int = 10, inner_percent: int = 50) -> DataFrame:
    """The first ``most`` collocations of each language with their ``rank``: by score, then count, then text."""
    counts = stored(count_phrases(docs, most_words, least), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # Ranked before anything else brings a language together, so each task first drops what can't be among the first.
    ranked = scored_phrases(counts, inner_percent).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most)
    rows = with_size(ranked, counts)
    return rows.select("lang", F.col("_rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
