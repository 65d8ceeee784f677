"""Mixing sources to target shares by weighted random sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.common import WORD, running_total, stored, text_of

#: How many documents of a source are tried for the gap before its target.
FILLERS = 1000


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def quality(text: Column) -> Column:
    """The share of letters among all characters but white space, at least 0.05."""
    seen = F.length(F.regexp_replace(text, r"[\s]+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.nullif(seen, F.lit(0)), F.lit(0.05)))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential draw over the weight: the smallest keys are a weighted sample without replacement."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / weight


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The total size is shared by weight, the weights repeating over the
    sources in code point order, null last.  No target passes ``most`` times
    its source's size: what lies above is shared again among the others.  All
    that end below their limit get the same amount for each unit of weight;
    it is read off running sums over the sources, ordered by the amount at
    which each meets its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    full, weight = F.coalesce(F.sum("_limit").over(before), F.lit(0.0)), F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn(
        "_rate", (F.sum("source_size").over(everything) - full) / (F.sum("_weight").over(everything) - weight)
    )
    ratio = F.col("_limit") / F.col("_weight")
    fits = F.when(F.col("_rate") <= ratio, F.struct(ratio.alias("at"), F.col("_rate").alias("rate")))
    rows = rows.withColumn("_rate", F.min(fits).over(everything)["rate"])
    return rows.select("source", "source_size", F.least("_limit", F.coalesce(F.col("_rate") * F.col("_weight"), "_limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 42) -> DataFrame:
    """Add to every row of ``docs`` how often the mix takes it.

    Added columns (input columns of these names are replaced): ``size`` (words
    of the text, 0 for null), ``source_size``, ``target`` (words the mix should
    take from the source) and ``times`` (0 to ``most``).

    A source whose target is n times its size or more is taken n times in
    full.  The rest of the target is filled in the order of the sampling keys,
    which favour documents of higher ``quality``, up to the first document that
    doesn't fit.  The gap that this leaves, less than one document, is filled by
    those of the next ``FILLERS`` shorter documents that still fit.  Which
    documents that makes is one row for each source, so the documents themselves
    are never shuffled.  Rows that share ``doc_id`` and text share a key and are
    taken together.
    """
    own = docs.drop("size", "source_size", "target", "times")
    text = text_of(own)
    rows = own.withColumn("size", word_count(text)).withColumn("_key", sampling_key(F.col("doc_id"), quality(text), seed))
    small = stored(rows.select("source", "size", "_key"), "mix-sizes")
    sizes = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = targets.select(
        F.col("source").alias("_source"), "source_size", "target", F.least(epochs, F.lit(most)).cast("int").alias("_epochs")
    ).withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = running_total(small, ["_key"], "size", "_before", by=["source"])
    end = F.col("_before") + F.col("size")
    ends = placed.join(targets, same).where((end <= F.col("_rest")) & (F.col("_rest") > 0)).groupBy(F.col("_source").alias("_ended"))
    plan = targets.join(ends.agg(F.max("_key").alias("_last"), F.max(end).alias("_filled")), F.col("_source").eqNullSafe(F.col("_ended")), "left")
    plan = stored(plan.withColumn("_gap", F.col("_rest") - F.coalesce("_filled", F.lit(0))), "mix-ends")
    fitting = small.join(plan, same).where((F.col("_key") > F.coalesce("_last", F.lit(-1.0))) & F.col("size").between(F.lit(1), F.col("_gap")))
    fitting = fitting.withColumn("_turn", F.row_number().over(Window.partitionBy("source").orderBy("_key"))).where(F.col("_turn") <= FILLERS)
    turns = F.array_sort(F.collect_list(F.struct("_key", "size"))).alias("_turns")

    def fill(state: Column, one: Column) -> Column:
        fits = one["size"] <= state["gap"]
        keys = F.when(fits, F.concat(state["keys"], F.array(one["_key"]))).otherwise(state["keys"])
        return F.struct(F.when(fits, state["gap"] - one["size"]).otherwise(state["gap"]).alias("gap"), keys.alias("keys"))

    fillers = fitting.groupBy(F.col("source").alias("_filled_source")).agg(turns, F.first("_gap").alias("_gap"))
    start = F.struct(F.col("_gap").cast("double").alias("gap"), F.array().cast("array<double>").alias("keys"))
    fillers = fillers.select("_filled_source", F.aggregate("_turns", start, fill, lambda state: state["keys"]).alias("_more"))
    plan = plan.join(fillers, F.col("_source").eqNullSafe(F.col("_filled_source")), "left")
    plan = stored(plan.select("_source", "source_size", "target", "_epochs", "_last", "_more"), "mix-plan")
    chosen = F.coalesce(F.col("_key") <= F.col("_last"), F.lit(False)) | F.coalesce(F.array_contains("_more", F.col("_key")), F.lit(False))
    times = F.col("_epochs") + chosen.cast("int")
    return rows.join(plan, same).select(*own.columns, "size", "source_size", "target", F.least(times, F.lit(most)).alias("times"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs``, with its own columns, as often as it is taken."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_row")
    taken = mix_sources(docs.select(row, "doc_id", "source", "text"), **options).where("times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("_row.*")
