"""Exact and approximate order statistics over long ``(keys, value)`` tables.

``exact_quantiles`` computes linearly interpolated quantiles without ever
holding a whole group in one task.  A bounded-memory sketch
(``percentile_approx``) first brackets each wanted order statistic; only
the distinct values inside the brackets are then counted and ranked.
Ties collapse into ``(value, count)`` rows before ranking, so a column
with few distinct values costs no more than one with many.  Groups whose
bracket misses the wanted ranks (not expected, the sketch has a rank-error
guarantee) are redone with the whole value range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.sources.storage import cut


def _prob_name(p: float) -> str:
    return f"q{int(round(p * 100)):02d}"


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Sketch quantiles ``q25``-style columns per group (rank error ``1 / accuracy``)."""
    qs = F.percentile_approx(value, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(qs.alias("_qs"))
    return agg.select(
        *keys, *[F.col("_qs")[i].alias(_prob_name(p)) for i, p in enumerate(probs)]
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``keys``.

    For sorted values ``x0..x(n-1)`` and ``h = (n - 1) p`` the result is
    ``x[floor h] + (h - floor h) (x[ceil h] - x[floor h])``.  Returns one
    row per group with a column per probability (``q25`` for 0.25).
    NULL values are ignored; groups without values do not appear.
    """
    keys = list(keys)
    probs = list(probs)
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    eps = 2.0 / accuracy
    bounds = []
    for p in probs:
        bounds += [max(0.0, p - eps), min(1.0, p + eps)]
    sketch = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", bounds, accuracy).alias("_b"),
    )
    targets = sketch.select(
        *keys,
        "_n",
        "_min",
        "_max",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pi"),
                        F.lit(p).alias("p"),
                        F.col("_b")[2 * i].alias("lo"),
                        F.col("_b")[2 * i + 1].alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("t"),
    ).select(*keys, "_n", "_min", "_max", "t.*")
    targets = targets.withColumns(
        {
            "h": (F.col("_n") - 1) * F.col("p"),
        }
    ).withColumns(
        {
            "k0": F.floor("h"),
            "k1": F.ceil("h"),
        }
    )

    targets = cut(targets)

    def ranked(tg: DataFrame) -> DataFrame:
        # One pass: values above the bracket are dropped, values below it are
        # counted as one NULL bucket, values inside collapse to (value, count).
        tagged = vals.join(tg, keys, "inner").filter(F.col("_v") <= F.col("hi"))
        buckets = tagged.groupBy(*keys, "pi", F.when(F.col("_v") >= F.col("lo"), F.col("_v")).alias("cv")).agg(
            F.count(F.lit(1)).alias("c"), F.first("k0").alias("k0"), F.first("k1").alias("k1"), F.first("h").alias("h")
        )
        part = Window.partitionBy(*keys, "pi")
        ordered = part.orderBy(F.col("cv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranks = buckets.withColumns(
            {"end_rank": F.sum("c").over(ordered), "below": F.sum(F.when(F.col("cv").isNull(), F.col("c")).otherwise(0)).over(part)}
        ).filter(F.col("cv").isNotNull())
        return ranks.groupBy(*keys, "pi").agg(
            F.min(F.when(F.col("end_rank") > F.col("k0"), F.col("cv"))).alias("x0"),
            F.min(F.when(F.col("end_rank") > F.col("k1"), F.col("cv"))).alias("x1"),
            F.first("h").alias("h"),
            F.first("below").alias("below"),
        )

    picked = cut(ranked(targets))
    # A bracket is valid when it starts at or before rank k0 and holds rank k1.
    good = picked.filter(
        (F.col("below") <= F.floor("h")) & F.col("x0").isNotNull() & F.col("x1").isNotNull()
    )
    missed = targets.join(good.select(*keys, "pi"), keys + ["pi"], "left_anti")
    if missed.take(1):
        good = good.unionByName(ranked(missed.withColumns({"lo": F.col("_min"), "hi": F.col("_max")})))
    allq = good.select(
        *keys,
        "pi",
        (F.col("x0") + (F.col("h") - F.floor("h")) * (F.col("x1") - F.col("x0"))).alias("q"),
    )
    wide = allq.groupBy(*keys).agg(
        *[F.max(F.when(F.col("pi") == i, F.col("q"))).alias(_prob_name(p)) for i, p in enumerate(probs)]
    )
    return wide
