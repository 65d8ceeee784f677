"""Data quality: deduplication, consistency rules, repairs, caps, imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.presets import EDUCATION_AGE_BANDS, EDUCATION_YOUNGEST, SPEND_COLUMNS, UPPER_CAPS


def keep_first_version(df: DataFrame, key: str = "customer_id", order: str = "extracted_at",
                       latest: bool = False) -> DataFrame:
    """One row per ``key``: its first (or, with ``latest``, last) row by ``order``.

    Planned as a top-1 window: Spark applies a partial group limit before
    the shuffle, so a key with very many versions sends one row per input
    partition, not all of them.
    """
    o = F.col(order).desc() if latest else F.col(order).asc()
    w = Window.partitionBy(key).orderBy(o)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(customers: DataFrame) -> DataFrame:
    """The earliest-extracted row of every customer, all columns unchanged."""
    return keep_first_version(customers, "customer_id", "extracted_at")


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def consistency_rules(spend_columns: Sequence[str] = SPEND_COLUMNS) -> list[tuple[str, Column]]:
    """``(label, broken)`` for each rule; a comparison with NULL is not broken."""
    k = F.col
    rules = [
        ("Negative kids_home", _true(k("kids_home") < 0)),
        ("Negative teens_home", _true(k("teens_home") < 0)),
        ("Negative number_complaints", _true(k("number_complaints") < 0)),
        ("Negative distinct_stores_visited", _true(k("distinct_stores_visited") < 0)),
        (
            "Problem with lifetime_total_distinct_products",
            _true(k("lifetime_total_distinct_products") <= 0)
            | _true(k("distinct_products_sum") > k("lifetime_total_distinct_products")),
        ),
        ("customer_lifetime < 0", _true(k("customer_lifetime") < 0)),
        (
            "Percentage of products bought promotion < 0 or > 1",
            _true(k("percentage_of_products_bought_promotion") < 0)
            | _true(k("percentage_of_products_bought_promotion") > 1),
        ),
    ]
    rules += [(f"Negative value in {c}", _true(k(c) < 0)) for c in spend_columns]
    rules.append(("Age at first transaction < 18", _true((k("age") - k("customer_lifetime")) < 18)))
    return rules


def violation_counts(enriched: DataFrame, rules=None) -> DataFrame:
    """Rows breaking each rule, every rule listed even with count 0 (one pass)."""
    rules = rules or consistency_rules()
    wide = enriched.agg(*[F.count_if(c).alias(f"r{i}") for i, (_, c) in enumerate(rules)])
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(lbl).alias("inconsistency"), F.col(f"r{i}").cast("bigint").alias("count"))
                    for i, (lbl, _) in enumerate(rules)
                ]
            )
        ).alias("v")
    ).select("v.*")


def violation_rows(enriched: DataFrame, rules=None, key: str = "customer_id") -> DataFrame:
    """One row per (row, broken rule), labelled in ``inconsistency``."""
    rules = rules or consistency_rules()
    labels = F.filter(F.array(*[F.when(c, F.lit(lbl)) for lbl, c in rules]), lambda x: x.isNotNull())
    return enriched.select(key, F.explode(labels).alias("inconsistency"))


def repair_values(enriched: DataFrame, spend_columns: Sequence[str] = SPEND_COLUMNS) -> DataFrame:
    """Fix inconsistent values; every test reads the unrepaired row.

    All repairs are one projection, so they are judged together on the
    input values.  NULL never triggers a repair.
    """
    k = F.col
    t = k("lifetime_total_distinct_products")
    s = k("distinct_products_sum")
    lifetime = k("customer_lifetime")
    promo = k("percentage_of_products_bought_promotion")
    fixes = {
        "kids_home": F.when(k("kids_home") < 0, F.abs(k("kids_home"))).otherwise(k("kids_home")),
        "teens_home": F.when(k("teens_home") < 0, F.abs(k("teens_home"))).otherwise(k("teens_home")),
        "distinct_stores_visited": F.when(k("distinct_stores_visited") < 0, F.abs(k("distinct_stores_visited"))).otherwise(
            k("distinct_stores_visited")
        ),
        "number_complaints": F.when(k("number_complaints") < 0, F.lit(0.0)).otherwise(k("number_complaints")),
        "percentage_of_products_bought_promotion": F.when(promo < 0, F.lit(0.0)).when(promo > 1, F.lit(1.0)).otherwise(promo),
        "lifetime_total_distinct_products": F.when(s > t, s.cast("double"))
        .when(t < 0, -t)
        .when(t == 0, F.lit(1.0))
        .otherwise(t),
        "customer_lifetime": F.when((k("age") - lifetime) < 18, F.lit(0.0)).when(lifetime < 0, F.lit(0.0)).otherwise(lifetime),
    }
    for c in spend_columns:
        fixes[c] = F.when(k(c) < 0, F.abs(k(c))).otherwise(k(c))
    return enriched.withColumns({c: e for c, e in fixes.items() if c in enriched.columns})


def flag_above_caps(df: DataFrame, caps: Mapping[str, float] = UPPER_CAPS, flag: str = "removed") -> DataFrame:
    """Adds a boolean ``flag``: some capped column is above its cap.

    Equal to the cap or NULL keeps the row; caps of absent columns are skipped.
    """
    tests = [_true(F.col(c) > F.lit(v)) for c, v in caps.items() if c in df.columns]
    cond = F.lit(False)
    for t in tests:
        cond = cond | t
    return df.withColumn(flag, cond)


def threshold_split(df: DataFrame, caps: Mapping[str, float] = UPPER_CAPS):
    """``(kept, removed)``: rows at or under every cap, and the others."""
    flagged = flag_above_caps(df, caps, "_removed")
    return (
        flagged.filter(~F.col("_removed")).drop("_removed"),
        flagged.filter(F.col("_removed")).drop("_removed"),
    )


def impute_household(df: DataFrame) -> DataFrame:
    """Fill a NULL kids or teens count with 0 when the other is above 0 or NULL."""
    kids, teens = F.col("kids_home"), F.col("teens_home")
    answered_teens = teens.isNull() | (teens > 0)
    answered_kids = kids.isNull() | (kids > 0)
    return df.withColumns(
        {
            "kids_home": F.when(kids.isNull() & answered_teens, F.lit(0.0)).otherwise(kids),
            "teens_home": F.when(teens.isNull() & answered_kids, F.lit(0.0)).otherwise(teens),
        }
    )


def impute_education(df: DataFrame, bands=EDUCATION_AGE_BANDS, youngest: str = EDUCATION_YOUNGEST,
                     overwrite: bool = True) -> DataFrame:
    """Education level from age bands; rows with a NULL age keep theirs.

    ``overwrite=False`` fills only missing levels.
    """
    age = F.col("age")
    level = None
    for lowest, lbl in bands:
        level = F.when(age >= lowest, F.lit(lbl)) if level is None else level.when(age >= lowest, F.lit(lbl))
    level = level.otherwise(F.lit(youngest))
    cond = age.isNotNull() if overwrite else (age.isNotNull() & F.col("education_level").isNull())
    return df.withColumn("education_level", F.when(cond, level).otherwise(F.col("education_level")))


def impute_by_rules(df: DataFrame) -> DataFrame:
    """The household rule, then the education-by-age rule."""
    return impute_education(impute_household(df))
