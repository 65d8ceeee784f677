"""Derived customer features, encodings and min-max scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.dates import age_in_years, parse_timestamp
from segmint.presets import (
    AGE_REFERENCE_TIME,
    BIRTHDATE_FORMATS,
    EDUCATION_YEARS,
    GENDER_CODES,
    LIFETIME_REFERENCE_YEAR,
)

# Python's str.strip() white space: ASCII separators and Unicode spaces.
_WS = r"[\x1c-\x1f\p{IsWhite_Space}]"


def distinct_rows(df: DataFrame, keys: Sequence[str] = ("customer_id", "extracted_at")) -> DataFrame:
    """Collapse exact repeats.  Rows equal in ``keys`` are copies of each other."""
    return df.dropDuplicates(list(keys))


def split_title(df: DataFrame, name_col: str = "customer_name") -> DataFrame:
    """Adds ``education_level`` (text before the first dot) and ``name``.

    Without a dot the level is NULL and the name is the whole text; the
    name loses surrounding white space, the level is kept as written.
    """
    s = F.col(name_col)
    dot = F.instr(s, ".")
    level = F.when(dot > 0, F.substring(s, F.lit(1), dot - 1))
    rest = F.when(dot > 0, F.substring(s, dot + 1, F.lit(1 << 30))).otherwise(s)
    name = F.regexp_replace(rest, f"^{_WS}+|{_WS}+$", "")
    return df.withColumns({"education_level": level, "name": name})


def birthdate_features(
    df: DataFrame,
    col: str = "customer_birthdate",
    reference: str = AGE_REFERENCE_TIME,
    formats: Sequence[str] = BIRTHDATE_FORMATS,
) -> DataFrame:
    """Adds ``age`` at ``reference`` and ``birth_month/day/year``."""
    born = parse_timestamp(F.col(col), formats)
    return (
        df.withColumn("_born", born)
        .withColumns(
            {
                "age": age_in_years(F.col("_born"), reference),
                "birth_month": F.month("_born").cast("int"),
                "birth_day": F.dayofmonth("_born").cast("int"),
                "birth_year": F.year("_born").cast("int"),
            }
        )
        .drop("_born")
    )


def loyalty_features(
    df: DataFrame, card_col: str = "loyalty_card_number", year_col: str = "year_first_transaction",
    reference_year: int = LIFETIME_REFERENCE_YEAR,
) -> DataFrame:
    """Adds ``has_loyalty_card`` (0/1) and ``customer_lifetime`` for card holders."""
    has = F.col(card_col).isNotNull() & ~F.isnan(F.col(card_col))
    has = F.coalesce(has, F.lit(False))
    return df.withColumns(
        {
            "has_loyalty_card": has.cast("int"),
            "customer_lifetime": F.when(has, F.lit(float(reference_year)) - F.col(year_col)),
        }
    )


def basket_rollup(baskets: DataFrame) -> DataFrame:
    """Invoices and distinct item strings per customer over parsed baskets.

    ``baskets`` holds one row per invoice (the latest version).

    Both counts aggregate map-side; the item count first reduces to
    distinct ``(customer, item)`` pairs, which spreads a heavy customer
    over many tasks.  The two per-customer results share their hash
    partitioning, so the final join adds no shuffle.
    """
    with_cust = baskets.filter(F.col("customer_id").isNotNull())
    invoices = with_cust.groupBy("customer_id").agg(F.count(F.lit(1)).alias("distinct_invoice_sum"))
    products = (
        with_cust.select("customer_id", F.explode("items").alias("item"))
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("distinct_products_sum"))
    )
    return invoices.join(products, "customer_id", "left").select(
        "customer_id",
        F.col("distinct_invoice_sum").cast("bigint"),
        F.coalesce(F.col("distinct_products_sum"), F.lit(0)).cast("bigint").alias("distinct_products_sum"),
    )


def attach_rollup(customers: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join of the roll-up; customers without baskets get NULLs."""
    return customers.join(rollup, "customer_id", "left")


def enrich_customers(customers: DataFrame, rollup: DataFrame) -> DataFrame:
    """Wide customer table: title, age and birth parts, roll-up, loyalty.

    The raw name, birth date, card number and first-transaction year are
    dropped; the remaining extract columns keep their order.
    """
    kept = [
        c
        for c in customers.columns
        if c not in ("customer_name", "customer_birthdate", "loyalty_card_number", "year_first_transaction")
    ]
    df = split_title(customers)
    df = birthdate_features(df)
    df = loyalty_features(df)
    df = attach_rollup(df, rollup)
    return df.select(
        *kept,
        "education_level",
        "age",
        "birth_month",
        "birth_day",
        "birth_year",
        F.col("distinct_invoice_sum").cast("bigint"),
        F.col("distinct_products_sum").cast("bigint"),
        "has_loyalty_card",
        "customer_lifetime",
    )


def _lookup(mapping: Mapping[str, int], c: F.Column) -> F.Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v)))
    return expr.cast("int")


def encode_categories(
    df: DataFrame,
    education: Mapping[str, int] = EDUCATION_YEARS,
    gender: Mapping[str, int] = GENDER_CODES,
) -> DataFrame:
    """Replace education_level and customer_gender by integer codes."""
    return df.withColumns(
        {"education_years": _lookup(education, F.col("education_level")), "gender": _lookup(gender, F.col("customer_gender"))}
    ).drop("education_level", "customer_gender")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; an unknown name raises ``ValueError``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {', '.join(missing)}")
    return df.drop(*columns) if columns else df


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scaler table ``(feature, min, max)`` of the listed columns (one pass)."""
    cols = list(columns)
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"lo_{c}").cast("double").alias("min"),
                             F.col(f"hi_{c}").cast("double").alias("max"))
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The fitted scaler as a small dict (one entry per feature)."""
    return {r["feature"]: (r["min"], r["max"]) for r in scaler.collect()}


def apply_minmax(df: DataFrame, scaler: Mapping[str, tuple]) -> DataFrame:
    """``(x - min) / (max - min)``; 0 where the range is 0; NULL stays NULL."""
    exprs = {}
    for c, (lo, hi) in scaler.items():
        if c not in df.columns:
            continue
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            exprs[c] = F.lit(None).cast("double")
        elif hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def minmax_scale(df: DataFrame, columns: Sequence[str] | None = None):
    """Scale numeric columns to [0, 1].  Returns ``(scaled, scaler)``.

    ``columns`` defaults to every double column but ``customer_id``.  The
    scaler is a small table, fitted in one aggregate and applied as
    literals in a projection, so scaling adds no join or shuffle.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType) and f.name != "customer_id"]
    scaler = fit_minmax(df, columns)
    values = scaler_values(scaler)
    spark = df.sparkSession
    scaler_df = spark.createDataFrame(
        [(c, values[c][0], values[c][1]) for c in columns], "feature string, min double, max double"
    )
    return apply_minmax(df, values), scaler_df


def minmax_unscale(
    scaled: DataFrame, scaler: DataFrame, columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("customer_id", "extracted_at"),
) -> DataFrame:
    """Map scaled columns back with ``x * (max - min) + min``, by name."""
    values = scaler_values(scaler)
    cols = list(columns) if columns is not None else [c for c in scaled.columns if c in values]
    out = []
    for c in cols:
        if c not in values:
            raise ValueError(f"no scaler entry for column {c}")
        lo, hi = values[c]
        x = F.col(c)
        if lo is None or hi is None:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append((x * F.lit(hi - lo) + F.lit(lo)).alias(c))
    return scaled.select(*[k for k in keys if k in scaled.columns], *out)

