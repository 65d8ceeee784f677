"""Jobs over the customer extract: profiling, features, quality and repair.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame; nothing is computed until it is consumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmint.operators import features as feat
from segmint.operators import profile as prof
from segmint.operators import quality as qual
from segmint.operators.features import basket_rollup
from segmint.plans.common import first_customers, prepared_baskets
from segmint.presets import DISCRETE_COLUMNS, VALUE_COUNT_COLUMNS
from segmint.sources.tables import double_columns, read_customers


# DuckDB statements of what some jobs return, over the tables as views.
DUPLICATE_COUNT_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT customer_id)::BIGINT AS distinct_ids,
       (count(*) - count(DISTINCT customer_id))::BIGINT AS duplicates
FROM customer_info
"""

ROW_LOSS_PCT_SQL = """
WITH c AS (SELECT count(*) AS b, count(DISTINCT customer_id) AS a FROM customer_info)
SELECT b::BIGINT AS rows_before, a::BIGINT AS rows_after,
       CASE WHEN b = 0 THEN NULL ELSE round_even((b - a) * 100.0 / b, 2) END AS pct
FROM c
"""

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  UNPIVOT (SELECT * EXCLUDE (customer_id, customer_name, customer_gender, customer_birthdate, extracted_at)
           FROM customer_info)
  ON COLUMNS(*) INTO NAME feature VALUE v
)
SELECT feature, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY feature
"""

HISTOGRAM_SQL = """
WITH long AS (
  UNPIVOT (SELECT * EXCLUDE (customer_id, customer_name, customer_gender, customer_birthdate, extracted_at,
                             kids_home, teens_home, number_complaints, distinct_stores_visited, typical_hour)
           FROM customer_info)
  ON COLUMNS(*) INTO NAME feature VALUE v
), rng AS (
  SELECT feature, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM long GROUP BY feature
), binned AS (
  SELECT feature, CASE WHEN w > 0 THEN least(30, floor((v - lo) / w)::BIGINT + 1) ELSE 1 END AS bin
  FROM long JOIN rng USING (feature)
), counts AS (
  SELECT feature, bin, count(*) AS c FROM binned GROUP BY feature, bin
), grid AS (
  SELECT feature, lo, hi, w, unnest(CASE WHEN w > 0 THEN range(1, 31) ELSE [1] END) AS bin FROM rng
)
SELECT g.feature, g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS lower,
       CASE WHEN w > 0 THEN lo + g.bin * w ELSE hi END AS upper, coalesce(c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counts USING (feature, bin)
"""

IMPUTE_HOUSEHOLD_SQL = """
WITH f AS (
  SELECT * FROM customer_info
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) = 1
)
SELECT customer_id,
       CASE WHEN kids_home IS NULL AND (teens_home IS NULL OR teens_home > 0) THEN 0.0 ELSE kids_home END AS kids_home,
       CASE WHEN teens_home IS NULL AND (kids_home IS NULL OR kids_home > 0) THEN 0.0 ELSE teens_home END AS teens_home
FROM f
"""


def _enriched(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    rows = customers if customers is not None else feat.distinct_rows(read_customers(spark, data_dir))
    return feat.enrich_customers(rows, basket_rollup(prepared_baskets(spark, data_dir)))


def enriched_first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """enrich_customers applied to the first version of every customer."""
    return _enriched(spark, data_dir, first_customers(spark, data_dir))


# -- profiling ---------------------------------------------------------------


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(read_customers(spark, data_dir))[0]


def table_overview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_overview(read_customers(spark, data_dir))[1]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_numeric(read_customers(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_numeric(read_customers(spark, data_dir), exact=False, accuracy=10000)


def continuous_columns(df: DataFrame) -> list[str]:
    return double_columns(df, exclude=["customer_id", *DISCRETE_COLUMNS])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_customers(spark, data_dir)
    return prof.box_stats(df, continuous_columns(df))


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    df = read_customers(spark, data_dir)
    return prof.histogram(df, continuous_columns(df), bins)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts(read_customers(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(read_customers(spark, data_dir), VALUE_COUNT_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_customers(spark, data_dir)
    return prof.correlation_matrix(df, double_columns(df, exclude=["customer_id"]))


def row_loss_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.row_loss_pct(read_customers(spark, data_dir), first_customers(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_count(read_customers(spark, data_dir))


# -- features ----------------------------------------------------------------


def _distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.distinct_rows(read_customers(spark, data_dir))


def split_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.split_title(_distinct_customers(spark, data_dir)).select(
        "customer_id", "extracted_at", "education_level", "name"
    )


def birthdate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.birthdate_features(_distinct_customers(spark, data_dir)).select(
        "customer_id", "extracted_at", "age", "birth_month", "birth_day", "birth_year"
    )


def loyalty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.loyalty_features(_distinct_customers(spark, data_dir)).select(
        "customer_id", "extracted_at", "has_loyalty_card", "customer_lifetime"
    )


def basket_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_rollup(prepared_baskets(spark, data_dir))


def attach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _distinct_customers(spark, data_dir).select("customer_id", "extracted_at")
    return feat.attach_rollup(rows, basket_rollup(prepared_baskets(spark, data_dir)))


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.encode_categories(_enriched(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str, columns=("customer_name", "customer_birthdate")) -> DataFrame:
    return feat.drop_columns(read_customers(spark, data_dir), list(columns))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.minmax_scale(_distinct_customers(spark, data_dir))[0]


def minmax_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.minmax_scale(_distinct_customers(spark, data_dir))[1]


def minmax_unscale(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    scaled, scaler = feat.minmax_scale(_distinct_customers(spark, data_dir))
    return feat.minmax_unscale(scaled, scaler, columns)


# -- quality -----------------------------------------------------------------


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_customers(spark, data_dir)


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.violation_counts(enriched_first_customers(spark, data_dir))


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.violation_rows(enriched_first_customers(spark, data_dir))


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.repair_values(enriched_first_customers(spark, data_dir))


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired = qual.repair_values(enriched_first_customers(spark, data_dir))
    return qual.flag_above_caps(repaired).select("customer_id", "removed")


def impute_household(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.impute_household(first_customers(spark, data_dir)).select("customer_id", "kids_home", "teens_home")


def impute_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.impute_education(enriched_first_customers(spark, data_dir)).select("customer_id", "education_level")


def impute_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.impute_by_rules(enriched_first_customers(spark, data_dir)).select(
        "customer_id", "kids_home", "teens_home", "education_level"
    )


def extract_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return read_customers(spark, data_dir).columns

