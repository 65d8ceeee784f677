"""Jobs profiling the segments of one labelling run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.operators import segments as seg
from segmint.plans.common import labelled_customers, labels_of_run
from segmint.sources.storage import job_dir
from segmint.presets import DEFAULT_RUN, LOCATION_AND_CARD
from segmint.sources.tables import double_columns


# DuckDB statements of what some jobs return, over the tables as views.
_LABELLED_SQL = """
WITH first_rows AS (
  SELECT * FROM customer_info
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) = 1
), run_labels AS (
  SELECT DISTINCT customer_id, cluster FROM segment_labels WHERE run = 'kmeans10'
), labelled AS (
  SELECT f.*, l.cluster FROM first_rows f JOIN run_labels l USING (customer_id)
)
"""

CLUSTER_SIZES_SQL = _LABELLED_SQL + """
SELECT cluster, count(*)::BIGINT AS customers FROM labelled GROUP BY cluster
"""

SPEND_SHARE_SQL = _LABELLED_SQL + """
, per AS (
  SELECT cluster, count(*)::BIGINT AS individuals,
         sum(coalesce(lifetime_spend_groceries, 0) + coalesce(lifetime_spend_electronics, 0)
           + coalesce(lifetime_spend_vegetables, 0) + coalesce(lifetime_spend_nonalcohol_drinks, 0)
           + coalesce(lifetime_spend_alcohol_drinks, 0) + coalesce(lifetime_spend_meat, 0)
           + coalesce(lifetime_spend_fish, 0) + coalesce(lifetime_spend_hygiene, 0)
           + coalesce(lifetime_spend_petfood, 0) + coalesce(lifetime_spend_videogames, 0)) AS total_spend
  FROM labelled GROUP BY cluster
)
SELECT cluster, individuals, total_spend,
       individuals * 100.0 / sum(individuals) OVER () AS individuals_pct,
       total_spend * 100.0 / sum(total_spend) OVER () AS spend_pct,
       (total_spend * 100.0 / sum(total_spend) OVER ()) / (individuals * 100.0 / sum(individuals) OVER ()) AS ratio
FROM per
"""

CLUSTER_SUMMARY_SQL = _LABELLED_SQL + """
, long AS (
  UNPIVOT (SELECT * EXCLUDE (customer_id, customer_name, customer_gender, customer_birthdate, extracted_at)
           FROM labelled)
  ON COLUMNS(* EXCLUDE (cluster)) INTO NAME feature VALUE v
)
SELECT feature, cluster::INTEGER AS cluster, avg(v) AS mean FROM long GROUP BY feature, cluster
"""

GEO_DENSITY_SQL = _LABELLED_SQL + """
SELECT cluster::INTEGER AS cluster, floor(latitude / 0.05)::BIGINT AS cell_lat, floor(longitude / 0.05)::BIGINT AS cell_lon,
       count(*)::BIGINT AS customers, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM labelled WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
"""

LABEL_AGREEMENT_SQL = """
WITH a AS (SELECT DISTINCT customer_id, cluster AS cluster_a FROM segment_labels WHERE run = 'kmeans10'),
     b AS (SELECT DISTINCT customer_id, cluster AS cluster_b FROM segment_labels WHERE run = 'ward8'),
     pairs AS (SELECT cluster_a, cluster_b, count(*)::BIGINT AS customers FROM a JOIN b USING (customer_id) GROUP BY 1, 2)
SELECT cluster_a, cluster_b, customers, customers / sum(customers) OVER (PARTITION BY cluster_a) AS share_of_a FROM pairs
"""

RELABEL_CLUSTERS_SQL = """
SELECT DISTINCT customer_id,
       (CASE cluster WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE cluster END)::INTEGER AS cluster
FROM segment_labels WHERE run = 'kmeans10'
"""


def _features(labelled: DataFrame) -> list[str]:
    return double_columns(labelled, exclude=["customer_id"])


def cluster_sizes(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return seg.cluster_sizes(labelled_customers(spark, data_dir, run))


def cluster_summary(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    lab = labelled_customers(spark, data_dir, run)
    return seg.cluster_summary(lab, _features(lab))


def cluster_vs_overall(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    lab = labelled_customers(spark, data_dir, run)
    return seg.cluster_vs_overall(lab, _features(lab))


def profile_long(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return seg.profile_long(cluster_vs_overall(spark, data_dir, run))


def numeric_profile(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN,
                    exclude=tuple(LOCATION_AND_CARD)) -> DataFrame:
    return seg.numeric_profile(labelled_customers(spark, data_dir, run), exclude=exclude)


def cluster_box_stats(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    lab = labelled_customers(spark, data_dir, run)
    return seg.cluster_box_stats(lab, double_columns(lab, exclude=["customer_id", "loyalty_card_number"]))


def spend_share(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return seg.spend_share(labelled_customers(spark, data_dir, run))


def geo_density(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, cell: float = 0.05) -> DataFrame:
    return seg.geo_density(labelled_customers(spark, data_dir, run), cell)


def label_agreement(spark: SparkSession, data_dir: str, run_a: str = "kmeans10", run_b: str = "ward8") -> DataFrame:
    return seg.label_agreement(labels_of_run(spark, data_dir, run_a), labels_of_run(spark, data_dir, run_b))


def relabel_clusters(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, mapping=None) -> DataFrame:
    mapping = {0: 1, 1: 0} if mapping is None else mapping
    return seg.relabel(labels_of_run(spark, data_dir, run), mapping)


def segment_profile_report(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN,
                           out_dir: str | None = None) -> DataFrame:
    """Write the report tables of one run and return its spend shares.

    The labelled customers are read and joined once and persisted, so
    every table counts the same customers.
    """
    out_dir = out_dir or job_dir(spark, "segment_profile_report")
    lab = labelled_customers(spark, data_dir, run).persist()
    try:
        feats = _features(lab)
        vs = seg.cluster_vs_overall(lab, feats)
        tables = {
            "cluster_sizes": seg.cluster_sizes(lab),
            "cluster_vs_overall": vs,
            "profile_long": seg.profile_long(vs),
            "cluster_box_stats": seg.cluster_box_stats(
                lab, double_columns(lab, exclude=["customer_id", "loyalty_card_number"])
            ),
            "spend_share": seg.spend_share(lab),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        lab.unpersist()
    return spark.read.parquet(f"{out_dir}/spend_share")


def export_csv(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, path: str | None = None,
               name: str = "cluster_mapping", fmt: str = "csv") -> DataFrame:
    """Write a run's customer-to-cluster mapping as CSV and return it read back."""
    from segmint.sources.csv import export_csv as write_csv

    path = path or job_dir(spark, "export_csv")
    target = write_csv(labels_of_run(spark, data_dir, run), path, name, fmt)
    return spark.read.schema("customer_id bigint, cluster int").option("header", True).csv(target)
