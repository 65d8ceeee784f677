"""Jobs over the basket feed: parsing, preparation, validation, item summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.heavy import in_small_parts
from segmint.operators import baskets as bk
from segmint.operators import prices as pr
from segmint.plans.common import baskets_with_labels, labels_of_run, prepared_baskets
from segmint.sources.storage import cut, job_dir
from segmint.presets import DEFAULT_RUN
from segmint.sources.tables import BASKET_SCHEMA, read_baskets, read_customers, read_mapping, read_prices


def parse_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.parse_list_column(read_baskets(spark, data_dir)).select("invoice_id", "loaded_at", "items", "parse_ok")


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_baskets(spark, data_dir).dropDuplicates(["invoice_id", "loaded_at"])
    return bk.basket_sizes(bk.parse_list_column(rows)).select(
        "invoice_id", "loaded_at", "items_count", "distinct_items_count"
    )


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.item_summary(prepared_baskets(spark, data_dir))


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.approx_item_reach(prepared_baskets(spark, data_dir))


def basket_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.basket_quality_counts(read_baskets(spark, data_dir), read_customers(spark, data_dir))


def write_prepared_baskets(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write parsed baskets, the quarantine and the item summary under ``out_dir``.

    Overwrites earlier output of the same folder.  Returns the table paths.
    """
    parsed, quarantine = bk.split_parsed(cut(bk.parse_latest(raw)))
    paths = {n: f"{out_dir}/{n}" for n in ("baskets", "quarantine", "item_summary")}
    parsed.write.mode("overwrite").parquet(paths["baskets"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    stored = spark.read.parquet(paths["baskets"])
    dealt = in_small_parts(stored.select("invoice_id", "customer_id", "items"), "invoice_id", stored)
    bk.item_summary(dealt).write.mode("overwrite").parquet(paths["item_summary"])
    return paths


def basket_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the feed once and return the stored parsed basket table."""
    out_dir = out_dir or job_dir(spark, "basket_preparation")
    raw = spark.read.schema(BASKET_SCHEMA).parquet(f"{data_dir.rstrip('/')}/customer_basket.parquet")
    paths = write_prepared_baskets(spark, raw, out_dir)
    return spark.read.parquet(paths["baskets"])


def segment_baskets(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, cluster: int | None = None) -> DataFrame:
    out = baskets_with_labels(spark, data_dir, prepared_baskets(spark, data_dir), labels_of_run(spark, data_dir, run))
    if cluster is not None:
        out = out.filter(F.col("cluster") == F.lit(cluster))
    return out.select("invoice_id", "customer_id", F.col("cluster").cast("int"), "items")


def item_summary_by_segment(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return bk.item_summary(segment_baskets(spark, data_dir, run), keys=["cluster"])


def segment_category_mix(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    from segmint.operators.categories import category_mix

    baskets = in_small_parts(segment_baskets(spark, data_dir, run), "invoice_id", read_baskets(spark, data_dir))
    return category_mix(baskets, read_mapping(spark, data_dir))


def segment_spend_trend(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Monthly baskets, lines and spend of each segment, to follow how segments move."""
    labels = labels_of_run(spark, data_dir, run).select("customer_id", F.col("cluster").cast("int"))
    baskets = baskets_with_labels(spark, data_dir, prepared_baskets(spark, data_dir), labels)
    rows = baskets.select("cluster", "customer_id", "invoice_id", "invoice_time", "items")
    return pr.spend_trend(in_small_parts(rows, "invoice_id", read_baskets(spark, data_dir)), read_prices(spark, data_dir))


def customer_basket_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend per category as their baskets and the prices of the day give it."""
    baskets = prepared_baskets(spark, data_dir).select("customer_id", "invoice_time", "items")
    return pr.basket_spend(baskets, read_prices(spark, data_dir), read_mapping(spark, data_dir))


def basket_one_hot(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, cluster: int | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Write each segment's item vocabulary and return its baskets as a sparse matrix over it."""
    out_dir = out_dir or job_dir(spark, "basket_one_hot")
    baskets = cut(segment_baskets(spark, data_dir, run, cluster))
    bk.basket_vocabulary(baskets).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    return bk.basket_matrix(baskets, spark.read.parquet(f"{out_dir}/vocabulary"))
