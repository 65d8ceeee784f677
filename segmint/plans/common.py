"""Inputs shared by the jobs: first customer versions, labelled customers, the spend matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.heavy import join_spread
from segmint.operators.baskets import prepare_baskets
from segmint.operators.features import apply_minmax, fit_minmax, scaler_values
from segmint.operators.quality import dedup_keep_first
from segmint.operators.segments import label_customers
from segmint.presets import DEFAULT_RUN, SPEND_COLUMNS
from segmint.sources.tables import read_baskets, read_customers, read_labels, run_labels


def first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_keep_first(read_customers(spark, data_dir))


def prepared_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_baskets(read_baskets(spark, data_dir))[0]


def labels_of_run(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    return run_labels(read_labels(spark, data_dir), run)


def baskets_with_labels(spark: SparkSession, data_dir: str, baskets: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """``baskets`` of the feed joined to ``labels`` of customers; an account with a large share of the feed spreads over many tasks."""
    return join_spread(baskets, labels, "customer_id", "invoice_id", read_baskets(spark, data_dir).select("customer_id"), how)


def labelled_customers(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """First-version customers joined to the labels of ``run``."""
    return label_customers(first_customers(spark, data_dir), labels_of_run(spark, data_dir, run))


def spend_matrix(customers: DataFrame, spend_cols=SPEND_COLUMNS, keep=()) -> DataFrame:
    """Rows with every spend column present, each column min-max scaled on them.

    Returns ``customer_id``, the scaled spend columns and any ``keep``
    columns (unscaled originals are kept as ``<name>_raw`` when listed).
    """
    full = customers
    for c in spend_cols:
        full = full.filter(F.col(c).isNotNull())
    values = scaler_values(fit_minmax(full, spend_cols))
    raw = [F.col(c).alias(f"{c}_raw") for c in keep]
    return apply_minmax(full.select("customer_id", *spend_cols, *raw), values)


def customer_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_matrix(first_customers(spark, data_dir))
