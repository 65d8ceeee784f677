"""Declared schemas and readers of the four retail tables.

Readers never infer types: each table is read with its declared schema,
so a changed file fails loudly instead of silently retyping a column.
NaN in a double column of the customer extract is turned into NULL on
entry, because Spark orders NaN above every number and a NaN would
otherwise break comparisons such as ``kids_home > 8``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.presets import SPEND_COLUMNS

_CUSTOMER_DOUBLES = (
    ["kids_home", "teens_home", "number_complaints", "distinct_stores_visited"]
    + SPEND_COLUMNS
    + [
        "lifetime_total_distinct_products",
        "percentage_of_products_bought_promotion",
        "year_first_transaction",
        "loyalty_card_number",
        "latitude",
        "longitude",
        "typical_hour",
    ]
)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("customer_birthdate", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in _CUSTOMER_DOUBLES]
    + [T.StructField("extracted_at", T.TimestampType())]
)

BASKET_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("list_of_goods", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)
MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("assigned_at", T.TimestampType()),
    ]
)

_SCHEMAS = {
    "customer_info": CUSTOMER_SCHEMA,
    "customer_basket": BASKET_SCHEMA,
    "product_mapping": MAPPING_SCHEMA,
    "product_prices": PRICE_SCHEMA,
    "segment_labels": LABEL_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(c: Column) -> Column:
    """NULL where the double value is NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column of ``df``."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    df = spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return clean_doubles(df)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_info")


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_basket")


def read_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_mapping")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_prices")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_labels")


def run_labels(labels: DataFrame, run: str) -> DataFrame:
    """Distinct ``(customer_id, cluster)`` rows of one labelling run.

    Rows equal in customer_id and run are copies, so one row per
    customer remains.
    """
    return (
        labels.filter(F.col("run") == F.lit(run))
        .select("customer_id", "cluster")
        .dropDuplicates(["customer_id"])
    )


def double_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the double columns of ``df`` in table order."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in skip
    ]
