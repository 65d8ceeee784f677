"""Streams over tables of several part files, and operators that loop until nothing changes."""

import random

import pytest
from pyspark.sql import functions as F

from segmint.operators import categories
from segmint.sources.tables import read_baskets, read_customers


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory):
    """The feed and the extracts as folders of three files, with the latest extracts in the first."""
    folder = str(tmp_path_factory.mktemp("tables"))
    read_baskets(spark, sf0001).repartition(3).write.parquet(f"{folder}/customer_basket.parquet")
    rows = read_customers(spark, sf0001)
    rows.repartitionByRange(3, F.desc("extracted_at")).write.parquet(f"{folder}/customer_info.parquet")
    return folder


def rows_of(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_categories_of_baskets(spark):
    baskets = spark.createDataFrame(
        [(1, 10, ["a", "b", "a"]), (2, None, ["c", "?"]), (3, 11, [])], "invoice_id long, customer_id long, items array<string>"
    )
    mapping = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", None)], "product_name string, category string")
    got = {r.invoice_id: r["items"] for r in categories.basket_categories(baskets, mapping).collect()}
    assert got == {1: ["x"], 2: [], 3: []}
    mix = categories.category_mix(baskets.withColumn("cluster", F.lit(0)), mapping).collect()
    assert {r.category: (r["lines"], r.invoices) for r in mix} == {"x": (3, 1), "unmapped": (2, 1)}
