"""Product categories of basket items.

Baskets are taken apart into lines and joined to the product-to-category
map; Spark broadcasts the map while it is small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNMAPPED = "unmapped"


def _exploded_categories(baskets: DataFrame, mapping: DataFrame, keep: list[str]) -> DataFrame:
    lines = baskets.select(*keep, F.posexplode("items").alias("pos", "item"))
    return lines.join(
        mapping.select(F.col("product_name").alias("item"), "category"), "item", "left"
    )


def basket_categories(baskets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replaces ``items`` by the distinct categories of its mapped items.

    Items without a mapping or with a NULL category are dropped; a basket
    left with none keeps an empty array.
    """
    keep = [c for c in baskets.columns if c != "items"]
    lines = _exploded_categories(baskets, mapping, keep)
    per_basket = lines.groupBy("invoice_id").agg(F.collect_set("category").alias("_categories"))
    return baskets.select(*keep).join(per_basket, "invoice_id", "left").select(
        *keep, F.coalesce("_categories", F.array().cast("array<string>")).alias("items")
    )


def category_mix(segment_baskets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Lines, invoices and line share per (cluster, category).

    Every element of a basket is a line; unmapped items and NULL
    categories count as ``unmapped``.
    """
    lines = _exploded_categories(segment_baskets, mapping, ["cluster", "invoice_id"]).withColumn(
        "category", F.coalesce(F.col("category"), F.lit(UNMAPPED))
    )
    per_invoice = lines.groupBy("cluster", "category", "invoice_id").agg(F.count(F.lit(1)).alias("n"))
    per_cat = per_invoice.groupBy("cluster", "category").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("invoices")
    )
    total = F.sum("lines").over(Window.partitionBy("cluster"))
    return per_cat.select(
        F.col("cluster").cast("int"),
        "category",
        F.col("lines").cast("bigint"),
        F.col("invoices").cast("bigint"),
        (F.col("lines") / total).alias("line_share"),
    )
