"""Spend rebuilt from baskets and a dated price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.presets import SPEND_CATEGORIES


def price_periods(prices: DataFrame) -> DataFrame:
    """Each price with the time until which it holds: the product's next ``valid_from``, or null."""
    following = F.lead("valid_from").over(Window.partitionBy("product_name").orderBy("valid_from"))
    return prices.select("product_name", "valid_from", "unit_price").distinct().withColumn("valid_to", following)


def priced_lines(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its ``price`` at ``invoice_time``; an empty basket gives one row without item.

    ``price`` is null where the product has no price at that time, or a null or NaN one.
    """
    lines = baskets.select(*[c for c in baskets.columns if c != "items"], F.explode_outer("items").alias("item"))
    periods = price_periods(prices)
    holds = (
        (F.col("item") == F.col("product_name"))
        & (F.col("valid_from") <= F.col("invoice_time"))
        & (F.col("valid_to").isNull() | (F.col("invoice_time") < F.col("valid_to")))
    )
    price = F.when(~F.isnan("unit_price"), F.col("unit_price")).alias("price")
    return lines.join(periods, holds, "left").select(*lines.columns, price)


def spend_trend(labelled: DataFrame, prices: DataFrame) -> DataFrame:
    """Invoices, customers, lines and spend per ``cluster`` and calendar month of ``invoice_time``.

    Lines are first added up per invoice and customer, so that an account with
    a large share of the feed spreads over many tasks.
    """
    dated = labelled.where(F.col("invoice_time").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("invoice_time") / 86400).cast("int"))  # in UTC, whatever the session's zone
    month = F.trunc(day, "month").alias("month")
    sums = {"lines": "item", "priced_lines": "price"}
    per_invoice = priced_lines(dated, prices).groupBy("cluster", month, "customer_id", "invoice_id").agg(
        *[F.count(c).alias(k) for k, c in sums.items()], F.coalesce(F.sum("price"), F.lit(0.0)).alias("spend")
    )
    totals = [F.sum(c).alias(c) for c in (*sums, "spend")]
    per_customer = per_invoice.groupBy("cluster", "month", "customer_id").agg(F.count(F.lit(1)).alias("invoices"), *totals)
    return per_customer.groupBy("cluster", "month").agg(
        F.sum("invoices").alias("invoices"), F.count(F.lit(1)).alias("customers"), *totals
    )


def basket_spend(baskets: DataFrame, prices: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each customer's spend per product category, with the units bought and those without a price."""
    lines = priced_lines(baskets.where(F.col("customer_id").isNotNull()), prices)
    named = lines.join(mapping.select(F.col("product_name").alias("_name"), "category"), F.col("item") == F.col("_name"), "left")
    other = ~F.coalesce(F.col("category").isin(SPEND_CATEGORIES), F.lit(False))

    def spend(where, name: str):
        return F.coalesce(F.sum(F.when(where, F.col("price"))), F.lit(0.0)).alias(name)

    return named.groupBy("customer_id").agg(
        *[spend(F.col("category") == c, f"spend_{c}") for c in SPEND_CATEGORIES],
        spend(other, "spend_other"),
        spend(F.lit(True), "total_spend"),
        F.count("item").alias("units"),
        (F.count("item") - F.count("price")).alias("unpriced_units"),
    )
