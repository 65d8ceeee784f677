"""Basket feed preparation, validation and per-item summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.lists import is_list_literal, parse_list_literal
from segmint.functions.ranking import row_number_within
from segmint.operators.quality import keep_first_version

LATE_AFTER = "48 hours"


def parse_list_column(baskets: DataFrame, text_col: str = "list_of_goods") -> DataFrame:
    """Adds ``items`` (decoded list, NULL when invalid) and ``parse_ok``."""
    return baskets.withColumns(
        {"items": parse_list_literal(F.col(text_col)), "parse_ok": is_list_literal(F.col(text_col))}
    )


def latest_invoices(baskets: DataFrame) -> DataFrame:
    """The latest-loaded row of every invoice (exact repeats collapse)."""
    return keep_first_version(baskets, "invoice_id", "loaded_at", latest=True)


def basket_sizes(baskets: DataFrame) -> DataFrame:
    """``items_count`` and ``distinct_items_count`` of each parsed basket (NULL when invalid)."""
    items = F.col("items")
    return baskets.withColumns(
        {
            "items_count": F.when(items.isNotNull(), F.size(items)).cast("int"),
            "distinct_items_count": F.when(items.isNotNull(), F.size(F.array_distinct(items))).cast("int"),
        }
    )


def prepare_baskets(raw: DataFrame):
    """Latest version of each invoice, parsed and split by ``split_parsed``."""
    return split_parsed(parse_latest(raw))


def parse_latest(raw: DataFrame) -> DataFrame:
    """The latest version of each invoice with its parsed list."""
    return parse_list_column(latest_invoices(raw))


def split_parsed(latest: DataFrame):
    """Baskets whose list parsed, and the others.  Returns ``(parsed, quarantine)``.

    ``parsed`` has one row per invoice whose latest list parses;
    ``quarantine`` keeps the others with their raw text and a reason.
    """
    parsed = basket_sizes(latest.filter(F.col("parse_ok"))).select(
        "invoice_id", "customer_id", "invoice_time", "items", "items_count", "distinct_items_count"
    )
    quarantine = latest.filter(~F.col("parse_ok")).select(
        "invoice_id",
        "customer_id",
        "invoice_time",
        "loaded_at",
        "list_of_goods",
        F.when(F.col("list_of_goods").isNull(), F.lit("null list")).otherwise(F.lit("not a list literal")).alias("reason"),
    )
    return parsed, quarantine


def item_pairs(baskets: DataFrame) -> DataFrame:
    """One ``(item, invoice_id, customer_id)`` row per distinct item of a basket."""
    return baskets.select(
        "invoice_id", "customer_id", F.explode(F.array_distinct("items")).alias("list_of_goods")
    )


def item_summary(baskets: DataFrame, keys=()) -> DataFrame:
    """Invoices and distinct customers per item (and per ``keys``, e.g. cluster).

    One scan, two map-side-combined aggregations and no join: baskets are
    first counted per ``(item, customer)`` (NULL customers form one group),
    then per item the counts are summed for invoices and the non-NULL
    customers counted.  A heavy account adds one row per item and task.
    """
    keys = list(keys)
    pairs = baskets.select(
        *keys, "invoice_id", "customer_id", F.explode(F.array_distinct("items")).alias("list_of_goods")
    )
    grp = keys + ["list_of_goods"]
    per_customer = pairs.groupBy(*grp, "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.groupBy(*grp).agg(
        F.sum("n").cast("bigint").alias("invoice_count"),
        F.count("customer_id").cast("bigint").alias("customer_count"),
    )


def approx_item_reach(baskets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per item: exact invoice count and a HyperLogLog customer estimate.

    One aggregation with map-side sketches, no distinct shuffle; the
    relative standard deviation of the estimate is ``rsd``.
    """
    pairs = item_pairs(baskets)
    return pairs.groupBy("list_of_goods").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoice_count"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customer_count"),
    )


def basket_quality_counts(raw: DataFrame, customers: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Counts of repeated, corrected, empty, unparseable, late and orphan rows."""
    text = F.col("list_of_goods")
    items = parse_list_literal(text)
    row_level = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(text.isNull()).alias("null_list"),
        F.count_if(text.isNotNull() & ~is_list_literal(text)).alias("unparseable"),
        F.count_if(F.coalesce(F.size(items) == 0, F.lit(False))).alias("empty_list"),
        F.count_if(F.col("invoice_time").isNull()).alias("null_invoice_time"),
        F.count_if(
            F.coalesce(F.col("loaded_at") > F.col("invoice_time") + F.expr(f"INTERVAL {late_after}"), F.lit(False))
        ).alias("late"),
    )
    # Orphans: pre-aggregate rows per customer before joining the extract, so a
    # heavy account crosses the shuffle as one row per partition.
    per_customer = raw.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    orphans = per_customer.join(known, "customer_id", "left").agg(
        F.sum(F.when(F.col("customer_id").isNull() | F.col("_known").isNull(), F.col("rows")).otherwise(0)).alias(
            "unknown_customer"
        )
    )
    versions = raw.groupBy("invoice_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    per_invoice = versions.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    invoice_level = per_invoice.agg(
        F.sum("repeats").alias("exact_repeats"), F.count_if(F.col("versions") > 1).alias("corrected_invoices")
    )
    names = ["total_rows", "exact_repeats", "corrected_invoices", "null_list", "unparseable", "empty_list",
             "null_invoice_time", "late", "unknown_customer"]
    long_rows = row_level.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).cast("bigint").alias("count"))
                            for n in ["total_rows", "null_list", "unparseable", "empty_list", "null_invoice_time",
                                      "late"]])).alias("x")
    ).select("x.*")
    long_orphans = orphans.select(
        F.lit("unknown_customer").alias("issue"), F.coalesce(F.col("unknown_customer"), F.lit(0)).cast("bigint").alias("count")
    )
    long_inv = invoice_level.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("issue"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("count"))
                            for n in ["exact_repeats", "corrected_invoices"]])).alias("x")
    ).select("x.*")
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("issue"))
    return long_rows.unionByName(long_inv).unionByName(long_orphans).withColumn("_o", order).orderBy("_o").drop("_o")


def basket_vocabulary(baskets: DataFrame) -> DataFrame:
    """``cluster``, ``column`` (from 0) and ``item``: the distinct items of each cluster's baskets in code-point order."""
    items = baskets.select("cluster", F.explode("items").alias("item")).where("item is not null").distinct()
    numbered = row_number_within(items, ["cluster"], [F.col("item")], "_number")
    return numbered.select("cluster", (F.col("_number") - 1).cast("int").alias("column"), "item")


def basket_matrix(baskets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each basket as the columns of its cluster's ``vocabulary`` that are set, in ascending order.

    Sparse, so the number of columns has no limit.  An empty basket has no column.
    """
    widths = vocabulary.groupBy("cluster").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    lines = baskets.select("invoice_id", "cluster", F.explode_outer(F.array_distinct("items")).alias("item"))
    columns = F.array_sort(F.collect_list("column")).alias("item_columns")
    rows = lines.join(vocabulary, ["cluster", "item"], "left").groupBy("invoice_id", "cluster").agg(columns)
    return rows.join(widths, "cluster", "left").select(
        "invoice_id", "cluster", F.coalesce("column_count", F.lit(0)).alias("column_count"), "item_columns"
    )
