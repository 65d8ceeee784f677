"""Segment profiles over labelled customers.

A labelled table is the customer rows joined to one labelling run
(``customer_id, cluster``).  Every profile below is one aggregation
grouped by cluster (and feature for long forms); the cluster count is
small, so their results are tiny.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.operators.profile import _long, box_stats_long
from segmint.presets import OVERALL_SEGMENT, SPEND_COLUMNS


def label_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join of customer rows to ``(customer_id, cluster)`` labels."""
    return customers.join(labels, "customer_id", "inner")


def cluster_sizes(labelled: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Customers per cluster, ordered by label."""
    return (
        labelled.groupBy(cluster_col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy(cluster_col)
    )


def cluster_summary(labelled: DataFrame, features: Sequence[str], cluster_col: str = "cluster") -> DataFrame:
    """``(feature, cluster, mean)`` for every feature and cluster present."""
    means = labelled.groupBy(cluster_col).agg(*[F.avg(c).alias(c) for c in features])
    return _long(means, features, keys=[cluster_col]).select(
        "feature", F.col(cluster_col).cast("int").alias("cluster"), F.col("value").alias("mean")
    )


def cluster_summary_wide(long_summary: DataFrame) -> DataFrame:
    """Features as rows and clusters as columns, for display."""
    return long_summary.groupBy("feature").pivot("cluster").agg(F.first("mean"))


def cluster_vs_overall(labelled: DataFrame, features: Sequence[str], cluster_col: str = "cluster") -> DataFrame:
    """Per-cluster means and the overall mean of all labelled rows (a roll-up)."""
    variables = sorted(features)
    agg = labelled.rollup(cluster_col).agg(
        F.grouping(cluster_col).alias("_g"), *[F.avg(c).alias(c) for c in variables]
    )
    return agg.select(
        F.col(cluster_col).cast("int").alias("cluster"),
        (F.col("_g") == 1).alias("is_overall"),
        *variables,
    )


def profile_long(vs_overall: DataFrame, overall_label: str = OVERALL_SEGMENT) -> DataFrame:
    """``(segment, variable, value)``; the overall row is ``overall_label``."""
    variables = [c for c in vs_overall.columns if c not in ("cluster", "is_overall")]
    seg = F.when(F.col("is_overall"), F.lit(overall_label)).otherwise(F.col("cluster").cast("string"))
    return _long(vs_overall.withColumn("segment", seg), variables, keys=["segment"]).select(
        "segment", F.col("feature").alias("variable"), "value"
    )


def numeric_profile(labelled: DataFrame, exclude: Sequence[str] = (), cluster_col: str = "cluster",
                    skip: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One mean vector per cluster over the numeric columns not excluded."""
    drop = set(exclude) | set(skip) | {cluster_col}
    features = [
        f.name
        for f in labelled.schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in drop
    ]
    if not features:
        raise ValueError("no numeric columns left after exclusions")
    return labelled.groupBy(cluster_col).agg(*[F.avg(c).alias(c) for c in features])


def cluster_box_stats(labelled: DataFrame, features: Sequence[str], cluster_col: str = "cluster") -> DataFrame:
    """Box numbers and mean per (cluster, feature) with at least one value."""
    long = _long(labelled, features, keys=[cluster_col])
    return box_stats_long(long, [cluster_col, "feature"], with_mean=True, keep_empty=False).select(
        F.col(cluster_col).cast("int").alias("cluster"),
        "feature",
        "n",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_low",
        "n_high",
        "mean",
    )


def spend_share(labelled: DataFrame, spend_cols: Sequence[str] = SPEND_COLUMNS,
                cluster_col: str = "cluster") -> DataFrame:
    """Share of customers against share of spend per cluster, and their ratio.

    Missing spend counts as 0.  Shares use totals over the k result rows,
    a window over a table of cluster count size.
    """
    spend = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in spend_cols), F.lit(0.0))
    per = labelled.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("individuals"), F.sum(spend).alias("total_spend")
    )
    everything = Window.partitionBy()
    heads = F.sum("individuals").over(everything)
    money = F.sum("total_spend").over(everything)
    out = per.select(
        F.col(cluster_col).cast("int").alias("cluster"),
        F.col("individuals").cast("bigint"),
        F.col("total_spend").cast("double"),
        (F.try_divide(F.col("individuals").cast("double"), heads.cast("double")) * 100).alias("individuals_pct"),
        (F.try_divide(F.col("total_spend"), money) * 100).alias("spend_pct"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("spend_pct"), F.col("individuals_pct")))


def geo_density(labelled: DataFrame, cell: float = 0.05, cluster_col: str = "cluster",
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Customers per map cell and cluster, with the mean location of each cell."""
    located = labelled.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.groupBy(
        F.col(cluster_col).cast("int").alias("cluster"),
        F.floor(F.col(lat) / F.lit(cell)).cast("bigint").alias("cell_lat"),
        F.floor(F.col(lon) / F.lit(cell)).cast("bigint").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(lat).alias("mean_latitude"),
        F.avg(lon).alias("mean_longitude"),
    )


def label_agreement(labels_a: DataFrame, labels_b: DataFrame) -> DataFrame:
    """Cross-tabulation of two runs over customers labelled in both."""
    a = labels_a.select("customer_id", F.col("cluster").alias("cluster_a"))
    b = labels_b.select("customer_id", F.col("cluster").alias("cluster_b"))
    pairs = a.join(b, "customer_id", "inner").groupBy("cluster_a", "cluster_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers")
    )
    per_a = F.sum("customers").over(Window.partitionBy("cluster_a"))
    return pairs.withColumn("share_of_a", F.col("customers") / per_a)


def relabel(labels: DataFrame, mapping: Mapping[int, int], cluster_col: str = "cluster") -> DataFrame:
    """Apply an old-to-new label map; every change reads the old label."""
    if not mapping:
        return labels
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(int(k)), F.lit(int(v)))])
    new = F.coalesce(F.try_element_at(m, F.col(cluster_col)), F.col(cluster_col)).cast("int")
    return labels.withColumn(cluster_col, new)


def relabel_clusters(tables: Sequence[DataFrame], mapping: Mapping[int, int], cluster_col: str = "cluster"):
    """The same label map applied to several labelled tables (e.g. scaled and unscaled twins)."""
    return [relabel(t, mapping, cluster_col) for t in tables]
