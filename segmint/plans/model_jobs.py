"""Clustering, scoring and neighbour jobs on the customer spend matrix.

The spend matrix is the first version of every customer with all ten
spend columns present, each min-max scaled on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import density, kmeans as km, neighbors, silhouette as sil, spectral, ward
from segmint.operators.features import minmax_scale
from segmint.operators.projection import assign_nearest_centroid as nearest_centroid
from segmint.operators.projection import embed_2d as project_2d
from segmint.plans.common import customer_spend_matrix, first_customers, labels_of_run, spend_matrix
from segmint.presets import DEFAULT_RUN, LOCATION_AND_CARD, SPEND_COLUMNS
from segmint.sources.tables import double_columns, read_labels

FEATURES = SPEND_COLUMNS


# -- k-means -----------------------------------------------------------------


def kmeans_model(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42):
    """Seeded k-means labels, centres and inertia on the spend matrix."""
    return km.kmeans_seeded(customer_spend_matrix(spark, data_dir), FEATURES, k, seed)


def kmeans(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    return kmeans_model(spark, data_dir, k, seed)[0]


def kmeans_first_k(spark: SparkSession, data_dir: str, k: int = 10, steps: int = 20) -> DataFrame:
    labels, _ = km.lloyd_first_k(customer_spend_matrix(spark, data_dir), FEATURES, [k], steps)
    return labels.select("customer_id", F.col(f"label_{k}").alias("cluster"))


def cluster_centroids(spark: SparkSession, data_dir: str, k: int = 10, steps: int = 20) -> DataFrame:
    matrix = spend_matrix(first_customers(spark, data_dir), keep=FEATURES)
    labels, _ = km.lloyd_first_k(matrix.select("customer_id", *FEATURES), FEATURES, [k], steps)
    rows = matrix.join(labels.select("customer_id", F.col(f"label_{k}").alias("cluster")), "customer_id")
    long = rows.select(
        "cluster",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("s"), F.col(f"{f}_raw").alias("u")) for f in FEATURES])
        ).alias("t"),
    ).select("cluster", "t.*")
    return long.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("s").alias("centre"), F.avg("u").alias("mean_unscaled")
    )


def _multi_k(spark: SparkSession, data_dir: str, ks, steps: int = 20):
    return km.lloyd_first_k(customer_spend_matrix(spark, data_dir), FEATURES, list(ks), steps)


def elbow_curve(spark: SparkSession, data_dir: str, max_k: int = 10, steps: int = 20) -> DataFrame:
    ks = list(range(1, max_k + 1))
    labels, _ = _multi_k(spark, data_dir, ks, steps)
    ss = km.inertia(labels, FEATURES, {k: f"label_{k}" for k in ks})
    return spark.createDataFrame([(k, float(ss.get(k, 0.0))) for k in ks], "k int, inertia double")


def _silhouettes_for_ks(spark, data_dir, ks, steps):
    points, _ = _multi_k(spark, data_dir, ks, steps)
    means = sil.mean_silhouettes(sil.silhouette_samples(points, FEATURES, [f"label_{k}" for k in ks]))
    return points, {ks[r["run"]]: r["mean_silhouette"] for r in means.collect()}


def kmeans_silhouette(spark: SparkSession, data_dir: str, k: int = 10, steps: int = 20) -> DataFrame:
    _, means = _silhouettes_for_ks(spark, data_dir, [k], steps)
    return spark.createDataFrame([(k, means.get(k))], "k int, silhouette double")


def k_selection_report(spark: SparkSession, data_dir: str, max_k: int = 10, steps: int = 20) -> DataFrame:
    ks = list(range(2, max_k + 1))
    points, means = _silhouettes_for_ks(spark, data_dir, ks, steps)
    ss = km.inertia(points, FEATURES, {k: f"label_{k}" for k in ks})
    return spark.createDataFrame(
        [(k, float(ss.get(k, 0.0)), means.get(k)) for k in ks], "k int, inertia double, silhouette double"
    )


def spectral_clusters(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Segments that need not be round: groups of customers linked by their nearest neighbours."""
    return spectral.spectral_clusters(customer_spend_matrix(spark, data_dir), FEATURES, k, seed=seed)


# -- silhouettes of stored labelling runs ------------------------------------------------


def silhouette_samples(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    points = customer_spend_matrix(spark, data_dir).join(labels_of_run(spark, data_dir, run), "customer_id")
    ranked = sil.ranked_silhouettes(sil.silhouette_samples(points, FEATURES, ["cluster"]))
    return ranked.select(
        F.col("id").alias("customer_id"), F.col("cluster").cast("int"), "silhouette", "rank_in_cluster", "mean_silhouette"
    )


def method_silhouette_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_labels(spark, data_dir)
    runs = sorted(r["run"] for r in labels.select("run").distinct().collect())
    matrix = customer_spend_matrix(spark, data_dir)
    points = matrix
    for i, run in enumerate(runs):
        lab = labels.filter(F.col("run") == run).select("customer_id", F.col("cluster").alias(f"run_{i}")).dropDuplicates(
            ["customer_id"]
        )
        points = points.join(lab, "customer_id", "left")
    means = {r["run"]: r["mean_silhouette"] for r in sil.mean_silhouettes(
        sil.silhouette_samples(points, FEATURES, [f"run_{i}" for i in range(len(runs))])
    ).collect()}
    counts = points.agg(
        *[F.count(f"run_{i}").alias(f"n{i}") for i in range(len(runs))],
        *[F.count_distinct(f"run_{i}").alias(f"k{i}") for i in range(len(runs))],
    ).collect()[0]
    rows = [(run, int(counts[f"n{i}"]), int(counts[f"k{i}"]), means.get(i)) for i, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run string, customers bigint, n_clusters bigint, silhouette double")


def approx_silhouette(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN, per_cluster: int = 500,
                      seed: int = 42) -> DataFrame:
    points = customer_spend_matrix(spark, data_dir).join(labels_of_run(spark, data_dir, run), "customer_id")
    est = sil.approx_mean_silhouette(points, FEATURES, "cluster", per_cluster=per_cluster, seed=seed)
    counts = points.agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("cluster").alias("n_clusters"))
    return counts.join(est, how="inner").select(
        F.lit(run).alias("run"), F.col("customers").cast("bigint"), F.col("n_clusters").cast("bigint"),
        F.when(F.col("n_clusters") >= 2, F.col("silhouette")).alias("silhouette"),
    )


# -- projection and nearest centres --------------------------------------------------


def embed_2d(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    coords = project_2d(customer_spend_matrix(spark, data_dir), FEATURES)
    return coords.join(labels_of_run(spark, data_dir, run), "customer_id", "left").select(
        "customer_id", "x", "y", F.col("cluster").cast("int")
    )


def assign_nearest_centroid(spark: SparkSession, data_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    customers = first_customers(spark, data_dir)
    labels = labels_of_run(spark, data_dir, run)
    features = double_columns(customers, exclude=["customer_id", *LOCATION_AND_CARD])
    labelled = customers.join(labels, "customer_id", "inner")
    unlabelled = customers.join(labels, "customer_id", "left_anti")
    return nearest_centroid(unlabelled, labelled, features)


# -- density and neighbours ----------------------------------------------------------


DBSCAN_EPS = 0.15
DBSCAN_MIN_SAMPLES = 5


def dbscan(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS, min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    return density.dbscan(customer_spend_matrix(spark, data_dir), FEATURES, eps, min_samples)


def dbscan_split(spark: SparkSession, data_dir: str, eps: float = DBSCAN_EPS,
                 min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    return density.noise_flags(customer_spend_matrix(spark, data_dir), FEATURES, eps, min_samples)


def dbscan_sweep(spark: SparkSession, data_dir: str, start: float = 0.05, stop: float = 0.3, step: float = 0.05,
                 min_samples: int = DBSCAN_MIN_SAMPLES) -> DataFrame:
    return density.dbscan_sweep(customer_spend_matrix(spark, data_dir), FEATURES, start, stop, step, min_samples)


def knn_impute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    customers = first_customers(spark, data_dir)
    features = double_columns(customers, exclude=["customer_id", "loyalty_card_number"])
    scaled, _ = minmax_scale(customers.select("customer_id", *features), features)
    return neighbors.knn_impute(scaled, features, k)


# -- Ward ------------------------------------------------------------------------------


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward.ward_linkage(customer_spend_matrix(spark, data_dir), FEATURES)


def ward_clusters(spark: SparkSession, data_dir: str, k: int = 8, height: float | None = None) -> DataFrame:
    """Clusters after the merges that leave ``k`` of them, or of those up to ``height`` if given."""
    matrix = customer_spend_matrix(spark, data_dir)
    return ward.cut_tree(ward.ward_linkage(matrix, FEATURES), matrix, k=k, height=height)
