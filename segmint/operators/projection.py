"""Two-dimensional principal-component coordinates and nearest-centre assignment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.kmeans import nearest_label


def principal_axes(df: DataFrame, features: Sequence[str], n_axes: int = 2):
    """Column means and the top ``n_axes`` eigenvectors of the population covariance.

    One scan computes the means and the d x d covariance; the eigen
    decomposition runs on that small matrix.  Each axis is signed so its
    entry of largest magnitude is positive.
    """
    cols = list(features)
    d = len(cols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_axes]
    axes = []
    for k in order:
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(v)
    return means, axes


def embed_2d(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """``x`` and ``y``: the centred row projected on the first two principal axes."""
    means, axes = principal_axes(df, features, 2)
    proj = []
    for v in axes:
        e = None
        for f, m, w in zip(features, means, v):
            t = (F.col(f) - F.lit(float(m))) * F.lit(float(w))
            e = t if e is None else e + t
        proj.append(e)
    return df.select(*keep, proj[0].alias("x"), proj[1].alias("y"))


def cluster_means(labelled: DataFrame, features: Sequence[str], cluster_col: str = "cluster"):
    """``{label: [means]}`` per cluster; clusters with a NULL mean entry are skipped."""
    rows = labelled.groupBy(cluster_col).agg(*[F.avg(f).alias(f) for f in features]).collect()
    out = {}
    for r in rows:
        vals = [r[f] for f in features]
        if r[cluster_col] is not None and all(v is not None for v in vals):
            out[int(r[cluster_col])] = vals
    return out


def assign_nearest_centroid(unlabelled: DataFrame, labelled: DataFrame, features: Sequence[str],
                            cluster_col: str = "cluster", id_col: str = "customer_id") -> DataFrame:
    """Give each unlabelled row the label of the nearest cluster mean.

    Ties go to the lowest label; a row with a NULL feature gets NULL.
    The centre table is k x features, applied as literals in one projection.
    """
    centres = cluster_means(labelled, features, cluster_col)
    if not centres:
        raise ValueError("no labelled rows with complete cluster means")
    labels = sorted(centres)
    return unlabelled.select(
        id_col, nearest_label(features, [centres[k] for k in labels], labels).alias(cluster_col)
    )
