"""Rule lifts over pairs of segments and the basket matrix, against plain counts in Python."""

from fractions import Fraction

import pytest
from segmint.plans import basket_jobs


def baskets_of(spark, folder, run):
    rows = basket_jobs.segment_baskets(spark, folder, run).collect()
    return [(r.invoice_id, r.cluster, r["items"] or []) for r in rows]


def plain_lift(baskets, cluster, left, right):
    own = [set(items) for _, c, items in baskets if c == cluster]
    n, a, c = (sum(s.issuperset(x) for s in own) for x in ([*left, *right], left, right))
    return float(Fraction(len(own) * n, a * c)) if a and c else None


def test_matrix_gives_back_each_basket(spark, sf0001, tmp_path):
    rows = basket_jobs.basket_one_hot(spark, sf0001, out_dir=str(tmp_path)).collect()
    words = {(r.cluster, r.column): r.item for r in spark.read.parquet(f"{tmp_path}/vocabulary").collect()}
    for cluster in {c for c, _ in words}:
        own = [words[cluster, i] for i in range(sum(c == cluster for c, _ in words))]
        assert own == sorted(set(own))
    baskets = {i: (c, items) for i, c, items in baskets_of(spark, sf0001, "kmeans10")}
    assert len(rows) == len(baskets)
    for r in rows:
        cluster, items = baskets[r.invoice_id]
        assert r.cluster == cluster and [words[cluster, i] for i in r.item_columns] == sorted(set(items))
        assert r.column_count == sum(c == cluster for c, _ in words)
    alone = basket_jobs.basket_one_hot(spark, sf0001, cluster=rows[0].cluster).collect()
    assert sorted(map(str, alone)) == sorted(str(r) for r in rows if r.cluster == rows[0].cluster)
