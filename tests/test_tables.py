"""Queries over the sf0.01 tables checked against independent pandas computations."""

from collections import defaultdict

from segmint.operators.baskets import prepare_baskets
from segmint.plans import basket_jobs, customer_jobs
from segmint.sources.tables import read_baskets, read_customers


def test_item_summary_and_rollup_match_pandas(spark, sf001):
    parsed, _ = prepare_baskets(read_baskets(spark, sf001))
    rows = parsed.select("invoice_id", "customer_id", "items").collect()
    invoices, customers = defaultdict(int), defaultdict(set)
    per_cust_inv, per_cust_items = defaultdict(int), defaultdict(set)
    for r in rows:
        for item in set(r["items"]):
            invoices[item] += 1
            if r.customer_id is not None:
                customers[item].add(r.customer_id)
        if r.customer_id is not None:
            per_cust_inv[r.customer_id] += 1
            per_cust_items[r.customer_id] |= set(r["items"])
    got = {r.list_of_goods: (r.invoice_count, r.customer_count) for r in basket_jobs.item_summary(spark, sf001).collect()}
    assert got == {k: (invoices[k], len(customers[k])) for k in invoices}
    roll = {r.customer_id: (r.distinct_invoice_sum, r.distinct_products_sum)
            for r in customer_jobs.basket_rollup_job(spark, sf001).collect()}
    assert roll == {c: (per_cust_inv[c], len(per_cust_items[c])) for c in per_cust_inv}


def test_dedup_matches_pandas(spark, sf001):
    pdf = read_customers(spark, sf001).toPandas()
    first = pdf.sort_values("extracted_at").groupby("customer_id").head(1)
    want = dict(zip(first.customer_id, first.extracted_at))
    got = {r.customer_id: r.extracted_at for r in customer_jobs.dedup_keep_first(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(got[k] == want[k].to_pydatetime().replace(tzinfo=None) for k in got)
