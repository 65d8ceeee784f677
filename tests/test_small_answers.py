"""Known answers on six made-up customers: profiling, features, consistency rules and segment profiles."""

from datetime import datetime

import pytest

from segmint.plans import basket_jobs, customer_jobs, segment_jobs
from segmint.sources.tables import BASKET_SCHEMA, CUSTOMER_SCHEMA, LABEL_SCHEMA

DAY = datetime(2024, 5, 1)


def customer(number, **values):
    row = {**dict.fromkeys(CUSTOMER_SCHEMA.names), "customer_id": number, "extracted_at": DAY, **values}
    return tuple(row[c] for c in CUSTOMER_SCHEMA.names)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    customers = [
        customer(1, customer_name="Bsc. Ann Lee", customer_gender="female", kids_home=1.0, latitude=38.71, longitude=-9.14, lifetime_spend_fish=10.0,
                 loyalty_card_number=5.0, year_first_transaction=2020.0, customer_birthdate="1990-03-04", lifetime_total_distinct_products=1.0),
        customer(2, customer_name="Bo", customer_gender="male", kids_home=-1.0, teens_home=0.0, latitude=38.72, longitude=-9.13, lifetime_spend_fish=20.0),
        customer(3, customer_gender="Female", kids_home=float("nan"), teens_home=2.0, lifetime_spend_fish=-5.0, percentage_of_products_bought_promotion=1.5),
        customer(4, kids_home=2.5, lifetime_spend_fish=1000.0, loyalty_card_number=6.0, year_first_transaction=2026.0),
        customer(5, lifetime_spend_fish=30.0), customer(6, lifetime_spend_fish=40.0),
    ]
    customers += [customers[0]]  # an exact repeat
    baskets = [(1, "['a', 'b', 'a']", 1, DAY, DAY), (2, "['c']", 1, DAY, DAY), (3, "['a']", 2, DAY, DAY), (4, "[]", 9, DAY, DAY)]
    labels = [(i, "kmeans10", c, DAY) for i, c in [(1, 0), (2, 0), (3, 1), (3, 1), (8, 1)]]
    for name, rows, schema in (("customer_info", customers, CUSTOMER_SCHEMA), ("customer_basket", baskets, BASKET_SCHEMA), ("segment_labels", labels, LABEL_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_null_and_value_counts(spark, folder):
    nulls = {r.column_name: r.null_count for r in customer_jobs.null_counts(spark, folder).collect()}
    assert (nulls["customer_id"], nulls["kids_home"], nulls["customer_gender"], nulls["loyalty_card_number"]) == (0, 3, 3, 4)
    values = {(r.feature, r.value): r["count"] for r in customer_jobs.value_counts(spark, folder).collect()}
    assert values == {("kids_home", "1"): 2, ("kids_home", "-1"): 1, ("kids_home", "2.5"): 1, ("teens_home", "0"): 1, ("teens_home", "2"): 1,
                      ("customer_gender", "female"): 2, ("customer_gender", "male"): 1, ("customer_gender", "Female"): 1}


def test_box_stats(spark, folder):
    rows = {r.feature: r for r in customer_jobs.box_stats(spark, folder).collect()}
    fish = rows["lifetime_spend_fish"]  # -5, 10, 10, 20, 30, 40, 1000
    assert (fish.n, fish.q1, fish.median, fish.q3, fish.iqr) == (7, 10.0, 20.0, 35.0, 25.0)
    assert (fish.lower_whisker, fish.upper_whisker, fish.n_low, fish.n_high) == (-5.0, 40.0, 0, 1)
    assert (rows["lifetime_spend_meat"].n, rows["lifetime_spend_meat"].q1, rows["lifetime_spend_meat"].n_low) == (0, None, 0)


def test_enriched_and_encoded_customers(spark, folder):
    rows = {r.customer_id: r for r in customer_jobs.enrich_customers(spark, folder).collect()}
    assert len(rows) == 6 and "customer_name" not in rows[1] and "loyalty_card_number" not in rows[1]
    one = rows[1]
    assert (one.education_level, one.birth_year, one.birth_month, one.birth_day) == ("Bsc", 1990, 3, 4)
    assert (one.distinct_invoice_sum, one.distinct_products_sum, one.has_loyalty_card, one.customer_lifetime) == (2, 3, 1, 5.0)
    assert (rows[4].has_loyalty_card, rows[4].customer_lifetime, rows[2].has_loyalty_card, rows[2].customer_lifetime) == (1, -1.0, 0, None)
    encoded = {r.customer_id: (r.education_years, r.gender) for r in customer_jobs.encode_categories(spark, folder).collect()}
    assert encoded == {1: (15, 1), 2: (None, 0), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_broken_rules(spark, folder):
    rows = sorted((r.customer_id, r.inconsistency) for r in customer_jobs.violation_rows(spark, folder).collect())
    assert rows == [(1, "Problem with lifetime_total_distinct_products"), (2, "Negative kids_home"), (3, "Negative value in lifetime_spend_fish"),
                    (3, "Percentage of products bought promotion < 0 or > 1"), (4, "customer_lifetime < 0")]
    counts = {r.inconsistency: r["count"] for r in customer_jobs.violation_counts(spark, folder).collect()}
    assert len(counts) == 18 and {k: n for k, n in counts.items() if n} == {label: 1 for _, label in rows}


def test_repeats_are_counted(spark, folder):
    assert [tuple(r) for r in customer_jobs.duplicate_count(spark, folder).collect()][0][-1] == 1


def test_segment_profiles(spark, folder):
    assert {r.cluster: r[1] for r in segment_jobs.cluster_sizes(spark, folder).select("cluster", "customers").collect()} == {0: 2, 1: 1}
    rows = {(r.cluster, r.is_overall): r for r in segment_jobs.cluster_vs_overall(spark, folder).collect()}
    assert set(rows) == {(0, False), (1, False), (None, True)}
    assert [rows[k].lifetime_spend_fish for k in ((0, False), (1, False), (None, True))] == pytest.approx([15.0, -5.0, 25 / 3])
    assert rows[0, False].teens_home == 0 and rows[0, False].kids_home == 0 and rows[1, False].kids_home is None
    long = {(r.segment, r.variable): r.value for r in segment_jobs.profile_long(spark, folder).collect()}
    assert long["0", "lifetime_spend_fish"] == 15 and long["Database Average", "teens_home"] == 1 and len(long) == 3 * 21
    means = {(r.feature, r.cluster): r["mean"] for r in segment_jobs.cluster_summary(spark, folder).collect()}
    assert means["lifetime_spend_fish", 0] == 15 and means["kids_home", 1] is None
    profile = {r.cluster: r for r in segment_jobs.numeric_profile(spark, folder).collect()}
    assert profile[0].lifetime_spend_fish == 15 and "latitude" not in profile[0]
    boxes = {(r.cluster, r.feature): r for r in segment_jobs.cluster_box_stats(spark, folder).collect()}
    assert (boxes[0, "lifetime_spend_fish"].median, boxes[0, "lifetime_spend_fish"]["mean"], boxes[0, "lifetime_spend_fish"].n) == (15, 15, 2)
    cells = [tuple(r) for r in segment_jobs.geo_density(spark, folder).collect()]
    assert cells == [(0, 774, -183, 2, pytest.approx(38.715), pytest.approx(-9.135))]


def test_baskets_of_segments(spark, folder):
    rows = sorted((r.invoice_id, r.customer_id, r.cluster, r["items"]) for r in basket_jobs.segment_baskets(spark, folder).collect())
    assert rows == [(1, 1, 0, ["a", "b", "a"]), (2, 1, 0, ["c"]), (3, 2, 0, ["a"])]
