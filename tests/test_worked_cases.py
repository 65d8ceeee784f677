"""Small hand-made inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.operators import features as feat
from segmint.operators import quality as qual
from segmint.operators import segments as seg
from segmint.operators.baskets import basket_sizes, parse_list_column
from segmint.operators.projection import assign_nearest_centroid


def test_split_title(spark):
    df = spark.createDataFrame([(1, "Phd. A. B"), (2, "Ann Lee"), (3, "Al Roy Jr."), (4, None), (5, "  Msc. Zé\t")],
                               "customer_id long, customer_name string")
    got = {r.customer_id: (r.education_level, r.name) for r in feat.split_title(df).collect()}
    assert got == {1: ("Phd", "A. B"), 2: (None, "Ann Lee"), 3: ("Al Roy Jr", ""), 4: (None, None), 5: ("  Msc", "Zé")}


def test_birthdate_ages(spark):
    df = spark.createDataFrame(
        [(1, "2005-06-09"), (2, "2005-06-08"), (3, "2003-06-09"), (4, "unknown"), (5, " 1988-02-30 "),
         (6, "03/11/1979"), (7, " 1990-01-02 "), (8, "1990-01-02 23:00:00"), (9, None)],
        "customer_id long, customer_birthdate string",
    )
    got = {r.customer_id: (r.age, r.birth_year) for r in feat.birthdate_features(df).collect()}
    assert got[1] == (17, 2005) and got[2] == (18, 2005) and got[3] == (20, 2003)
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None) and got[9] == (None, None)
    assert got[7] == (33, 1990) and got[8] == (33, 1990)


def test_basket_sizes_count_items(spark):
    df = spark.createDataFrame([("['oil', 'tea', 'oil']",), ("[]",), ("['oil'",)], "list_of_goods string")
    rows = basket_sizes(parse_list_column(df)).collect()
    assert [(r.items_count, r.distinct_items_count) for r in rows] == [(3, 2), (0, 0), (None, None)]


def test_minmax_scale_and_unscale(spark):
    df = spark.createDataFrame([(1, 2.0, 5.0), (2, 4.0, 5.0), (3, None, 5.0), (4, 6.0, 5.0)],
                               "customer_id long, x double, c double")
    scaled, scaler = feat.minmax_scale(df)
    got = {r.customer_id: (r.x, r.c) for r in scaled.collect()}
    assert got == {1: (0.0, 0.0), 2: (0.5, 0.0), 3: (None, 0.0), 4: (1.0, 0.0)}
    back = {r.customer_id: (r.x, r.c) for r in feat.minmax_unscale(scaled, scaler, keys=["customer_id"]).collect()}
    assert back == {1: (2.0, 5.0), 2: (4.0, 5.0), 3: (None, 5.0), 4: (6.0, 5.0)}


def test_repair_values_cases(spark):
    rows = [(-50.0, 10), (-50.0, None), (0.0, None), (0.0, 4), (5.0, 9)]
    df = spark.createDataFrame(
        [(i, t, s, 30, 5.0) for i, (t, s) in enumerate(rows)],
        "customer_id long, lifetime_total_distinct_products double, distinct_products_sum long, age int, customer_lifetime double",
    )
    got = [r.lifetime_total_distinct_products for r in qual.repair_values(df).orderBy("customer_id").collect()]
    assert got == [10.0, 50.0, 1.0, 4.0, 9.0]


def test_threshold_split(spark):
    df = spark.createDataFrame([(1, 8.0), (2, 9.0), (3, None)], "customer_id long, kids_home double")
    kept, removed = qual.threshold_split(df)
    assert sorted(r.customer_id for r in kept.collect()) == [1, 3]
    assert [r.customer_id for r in removed.collect()] == [2]


def test_impute_household_and_education(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, 1.0, None), (3, None, None), (4, None, 0.0)],
                               "customer_id long, kids_home double, teens_home double")
    got = {r.customer_id: (r.kids_home, r.teens_home) for r in qual.impute_household(df).collect()}
    assert got == {1: (0.0, 2.0), 2: (1.0, 0.0), 3: (0.0, 0.0), 4: (None, 0.0)}
    ed = spark.createDataFrame([(1, 29), (2, 30), (3, 44), (4, 59), (5, None)], "customer_id long, age int").withColumn(
        "education_level", F.lit("Phd")
    )
    got = {r.customer_id: r.education_level for r in qual.impute_education(ed).collect()}
    assert got == {1: "Hs", 2: "9th", 3: "6th", 4: "4th", 5: "Phd"}


def test_dedup_keeps_earliest_version(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(1, 5.0, t(2024, 3, 1)), (1, 6.0, t(2024, 1, 1)), (1, 6.0, t(2024, 1, 1)), (2, 7.0, t(2024, 2, 1))],
        "customer_id long, kids_home double, extracted_at timestamp",
    )
    got = {r.customer_id: r.kids_home for r in qual.dedup_keep_first(df).collect()}
    assert got == {1: 6.0, 2: 7.0}


def test_relabel_swaps(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "customer_id long, cluster int")
    got = {r.customer_id: r.cluster for r in seg.relabel(df, {0: 1, 1: 0}).collect()}
    assert got == {1: 1, 2: 0, 3: 2}


def test_nearest_centroid_returns_label(spark):
    labelled = spark.createDataFrame([(1, 0.0, 2), (2, 10.0, 5)], "customer_id long, x double, cluster int")
    unlabelled = spark.createDataFrame([(3, 9.0), (4, 5.0), (5, None)], "customer_id long, x double")
    got = {r.customer_id: r.cluster for r in assign_nearest_centroid(unlabelled, labelled, ["x"]).collect()}
    assert got == {3: 5, 4: 2, 5: None}


def test_spend_share_ratios(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (2, 0, None), (3, 1, 30.0)], "customer_id long, cluster int, s double")
    got = {r.cluster: (r.individuals, r.total_spend, r.ratio) for r in seg.spend_share(df, ["s"]).collect()}
    assert got[0][:2] == (2, 10.0) and got[0][2] == pytest.approx(25.0 / (200.0 / 3))
    assert got[1][2] == pytest.approx(75.0 / (100.0 / 3))
