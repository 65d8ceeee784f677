from datetime import date, datetime

from segmint.operators import prices
from segmint.plans import basket_jobs

TIMES = {i: datetime(2024, 1, i) for i in range(1, 29)}
BASKETS = "cluster int, customer_id long, invoice_id long, invoice_time timestamp, items array<string>"


def price_list(spark):
    rows = [("a", TIMES[1], 1.0), ("a", TIMES[10], 2.0), ("a", TIMES[10], 2.0), ("b", TIMES[5], None), ("c", TIMES[5], float("nan"))]
    return spark.createDataFrame(rows, "product_name string, valid_from timestamp, unit_price double")


def baskets(spark):
    rows = [
        (0, 7, 1, TIMES[9], ["a", "a", "b"]),
        (0, 7, 2, TIMES[10], ["a", "c", "A"]),
        (0, 8, 3, TIMES[2], []),
        (1, 9, 4, datetime(2024, 2, 3), ["a"]),
        (1, 9, 5, None, ["a"]),
    ]
    return spark.createDataFrame(rows, BASKETS)


def test_spend_trend(spark):
    got = sorted(tuple(r) for r in prices.spend_trend(baskets(spark), price_list(spark)).collect())
    assert got == [(0, date(2024, 1, 1), 3, 2, 6, 3, 4.0), (1, date(2024, 2, 1), 1, 1, 1, 1, 2.0)]


def test_basket_spend(spark):
    mapping = spark.createDataFrame([("a", "meat"), ("b", None)], "product_name string, category string")
    got = {r.customer_id: r for r in prices.basket_spend(baskets(spark), price_list(spark), mapping).collect()}
    assert (got[7].spend_meat, got[7].spend_other, got[7].total_spend, got[7].units, got[7].unpriced_units) == (4.0, 0.0, 4.0, 6, 3)
    assert (got[8].total_spend, got[8].units) == (0.0, 0)
    assert (got[9].total_spend, got[9].units, got[9].unpriced_units) == (2.0, 2, 1)


def test_spend_jobs_agree_on_the_tables(spark, sf0001):
    spend = basket_jobs.customer_basket_spend(spark, sf0001).collect()
    assert spend and all(abs(sum(v for k, v in r.asDict().items() if k.startswith("spend_")) - r.total_spend) < 1e-6 for r in spend)
    trend = basket_jobs.segment_spend_trend(spark, sf0001).collect()
    assert trend and all(r.priced_lines <= r["lines"] for r in trend)


def test_months_are_those_of_utc(spark):
    late = spark.createDataFrame([(0, 7, 1, 1_706_745_600 - 60, ["a"])], "cluster int, customer_id long, invoice_id long, at long, items array<string>")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            rows = late.selectExpr("cluster", "customer_id", "invoice_id", "timestamp_seconds(at) invoice_time", "items")
            assert [r.month for r in prices.spend_trend(rows, price_list(spark)).collect()] == [date(2024, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
