"""Row numbers, basket preparation and rules per segment against plain Python."""

import pytest
from pyspark.sql import functions as F

from segmint.functions.ranking import row_number_within
from segmint.plans.basket_jobs import write_prepared_baskets
from segmint.sources.tables import BASKET_SCHEMA


def test_rows_are_numbered_within_large_null_and_tied_groups(spark):
    data = [(None if i % 11 == 0 else "big" if i % 3 else "small", i % 7, i) for i in range(500)]
    rows = spark.createDataFrame(data, "kind string, score int, id int")
    got = row_number_within(rows, ["kind"], [F.desc("score"), F.asc("id")], "place").collect()
    assert len(got) == len(data)
    for kind in (None, "big", "small"):
        wanted = sorted((r for r in data if r[0] == kind), key=lambda r: (-r[1], r[2]))
        assert [r.id for r in sorted((r for r in got if r.kind == kind), key=lambda r: r.place)] == [r[2] for r in wanted]
        assert sorted(r.place for r in got if r.kind == kind) == list(range(1, len(wanted) + 1))


def test_all_rows_are_numbered_without_a_group_and_an_empty_table_stays_empty(spark):
    rows = spark.range(200).withColumn("other", F.lit("x"))
    got = row_number_within(rows, [], [F.desc("id")], "place")
    assert {(r.id, r.place) for r in got.collect()} == {(i, 200 - i) for i in range(200)}
    assert row_number_within(rows.limit(0), [], [F.desc("id")], "place").count() == 0


def test_every_invoice_is_either_prepared_or_set_aside(spark, tmp_path):
    given = [(1, "['a', 'b', 'a']", 1), (1, "['old']", 0), (2, None, 1), (3, "not a list", 1), (4, "[]", 1)]
    short = spark.createDataFrame(given, "invoice_id long, list_of_goods string, day int")
    known = {"invoice_id": F.col("invoice_id"), "list_of_goods": F.col("list_of_goods"), "loaded_at": F.timestamp_seconds(86400 * F.col("day"))}
    raw = short.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in BASKET_SCHEMA.fields])
    paths = write_prepared_baskets(spark, raw, str(tmp_path))
    baskets = {r.invoice_id: (r["items"], r.items_count, r.distinct_items_count) for r in spark.read.parquet(paths["baskets"]).collect()}
    assert baskets == {1: (["a", "b", "a"], 3, 2), 4: ([], 0, 0)}
    assert {r.invoice_id: r.reason for r in spark.read.parquet(paths["quarantine"]).collect()} == {2: "null list", 3: "not a list literal"}
