import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmint.llm import exact, mixing, sharding


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_texts_match_a_plain_grouping(odd_documents):
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[normal(r.text)].append(r.doc_id)
    rows = exact.group_equal_texts(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        ids = groups[normal(r.text)]
        least = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (least, len(ids), r.doc_id == least)
        assert r.text_sha256 == hashlib.sha256(normal(r.text).encode()).hexdigest()


def test_one_row_of_each_text_stays(odd_documents, no_documents):
    kept = exact.drop_equal_texts(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [normal(r.text) for r in kept.collect()]
    assert Counter(texts) == Counter({normal(r.text) for r in odd_documents.collect()})
    assert exact.drop_equal_texts(no_documents).count() == 0


def water_filled(sizes, weights, most):
    """Targets by sharing what is left again and again."""
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total, more = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                more += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = more
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 40, None: 7}, {"a": 1, "b": 0, "c": 500}, {"a": 9}])
def test_targets_are_water_filled(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(water_filled(sizes, (1, 2, 3), 3))


def test_mix_comes_near_its_targets(odd_documents, no_documents):
    rows = mixing.mix_sources(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    taken, most, size = Counter(), Counter(), Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.times <= 3
        taken[r.source] += r.times * r["size"]
        size[r.source] += r["size"]
        most[r.source] = max(most[r.source], r["size"])
    for r in rows:
        assert r.source_size == size[r.source]
        assert abs(taken[r.source] - r.target) <= most[r.source]
    again = mixing.mix_sources(odd_documents.repartition(3)).collect()
    assert Counter((r.doc_id, r.times) for r in rows) == Counter((r.doc_id, r.times) for r in again)
    mixed = mixing.mixed(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.count() == sum(r.times for r in rows)
    assert mixing.mix_sources(no_documents).count() == 0


def test_better_documents_are_drawn_first(spark):
    clean = [(i, "plain words in a row", "a") for i in range(400)]
    noisy = [(1000 + i, "%% 11 && 22 ## x", "a") for i in range(400)]
    other = [(5000, "w " * 1600, "b")]
    docs = spark.createDataFrame(clean + noisy + other, "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, weights=(1, 5)).where("source = 'a'").collect()
    times = [sum(r.times for r in rows if (r.doc_id < 1000) == good) for good in (True, False)]
    assert times[0] > 2 * times[1]


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_shards_hold_near_equal_bytes(odd_documents, shards):
    rows = sharding.shard_documents(odd_documents.where("doc_id >= 100"), shards).collect()
    total, each, slots = sum(r["size"] for r in rows), Counter(), defaultdict(list)
    for r in rows:
        each[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(each) == set(range(shards))
    assert all(abs(n - total / shards) <= 2 * max(r["size"] for r in rows) for n in each.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_every_row_gets_a_shard(odd_documents, no_documents):
    rows = sharding.shard_documents(odd_documents).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_documents.collect())
    assert sharding.shard_documents(no_documents).count() == 0


def test_rows_keep_their_own_columns(odd_documents):
    own = Counter(map(tuple, odd_documents.collect()))
    for made in (exact.drop_equal_texts(odd_documents), mixing.mixed(odd_documents)):
        assert set(map(tuple, made.collect())) <= set(own)


def test_draw_equals_a_plain_one(odd_documents):
    docs = odd_documents.dropDuplicates(["doc_id"])
    key = mixing.sampling_key(docs["doc_id"], mixing.quality(F.coalesce(docs["text"], F.lit(""))), 42).alias("key")
    keys = {r.doc_id: r.key for r in docs.select("doc_id", key).collect()}
    sources = defaultdict(list)
    for r in mixing.mix_sources(docs).collect():
        sources[r.source].append(r)
    for rows in sources.values():
        whole, left = divmod(rows[0].target, rows[0].source_size) if rows[0].source_size else (0, 0)
        for r in sorted(rows, key=lambda r: keys[r.doc_id]):
            fits = r["size"] <= left if r["size"] else None
            left -= r["size"] if fits else 0
            if fits is not None:
                assert r.times == min(3, whole + fits)
