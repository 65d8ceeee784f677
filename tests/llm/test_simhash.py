import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from segmint.llm import simhash


def plain_simhash(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, distance):
    root = list(range(len(marks)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= distance:
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(marks))]


def test_fingerprints_match_the_definition(odd_documents):
    for r in odd_documents.select("text", simhash.simhash(F.col("text")).alias("mark")).collect():
        assert r.mark % 2**64 == plain_simhash(r.text)


def near_marks(count, seed):
    draw = random.Random(seed)
    marks = [draw.getrandbits(64) for _ in range(count // 4)]
    while len(marks) < count:  # chains of near fingerprints
        mark = draw.choice(marks)
        for _ in range(draw.randint(1, 7)):
            mark ^= 1 << draw.randrange(64)
        marks.append(mark)
    return marks


def test_trees_find_every_link():
    for seed in range(6):
        marks = sorted(set(near_marks(700, seed)))
        labels = simhash.join_near(np.array(marks, np.uint64), None, 4)
        want = plain_components(marks, 4)
        assert len(set(zip(labels.tolist(), want))) == len(set(want)) == len(set(labels.tolist()))


@pytest.mark.parametrize("size", [900, 10**7, 10**9, 10**12])  # the more rows, the narrower the buckets
def test_components_match_brute_force(spark, monkeypatch, size):
    keys = simhash.bucket_keys
    monkeypatch.setattr(simhash, "bucket_keys", lambda mark, _, distance: keys(mark, size, distance))
    monkeypatch.setattr(simhash, "PART", 150)  # so that large buckets are cut into parts
    marks = near_marks(900, 9)
    rows = spark.createDataFrame([(i, m - (m >> 63 << 64)) for i, m in enumerate(marks)], "doc_id long, mark long")
    got = {r.doc_id: r.component_id for r in simhash.near_groups(rows).collect()}
    assert [got[i] for i in range(len(marks))] == plain_components(marks, 4)


def test_one_row_of_each_group_stays(odd_documents, no_documents):
    kept = simhash.drop_near_texts(odd_documents)
    groups = simhash.group_near_texts(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == groups.select("component_id").distinct().count()
    assert simhash.drop_near_texts(no_documents).count() == 0
