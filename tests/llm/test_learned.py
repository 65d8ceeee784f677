import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.llm import jobs, private, tagger, toxicity


def test_tagger_gradient_matches_differences():
    draw = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in tagger.new_weights(6, 3, 4).items()}
    symbols, tags = draw.integers(0, 6, (5, 7)), draw.integers(0, 3, (5, 7))
    _, slopes = tagger.loss_and_slopes(weights, symbols, tags)
    for k, w in weights.items():
        place = tuple(draw.integers(0, n) for n in w.shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = {**weights, k: w.copy()}
            moved[k][place] += step
            sides.append(tagger.loss_and_slopes(moved, symbols, tags)[0])
        assert slopes[k][place] == pytest.approx((sides[0] - sides[1]) / 2e-5, rel=1e-4, abs=1e-7)


def plain_patterns(text):
    """The patterns as plain expressions."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(digits))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            spans.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def test_patterns_match_plain_expressions():
    draw = random.Random(2)
    parts = ["a.b@c.de", "@", "x", ".", "1", "10.2.3.255", "4111 1111 1111 1111", "4111111111111111", "+1 (319) 555-5132", " ", "-", "_", "+", "é", "0", "256", "\n"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        assert private.pattern_spans(text) == plain_patterns(text), text
    assert private.pattern_spans("x1" * 200_000) == []


@pytest.fixture(scope="module")
def personal(spark):
    """Texts with contact data made up for the test."""
    draw, rows = random.Random(4), []
    for i in range(400):
        words = [draw.choice(["over", "the", "hills", "Far,", "away.", "v2", "in", "1999"]) for _ in range(40)]
        words[20] = draw.choice([f"ann.{i}@mail.example.com", f"10.{i % 250}.3.{i % 99}", f"+1 ({200 + i}) 555-{1000 + i}", "4111 1111 1111 1111"])
        rows.append((i, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "9" * 3000), (1003, "call (319) 555-5132 now"), (1004, "nothing to see in 2024 here, only 12 words and v1.2")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_tagger_adds_spans_and_keeps_those_of_the_patterns(personal):
    weights = private.fit_tagger(personal)
    rows = {r.doc_id: r for r in personal.select("doc_id", "text", private.private_spans(F.col("text"), weights).alias("found")).collect()}
    for r in rows.values():
        base, spans = ([tuple(s) for s in part] for part in (r.found.base, r.found.spans))
        assert base == private.pattern_spans(r.text or "") and set(base) <= set(spans)
    assert [s.kind for s in rows[1003].found.spans] == ["phone"] and rows[1004].found.spans == []
    extra = sum(len(r.found.spans) - len(r.found.base) for i, r in rows.items() if i < 1000)
    assert extra <= 8


def test_windows_left_out_change_nothing(personal):
    weights, draw = private.fit_tagger(personal), random.Random(9)
    parts = ["a.b@c.de", "@", "(319) 555-5132", "4111.1111.1111.1111", "10 . 2 . 3 . 4", "word ", "x" * 90, " " * 40, "\n\t", "7", "é"]
    texts = ["".join(draw.choice(parts) + " " for _ in range(draw.randint(0, 40))) for _ in range(300)]
    found = private.tagged_spans(texts, weights)  # also a text in which white space alone is marked must not fail
    for text, spans in zip(texts, found):
        codes, half = private.symbols_of(text), private.WINDOW // 2
        windows = [np.pad(codes[k : k + 2 * half], (0, max(0, 2 * half - len(codes[k:])))) for k in range(0, max(1, len(codes)), half)]
        tag = np.concatenate([w[(half // 2 if i else 0) : half // 2 + half] for i, w in enumerate(tagger.best_tags(weights, np.array(windows)))])[: len(codes)]
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0)).tolist()
        every = [(private.KINDS[tag[a] - 1], text[a:b].strip()) for a, b in zip(edges, edges[1:]) if tag[a]]
        assert [(k, text[a:b]) for k, a, b in spans] == [(k, t) for k, t in every if t and private.plausible(k, t)]


def test_other_spellings_are_found_in_new_texts(personal):
    weights, draw, right, found, want = private.fit_tagger(personal), random.Random(21), 0, 0, 0
    items = {"email": "jo.{0}@post.example.org", "ip": "172.16.{0}.9", "phone": "+1 (415) 555-{1}", "card": "4111111111111111"}
    for i in range(400):  # contact data made up for the test
        kind = draw.choice(private.KINDS)
        item = private.varied(kind, items[kind].format(i % 250, 1000 + i), draw)
        head = " ".join(draw.choices(["some", "other", "Words,", "by", "2023", "room", "12", "end."], k=draw.randint(5, 40))) + " "
        spans = private.tagged_spans([f"{head}{item} and so on until the end"], weights)[0]
        if private.plausible(kind, item):
            want, right = want + 1, right + ((kind, len(head), len(head) + len(item)) in spans)
            found += len(spans)
    print(f"recall {right / want:.3f}, precision {right / found:.3f}")
    assert right >= 0.8 * want and right >= 0.8 * found


def test_no_personal_data_gives_no_tagger(no_documents):
    assert private.fit_tagger(no_documents) is None
    assert no_documents.select(private.private_spans(F.col("text"), None)).count() == 0


def test_held_out_documents_are_scored_right(spark, sf001):
    scores = jobs.toxic_documents(spark, sf001).where("held_out")
    rows = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.8 * sum(r.toxic for r in rows) and caught >= 0.8 * sum(r.predicted for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_toxicity_of_odd_and_missing_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for docs in (odd_documents, no_documents):
        model = toxicity.fit_toxicity(docs, labels)
        assert toxicity.drop_toxic(docs, model).count() == docs.count()


def test_correlated_voters_count_once():
    draw = np.random.default_rng(0)
    truth = draw.random(3000) < 0.3
    votes = np.where(draw.random((3000, 8)) < 0.8, truth[:, None], ~truth[:, None]) * 2.0 - 1
    votes = np.hstack([votes, np.repeat(np.where(draw.random((3000, 1)) < 0.6, truth[:, None], ~truth[:, None]) * 2.0 - 1, 6, axis=1)])
    found = toxicity.posterior_labels(votes, 0.3) > 0.5
    assert (found == truth).mean() > 0.9
