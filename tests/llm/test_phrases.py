import random
import re
from collections import Counter

from segmint.llm import phrases


def plain_counts(rows, most_words):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, most_words + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und", " ".join(words[i : i + n])] += 1
    return counts


def plain_collocations(counts, most_words, least, percent):
    found = {}
    for (lang, phrase), a in counts.items():
        parts = phrase.split(" ")
        if a < least or len(parts) < 2:
            continue
        cuts = []
        for k in range(1, len(parts)):
            left, right = counts[lang, " ".join(parts[:k])], counts[lang, " ".join(parts[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        found[lang, phrase] = (a, *min(cuts)[2:], min(cuts)[0])
    longer = [(lang, f" {p} ", v[0]) for (lang, p), v in found.items()]
    return {
        (lang, p): v for (lang, p), v in found.items()
        if not any(o == lang and len(q) > len(p) + 2 and f" {p} " in q and 100 * b >= percent * v[0] for o, q, b in longer)
    }


def made_up_texts(draw):
    words = [*"abcdefgh", "É", "ß.x", "A", "new york city", "b,c", "\x85", "漢字"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randrange(60))).replace("h ", "h\t  \n")) for _ in range(80)]
    return [*rows, ("en", None), ("fr", ""), ("en", "a " * 5000), *[("de", "the same text, again and again")] * 30]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rows = made_up_texts(random.Random(5))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    monkeypatch.setattr(phrases, "SHARD_BYTES", 900)  # many shards
    for most_words in (2, 3, 4):
        counts = plain_counts(rows, most_words)
        got = phrases.count_phrases(docs, most_words, 10).collect()
        want = {k: n for k, n in counts.items() if n >= 10}
        assert {(r.lang, r.phrase): r["count"] for r in got if r.words} == want and len(got) == len(want) + 3 - ("fr" in {r.lang for r in got})
        found = phrases.collocations(docs, most_words).collect()
        want = plain_collocations(counts, most_words, 10, 50)
        assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.score) for r in found} == want and len(found) == len(want)
        sizes = Counter()
        for (lang, phrase), n in counts.items():
            sizes[lang] += n * (" " not in phrase)
        assert all(r.n == sizes[r.lang] for r in found)


def test_ranks_order_by_score_count_and_text(spark):
    docs = spark.createDataFrame([("en", "x y. " * 12 + "q r. " * 12 + "c d. " * 20 + "c e. " * 20)], "lang string, text string")
    rows = phrases.best_collocations(docs, most=3).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in rows] == [(1, "q r"), (2, "x y"), (3, "c d")]


def test_no_documents(no_documents):
    assert phrases.best_collocations(no_documents).collect() == []
