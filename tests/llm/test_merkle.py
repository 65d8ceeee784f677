from pyspark.sql import functions as F

from segmint.llm import merkle


def test_equal_texts_have_equal_fingerprints(odd_documents):
    rows = odd_documents.select(F.coalesce("text", F.lit("")).alias("t"), merkle.fingerprint(F.coalesce("text", F.lit(""))).alias("f")).collect()
    assert len({r.t for r in rows}) == len({r.f for r in rows}) == len({r.f.split(":")[0] for r in rows})
    assert len({(r.t, r.f) for r in rows}) == len({r.t for r in rows})


def test_paragraphs_cover_the_whole_text(odd_documents):
    rows = odd_documents.where("text is not null").select(
        "text", F.array_join(F.regexp_extract_all("text", F.lit(merkle.PARAGRAPH), F.lit(0)), "").alias("joined")
    )
    assert all(r.text == r.joined for r in rows.collect())


def test_differing_branches_locate_an_edit(spark):
    lines = [f"line {i} of a text with some words" for i in range(200)]
    edited = [*lines[:120], "here is something else", *lines[121:]]
    inserted = ["a new first line", *lines]
    rows = [("\n".join(lines), "\n".join(x)) for x in (lines, edited, inserted, ["nothing", "alike"])]
    marks = spark.createDataFrame(rows, "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b")
    )
    got = marks.select(merkle.likeness(F.col("a"), F.col("b")), merkle.differing_paragraphs(F.col("b"), F.col("a"))).collect()
    assert got[0][0] == 1 and got[0][1] == []
    assert 0.98 < got[1][0] < 1 and got[1][1] == [120]
    assert 0.98 < got[2][0] < 1 and got[2][1] == [0]
    assert got[3][0] == 0 and got[3][1] == [0, 1]
