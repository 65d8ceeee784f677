import os

import pytest

TEXTS = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls in each column, empty, repeated and very long texts, clashing columns."""
    words = [f"word{i % 97}x{i % 13}" for i in range(30_000)]
    rows = [
        (1, "one two  three\nfour", "en", "a", 19, "s", "k"),
        (2, "one two three four", "en", "a", 18, "s", "k"),
        (3, None, "en", None, None, None, None),
        (4, "", None, "b", 0, "s", "k"),
        (5, " \n\t ", "de", "b", 4, "s", "k"),
        (6, " ".join(words), "en", "a", 1, "s", "k"),
        (7, "x" * 50_000, "en", None, 1, "s", "k"),
        (8, "über \U0001f600 straße\x85ß é Á", "de", "ü", 9, "s", "k"),
        (9, "one two three four", "en", "a", 18, "s", "k"),
        (9, "one two three four", "en", "a", 18, "s", "k"),
        (None, "no id here", "en", "a", 10, "s", "k"),
    ]
    rows += [(100 + i, " ".join(words[i : i + i % 37 * 20]), "en", "abc"[i % 3], 5, "s", "k") for i in range(120)]
    return spark.createDataFrame(rows, TEXTS).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], TEXTS)


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
