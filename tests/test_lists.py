import ast

from pyspark.sql import functions as F

from segmint.functions.lists import is_list_literal, parse_list_literal


def _reference(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    if isinstance(value, list) and all(isinstance(x, str) for x in value):
        return value
    return None


def test_list_literals_match_python_semantics(spark):
    cases = [
        "['a', 'b']", "[\"x'y\", 'q\"r']", "[]", "['']", "['a',]", "['a',,]", "None", "nan", "",
        "['a'", "[1]", "[['a']]", r"['\x41é\n\t\\\'z']", "[ 'a' , 'b' , ]", "['café', 'A & B']",
        "[,]", None, r"['é']", "['Farm Penne ', ' farm penne']",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    rows = df.select("t", parse_list_literal(F.col("t")).alias("items"), is_list_literal(F.col("t")).alias("ok")).collect()
    for r in rows:
        assert r["items"] == _reference(r["t"]), r["t"]
        assert r["ok"] == (r["items"] is not None)


def test_long_basket_parses(spark):
    items = [f"item number {i}" for i in range(3000)]
    text = "[" + ", ".join(repr(x) for x in items) + "]"
    out = spark.createDataFrame([(text,)], "t string").select(parse_list_literal(F.col("t")).alias("i")).first()["i"]
    assert out == items
