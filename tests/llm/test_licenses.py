import re

from pyspark.sql import functions as F

from segmint.llm import licenses

TEXTS = {  # made-up notices and what they should give
    "Released under the\n MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
    "licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "Some code (LGPL v2.1) and BSD-3-Clause parts": ["bsd-3-clause", "lgpl-2.1"],
    "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": ["cc-by-nc-sa-4.0"],
    "CC BY-NC 4.0. All rights reserved!": ["cc-by", "cc-by-nc-4.0", "reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": ["mit"],
    "cc by cc by CC-BY": ["cc-by"],
    "mit der Lizenz, acc by, general publicity, apache helicopter": [],
    "": [],
}


def test_notices_are_named(spark):
    rows = licenses.find_licenses(spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")).collect()
    assert {r.text: sorted({s.label for s in r.licenses}) for r in rows} == {**TEXTS, None: []}


def plain_licenses(text):
    """The same rules, tried one by one at every word, and every two detections compared."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    joined = "".join(f"{w} " for w in words)
    found = []
    for r in licenses.rules():
        for m in re.finditer(f"(?<![^ ])(?:{r['pattern']})(?= )", joined):
            start = joined[: m.start()].count(" ")
            found.append((start, start + m[0].count(" ") + 1, r["priority"], r["label"]))

    def beats(o, s):
        within = o[0] <= s[0] and s[1] <= o[1] and o[2] <= s[2]
        return within and (o[:2] != s[:2] or (o[2], o[3]) < (s[2], s[3]))

    return sorted({s for s in found if s[2] == 3 or not any(beats(o, s) for o in found)})


def test_detections_equal_a_plain_search(spark, odd_documents):
    mixed = " ".join(TEXTS)
    made_up = [(f"{'x ' * i}{mixed[i * 7 :]} {mixed[: i * 11]}",) for i in range(40)]
    docs = odd_documents.select("text").union(spark.createDataFrame([*made_up, ("All rights reserved. " * 3000,)], "text string"))
    for r in licenses.find_licenses(docs).collect():
        assert sorted({(s.start, s.end, s.priority, s.label) for s in r.licenses}) == plain_licenses(r.text)


def test_there_are_hundreds_of_rules_and_each_has_a_keyword():
    every = licenses.rules()
    assert len(every) > 300
    for r in every:
        assert any(re.search(rf"(?<![a-z0-9]){k}(?![a-z0-9])", r["pattern"].replace("licen[cs]e", "license licence")) for k in r["keys"]), r


def test_columns_are_kept(odd_documents, no_documents):
    clashing = odd_documents.withColumn("_one", F.lit(1))
    assert licenses.find_licenses(clashing).drop("licenses").exceptAll(clashing).count() == 0
    assert licenses.find_licenses(no_documents).select(licenses.sureness(F.col("licenses"))).collect() == []
