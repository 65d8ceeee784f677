"""License notices in texts, found by ordered signature rules.

A text is first brought to plain words, so that punctuation, case and line
breaks in a notice don't matter.  A rule is a pattern over these words with the
keywords of which a text must have one before the pattern is tried.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped: "MIT License" inside "released under the MIT License".
"""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LICENSE = "licen[cs]e"

#: Licenses: label, keywords, name as plain words, and the versions to tell apart ("" for none).
LICENSES = """
mit             | license licence        | (?:mit|expat)(?: x11| style)? LICENSE
apache          | apache                 | apache(?: software)?(?: public)? LICENSE              | 1.0 1.1 2.0
bsd-2-clause    | bsd freebsd            | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: LICENSE)?
bsd-3-clause    | bsd                    | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: LICENSE)?
bsd-4-clause    | bsd                    | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd|old bsd)(?: LICENSE)?
bsd             | bsd                    | bsd(?: style| type)? LICENSE
0bsd            | bsd 0bsd               | (?:0bsd|zero clause bsd|bsd zero clause)(?: LICENSE)?
gpl             | gpl general            | (?:gnu )?(?:general public LICENSE|gpl)                | 1.0 2.0 3.0
lgpl            | lgpl lesser library    | (?:gnu )?(?:(?:lesser|library) general public LICENSE|lgpl) | 2.0 2.1 3.0
agpl            | agpl affero            | (?:gnu )?(?:affero general public LICENSE|agpl)        | 1.0 3.0
gfdl            | gfdl documentation     | (?:gnu )?(?:free documentation LICENSE|gfdl)           | 1.1 1.2 1.3
mpl             | mpl mozilla            | (?:mozilla public LICENSE|mpl)                         | 1.0 1.1 2.0
epl             | epl eclipse            | (?:eclipse public LICENSE|epl)                         | 1.0 2.0
cddl            | cddl                   | (?:common development and distribution LICENSE )?cddl  | 1.0 1.1
cpl             | common                 | common public LICENSE                                  | 1.0
ipl             | ibm                    | ibm public LICENSE                                     | 1.0
eupl            | eupl                   | (?:european union public LICENSE )?eupl                | 1.0 1.1 1.2
artistic        | artistic               | artistic LICENSE                                       | 1.0 2.0
isc             | isc                    | isc LICENSE
zlib            | zlib                   | zlib(?: libpng)? LICENSE
libpng          | libpng                 | libpng LICENSE                                         | 2.0
bsl             | boost                  | boost software LICENSE                                 | 1.0
busl            | business               | business source LICENSE                                | 1.0 1.1
sspl            | sspl                   | (?:server side public LICENSE )?sspl                   | 1.0
elastic         | elastic                | elastic LICENSE                                        | 1.0 2.0
postgresql      | postgresql             | postgresql LICENSE
python          | python psf             | (?:python(?: software foundation)?|psf) LICENSE        | 2.0
php             | php                    | php LICENSE                                            | 3.0 3.01
ruby            | ruby                   | ruby LICENSE
openssl         | openssl                | openssl LICENSE
ofl             | ofl sil                | (?:sil )?(?:open font LICENSE|ofl)                     | 1.0 1.1
ncsa            | ncsa                   | (?:university of illinois )?ncsa(?: open source)? LICENSE
afl             | academic               | academic free LICENSE                                  | 1.1 1.2 2.0 2.1 3.0
osl             | open                   | open software LICENSE                                  | 1.0 1.1 2.0 2.1 3.0
ms-pl           | microsoft              | microsoft public LICENSE
ms-rl           | microsoft              | microsoft reciprocal LICENSE
apsl            | apple                  | apple public source LICENSE                            | 1.0 1.1 1.2 2.0
qpl             | q                      | q public LICENSE                                       | 1.0
zpl             | zope                   | zope public LICENSE                                    | 1.1 2.0 2.1
lppl            | latex                  | latex project public LICENSE                           | 1.0 1.1 1.2
cecill          | cecill                 | cecill(?: free software)?(?: LICENSE)?                 | 1.0 1.1 2.0 2.1
wtfpl           | wtfpl                  | wtfpl
unlicense       | unlicense              | unlicense
w3c             | w3c                    | w3c(?: software)?(?: notice and)? LICENSE
x11             | x11                    | x11 LICENSE
vim             | vim                    | vim LICENSE
tcl             | tcl                    | tcl(?: tk)? LICENSE
unicode         | unicode                | unicode(?: inc)? LICENSE
intel           | intel                  | intel open source LICENSE
sleepycat       | sleepycat              | sleepycat LICENSE
odbl            | odbl database          | (?:open(?: data commons)? )?(?:open )?(?:database LICENSE|odbl) | 1.0
odc-by          | odc commons            | (?:odc by|open data commons attribution LICENSE)       | 1.0
pddl            | pddl dedication        | (?:public domain dedication and LICENSE|pddl)          | 1.0
cc0             | cc0                    | (?:creative commons )?cc0                              | 1.0
openrail        | openrail               | (?:creativeml |bigscience )?openrail(?: m)?(?: LICENSE)?
llama           | llama                  | llama(?: [0-9]+)*(?: community)? LICENSE
"""

#: Creative Commons: the terms beside attribution, as letters and in words.
COMMONS = {
    "": "", "sa": "share ?alike", "nd": "no ?deriv(?:ative|ative work)?s", "nc": "non ?commercial",
    "nc-sa": "non ?commercial share ?alike", "nc-nd": "non ?commercial no ?deriv(?:ative|ative work)?s",
}
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Sentences that only one license has: label, keywords, plain words.
SENTENCES = """
mit             | permission             | permission is hereby granted free of charge to any person obtaining a copy
bsd             | redistribution         | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause    | endorse                | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause    | advertising            | all advertising materials mentioning features or use of this software must display the following
apache-2.0      | compliance             | you may not use this file except in compliance with the LICENSE
gpl             | redistribute           | you can redistribute it and or modify it under the terms of the gnu general public LICENSE
lgpl            | redistribute           | you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public LICENSE
agpl            | redistribute           | you can redistribute it and or modify it under the terms of the gnu affero general public LICENSE
isc             | permission             | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl-2.0         | subject                | this source code form is subject to the terms of the mozilla public LICENSE v 2 0
unlicense       | unencumbered           | this is free and unencumbered software released into the public domain
zlib            | altered                | altered source versions must be plainly marked as such
bsl-1.0         | obtaining              | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
wtfpl           | fuck                   | do what the fuck you want to public LICENSE
public-domain   | domain                 | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain   | domain                 | this (?:work|file|text|document) is in the public domain
proprietary     | confidential           | (?:confidential and proprietary|proprietary and confidential)
proprietary     | reproduced             | (?:may|must) not be (?:copied |reproduced |distributed |transmitted |or )+(?:[^ ]+ ){0,12}?without (?:the )?(?:prior |express |written )*permission
proprietary     | unauthorized           | unauthorized (?:copying|reproduction|distribution|use)(?: [^ ]+){0,8}? is (?:strictly )?prohibited
copyright       | copyright              | copyright (?:c )?(?:[12][09][0-9]{2} )+
"""

#: Phrases that are counted wherever they stand, whatever else is found there.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: How sure a detection of each priority is: a notice or sentence, a name, a bare phrase.
SURE = (1.0, 0.8, 0.6)

#: What separates words, in lower case and in any case.
GAP, WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

RULE = "array<struct<label: string, priority: int, phrase: boolean, keys: array<string>, pattern: string>>"
FOUND = "struct<start: int, minus_end: int, priority: int, label: string, phrase: boolean>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _version(number: str) -> str:
    """The words of a version: ``2.0`` is also written ``v2``, ``version 2`` or ``2``."""
    whole, part = number.split(".")
    return f"(?: version| v)? v?{whole}" + ("(?: 0)?" if part == "0" else f" {part}")


def _cells(table: str) -> list[tuple[str, ...]]:
    return [tuple(cell.strip() for cell in line.split(" | ")) for line in table.strip().splitlines()]


@cache
def rules() -> list[dict]:
    """All rules, those of the highest priority first."""
    rows = []

    def add(label: str, priority: int, keys: str, pattern: str) -> None:
        rows.append({"label": label, "priority": priority, "phrase": priority == 3, "keys": keys.split(), "pattern": pattern.replace("LICENSE", _LICENSE).strip()})

    named = [(*cells, "")[:4] for cells in _cells(LICENSES)]
    for letters, words in COMMONS.items():
        short, long = f"cc by {letters.replace('-', ' ')}".strip(), f"creative commons attribution {words}".strip()
        named.append((short.replace(" ", "-"), "cc creative", f"(?:{short}|{long})(?: international| unported)?(?: LICENSE)?", COMMONS_VERSIONS))
    for label, keys, name, versions in named:
        for number in ["", *versions.split()]:
            own, full = (f"{label}-{number}", name + _version(number)) if number else (label, name)
            add(own, 1, keys, f"(?:licen[cs]ed|released|distributed|available|published|provided|shared) (?:[^ ]+ ){{0,4}}?under (?:the )?(?:terms of (?:the )?)?{full}")
            add(own, 1, "spdx", f"spdx LICENSE identifier {own.replace('-', ' ').replace('.', ' ')}")
            add(own, 2, keys, full)
    for label, keys, words in _cells(SENTENCES):
        add(label, 1, keys, words)
    for label, words in PHRASES.items():
        add(label, 3, words.split()[-1] if label == "reserved" else words.split()[0], words)
    return sorted(rows, key=lambda r: r["priority"])


def plain_words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case, each with a space after it."""
    spaced = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), GAP, " "))
    return F.when(spaced == "", "").otherwise(F.concat(spaced, F.lit(" ")))


def places(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches ``words``: its ends are marked in the text, then looked up among the words."""
    pattern = F.concat(F.lit("(?<![^ ])("), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.regexp_replace(words, pattern, F.lit("\x01$1\x02")), " ")

    def numbers(mark: Column) -> Column:
        return F.array_compact(F.transform(marked, lambda w, i: F.when(F.contains(w, mark), i)))

    spans = F.arrays_zip(numbers(F.lit("\x01")).alias("a"), numbers(F.lit("\x02")).alias("b"))
    found = F.transform(spans, lambda s: F.struct(s["a"], -s["b"] - 1, rule["priority"], rule["label"], rule["phrase"]).cast(FOUND))
    return F.when(F.regexp(words, pattern), found).otherwise(F.array().cast(f"array<{FOUND}>"))


def outermost(found: Column) -> Column:
    """The phrases, and other detections that lie in none of the same or a higher priority; of equal ones, the first by label."""
    none = F.struct(F.array().cast(f"array<{FOUND}>").alias("kept"), F.array(*[F.lit(0)] * len(SURE)).alias("reach"))

    def step(state: Column, one: Column) -> Column:
        inside = ~one["phrase"] & (F.array_max(F.slice(state["reach"], 1, one["priority"])) >= -one["minus_end"])
        reach = F.transform(state["reach"], lambda r, i: F.when(i + 1 == one["priority"], F.greatest(r, -one["minus_end"])).otherwise(r))
        return F.struct(F.when(inside, state["kept"]).otherwise(F.concat(state["kept"], F.array(one))).alias("kept"), reach.alias("reach"))

    return F.aggregate(F.array_sort(found), none, step, lambda state: state["kept"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add ``licenses`` to every row of ``docs``: what the rules find in the whole text (null: empty).

    An array, by place, of ``start`` and ``end`` (places among the text's words,
    from 0, the end exclusive), ``label`` and ``priority`` (1: notice, 2: name, 3:
    phrase).  An input column of this name is replaced.
    """
    every = rules()
    keys = "|".join(sorted({k for r in every for k in r["keys"]}))
    listed = F.from_json(F.lit(json.dumps(every)), RULE)
    text = F.when(F.regexp("text", F.lit(f"(?i)(?<![0-9a-z])(?:{keys})(?![0-9a-z])")), F.col("text"))
    rows = docs.withColumn("_words", plain_words(text))
    rows = rows.withColumn("_keys", F.array_distinct(F.regexp_extract_all("_words", F.lit(f"(?<![^ ])(?:{keys})(?= )"), F.lit(0))))
    # Both columns are used outside a lambda too; otherwise Spark would move them into it and compute them for every rule.
    tried = F.filter(listed, lambda r: F.arrays_overlap(r["keys"], "_keys"))
    found = F.when(F.size("_keys") > 0, F.flatten(F.transform(tried, lambda r: places(F.col("_words"), r))))
    shown = F.transform(outermost(F.coalesce(found, F.array().cast(f"array<{FOUND}>"))), lambda s: F.struct(
        s["start"].alias("start"), (-s["minus_end"]).alias("end"), s["label"].alias("label"), s["priority"].alias("priority")
    ))
    return rows.withColumn("licenses", shown).drop("_words", "_keys")


def sureness(licenses: Column) -> Column:
    """How sure it is that a text names a license, from 0 to 1: as its surest detection."""
    best = F.array_min(F.transform(licenses, lambda s: s["priority"]))
    return F.when(F.size(licenses) > 0, F.element_at(F.array(*[F.lit(s) for s in SURE]), best)).otherwise(0.0)
