"""Fingerprints of texts as Merkle trees: roots tell equal texts, branches show where texts differ.

A paragraph is a line, or eight words of a longer line, with the white space
after it.  A section ends with the first paragraph whose hash ends in 0, so an
insertion moves no later section border.  A section's hash is made from its
paragraphs' 128-bit hashes, and the root from the sections' hashes.  A
fingerprint is a text that keeps the last eight digits of each paragraph's hash::

    <root>:<paragraph> <paragraph> .../<paragraph> ...     one / after each section
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to eight words of one line and the white space after them, or leading white space; words count anew after 64 characters.
PARAGRAPH = r"(?:[^\s]{1,64}[^\S\n]*+){1,8}\n*+|\s+"


def fingerprint(text: Column) -> Column:
    """The Merkle fingerprint of ``text``; an empty text has a root and no section."""
    hashes = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), F.md5), " ")
    sections = F.split(hashes, "(?<=0) ")
    top = F.md5(F.array_join(F.transform(sections, F.md5), ""))
    return F.concat(top, F.lit(":"), F.regexp_replace(F.array_join(sections, "/"), "[0-9a-f]{24}([0-9a-f]{8})", "$1"))


def root(mark: Column) -> Column:
    return F.substring_index(mark, ":", 1)


def sections(mark: Column) -> Column:
    """The sections of a fingerprint, in order, each with its paragraph hashes."""
    return F.split(F.substring_index(mark, ":", -1), "/")


def paragraphs(mark: Column) -> Column:
    """The paragraph hashes of a fingerprint, in order."""
    return F.filter(F.split(F.substring_index(mark, ":", -1), "[ /]"), lambda h: h != "")


def differing_paragraphs(mark: Column, other: Column) -> Column:
    """Positions (from 0) of the paragraphs of ``mark`` that ``other`` lacks.

    Sections that both have are skipped as a whole; only the paragraphs of
    the others are looked up.
    """
    theirs, known = sections(other), paragraphs(other)

    def lacking(section: Column) -> Column:
        hashes = F.filter(F.split(section, " "), lambda h: h != "")
        same = F.array_contains(theirs, section)
        return F.transform(hashes, lambda h: ~same & ~F.array_contains(known, h))

    marked = F.transform(F.flatten(F.transform(sections(mark), lacking)), lambda new, i: F.when(new, i))
    return F.filter(marked, lambda i: i.isNotNull())


def likeness(mark: Column, other: Column) -> Column:
    """1 if the roots are equal, else the share of distinct paragraphs that both have, from 0 to 1."""
    a, b = F.array_distinct(paragraphs(mark)), F.array_distinct(paragraphs(other))
    shared = 2 * F.size(F.array_intersect(a, b)) / F.nullif(F.size(a) + F.size(b), F.lit(0))
    return F.when(root(mark) == root(other), 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))
