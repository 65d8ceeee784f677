"""Basket list literals such as ``['farm penne', "baker's yeast"]``.

The feed stores each basket as the text of a list of quoted strings.
Parsing is done entirely with JVM regular expressions: the text is first
validated against the grammar of a list literal, then its string
literals are extracted in order and their backslash escapes decoded.
Cell text is never evaluated as code.

Grammar: ``[`` then zero or more string literals separated by commas, an
optional single trailing comma, then ``]``; white space may surround any
token.  A literal is quoted with ``'`` or ``"``, may hold the other quote
unescaped, and follows the usual backslash escapes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One backslash escape: \xhh, \uhhhh, \Uhhhhhhhh, or a backslash and any
# other character (octal digits, quotes, letters, a line break).
_ESCAPE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[^xuU])"
# Possessive quantifiers keep the JVM matcher from recursing once per
# character on long baskets: plain runs are consumed whole.
_SINGLE = r"'(?:[^'\\\r\n]++|" + _ESCAPE + r")*+'"
_DOUBLE = r'"(?:[^"\\\r\n]++|' + _ESCAPE + r')*+"'
STRING_LITERAL = f"(?:{_SINGLE}|{_DOUBLE})"
LIST_LITERAL = (
    r"\A\[\s*+(?:" + STRING_LITERAL + r"\s*+(?:,\s*+" + STRING_LITERAL + r"\s*+)*+(?:,\s*+)?)?\]\z"
)

# Pieces of a literal body: an escape sequence or a run of plain text.
_PIECE = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8}|[0-7]{1,3}|[\s\S])|[^\\]++"

# Single-character escapes and the character each stands for.
_SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\n": "\n",
    "\\t": "\t",
    "\\r": "\r",
    "\\a": "\x07",
    "\\b": "\x08",
    "\\f": "\x0c",
    "\\v": "\x0b",
    "\\\n": "",
}


def _decode_piece(p: Column) -> Column:
    body = F.substring(p, 3, 8)
    expr = F.when(~p.startswith("\\"), p)
    for seq, char in _SIMPLE_ESCAPES.items():
        expr = expr.when(p == F.lit(seq), F.lit(char))
    utf16 = "UTF-16BE"
    return (
        expr.when(p.startswith("\\x"), F.decode(F.unhex(F.concat(F.lit("00"), body)), utf16))
        .when(p.startswith("\\u"), F.decode(F.unhex(body), utf16))
        .when(p.startswith("\\U"), F.decode(F.unhex(body), "UTF-32"))
        .when(
            p.rlike(r"^\\[0-7]{1,3}$"),
            F.decode(F.unhex(F.lpad(F.conv(F.substring(p, 2, 3), 8, 16), 4, "0")), utf16),
        )
        .otherwise(p)
    )


def decode_string_literal(lit_col: Column) -> Column:
    """Body of a quoted literal with its escapes decoded."""
    inner = F.substring(lit_col, F.lit(2), F.length(lit_col) - 2)
    pieces = F.regexp_extract_all(inner, F.lit(_PIECE), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(inner, "\\") == 0, inner).otherwise(decoded)


def is_list_literal(text: Column) -> Column:
    """True when ``text`` is a valid list literal, false otherwise (never NULL)."""
    return F.coalesce(text.rlike(LIST_LITERAL), F.lit(False))


def parse_list_literal(text: Column) -> Column:
    """``array<string>`` of the decoded items, or NULL for invalid text."""
    literals = F.regexp_extract_all(text, F.lit(STRING_LITERAL), 0)
    items = F.transform(literals, decode_string_literal)
    return F.when(is_list_literal(text), items)


def to_list_literal(items: Column) -> Column:
    """Render an ``array<string>`` back as a list literal with single quotes."""
    quoted = F.transform(
        items,
        lambda s: F.concat(
            F.lit("'"),
            F.regexp_replace(F.regexp_replace(s, r"\\", r"\\\\"), "'", r"\\'"),
            F.lit("'"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
