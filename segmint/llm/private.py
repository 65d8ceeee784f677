"""Spans of personal data in texts: by fixed patterns, and by a tagger trained on what those find.

Four kinds are looked for: ``email``, ``ip``, ``card`` and ``phone``.  The tagger
adds what looks alike but breaks a pattern, such as a phone number without its
plus sign.  It reads characters in overlapping windows; each character gets its
tag from the window in whose middle it lies, and spans run over the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import stored
from segmint.llm.tagger import Weights, best_tags, train

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters of a window, half of which overlap the next; what the tagger tells apart: 9 a digit, a and A letters, and these marks.
WINDOW, SYMBOLS = 64, "\n 9aA@.-+()_%:/,;=\"'"
_OTHER = len(SYMBOLS)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether what the tagger found can be of its kind: numbers in range, and a card with its check digit."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 16 <= len(digits) <= 19 and _luhn(digits)
    if kind == "ip":
        return len(parts := re.findall("[0-9]+", text)) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 8 <= len(digits) <= 15 if kind == "phone" else "@" in text.strip("@ ")


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind as in ``KINDS`` and then by start.

    An address is found from its ``@``, with all before it that may belong to
    it, so long texts without one cost nothing.
    """
    spans, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            done = m.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]


def symbols_of(text: str) -> np.ndarray:
    """The symbol number of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.full(129, _OTHER, np.uint8)
    table[128] = SYMBOLS.index("a")  # beyond ASCII nearly all are letters
    for c in range(128):
        kind = "9" if chr(c).isdigit() else "A" if chr(c).isupper() else "a" if chr(c).islower() else chr(c)
        table[c] = SYMBOLS.find(kind) if kind in SYMBOLS else _OTHER
    return table[np.minimum(codes, 128)]


def varied(kind: str, text: str, draw: random.Random) -> str:
    """The same item written in a way that the patterns miss."""
    digits = "".join(filter(str.isdigit, text))
    if kind == "phone":
        mark = draw.choice("-. ")
        return draw.choice([f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", mark.join([digits[-10:-7], digits[-7:-4], digits[-4:]])])
    if kind == "card":
        return draw.choice(".:/_").join(re.findall("....", digits))
    if kind == "ip":
        return re.sub(r"\.", draw.choice([" . ", ". "]), text)
    return text.replace("@", draw.choice([" @ ", "(@)", "@ "]))


def training_rows(texts: DataFrame, most: int, per_text: int, places: int, per_kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and their tags, from at most ``most`` texts that hold a digit or ``@``.

    Every span that the patterns find is taken with its surroundings, as it is
    and written another way; windows without a span show what is none.  For the limits see ``fit_tagger``.
    """

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for kind, a, b in spans[:per_text]:
                    if b - a <= 50:
                        rows.append((kind, text[max(0, a - 50) : a], text[a:b], text[b : b + 60]))
                others = [m.start() for m in re.finditer(r"[0-9@]+", text) if not any(a - 60 < m.start() < b + 60 for _, a, b in spans)]
                rows += [("", text[max(0, p - 40) : p], text[p : p + 50], "") for p in others[:: max(1, len(others) // places)][:places]]
            yield pa.record_batch([pa.array(c, pa.string()) for c in (zip(*rows) if rows else [[]] * 4)], names=["kind", "head", "body", "tail"])

    chosen = texts.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("_digest")).distinct()
    chosen = stored(chosen.orderBy("_digest").limit(most), "private-sample")
    sample = texts.join(F.broadcast(chosen), F.xxhash64("text") == F.col("_digest"), "left_semi")
    found = sorted(set(map(tuple, sample.mapInArrow(snippets, "kind string, head string, body string, tail string").collect())))
    draw, rows, tags = random.Random(7), [], []
    draw.shuffle(found)
    by_kind = {k: [r for r in found if r[0] == k][:per_kind] for k in ("", *KINDS)}
    for kind, head, body, tail in (r for group in by_kind.values() for r in group):
        for item in (body, varied(kind, body, draw)) if kind else (body,):
            shift = draw.randrange(51)
            text, start = head[shift:] + item + tail[: draw.choice((0, 6, 60))], len(head[shift:])
            tag = np.zeros(len(text), np.int64)
            if kind:
                tag[start : start + len(item)] = 1 + KINDS.index(kind)
            rows.append(np.pad(symbols_of(text)[:WINDOW], (0, max(0, WINDOW - len(text)))))
            tags.append(np.pad(tag[:WINDOW], (0, max(0, WINDOW - len(text)))))
    return np.array(rows).reshape(-1, WINDOW), np.array(tags, np.int64).reshape(-1, WINDOW)


def fit_tagger(docs: DataFrame, most: int = 6000, per_text: int = 20, places: int = 4, per_kind: int = 600) -> Weights | None:
    """A tagger learnt from at most ``most`` distinct texts of ``docs``; None where these hold no span.

    A text gives at most ``per_text`` spans and ``places`` windows without one, and at
    most ``per_kind`` of each kind, drawn at random, are learnt from.
    """
    rows, tags = training_rows(docs.select("text"), most, per_text, places, per_kind)
    return train(rows, tags, _OTHER + 1, len(KINDS) + 1) if tags.any() else None


def tagged_spans(texts: list[str], weights: Weights | None) -> list[list[Span]]:
    """The spans that the tagger finds in each text.

    Every item of the four kinds holds a digit or ``@``, so windows around these are
    run first, and then those that a span reaches into, until all have ended: what
    is found is the same as if every window were run.  Spans that can't be of their
    kind are dropped.
    """
    out: list[list[Span]] = [[] for _ in texts]
    if weights is None:
        return out
    half, codes, tags, done, wanted = WINDOW // 2, {}, {}, set(), []
    signs = np.isin(np.arange(_OTHER + 1), [SYMBOLS.index("9"), SYMBOLS.index("@")])
    for n, text in enumerate(texts):
        code = symbols_of(text)
        # Window k starts at k * half and gives the tags of its middle, the first also those before it.
        middles = np.unique(np.maximum(0, (np.flatnonzero(signs[code]) - half // 2) // half))
        if len(middles):
            codes[n], tags[n] = code, np.zeros(len(code), np.uint8)
            wanted += [(n, int(k)) for k in middles]
    while wanted:
        done.update(wanted)
        reached = set()
        for at in range(0, len(wanted), 2048):
            some = wanted[at : at + 2048]
            windows = np.zeros((len(some), WINDOW), np.uint8)
            for row, (n, k) in zip(windows, some, strict=True):
                piece = codes[n][k * half : k * half + WINDOW]
                row[: len(piece)] = piece
            for found, (n, k) in zip(best_tags(weights, windows), some, strict=True):
                first, last = (0 if k == 0 else half // 2), min(half // 2 + half, len(codes[n]) - k * half)
                tags[n][k * half + first : k * half + last] = found[first:last]
                if k and found[first]:
                    reached.add((n, k - 1))
                if k * half + last < len(codes[n]) and found[last - 1]:
                    reached.add((n, k + 1))
        wanted = sorted(reached - done)
    for n, tag in tags.items():
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            if tag[a]:
                item = texts[n][a:b]
                a, kind = a + len(item) - len(item.lstrip()), KINDS[tag[a] - 1]
                if item.strip() and plausible(kind, item.strip()):
                    out[n].append((kind, a, a + len(item.strip())))
    return out


def span_finder(weights: Weights | None) -> Callable[[list[str]], Iterator[tuple[list[Span], list[Span]]]]:
    """A function from texts to the spans of the patterns and all spans of each, those of the tagger where no other lies."""

    def find(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        for text, more in zip(texts, tagged_spans(texts, weights), strict=True):
            base = pattern_spans(text)
            new = [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in base)]
            yield base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def private_spans(text: Column, weights: Weights | None) -> Column:
    """The personal data of ``text`` (null: empty): a struct of ``base``, what the patterns find, and ``spans``, all.

    Both are arrays of ``kind``, ``start`` and ``end`` in code points, the end
    exclusive, ordered by kind and start.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("base array<struct<kind string, start long, end long>>, spans array<struct<kind string, start long, end long>>")
    def spans(texts: pa.Array) -> pa.Array:
        find, found = span_finder(weights), []
        for at in range(0, len(texts), 200):
            found += find([t or "" for t in texts[at : at + 200].to_pylist()])
        columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in found], pa.list_(span)) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["base", "spans"])

    return spans(text)
