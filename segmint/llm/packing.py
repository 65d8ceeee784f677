"""Packing token pieces into as few sequences of fixed length as best fit allows."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.common import running_total, stored
from segmint.llm.tokens import kept_in_process, runs, word_encoder


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """The token ids of each document and ``end_id``, cut into pieces of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` and, if asked for, ``ids``
    (little-endian unsigned 32-bit).  A null or empty text gives one piece with the end
    id.  Only a document longer than ``capacity`` has more than one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step, end = kept_in_process(tokenizer_json, lambda: word_encoder(tokenizer_json)), 4 * capacity, end_id.to_bytes(4, "little")
        for batch, texts in runs(batches):
            rows = [
                (doc, at // step, at // 4, len(ids) // 4, zlib.crc32(ids), ids)[:width]
                for doc, whole in zip(batch.column(0).to_pylist(), encode(texts), strict=True)
                for at in range(0, len(whole) + 4, step)
                for ids in [(whole + end)[at : at + step] if at + step > len(whole) else whole[at : at + step]]
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)]
            yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:width])

    kinds, width = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()], 6 if with_ids else 5
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, from how many there are.

    Returns rows ``(length, first, last, sequence, each, offset)``: of the
    pieces of this length, numbered from 0, those from ``first`` to ``last``
    fill sequences from ``sequence`` on, ``each`` to a sequence, from
    ``offset`` on.

    Pieces above a third of the capacity go at most two to a sequence: the
    longest left is matched with the longest that fits beside it.  Shorter ones,
    in descending length, go where the least room is left that holds them.
    Equal lengths are placed together, so the work depends on the number of
    different lengths, not of pieces.
    """
    left = {k: n for k, n in counts.items() if n}
    placed = {k: 0 for k in left}
    plan, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by space left: (first sequence, how many)

    def place(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, placed[length], placed[length] + pieces - 1, sequence, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted((k for k in left if 3 * k > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if b <= min(a, capacity - a) and left[b] > (a == b)), None)
            if b is None:
                pairs = left[a]
                place(a, pairs, sequences, 1, 0)
                room[capacity - a].append((sequences, pairs))
            elif a == b:
                pairs = left[a] // 2
                place(a, 2 * pairs, sequences, 2, 0)
                room[capacity - 2 * a].append((sequences, pairs))
            else:
                pairs = min(left[a], left[b])
                place(a, pairs, sequences, 1, 0)
                place(b, pairs, sequences, 1, a)
                room[capacity - a - b].append((sequences, pairs))
            sequences += pairs
    for a in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        while left[a]:
            space = min((k for k in room if k >= a and room[k]), default=capacity)
            each = space // a
            first, many = room[space].pop() if room[space] else (sequences, -(-left[a] // each))
            sequences = max(sequences, first + many)
            full = min(many, left[a] // each)
            if full:
                place(a, full * each, first, each, capacity - space)
                room[space - each * a].append((first, full))
            if full < many:
                rest = left[a]
                if rest:
                    place(a, rest, first + full, rest, capacity - space)
                    room[space - rest * a].append((first + full, 1))
                if full + bool(rest) < many:
                    room[space].append((first + full + bool(rest), many - full - bool(rest)))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    The pieces of a sequence lie in it without gaps.  All pieces are packed
    together: only the number of pieces of each length, at most ``capacity``
    rows, comes to the driver, and only the plan made from it goes out again.
    Pieces are numbered within their length by distributed running totals in
    the order of ``doc_id`` and ``piece``.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    names = "_length long, _first long, _last long, _sequence long, _each long, _offset long"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan, names))
    numbered = running_total(pieces.withColumn("_one", F.lit(1)), ["doc_id", "piece"], "_one", "_number", by=["length"])
    here = (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    among = F.col("_number") - F.col("_first")
    return numbered.join(plan, here).select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(among / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + among % F.col("_each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, without the ids."""
    return pack(stored(token_pieces(docs, tokenizer_json, capacity, with_ids=False), "pieces"), capacity)
