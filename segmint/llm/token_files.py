"""Token ids of a corpus in files ordered by document, and their reader.

The files are Parquet with one row per document, in ascending order of
``doc_id`` from the first row of the first file to the last of the last:
``doc_id``, ``n_tokens``, ``words`` (the ids as ``word_coding`` packs them) and
``blocks`` (the word at which each block of ids begins), so any document, or
any block of one, can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmint.llm.common import text_of
from segmint.llm.tokens import kept_in_process, runs, word_encoder
from segmint.llm.word_coding import decode_lists, encode_lists


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1) -> None:
    """Write the token ids of each text (null: empty) and ``end_id`` to the new folder ``path``.

    Texts are dealt out by ranges of ``doc_id`` and encoded where they arrive.
    Rows that share an id follow each other.
    """

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = kept_in_process(tokenizer_json, lambda: word_encoder(tokenizer_json)), end_id.to_bytes(4, "little")
        for batch, texts in runs(batches):
            ids = [np.frombuffer(x + end, "<u4") for x in encode(texts)]
            words, blocks = zip(*encode_lists(ids), strict=True)
            columns = [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array(words, pa.binary()), pa.array(blocks, pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "words", "blocks"])

    ordered = docs.select(docs["doc_id"].cast("long"), text_of(docs).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode_rows, "doc_id long, n_tokens long, words binary, blocks array<int>")
    rows.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of each document in ``path``."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lengths, words, blocks = (batch.column(i).to_pylist() for i in (1, 2, 3))
                ids = [x.astype("<u4").tobytes() for x in decode_lists(words, blocks, lengths)]
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return spark.read.parquet(path).mapInArrow(decode_rows, "doc_id long, n_tokens long, ids binary")
