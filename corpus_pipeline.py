"""From raw documents to packed training sequences, in five stages.

``run`` drops toxic documents, equal and near-equal texts, mixes the sources to
their target shares and packs the token ids into sequences.  Each stage is
written to shared storage and read back, so a lost executor costs no earlier
stage.  A stage takes the session, the documents that the one before it kept and
the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.llm import exact, mixing, packing, simhash, toxicity
from segmint.llm.common import stored
from segmint.llm.jobs import read_documents, tokenizer_file, toxicity_model
from segmint.llm.tokens import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier, learnt from the labels of the folder, doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir, docs))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact.drop_equal_texts(docs)


def drop_near_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints over four words lie within four bits."""
    return simhash.drop_near_texts(docs, words=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, none to three times."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the pieces of each document lie in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near_equal),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
