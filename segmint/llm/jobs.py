"""The operators applied to the tables of a data folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import counts, exact, licenses, mixing, packing, phrases, private, sharding, simhash, token_files, toxicity
from segmint.llm.common import running_total, stored
from segmint.llm.tokens import read_tokenizer
from segmint.sources.storage import job_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names by default."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece lies."""
    tokenizer = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    return packing.pack_documents(read_documents(spark, data_dir), tokenizer)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    rows = mixing.mix_sources(read_documents(spark, data_dir))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document and the one that stays."""
    rows = exact.group_equal_texts(read_documents(spark, data_dir))
    return rows.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 16 with near-equal bytes, and the place in it of each document."""
    rows = sharding.shard_documents(read_documents(spark, data_dir), 16)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary of 32,000 pieces."""
    vocabulary = counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", counts.token_count(docs["text"], vocabulary).alias("n_tokens"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and tell from these where each document lies."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, data_dir), read_tokenizer(tokenizer_file("word_bpe_49k.json")), path)
    rows = token_files.read_token_files(spark, path).select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return running_total(stored(rows, "token-counts"), ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept back from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model learnt without the documents that are kept back, labelled or not."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_held_out_fold())
    return toxicity.fit_toxicity(docs.where(~in_held_out_fold()), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt without the held-out labels."""
    docs = read_documents(spark, data_dir)
    score = toxicity.toxicity(docs["text"], toxicity_model(spark, data_dir, docs)).alias("score")
    rows = docs.select("doc_id", in_held_out_fold().alias("held_out"), score)
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of each document: counts and a digest of what the patterns find, and all spans."""
    docs = read_documents(spark, data_dir)
    rows = docs.select("doc_id", private.private_spans(docs["text"], private.fit_tagger(docs)).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    numbers = [number(k) for k in private.KINDS]
    digest, every = F.sha2(listed("found.base"), 256).alias("base_sha256"), F.size("found.spans").cast("long").alias("n_spans")
    return rows.select("doc_id", *numbers, digest, listed("found.spans").alias("spans"), every)


def near_equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-equal texts it belongs to."""
    rows = simhash.group_near_texts(read_documents(spark, data_dir))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, and where the phrases stand that are counted in any case."""
    docs = read_documents(spark, data_dir)
    rows = licenses.find_licenses(docs.select("doc_id", "text"))

    def names(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")

    phrase = F.filter("licenses", lambda s: s["priority"] == len(licenses.SURE))
    starts = F.transform(phrase, lambda s: s["start"].cast("long"))
    return rows.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(licenses.WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.size(phrase).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrase).alias("base_labels"),
        names(F.col("licenses")).alias("labels"),
        licenses.sureness(F.col("licenses")).alias("score"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.best_collocations(read_documents(spark, data_dir))
