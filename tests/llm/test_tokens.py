import os
import random
from array import array

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from segmint.llm import counts, token_files
from segmint.llm.tokens import word_encoder
from segmint.llm.word_coding import decode_lists, encode_lists


def test_coding_is_an_exact_round_trip():
    draw = random.Random(3)
    lists = [np.array([draw.getrandbits(draw.choice(w)) for _ in range(n)], np.uint64)
             for w in ([1], [5, 6], [16], [1, 15, 16], [59, 60, 61, 64], [0, 64]) for n in (0, 1, 59, 1023, 1024, 1025, 5000)]
    words, blocks = zip(*encode_lists(lists))
    back = decode_lists(list(words), list(blocks), [len(x) for x in lists])
    assert all(np.array_equal(a, b) for a, b in zip(lists, back, strict=True))
    assert len(encode_lists([np.ones(60, np.uint64)])[0][0]) == 8
    assert encode_lists([]) == [] and decode_lists([], [], []) == []


def test_files_are_ordered_and_read_back(spark, odd_documents, no_documents, tokenizer_json, tmp_path):
    token_files.write_token_files(odd_documents, tokenizer_json, f"{tmp_path}/ids")
    ids = [r.doc_id for f in sorted(os.listdir(f"{tmp_path}/ids")) if f.endswith(".parquet")
           for r in spark.read.parquet(f"{tmp_path}/ids/{f}").collect()]
    assert ids == sorted(ids, key=lambda i: (i is not None, i)) and len(ids) == odd_documents.count()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect():
        want = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1]
        assert r.n_tokens == len(want) and bytes(r.ids) == array("I", want).tobytes()
    token_files.write_token_files(no_documents, tokenizer_json, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_counts_match_the_tokenizers_library(odd_documents):
    vocabulary = counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    whole = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    whole.pre_tokenizer = pre_tokenizers.Metaspace(split=True)
    made_up = ["", " ", "  a  b ", "a\nb\tc", "über 😀 漢字 straße", "aaaaaaa bbbbbb", "<s> <0x0A>", "hello   world's end."]
    count = counts.piece_counter(vocabulary)
    assert [count(t) for t in made_up] == [len(whole.encode(t).ids) for t in made_up]
    short = odd_documents.where("length(text) < 5000 or text is null")
    rows = short.select("text", counts.token_count(F.col("text"), vocabulary).alias("n")).collect()
    assert all(r.n == len(whole.encode(r.text or "").ids) for r in rows)


def test_ties_keep_the_longest_last_piece():
    vocabulary = [("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("▁a", -2.0), ("?", -9.0)]
    whole = Tokenizer(models.Unigram(vocabulary, unk_id=5))
    whole.pre_tokenizer = pre_tokenizers.Metaspace(split=True)
    count = counts.piece_counter(vocabulary)
    for n in range(1, 12):
        assert count("a" * n) == len(whole.encode("a" * n).ids)


def test_encoder_equals_the_library_on_made_up_texts(tokenizer_json):
    whole = Tokenizer.from_str(tokenizer_json)
    draw = random.Random(11)
    pieces = ["<|endoftext|>", "<|EndOfText|>", "<|STARTOFTEXT|>", "it's", "IT'S,", "don't!?", "Ünïté", "Ü", "été.", "ΣΑΣ", "σας,", "naïve...", "x1y22",
              "İstanbul", "K", "漢字", "\x85", "\xa0", "　", " ", "'", "''s", "--", "a_b", "$$$", "é,", "ß", "ŉ", "ǅ", "😀", "\0", "0", ",", "word", "Word,"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", "", " ", "\n", "\t "]) for _ in range(draw.randrange(30))) for _ in range(3000)]
    encode = word_encoder(tokenizer_json)
    want = [array("I", e.ids).tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert encode([t.encode() for t in texts]) == want


def test_other_tokenizers_encode_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        other = f.read()
    texts = ["two  words", " It's\na <|endoftext|> TEXT ", ""]
    assert word_encoder(other)([t.encode() for t in texts]) == [array("I", Tokenizer.from_str(other).encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
