import random
import zlib
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from segmint.llm import packing
from segmint.llm.tokens import word_encoder


def check_layout(pieces, capacity):
    """Sequences are gapless and not overfull; returns how many there are."""
    by = defaultdict(list)
    for length, sequence, offset in pieces:
        by[sequence].append((offset, length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_pieces_hold_the_tokenizers_ids(odd_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    got = defaultdict(list)
    for r in packing.token_pieces(odd_documents, tokenizer_json, 64).collect():
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 <= 64
        got[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
    for r in odd_documents.dropDuplicates(["doc_id"]).collect():
        want = array("I", tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]).tobytes()
        parts = sorted(set(got[r.doc_id]))
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert b"".join(p[2] for p in parts) == want


def test_packing_is_gapless_and_tight(odd_documents, no_documents, tokenizer_json):
    rows = packing.pack_documents(odd_documents, tokenizer_json, 256).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in odd_documents.collect()}
    used = check_layout([(r.length, r.sequence_id, r.offset) for r in rows], 256)
    assert used <= 1.05 * sum(r.length for r in rows) / 256 + 1
    assert packing.pack_documents(no_documents, tokenizer_json).count() == 0


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    for capacity in (1, 7, 100, 2048):
        for _ in range(60):
            counts = {draw.randint(1, capacity): draw.randint(1, 50) for _ in range(draw.randint(1, 30))}
            pieces, seen = [], defaultdict(list)
            for length, first, last, sequence, each, offset in packing.plan_sequences(counts, capacity):
                for i in range(last - first + 1):
                    seen[length].append(first + i)
                    pieces.append((length, sequence + i // each, offset + i % each * length))
            assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in counts.items()}
            used = check_layout(pieces, capacity)
            large = sum(n for k, n in counts.items() if 2 * k > capacity)
            assert used <= max(large, 1.25 * sum(k * n for k, n in counts.items()) / capacity) * 1.2 + 2


def test_words_are_encoded_as_the_tokenizer_does(tokenizer_json):
    tokenizer, draw = Tokenizer.from_str(tokenizer_json), random.Random(8)
    parts = ["Éa", "e\u0301", "ΑΣ", "İ", "ß", "x,", "y.", "..", "'s", "don't", "3", "漢字", "\x1c", "\u2003", "\xa0", "<|endoftext|>", "Ab", " ", "\n", "ª", "ﬁ"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 9))) for _ in range(5000)]
    got = word_encoder(tokenizer_json)([t.encode() for t in texts])
    assert got == [array("I", tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
