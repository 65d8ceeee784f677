"""Token counts under a unigram vocabulary, without making the tokens."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What a character outside the vocabulary costs beside the lowest score, and how many words are remembered.
UNKNOWN_PENALTY, REMEMBERED = 10.0, 1_000_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def piece_counter(vocabulary: Sequence[tuple[str, float]]) -> Callable[[str], int]:
    """A function from a text to the number of pieces in its best segmentation.

    An automaton finds every piece of the vocabulary that ends at a character,
    longest first; for each place the best score so far and its number of pieces
    are carried on.  Of equal scores the first found stays, so the longest last
    piece wins, as in the tokenizers library.  A character that is no piece
    counts as its UTF-8 bytes.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in automaton.iter(word):
            ends[end].append(match)
        best, pieces = [0.0], [0]
        for i, matches in enumerate(ends):
            top, number = None, 0
            for length, score in matches:
                if top is None or best[i + 1 - length] + score > top:
                    top, number = best[i + 1 - length] + score, pieces[i + 1 - length] + 1
            if (not matches or matches[-1][0] > 1) and (top is None or best[i] + unknown > top):
                top, number = best[i] + unknown, pieces[i] + len(word[i].encode())
            best.append(top)
            pieces.append(number)
        return pieces[-1]

    known: dict[str, int] = {}

    def count_text(text: str) -> int:
        words = text.removeprefix(" ").split(" ") if text else []
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = count("▁" + word)
        return sum(map(known.__getitem__, words))

    return count_text


def token_count(text: Column, vocabulary: Sequence[tuple[str, float]]) -> Column:
    """The number of pieces of ``text`` (null or empty: 0).

    Each space begins a word and becomes the mark ``▁``; no piece crosses it.
    """
    made: list[Callable[[str], int]] = []

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(piece_counter(vocabulary))
        return pa.array([made[0](t.as_py() or "") for t in texts], pa.int64())

    return counted(text)
