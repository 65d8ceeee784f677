"""Token ids of texts by a tokenizer file, fast where its pieces never cross white space."""

from __future__ import annotations

import json
import os
import re
import string
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in runs of about this many bytes.
RUN_BYTES = 4_000_000

#: The signs by which byte-level tokenizers write bytes: printable Latin-1 as it is, the others from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


#: ASCII marks, none of them a letter or digit.
MARKS = string.punctuation

#: Letters that are their own normal form and have a single lower-case letter each: those of ASCII and Latin-1.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"

#: Tokenizer settings under which white space parts a text into words that are encoded by themselves.
BY_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which tasks get instead of a path on their own disk."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def runs(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as bytes (null: empty), each about ``RUN_BYTES`` long or one text."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        start = size = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if size and size + length > RUN_BYTES:
                yield batch.slice(start, i - start), [t or b"" for t in texts[start:i].to_pylist()]
                start, size = i, 0
            size += length
        if start < len(texts):
            yield batch.slice(start), [t or b"" for t in texts[start:].to_pylist()]


def kept_in_process(key: str, make: Callable[[], Callable]) -> Callable:
    """What ``make`` returns, made once in each Python process and found again by later tasks.

    Tasks get this package's functions by value, without its modules, so the
    place that outlives a task is a module entry of its own.
    """
    kept = vars(sys.modules.setdefault("segmint_kept", ModuleType("segmint_kept")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``chosen`` of those that lie joined in ``values``, joined in turn, and where each ends; so ``ends`` tells it too."""
    starts, sizes = np.append(0, ends[:-1])[chosen], np.diff(ends, prepend=0)[chosen]
    new_ends = np.cumsum(sizes)
    places = np.repeat(starts - new_ends + sizes, sizes) + np.arange(new_ends[-1] if len(new_ends) else 0)
    return values[places], new_ends


def word_encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from texts to their token ids, as little-endian unsigned 32-bit numbers.

    With the settings ``BY_WORDS`` a tokenizer drops white space and looks at nothing
    across it, so the ids of a text are those of its words, and each word is
    encoded once.  Marks after a word's letters are a unit of their own, and so are
    letters alone: these go to the model all at once, as the tokenizer would pass
    them on.  All other words, and the texts of other tokenizers, are encoded by
    the tokenizer as they are.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer, settings = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)

    def as_they_are(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    vocabulary = settings["model"]["vocab"]
    signs = {chr(BYTE_SIGNS.get(b, b)) for b in range(256)}
    usual = all(settings[k] == v for k, v in BY_WORDS.items()) and settings["model"].get("end_of_word_suffix") == "</w>"
    if not usual or not all(f"{s}</w>" in vocabulary for s in signs) or any(t["content"].strip(MARKS) == "" for t in settings["added_tokens"]):
        return lambda texts: [ids.tobytes() for ids in as_they_are([t.decode() for t in texts])]

    model = Tokenizer.from_str(json.dumps({**settings, "added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
    last = np.zeros(max(vocabulary.values()) + 1, bool)  # which tokens end a word
    last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(texts: list[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary
        simple = pc.match_substring_regex(words, f"^{LETTERS}[{re.escape(MARKS)}]*$")
        lettered, others = words.filter(simple), words.filter(pc.invert(simple)).to_pylist()
        marks = pc.replace_substring_regex(lettered, f"^{LETTERS}", "").dictionary_encode()
        letters = pc.utf8_rtrim(pc.utf8_lower(lettered), MARKS).dictionary_encode()
        joined = " ".join(letters.dictionary.to_pylist())
        for letter in filter(lambda c: not c.isascii(), set(joined)):
            joined = joined.replace(letter, "".join(chr(BYTE_SIGNS.get(b, b)) for b in letter.encode()))
        ids = np.array(model.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(last[ids]) + 1
        rest = as_they_are([*marks.dictionary.to_pylist(), *others])
        units = np.concatenate([ids, *rest])
        unit_ends = np.concatenate([ends, len(ids) + np.cumsum([len(r) for r in rest], dtype=np.int64)]).astype(np.int64)
        # Each word is two units: letters and the marks after them, or itself and nothing.
        pairs, mask = np.full((len(words), 2), len(unit_ends)), simple.to_numpy(zero_copy_only=False)
        pairs[mask] = np.stack([letters.indices.to_numpy(), len(ends) + marks.indices.to_numpy()], axis=1)
        pairs[~mask, 0] = len(ends) + len(marks.dictionary) + np.arange(len(others))
        of_words, word_ends = gather(units, np.append(unit_ends, len(units)), pairs.ravel())
        of_texts, token_ends = gather(of_words, word_ends[1::2], coded.indices.to_numpy())
        text_ends = 4 * np.append(0, token_ends)[split.offsets.to_numpy()]
        whole = of_texts.tobytes()
        return [whole[a:b] for a, b in zip(text_ends.tolist(), text_ends[1:].tolist())]

    return encode
