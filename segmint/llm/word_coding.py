"""Word-aligned coding of unsigned numbers: as many equally wide values in each 64-bit word as fit.

The upper four bits of a word select how it is divided; the others hold the
values, the first in the lowest bits:

    selector  0  1  2  3  4  5  6  7  8  9 10 11 12 13
    values   60 30 20 15 12 10  8  7  6  5  4  3  2  1
    bits      1  2  3  4  5  6  7  8 10 12 15 20 30 60

A value of 60 bits or more takes two words: selector 14 with its upper and 15
with its lower 32 bits.  Values come in blocks of ``BLOCK``; each begins with a
new word, so that blocks are read independently and many at once.
"""

from __future__ import annotations

import numpy as np

VALUES = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024
_LONG, _TOP = np.uint64(32), np.uint64(60)


def encode_lists(lists: list[np.ndarray]) -> list[tuple[bytes, list[int]]]:
    """For each list of unsigned numbers its words (little-endian) and the word at which each block begins."""
    sizes = [min(BLOCK, len(x) - at) for x in lists for at in range(0, len(x), BLOCK)]
    # Zeros after each block keep a window that starts in it from seeing the next.
    begins = np.concatenate([[0], np.cumsum(np.array(sizes, dtype=np.int64) + 60)]).astype(np.int64)
    values = np.zeros(begins[-1] + 60, np.uint64)
    blocks = (x[at : at + BLOCK] for x in lists for at in range(0, len(x), BLOCK))
    for begin, block in zip(begins, blocks):
        values[begin : begin + len(block)] = block
    widest = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), values, side="right").astype(np.uint8)
    chosen, seen = np.full(len(values), 14, np.uint8), 1
    for selector in range(13, -1, -1):
        more = VALUES[selector] - seen
        if more:
            widest[:-more] = np.maximum(widest[:-more], widest[more:])
            seen = VALUES[selector]
        chosen[widest <= selector] = selector
    steps = np.maximum(VALUES, 1)[chosen].tolist()
    starts, firsts = [], []
    for begin, size in zip(begins.tolist(), sizes):
        firsts.append(len(starts))
        at, end = begin, begin + size
        while at < end:
            starts.append(at)
            at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    places = np.concatenate([[0], np.cumsum(1 + (selectors == 14))]).astype(np.int64)
    words = np.zeros(places[-1], np.uint64)
    for selector in np.unique(selectors).tolist():
        mine = np.flatnonzero(selectors == selector)
        if selector == 14:
            large = values[starts[mine]]
            words[places[mine]] = (np.uint64(14) << _TOP) | (large >> _LONG)
            words[places[mine] + 1] = (np.uint64(15) << _TOP) | (large & np.uint64(2**32 - 1))
            continue
        word = np.full(len(mine), selector, np.uint64) << _TOP
        for i in range(VALUES[selector]):
            word |= values[starts[mine] + i] << np.uint64(i * BITS[selector])
        words[places[mine]] = word
    ends, done, out = places[np.array([*firsts, len(starts)], np.int64)], 0, []
    for x in lists:
        n = -(-len(x) // BLOCK)
        own = ends[done : done + n + 1]
        out.append((words[own[0] : own[-1]].astype("<u8").tobytes(), (own[:-1] - own[0]).tolist()))
        done += n
    return out


def decode_lists(words: list[bytes], blocks: list[list[int]], lengths: list[int]) -> list[np.ndarray]:
    """The numbers of each list, from its words, block starts and length."""
    whole = np.frombuffer(b"".join(words), "<u8").astype(np.uint64)
    begins = np.cumsum([0, *[len(w) // 8 for w in words]])
    firsts = np.array([b + x for b, own in zip(begins.tolist(), blocks) for x in own], np.int64)
    sizes = np.array([min(BLOCK, n - at) for n in lengths for at in range(0, n, BLOCK)], np.int64)
    selectors = (whole >> _TOP).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(VALUES[selectors])])
    block = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(whole))))
    within = before[:-1] - before[firsts][block]  # the place of a word's first value in its block
    base = (np.cumsum(sizes) - sizes)[block] + within
    left = sizes[block] - within
    out = np.zeros(int(sizes.sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        mine = np.flatnonzero(selectors == selector)
        if selector == 15:
            mask = np.uint64(2**32 - 1)
            out[base[mine]] = ((whole[mine - 1] & mask) << _LONG) | (whole[mine] & mask)
            continue
        for i in range(VALUES[selector]):
            kept = mine[left[mine] > i]
            value = whole[kept] >> np.uint64(i * BITS[selector])
            out[base[kept] + i] = value & np.uint64((1 << int(BITS[selector])) - 1)
    return np.split(out, np.cumsum(lengths)[:-1]) if lengths else []
