"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values it holds and how wide each
is: 60 of 1 bit, 30 of 2 bits, and so on to one of 60 bits. A larger value
escapes into two words of selector 0 with 32 bits each. Blocks of values start
at word boundaries, so any block decodes on its own, and all words with the
same selector unpack in one vector operation.
"""

from __future__ import annotations

import numpy as np

# Values per word and bits per value, for selectors 1 to 14; selector 0 marks an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([32, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD = 60


def _selectors(values: np.ndarray, block: np.ndarray) -> np.ndarray:
    """For a word that begins at each value, the selector that holds most values; 0 for an escape."""
    # Level n fits the width of selector n + 1. Blocks are kept apart by values that fit any word.
    level = np.zeros(len(values), np.uint8)
    small = values.astype(np.uint32) if int(values.max()) >> 32 == 0 else values
    for width in WIDTHS[1:].tolist():
        if int(small.max()) >> width:
            level += small >= small.dtype.type(1 << width)
    place = np.arange(len(values)) + COUNTS.max() * block
    spaced = np.zeros(place[-1] + 1 + COUNTS.max(), np.uint8)
    spaced[place] = level
    # The highest level among the next 1, 2, 4, ... values gives that among any number of them.
    highest = [spaced]
    while 2 << len(highest) - 1 <= COUNTS.max():
        step = 1 << len(highest) - 1
        highest.append(np.maximum(highest[-1][:-step], highest[-1][step:]))
    found = np.full(place[-1] + 1, len(COUNTS) - 1, np.uint8)
    for s in range(len(COUNTS) - 2, 0, -1):
        power = int(COUNTS[s]).bit_length() - 1
        rest = int(COUNTS[s]) - (1 << power)
        window = np.maximum(highest[power][: len(found)], highest[power][rest : rest + len(found)])
        found[window < s] = s
    chosen = found[place].astype(np.int64)
    chosen[level == len(COUNTS) - 1] = 0
    return chosen


def pack(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive blocks of ``lengths`` values; returns the words and the number of words of each block."""
    values = np.asarray(values, np.uint64)
    ends = np.cumsum(lengths)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(len(lengths), np.int64)
    block_end = np.repeat(ends, lengths)
    selector = _selectors(values, np.repeat(np.arange(len(ends)), lengths))
    steps = np.minimum(COUNTS[selector], block_end - np.arange(len(values))).tolist()
    starts, at, end = [], 0, len(steps)
    add = starts.append
    while at < end:
        add(at)
        at += steps[at]
    starts = np.array(starts)
    padded = np.concatenate((values, np.zeros(COUNTS.max(), np.uint64)))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(PAYLOAD)
    held = np.minimum(COUNTS[chosen], block_end[starts] - starts)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for j in range(COUNTS[s]):
            inside = rows[held[rows] > j]
            part = padded[starts[inside] + j] if s else padded[starts[inside]] & np.uint64(0xFFFFFFFF)
            words[inside] |= part << np.uint64(j * WIDTHS[s])
    per_start = np.where(chosen == 0, 2, 1)
    if (chosen == 0).any():
        words = np.repeat(words, per_start)
        second = (np.cumsum(per_start) - 1)[chosen == 0]
        words[second] = values[starts[chosen == 0]] >> np.uint64(32)
    word_ends = np.concatenate(([0], np.cumsum(per_start)))[np.searchsorted(starts, ends)]
    return words, np.diff(word_ends, prepend=0)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All values of ``words``, padding included, and where each word's first value stands."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    counts = COUNTS[selector]
    escapes = np.flatnonzero(selector == 0)
    counts[escapes[1::2]] = 0
    first = np.concatenate(([0], np.cumsum(counts)))
    values = np.zeros(first[-1], np.uint64)
    for s in np.unique(selector):
        if s:
            rows = np.flatnonzero(selector == s)
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for j in range(COUNTS[s]):
                values[first[rows] + j] = words[rows] >> np.uint64(j * WIDTHS[s]) & mask
    values[first[escapes[::2]]] = words[escapes[::2]] | words[escapes[1::2]] << np.uint64(32)
    return values, first
