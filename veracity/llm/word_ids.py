"""Token ids of whole texts from ids of their distinct words.

Natural text repeats its words. Where a tokenizer never joins characters across
white space, a text's ids are those of its words in turn. A batch of texts is
split into words at once, each distinct word is encoded once, and the ids of
all texts are gathered from these. Nothing is kept from one batch to the next,
so memory depends on the size of a batch only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4


def give_back_memory() -> None:
    """Return what past batches took to the system, since workers stay for later tasks and other stages."""
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of ``texts`` of about ``size`` bytes, with the number of texts before each."""
    texts = texts.cast(pa.large_string()).fill_null("")
    reached = np.cumsum(pc.binary_length(texts)) // size
    cuts = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            # A copy without the bytes of the other texts.
            yield start, pa.concat_arrays([texts[start:end], pa.array([], pa.large_string())])


def concatenated(lists: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``lists`` in turn, and the number of ids of each."""
    lists = [np.asarray(ids, np.uint32) for ids in lists]
    return np.concatenate([np.zeros(0, np.uint32), *lists]), np.array([len(ids) for ids in lists], np.int64)


def gathered(ids: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` (``counts`` ids each) that ``wanted`` numbers, one after another."""
    sizes = counts[wanted]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    places = np.int32 if max(total, len(ids)) < 1 << 31 else np.int64
    shift = ((np.cumsum(counts) - counts)[wanted] - (ends - sizes)).astype(places)
    return ids[np.repeat(shift, sizes) + np.arange(total, dtype=places)]


class Words:
    """The words of some texts: ``distinct`` ones, and ``numbers`` of those that follow each other.

    Texts are split at ``blank``, or at runs of any white space without it.
    Empty words can occur.
    """

    def __init__(self, texts: pa.Array, blank: str | None = None):
        parts = pc.split_pattern(texts, blank) if blank else pc.utf8_split_whitespace(texts)
        coded = parts.flatten().dictionary_encode()
        self.distinct: pa.Array = coded.dictionary
        self.numbers = coded.indices.to_numpy()
        self._ends = parts.offsets.to_numpy() - parts.offsets[0].as_py() if len(parts) else np.zeros(1, int)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of ``values``, which has one number per distinct word."""
        return np.diff(np.concatenate(([0], np.cumsum(values[self.numbers], dtype=np.int64)))[self._ends])

    def ids(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and their number in each, from those of the distinct words."""
        return gathered(ids, counts, self.numbers), self.per_text(counts)


def in_groups(texts: pa.Array, marks: pa.Array) -> Iterator[tuple[bool, pa.Array]]:
    """Neighbouring texts that have the same mark, with that mark."""
    marks = np.asarray(marks, bool)
    cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield bool(marks[start]), texts[start:end]
