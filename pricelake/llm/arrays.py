"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The UTF-8 bytes of one text after the other, empty for a null."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def split_words(text: bytes) -> list[bytes]:
    """The runs between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences after one more item is appended to each."""
    mixed = (sequences + items) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def is_new(ordered: np.ndarray) -> np.ndarray:
    """Marks the values that differ from the one before them."""
    marks = np.ones(len(ordered), bool)
    marks[1:] = ordered[1:] != ordered[:-1]
    return marks


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after the other."""
    borders = sizes_to_offsets(sizes)
    return np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that exceed ``limit`` in size by at most one row."""
    cuts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(sizes)])


def merge_labels(labels: np.ndarray, one: int, others: np.ndarray) -> None:
    """Give the least of their labels to all rows that are labelled like ``one`` or ``others``."""
    joining = labels[others][labels[others] != labels[one]]
    if len(joining):
        labels[np.isin(labels, joining) | (labels == labels[one])] = min(
            joining.min(), labels[one]
        )


class PackedSets:
    """Many sets of small non-negative integers, stored one after the other."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self._elements = elements
        self._borders = sizes_to_offsets(sizes)
        self._marked = np.zeros(elements.max(initial=0) + 1, bool)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements set ``one`` shares with each of ``others``, none of them empty."""
        own = self._elements[self._borders[one] : self._borders[one + 1]]
        sizes = self.sizes[others]
        self._marked[own] = True
        shared = self._marked[
            self._elements[concat_ranges(self._borders[others], sizes)]
        ]
        self._marked[own] = False
        return np.add.reduceat(shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64)

    @cached_property
    def _commonest(self) -> np.ndarray:
        """For each set, a bit for each of the 63 commonest elements that it has."""
        ranks = np.argsort(np.argsort(-np.bincount(self._elements)))[self._elements]
        bits = np.where(ranks < 63, 1 << np.minimum(ranks, 62), 0)
        return np.bitwise_or.reduceat(bits, self._borders[:-1])

    def meets(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether the ``overlaps`` are above 0, which is quick to tell within a crowd."""
        met = self._commonest[others] & self._commonest[one] != 0
        if not met.all():
            met[~met] = self.overlaps(one, others[~met]) > 0
        return met
