"""MinHash signatures of word shingles, with sequential Bayesian pruning of candidate pairs."""

import math
from bisect import bisect_right

import numpy as np
import pandas as pd

from pricelake.llm.arrays import (
    PackedSets,
    sizes_to_offsets,
    extend_hashes,
    hash_words,
    concat_ranges,
)

SIGNATURE_HASHES = 256
BATCH_HASHES = 32

_SHINGLES_PER_BATCH = 256


def _pad_words(words: list[bytes], width: int) -> list[bytes]:
    """Pad a non-empty text shorter than ``width`` with empty words to form a single shingle."""
    return words + [b""] * (width - len(words)) if 0 < len(words) < width else words


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's shingles."""
    word_hashes = hash_words(_pad_words(words, width))
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = extend_hashes(shingles, word_hashes[offset : offset + len(shingles)])
    return pd.unique(shingles)


def exact_shingle_sets(texts: list[list[bytes]], width: int) -> PackedSets:
    """Return the shingle sets of non-empty texts, dictionary-encoded to avoid hash collisions."""
    texts = [_pad_words(words, width) for words in texts]
    lengths = np.array([len(words) for words in texts])
    codes, vocabulary = pd.factorize(
        np.array([word for words in texts for word in words], object)
    )
    counts = lengths - width + 1
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    shingle_ids = np.zeros(len(starts), np.int64)
    for offset in range(width):
        shingle_ids = pd.factorize(
            shingle_ids * len(vocabulary) + codes[starts + offset]
        )[0]
    composite_keys = pd.unique(
        np.repeat(np.arange(len(texts)), counts) * len(starts) + shingle_ids
    )
    return PackedSets(
        composite_keys % len(starts), np.bincount(composite_keys // len(starts))
    )


def posterior_at_least(similarity: float, matches: int, num_hashes: int) -> float:
    """Return P(Jaccard >= ``similarity``) given ``matches`` equal hashes out of ``num_hashes``.

    Assumes a uniform prior, giving a beta posterior whose tail is a finite binomial sum.
    """
    trials = num_hashes + 1
    return sum(
        math.comb(trials, k) * similarity**k * (1 - similarity) ** (trials - k)
        for k in range(matches + 1)
    )


def _min_matches(threshold: float, num_hashes: int, bound: float) -> int:
    """Return the minimum match count at which P(Jaccard >= ``threshold``) exceeds ``bound``."""
    return bisect_right(
        range(num_hashes),
        bound,
        key=lambda matches: posterior_at_least(threshold, matches, num_hashes),
    )


def _choose_banding(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return the most selective LSH (bands, rows) within ``miss_probability`` at the threshold."""
    for rows in range(BATCH_HASHES, 0, -1):
        for bands in range(1, SIGNATURE_HASHES // rows + 1):
            if (1 - threshold**rows) ** bands <= miss_probability:
                return bands, rows
    raise ValueError("The threshold is too low for this miss probability.")


class MinHashScheme:
    """Hash functions, LSH bands and pruning bounds for a given Jaccard threshold.

    The false negative rate for pairs exactly at the threshold is at most ``miss_probability``,
    budgeted equally between banding and pruning. It is much lower for more similar pairs.
    """

    def __init__(
        self, threshold: float, miss_probability: float, seed: int = 0
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )
        self.bands, self.rows = _choose_banding(threshold, miss_probability / 2)
        rng = np.random.default_rng(seed)
        self._multipliers = rng.integers(
            0, 2**32, SIGNATURE_HASHES, np.uint32
        ) | np.uint32(1)
        prefix_lengths = range(BATCH_HASHES, SIGNATURE_HASHES + 1, BATCH_HASHES)
        # Pruning at posterior p drops a pair at the threshold with probability at most
        # p / (1 - threshold).
        bound = miss_probability / 2 / len(prefix_lengths) * (1 - threshold)
        self.least_matches = [
            _min_matches(threshold, length, bound) for length in prefix_lengths
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: the minimum of each hash function over the shingles."""
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(SIGNATURE_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
            permuted = (
                odd_hashes[start : start + _SHINGLES_PER_BATCH, None]
                * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.rows):
            keys = extend_hashes(
                keys, signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def survivors(
        self, signatures: np.ndarray, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose similarity to row ``query_idx`` may meet the threshold.

        Signatures are compared in batches, and a pair is pruned as soon as its posterior is at or
        below the bound (Satuluri and Parthasarathy, 2012).
        """
        matches = np.zeros(len(candidates), np.int64)
        for batch_idx, min_matches in enumerate(self.least_matches):
            if not len(candidates):
                break
            batch = signatures[
                :, batch_idx * BATCH_HASHES : (batch_idx + 1) * BATCH_HASHES
            ]
            matches += (batch[candidates] == batch[query_idx]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates
