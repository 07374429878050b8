"""Spherical-cap filters whose directions form random product codes (Becker et al., 2016).

A vector passes a filter if its inner product with the filter's direction is at least the cap
height. After a random rotation the coordinates are split into three blocks, and a direction is any
combination of one codeword per block. The inner product is then a sum of three block scores, so
the matching filters can be enumerated without scanning millions of others.
"""

import math
from collections.abc import Iterator

import numpy as np

from pricelake.llm.arrays import concat_ranges

_NUM_BLOCKS = 3
# Lower-dimensional vectors are embedded in this many dimensions per block, which preserves angles.
_MIN_BLOCK_WIDTH = 22
_SCORES_PER_BATCH = 2**17
_TRIALS, _TRIAL_PAIRS = 32, 128
# Recall of a single code for pairs exactly at the threshold. Filters within a code overlap
# heavily, so many sparse codes need fewer filters in total than a few dense ones.
_RECALL_PER_CODE = 0.2


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit L2 norm without overflow or underflow."""
    scaled = rows / np.abs(rows).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def choose_codebook_size(num_vectors: int) -> int:
    """Choose a codebook size at which each vector collides with about one unrelated vector.

    With 256 codewords per block, about one in 50,000 random pairs shares a filter. That probability
    scales roughly as the codebook size to the power -2.5.
    """
    return math.ceil(256 * max(num_vectors / 50_000, 1) ** 0.4)


def _split_into_blocks(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        rows.reshape(len(rows), _NUM_BLOCKS, -1).transpose(1, 0, 2)
    )


class CapFilters:
    """Cap filters with enough codes that a pair at ``cosine`` is missed with ``miss_probability``.

    The cap height is calibrated on random pairs with that cosine similarity. The random rotation
    makes all pairs at the same angle equivalent, so the height is independent of the data.
    """

    def __init__(
        self, dimension: int, cosine: float, miss_probability: float, block_words: int
    ) -> None:
        rng = np.random.default_rng(dimension)
        width = max(math.ceil(dimension / _NUM_BLOCKS), _MIN_BLOCK_WIDTH)
        num_codes = math.ceil(
            math.log(miss_probability) / math.log(1 - _RECALL_PER_CODE)
        )
        self.dimension = dimension
        self._rotation = np.linalg.qr(
            rng.normal(size=(_NUM_BLOCKS * width, dimension))
        ).Q
        self._words = (
            normalize_rows(rng.normal(size=(_NUM_BLOCKS, block_words, width)))
            / _NUM_BLOCKS**0.5
        )
        # All codes share the codebooks and differ only in coordinate permutation and signs.
        self._orders = np.argsort(rng.random((num_codes, _NUM_BLOCKS * width)), axis=1)
        self._signs = rng.choice([-1.0, 1.0], self._orders.shape)
        heights = [
            _sample_collision_heights(self._words, cosine, rng) for _ in range(_TRIALS)
        ]
        self.height = np.quantile(heights, 1 - _RECALL_PER_CODE)

    def block_scores(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the inner products for each code, indexed by block, vector and codeword."""
        rotated = vectors @ self._rotation.T
        for order, signs in zip(self._orders, self._signs):
            yield _split_into_blocks(rotated[:, order] * signs) @ self._words.transpose(
                0, 2, 1
            )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all filter matches for unit ``vectors``."""
        matches = [
            self._decode(*indexed) for indexed in enumerate(self.block_scores(vectors))
        ]
        rows, filters = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def lists(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the matching filter ids for each unit vector, batching to bound memory use."""
        batch_size = max(_SCORES_PER_BATCH // self._words.shape[1], 1)
        for batch in np.split(vectors, range(batch_size, len(vectors), batch_size)):
            rows, filters = self.passed(batch)
            yield from np.split(
                filters, np.searchsorted(rows, np.arange(1, len(batch)))
            )

    def _decode(
        self, code_id: int, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend prefixes block by block, pruning those that cannot reach the cap height."""
        max_scores = scores.max(axis=2)
        losses = max_scores[..., None] - scores
        margins = max_scores.sum(axis=0) - self.height
        rows, filters, slack = (
            np.arange(len(margins)),
            np.full(len(margins), code_id),
            margins,
        )
        for loss in losses:
            candidate_rows, codewords = np.nonzero(loss <= margins[:, None])
            counts = np.bincount(candidate_rows, minlength=len(margins))[rows]
            selected = codewords[
                concat_ranges(np.searchsorted(candidate_rows, rows), counts)
            ]
            rows, filters, slack = (
                np.repeat(values, counts) for values in (rows, filters, slack)
            )
            filters, slack = (
                filters * loss.shape[1] + selected,
                slack - loss[rows, selected],
            )
            rows, filters, slack = (
                rows[slack >= 0],
                filters[slack >= 0],
                slack[slack >= 0],
            )
        return rows, filters


def _sample_collision_heights(
    codebooks: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the maximum height at which each random pair passes its midpoint's best filter."""
    bases = np.linalg.qr(
        rng.normal(size=(_TRIAL_PAIRS, _NUM_BLOCKS * codebooks.shape[2], 2))
    ).Q
    midpoint = _split_into_blocks(bases[..., 0])
    tangent = _split_into_blocks(bases[..., 1])
    nearest_ids = (midpoint @ codebooks.transpose(0, 2, 1)).argmax(axis=2)
    nearest = np.take_along_axis(codebooks, nearest_ids[..., None], axis=1)
    parallel = (midpoint * nearest).sum(axis=(0, 2))
    orthogonal = (tangent * nearest).sum(axis=(0, 2))
    half_angle = math.acos(cosine) / 2
    return math.cos(half_angle) * parallel - math.sin(half_angle) * np.abs(orthogonal)
