"""Subword segmentation lattices and the forward-backward algorithm over them."""

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from pricelake.llm.arrays import sizes_to_offsets

_WORD_END = b"\n"


class Vocabulary:
    """A byte-level subword vocabulary. Single-byte pieces ensure any word can be segmented."""

    def __init__(self, pieces: list[bytes]) -> None:
        single_bytes = (bytes([value]) for value in range(256))
        self.pieces = sorted(
            {p for p in (*pieces, *single_bytes) if p and _WORD_END not in p}
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a tiktoken rank file with one Base64-encoded piece per line."""
        with open(path, "rb") as rank_file:
            return cls(
                [
                    base64.b64decode(line.split()[0])
                    for line in rank_file
                    if line.strip()
                ]
            )

    def digest(self) -> str:
        """Return the SHA-256 of the pieces, used to check compatibility with a stored model."""
        return hashlib.sha256(_WORD_END.join(self.pieces)).hexdigest()

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The (parent, byte) transition into each non-root node, and each node's piece ID or -1."""
        nodes, transitions = {b"": 0}, []
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(nodes)
                    transitions.append(
                        nodes[piece[: length - 1]] * 256 + piece[length - 1]
                    )
        piece_ids = np.full(len(nodes), -1)
        piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(len(self.pieces))
        return pd.Index(transitions), piece_ids

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, ends, piece IDs) for pieces matching at ``starts``, grouped by length."""
        transitions, piece_ids = self._trie
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = transitions.get_indexer(nodes * 256 + data[starts + length]) + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            matched = np.flatnonzero(piece_ids[nodes] >= 0)
            yield starts[matched], starts[matched] + length, piece_ids[nodes[matched]]


class Lattice:
    """A segmentation lattice for a batch of words, each prefixed with a space as in running text.

    Nodes are byte offsets and edges are pieces. Edges are stored in groups with at most one edge
    per word, ordered by start offset within the word.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary) -> None:
        data = np.frombuffer(
            b"".join(b" " + word + _WORD_END for word in words), np.uint8
        )
        offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 2
        )
        self._nodes = len(data)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._edges = []
        starts = self._firsts
        while len(starts):
            self._edges.extend(vocabulary.matches(data, starts))
            starts = starts[data[starts + 1] != _WORD_END[0]] + 1

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self._nodes, -np.inf)
        log_alpha[self._firsts] = 0
        for starts, ends, pieces in self._edges:
            log_alpha[ends] = np.logaddexp(
                log_alpha[ends], log_alpha[starts] + log_probs[pieces]
            )
        return log_alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probs)[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, word_freqs: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts using forward-backward, weighted by ``word_freqs``."""
        log_alpha = self._forward(log_probs)
        log_beta = np.full(self._nodes, -np.inf)
        log_beta[self._lasts] = np.log(word_freqs) - log_alpha[self._lasts]
        counts = np.zeros(len(log_probs))
        for starts, ends, pieces in reversed(self._edges):
            suffix_scores = log_probs[pieces] + log_beta[ends]
            log_beta[starts] = np.logaddexp(log_beta[starts], suffix_scores)
            np.add.at(counts, pieces, np.exp(log_alpha[starts] + suffix_scores))
        return counts
