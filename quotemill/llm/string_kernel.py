"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), and a support vector machine on top of it."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm import batches

# Approximate number of letters compared with the landmarks per chunk.
_CHUNK_LETTERS = 8192

# Each feature is packed into one integer sort key: word index, then subsequence hash, then gap count.
_KEY_BITS, _GAP_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their common subsequences of ``length`` letters, counting both word boundaries as letters.

    Each skipped letter multiplies an occurrence's weight by ``decay``, and at most ``max_gaps`` may be skipped. The
    kernel is the cosine similarity of the two weight vectors, raised to the power ``degree``.
    """

    length: int = 3
    decay: float = 0.6
    max_gaps: int = 2
    degree: int = 4

    def __post_init__(self) -> None:
        if not (
            self.length >= 2
            and 0 < self.decay <= 1
            and 0 <= self.max_gaps < 1 << _GAP_BITS
            and self.degree >= 1
        ):
            raise ValueError(
                "need a length from 2, a decay in (0, 1], 0 to 15 gaps and a degree from 1"
            )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        return np.vstack(
            [np.empty((0, len(landmarks)), np.float32), *self.blocks(words, landmarks)]
        )

    def blocks(self, words: pa.Array, landmarks: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row blocks, using an inverted index of the landmarks' subsequences."""
        columns, keys, landmark_weights = self._features(landmarks)
        order = np.argsort(keys)
        index_keys, starts, posting_counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        index_keys = pa.array(index_keys)
        columns = columns[order]
        landmark_weights = landmark_weights[order]
        for start, stop in batches.balanced_ranges(
            pc.binary_length(words), _CHUNK_LETTERS
        ):
            rows, keys, weights = self._features(words[start:stop])
            key_ids = np.asarray(pc.index_in(keys, index_keys).fill_null(-1))
            rows = rows[key_ids >= 0]
            weights = weights[key_ids >= 0]
            key_ids = key_ids[key_ids >= 0]
            postings = batches.run_indices(
                starts[key_ids], repeats := posting_counts[key_ids]
            )
            cells = np.repeat(rows * len(landmarks), repeats) + columns[postings]
            cosines = np.bincount(
                cells,
                np.repeat(weights, repeats) * landmark_weights[postings],
                (stop - start) * len(landmarks),
            )
            block = cosines = cosines.astype(np.float32).reshape(
                stop - start, len(landmarks)
            )
            for _ in range(1, self.degree):
                block = block * cosines
            yield block

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and weight of each distinct subsequence. Weights are L2-normalised per word."""
        padded = "".join(f" {word} " for word in batches.python_strings(words))
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        word_ids = batches.offsets_to_run_ids(
            batches.lengths_to_offsets(np.asarray(pc.utf8_length(words)) + 2)
        ).astype(np.uint64)
        hashes = [
            batches.hash_integers(code_points << 8 | pos) >> 64 - _KEY_BITS << _GAP_BITS
            for pos in range(self.length)
        ]
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            count = max(len(code_points) - offsets[-1], 0)
            packed = (
                word_ids[:count] << _KEY_BITS + _GAP_BITS
                | hashes[0][:count]
                | offsets[-1] - len(offsets)
            )
            for offset, position_hashes in zip(offsets, hashes[1:], strict=True):
                packed ^= position_hashes[offset : offset + count]
            occurrences.append(packed[word_ids[:count] == word_ids[offsets[-1] :]])

        packed = np.sort(np.concatenate(occurrences)).view(np.int64)
        is_new = np.diff(packed >> _GAP_BITS, prepend=-1) != 0
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.bincount(np.cumsum(is_new) - 1, decays[packed & len(decays) - 1])
        features = packed[is_new] >> _GAP_BITS
        rows = features >> _KEY_BITS
        return (
            rows,
            features & (1 << _KEY_BITS) - 1,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        )


def nystrom_map(gram: np.ndarray) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by the finite Newton method, and return its weights and bias."""
    signs = np.where(is_positive, 1, -1).astype(features.dtype)[:, None]
    signed_features = np.hstack([features * signs, signs])
    weights = np.zeros(signed_features.shape[1], features.dtype)

    def objective(coef: np.ndarray) -> float:
        return float(
            coef @ coef
            + cost
            * np.square(
                np.maximum(1 - signed_features @ coef, 0), dtype=np.float64
            ).sum()
        )

    while True:
        support = signed_features[signed_features @ weights < 1]
        target = np.linalg.solve(
            np.eye(len(weights)) / cost + support.T @ support, support.sum(axis=0)
        )
        best = min(
            (
                weights + (target.astype(weights.dtype) - weights) / 2**halvings
                for halvings in range(8)
            ),
            key=objective,
        )
        if objective(best) >= objective(weights) * (1 - 1e-4):
            return weights[:-1], float(weights[-1])
        weights = best
