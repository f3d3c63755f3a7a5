"""A word-level support vector machine (SVM) with a gap-weighted subsequence kernel and Nyström approximation.

The kernel measures similarity by the character subsequences two words share, and each skipped character lowers a
subsequence's weight (Lodhi et al., 2002). A word with inserted letters therefore stays similar to the original.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_SKIPPED = 2
GAP_DECAY = 0.6

# Each pattern holds the offsets of a subsequence's remaining characters, relative to its first.
_GAP_PATTERNS = [
    pattern
    for n in SUBSEQUENCE_LENGTHS
    for pattern in combinations(range(1, n + MAX_SKIPPED), n - 1)
]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BATCH_SIZE = 128


def _subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word index, hash code and weight of every subsequence occurrence, one gap pattern at a time.

    Weights are L2-normalized per word.
    """
    padded_lengths = np.fromiter(map(len, words), np.int64) + 2
    code_points = np.frombuffer(
        f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_indices = np.repeat(np.arange(len(words)), padded_lengths)
    remaining_chars = np.cumsum(padded_lengths)[word_indices] - np.arange(
        len(word_indices)
    )
    decays = [GAP_DECAY ** (pattern[-1] - len(pattern)) for pattern in _GAP_PATTERNS]
    norms = np.sqrt(
        sum(
            decay**2 * np.maximum(padded_lengths - pattern[-1], 0)
            for pattern, decay in zip(_GAP_PATTERNS, decays)
        )
    )
    for pattern, decay in zip(_GAP_PATTERNS, decays):
        starts = np.flatnonzero(remaining_chars > pattern[-1])
        codes = code_points[starts]
        for offset in pattern:
            codes = codes * _HASH_MULTIPLIER + code_points[starts + offset]
        match_word_indices = word_indices[starts]
        yield match_word_indices, codes, decay / norms[match_word_indices]


def _known_subsequences(
    words: Sequence[str], known_codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Filter :func:`_subsequences` to ``known_codes``, replacing each code with its index in that array."""
    for word_indices, codes, weights in _subsequences(words):
        code_indices = (
            pc.index_in(codes, value_set=pa.array(known_codes)).fill_null(-1).to_numpy()
        )
        is_known = code_indices >= 0
        yield word_indices[is_known], code_indices[is_known], weights[is_known]


class Landmarks:
    """The landmark words against which the kernel is evaluated."""

    def __init__(self, words: Sequence[str]):
        self.codes = np.unique(
            np.concatenate([codes for _, codes, _ in _subsequences(words)])
        )
        self.weights = np.zeros((len(self.codes), len(words)), np.float32)
        for word_indices, code_indices, weights in _known_subsequences(
            words, self.codes
        ):
            np.add.at(self.weights, (code_indices, word_indices), weights)
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words).astype(float))
        is_significant = eigenvalues > 1e-4 * eigenvalues.max()
        self.whitening = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        blocks = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_indices, code_indices, weights = map(
                np.concatenate, zip(*_known_subsequences(batch, self.codes))
            )
            unique_indices, columns = np.unique(code_indices, return_inverse=True)
            sums = np.bincount(
                word_indices * len(unique_indices) + columns,
                weights,
                len(batch) * len(unique_indices),
            )
            blocks.append(
                sums.reshape(len(batch), len(unique_indices)).astype(np.float32)
                @ self.weights[unique_indices]
            )
        return np.concatenate(blocks)

    def features(self, words: Sequence[str]) -> np.ndarray:
        """Return Nyström feature vectors, whose dot products approximate the kernel (exactly for landmarks)."""
        return self.kernel(words) @ self.whitening


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimise half the squared L2 norm plus the weighted squared hinge loss using Newton's method.

    Labels are +1 or -1. The last element of the result is the bias.
    """
    signed_features = np.column_stack(
        [features, np.ones(len(features), np.float32)]
    ) * labels[:, None].astype(np.float32)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1], np.float32)
    while True:
        is_support_vector = signed_features @ weights < 1
        sqrt_costs = np.sqrt(2 * costs[is_support_vector])
        scaled = signed_features[is_support_vector] * sqrt_costs[:, None]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) + scaled.T @ scaled, sqrt_costs @ scaled
        ).astype(np.float32)
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(10)
            ),
            key=objective,
        )
        if objective(next_weights) >= (1 - 1e-4) * objective(weights):
            return next_weights
        weights = next_weights


@dataclass(frozen=True)
class WordClassifier:
    """A fitted SVM. The sum over landmarks is precomputed as one weight per subsequence, so scoring is linear."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmark_words: Sequence[str],
    ) -> "WordClassifier":
        landmarks = Landmarks(landmark_words)
        coefficients = _fit_svm(landmarks.features(words), labels, costs)
        return cls(
            landmarks.codes,
            landmarks.weights @ (landmarks.whitening @ coefficients[:-1]),
            float(coefficients[-1]),
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value; the class margins are at +1 and -1."""
        scores = np.full(len(words), self.bias)
        for word_indices, code_indices, weights in _known_subsequences(
            words, self.codes
        ):
            scores += np.bincount(
                word_indices, weights * self.weights[code_indices], len(words)
            )
        return scores
