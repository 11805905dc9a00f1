"""String subsequence kernel for words, and a support vector machine trained on its Nystroem approximation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stayframe.llm.batches import code_points, concat_ranges, chunk_by_size

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_GAP_BITS = 4
_CHAR_BATCH_SIZE = 2**12
_WORD_BATCH_SIZE = 500
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted kernel that compares words by shared subsequences of the given `lengths`, including word boundaries.

    Each occurrence may skip up to `max_gaps` characters and is weighted by `decay` to the power of the
    number skipped, which makes the kernel robust to insertions and deletions. The kernel is normalised
    so that identical words score 1, and subsequences are hashed into 2**`bits` features.
    """

    lengths: tuple[int, ...] = (3, 5)
    decay: float = 0.8
    max_gaps: int = 2
    bits: int = 21

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised feature vectors as sparse COO arrays (word index, feature id, value), sorted by word."""
        chars = code_points("".join(f" {word} " for word in words))
        padded_lengths = np.array([len(word) + 2 for word in words], np.int64)
        word_keys = np.repeat(
            np.arange(len(words)) << (self.bits + _GAP_BITS), padded_lengths
        )
        remaining = np.repeat(np.cumsum(padded_lengths), padded_lengths) - np.arange(
            len(chars)
        )
        chars = np.append(chars, np.zeros(max(self.lengths) + self.max_gaps, np.uint32))

        # Each gap pattern has one hash per start position. Extend the hashes one character at a time.
        entries, prefix_hashes = [], [(chars[: len(remaining)] * _HASH_MULTIPLIER, 0)]
        for length in range(2, max(self.lengths) + 1):
            prefix_hashes = [
                (
                    (
                        hashes
                        ^ (hashes >> 15)
                        ^ chars[length - 1 + total_gaps :][: len(remaining)]
                    )
                    * _HASH_MULTIPLIER,
                    total_gaps,
                )
                for hashes, gaps in prefix_hashes
                for total_gaps in range(gaps, self.max_gaps + 1)
            ]
            for hashes, gaps in prefix_hashes if length in self.lengths else ():
                entries.append(
                    (word_keys | (hashes >> (32 - self.bits) << _GAP_BITS | gaps))[
                        remaining >= length + gaps
                    ]
                )

        entries = np.sort(np.concatenate(entries))
        group_keys = entries >> _GAP_BITS
        group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        values = np.add.reduceat(
            (self.decay ** np.arange(2**_GAP_BITS))[entries & (2**_GAP_BITS - 1)],
            group_starts,
        )
        word_idx, feature_ids = np.divmod(group_keys[group_starts], 2**self.bits)
        return (
            word_idx,
            feature_ids,
            values / np.sqrt(np.bincount(word_idx, values**2))[word_idx],
        )

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        word_idx, feature_ids, values = self.features(words)
        order = np.argsort(feature_ids)
        word_idx = word_idx[order]
        feature_ids = feature_ids[order]
        values = values[order]
        landmark_idx, landmark_features, landmark_values = self.features(landmarks)
        match_starts = np.searchsorted(feature_ids, landmark_features)
        match_counts = (
            np.searchsorted(feature_ids, landmark_features, "right") - match_starts
        )
        bounds = np.searchsorted(landmark_idx, np.arange(len(landmarks) + 1))
        result = np.zeros((len(words), len(landmarks)))
        for column, landmark_slice in enumerate(map(slice, bounds[:-1], bounds[1:])):
            match_idx = concat_ranges(
                match_starts[landmark_slice], match_counts[landmark_slice]
            )
            products = values[match_idx] * np.repeat(
                landmark_values[landmark_slice], match_counts[landmark_slice]
            )
            result[:, column] = np.bincount(word_idx[match_idx], products, len(words))
        return result


@dataclass(frozen=True)
class KernelMachine:
    """SVM decision function: `bias` plus a weighted sum of the kernel values between a word and the landmarks.

    The weighted sum of the landmark vectors is precomputed as `weights` for the ids in `features`, so
    scoring is linear in word length and independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return decision values: about 1 or more for words similar to the positive examples, else about -1 or less."""
        dense_weights = np.zeros(2**self.kernel.bits, np.float32)
        dense_weights[self.features] = self.weights
        margins = np.full(len(words), self.bias)
        for chunk in chunk_by_size(
            np.array([len(word) + 2 for word in words], np.int64), _CHAR_BATCH_SIZE
        ):
            word_idx, feature_ids, values = self.kernel.features(words[chunk])
            margins[chunk] += np.bincount(
                word_idx, values * dense_weights[feature_ids], chunk.stop - chunk.start
            )
        return margins


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Fit an SVM by minimising half the squared L2 norm plus the squared hinge loss, weighted by `costs`.

    The Nystroem method projects words onto the span of the `landmarks`, where the model is linear.
    The bias is fixed at -1, so a word that is not similar to any landmark lies on the negative margin.
    """
    whitening = _compute_whitening_matrix(kernel.matrix(landmarks, landmarks))
    bias = -1.0
    batches = [
        slice(start, start + _WORD_BATCH_SIZE)
        for start in range(0, len(words), _WORD_BATCH_SIZE)
    ]
    embeddings = np.empty((len(words), whitening.shape[1]), np.float32)
    for batch in batches:
        embeddings[batch] = (
            kernel.matrix(words[batch], landmarks).astype(np.float32) @ whitening
        )

    def compute_hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (embeddings @ weights.astype(np.float32) + bias), 0
        )

    def compute_objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ compute_hinge_losses(weights) ** 2

    weights = np.zeros(embeddings.shape[1])
    for _ in range(_NEWTON_STEPS):
        losses = compute_hinge_losses(weights)
        hessian = np.eye(len(weights))
        for batch in batches:
            active = (embeddings[batch] * np.sqrt(2 * costs[batch, None]))[
                losses[batch] > 0
            ]
            hessian += active.T @ active
        gradient = (
            weights - (2 * costs * labels * losses).astype(np.float32) @ embeddings
        )
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while compute_objective(weights - step) > compute_objective(weights):
            step /= 2
        weights -= step

    landmark_idx, feature_ids, values = kernel.features(landmarks)
    unique_features, inverse = np.unique(feature_ids, return_inverse=True)
    return KernelMachine(
        kernel,
        unique_features,
        np.bincount(inverse, values * (whitening @ weights)[landmark_idx]),
        bias,
    )


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to an orthonormal basis of the landmarks' span."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > 1e-4
    return (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    ).astype(np.float32)
