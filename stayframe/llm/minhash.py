"""Word shingling and MinHash sketches, using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHasher:
    """MinHash LSH over shingles of `shingle_words` words, with `bands` bands of `band_rows` bins each.

    Two sets with Jaccard similarity s collide in at least one band with probability
    1 - (1 - s ** band_rows) ** bands. With the defaults, the false negative rate is about 5e-6 at a
    similarity of 0.75 and 5e-8 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text.

        The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        `shingle_words` words produces a single shingle, and a text with no words produces none.
        """
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(words):
            return words
        hashes = np.sort(
            _mix_hashes(
                np.correlate(
                    words, self._weights[: min(self.shingle_words, len(words))]
                )
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set: the minimum hash in each equal-width bin.

        Each empty bin is densified with the value of the first non-empty bin in its fixed random probe order.
        """
        min_indices = np.searchsorted(shingles, self._bin_starts)
        is_filled = np.append(min_indices[1:], len(shingles)) > min_indices
        empty = np.flatnonzero(~is_filled)
        min_indices[empty] = min_indices[
            self._probes[empty, is_filled[self._probes[empty]].argmax(axis=1)]
        ]
        return shingles[min_indices]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the signature, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        weighted = _mix_hashes(self.signature(shingles) * self._weights[-self._bins :])
        return weighted.reshape(self.bands, self.band_rows).sum(axis=1)

    @property
    def _bins(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _weights(self) -> np.ndarray:
        """Random odd multipliers: one per word position in a shingle, followed by one per bin."""
        return self._random(self.shingle_words + self._bins) | np.uint64(1)

    @cached_property
    def _bin_starts(self) -> np.ndarray:
        return np.array([i * 2**64 // self._bins for i in range(self._bins)], np.uint64)

    @cached_property
    def _probes(self) -> np.ndarray:
        return (
            self._random(self._bins**2).reshape(self._bins, self._bins).argsort(axis=1)
        )

    def _random(self, count: int) -> np.ndarray:
        return np.array(
            [xxhash.xxh3_64_intdigest(b"%d" % i, self.seed) for i in range(count)],
            np.uint64,
        )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
