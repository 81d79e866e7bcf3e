"""MinHash signatures (Broder, 1997), whose match rate estimates the Jaccard similarity of sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lectern.llm.arrays import GOLDEN_GAMMA, mix64


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute ``num_perm`` MinHash values per segment of hashes. Segments must be non-empty."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, num_perm + 1)).astype(np.uint32) | 1
    signatures = np.empty((num_perm, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(signatures, multipliers):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[:-1], out=row
        )
    return signatures.T


class LshBanding(NamedTuple):
    """LSH parameters: two sets collide if all ``rows`` values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_bands: int = 10) -> LshBanding:
        """Choose the banding that meets ``recall`` at ``threshold`` with fewest false positives.

        Each band adds one shuffled row per set, so ``max_bands`` is exceeded only if even
        single-value bands cannot reach ``recall`` within that limit.
        """
        if not 0 < threshold <= 1 or not 0 < recall < 1:
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        candidates = [
            cls(required_trials(threshold**rows, recall), rows) for rows in range(1, 17)
        ]
        feasible = [
            banding for banding in candidates if banding.bands <= max_bands
        ] or candidates[:1]
        similarities = np.linspace(0, threshold, 101)
        return min(
            feasible, key=lambda banding: banding.collision_chance(similarities).sum()
        )

    def collision_chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signed bucket key per segment and band."""
        signatures = minhash_signatures(hashes, offsets, self.bands * self.rows)
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)


def required_trials(probability: float, recall: float) -> int:
    """Return the number of independent trials needed for P(at least one success) >= ``recall``."""
    return (
        1
        if probability >= recall
        else int(np.ceil(np.log1p(-recall) / np.log1p(-probability)))
    )
