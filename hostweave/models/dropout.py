"""Deterministic, hash-based dropout, so that task retries and replicas of a host use the same mask."""

import zlib
from dataclasses import dataclass

import numpy as np

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _mix64(words: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(31))


@dataclass(frozen=True)
class Dropout:
    rate: float = 0.0
    seed: int = 0
    epoch: int = 0

    def factors(
        self, site: str, values: np.ndarray, *ids: np.ndarray
    ) -> np.ndarray | float:
        """Return the inverted dropout mask for ``values``, with each row seeded by its ``ids``.

        Each entry is either 0 or ``1 / (1 - rate)``, which preserves the expected value.
        """
        if not self.rate:
            return 1.0
        keys = np.full(
            len(values),
            zlib.crc32(f"{self.seed}/{self.epoch}/{site}".encode()),
            np.uint64,
        )
        for id_column in ids:
            keys = _mix64(keys * _GOLDEN_GAMMA + id_column.astype(np.uint64))
        hashes = _mix64(
            keys[:, None]
            + np.arange(1, (values.shape[1] + 3) // 4 + 1, dtype=np.uint64)
            * _GOLDEN_GAMMA
        )
        keep_mask = hashes.view(np.uint16)[:, : values.shape[1]] >= int(
            self.rate * 2**16
        )
        return keep_mask * values.dtype.type(1 / (1 - self.rate))
