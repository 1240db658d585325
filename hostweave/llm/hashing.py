"""Vectorised hash functions for integers and substrings."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, which is a bijection for any fixed seed."""
    state = (
        values.astype(np.uint64)
        + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def sliding_uint64(text: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the text."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))


def substring_hashes(
    byte_windows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute 64-bit hashes of fixed-length substrings from the output of ``sliding_uint64``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = (
            hashes
            ^ hashes >> 29
            ^ byte_windows[starts + offset] << 8 * max(offset + 8 - length, 0)
        ) * GOLDEN_GAMMA
    return hashes ^ hashes >> 29


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
