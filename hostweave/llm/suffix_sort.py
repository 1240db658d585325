"""Sort suffixes using merge sort with logarithmic-time comparisons.

Polynomial hashes are precomputed for every prefix of each suffix. A binary search over them finds the longest common
prefix (LCP) of two suffixes, and the next symbol determines their order. Because hashes can collide, the final order is
verified against the symbols and recomputed with a different base if it is wrong.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from hostweave.llm.hashing import splitmix64


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of each group of rows, and each entry's LCP length with its predecessor.

    ``suffixes`` has one row of symbols per suffix, and ``group_offsets`` gives the group boundaries. The first entry of
    each group has an LCP length of -1.
    """
    width = suffixes.shape[1]
    has_predecessor = np.ones(len(suffixes), bool)
    has_predecessor[group_offsets[:-1]] = False
    positions = np.flatnonzero(has_predecessor)
    for base in bases or (
        splitmix64(np.array([attempt])).item() | 1 for attempt in count()
    ):
        hashes = np.zeros((len(suffixes), width + 1), np.uint64)
        np.cumsum(
            suffixes * np.cumprod(np.full(width, base, np.uint64)),
            axis=1,
            out=hashes[:, 1:],
        )
        order = _merge_sort(suffixes, hashes, group_offsets)
        lcp = np.full(len(order), -1)
        lcp[positions] = _longest_common_extension(
            hashes, order[positions - 1], order[positions]
        )
        if _is_valid_suffix_order(
            suffixes[order[positions - 1]], suffixes[order[positions]], lcp[positions]
        ):
            return order, lcp
    raise ValueError("The hashes collide under every given base")


def _longest_common_extension(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    width = hashes.shape[1] - 1
    flat_hashes = hashes.ravel()
    left, right, lcp = (
        left * (width + 1),
        right * (width + 1),
        np.zeros(len(left), np.int64),
    )
    for bit in reversed(range(width.bit_length())):
        candidate_lcp = np.minimum(lcp + (1 << bit), width)
        lcp = np.where(
            flat_hashes[left + candidate_lcp] == flat_hashes[right + candidate_lcp],
            candidate_lcp,
            lcp,
        )
    return lcp


def _merge_sort(
    suffixes: np.ndarray, hashes: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    """Merge sort all groups at once, bottom-up, inserting each right-run entry into the left run by binary search."""
    order = np.arange(len(suffixes))
    group_sizes = np.diff(group_offsets)
    index_in_group = order - np.repeat(group_offsets[:-1], group_sizes)
    for level in range(int(group_sizes.max() - 1).bit_length()):
        run_length = 1 << level
        right_positions = np.flatnonzero(index_in_group & run_length)
        right_rows = order[right_positions]
        left_start = right_positions - index_in_group[right_positions] % (
            2 * run_length
        )
        insert_offsets = np.zeros(len(right_positions), np.int64)
        for step in (*(1 << bit for bit in reversed(range(level))), 1):
            left_rows = order[left_start + insert_offsets + step - 1]
            symbol_index = np.minimum(
                _longest_common_extension(hashes, left_rows, right_rows),
                suffixes.shape[1] - 1,
            )
            insert_offsets += step * (
                suffixes[left_rows, symbol_index] <= suffixes[right_rows, symbol_index]
            )
        # Preserve the order within each run so that positions stay distinct even if a hash collision breaks the search.
        insert_offsets = np.maximum.accumulate(left_start + insert_offsets) - left_start
        is_left = np.ones(len(order), bool)
        is_left[right_positions - run_length + insert_offsets] = False
        order[is_left], order[~is_left] = (
            order[index_in_group & run_length == 0],
            right_rows,
        )
    return order


def _is_valid_suffix_order(
    previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
) -> bool:
    is_mismatch = previous != current
    rows = np.arange(len(is_mismatch))
    first_mismatch = is_mismatch.argmax(axis=1)
    actual_lcp = np.where(
        is_mismatch[rows, first_mismatch], first_mismatch, is_mismatch.shape[1]
    )
    return np.array_equal(actual_lcp, lcp) and bool(
        (previous[rows, first_mismatch] <= current[rows, first_mismatch]).all()
    )
