"""Per-partition bin packing: best-fit decreasing, and a lower bound to check its optimality."""

from bisect import bisect_left, insort

import numpy as np

_N_CUTOFFS = 513
_N_STEP_FUNCTIONS = 12


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    n_bins = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for item, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms lengths so that any items that fit in a bin still fit, so
    the transformed total also gives a bound. This uses integer arithmetic to find the best bound
    over the two families of Fekete and Schepers (2001) and their compositions: threshold functions,
    which drop short items and round up long ones, and step functions, which round to bin fractions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    steps = np.arange(1, _N_STEP_FUNCTIONS + 1)[:, None]
    best_bound = 0
    for cutoff in np.unique(np.linspace(0, capacity // 2, _N_CUTOFFS).astype(np.int64)):
        thresholded = np.where(
            sizes > capacity - cutoff, capacity, sizes * (sizes >= cutoff)
        )
        quotient, remainder = np.divmod(thresholded * (steps + 1), capacity)
        rounded_sizes = np.where(
            remainder == 0, thresholded * steps, quotient * capacity
        )
        step_bounds = -(-(rounded_sizes @ counts) // (steps.ravel() * capacity))
        best_bound = max(
            best_bound, -(-(thresholded @ counts) // capacity), step_bounds.max()
        )
    return int(best_bound)
