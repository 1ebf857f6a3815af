"""Bin packing within one partition: best-fit decreasing, and lower bounds to assess its result."""

from collections import defaultdict

import numpy as np

from playmart.llm.arrays import sizes_to_offsets

NUM_DUAL_FEASIBLE_FUNCTIONS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id. Items go longest first to the fullest bin with room, or a new one."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit n is set if some bin has exactly n units of free space.
    assignments, num_bins = [], 0
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms lengths so that items that fit in one bin still do. The sum
    of the transformed lengths therefore bounds the bin count. This is the tightest such bound over
    the two families of Fekete and Schepers (Mathematical Programming 91, 2001).
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)

    # Items below a threshold count as zero; items above capacity - threshold count as a full bin.
    lower_thresholds = np.arange(capacity // 2 + 1)
    upper_thresholds = capacity - lower_thresholds + 1
    count_below = sizes_to_offsets(counts)
    length_below = sizes_to_offsets(counts * sizes)
    full_bins = count_below[-1] - count_below[upper_thresholds]
    bound = int(
        (
            full_bins
            - (length_below[lower_thresholds] - length_below[upper_thresholds])
            // capacity
        ).max()
    )

    # Round each length down to multiples of 1 / (k + 1) of a bin, and count each multiple as 1 / k.
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotients, remainders = np.divmod(sizes * (k + 1), capacity)
        transformed_sizes = np.where(remainders == 0, sizes * k, quotients * capacity)
        bound = max(bound, -(-int(counts @ transformed_sizes) // (k * capacity)))
    return bound
