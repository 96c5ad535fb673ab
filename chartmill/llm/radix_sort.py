"""Find repeated windows with a depth-limited, most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

_DIGIT_BYTES = 8


def find_repeated_windows(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the `suffixes` whose first `depth` bytes match a suffix listed earlier in the same bucket.

    `suffixes` are offsets into `data`, grouped by bucket. Each pass sorts and splits every group with a common
    prefix by its next digit, and singleton groups are discarded. Sorting stops at `depth` bytes, so the
    remaining groups are exactly the repeated windows. The sort is stable, so each group starts with its
    first occurrence.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    is_group_start = buckets != np.roll(buckets, 1)
    is_group_start[:1] = True
    for prefix_length in range(0, depth, _DIGIT_BYTES):
        non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[non_singleton]
        is_group_start = is_group_start[non_singleton]
        digits = digits_by_offset[suffixes + prefix_length] >> 8 * max(
            0, prefix_length + _DIGIT_BYTES - depth
        )
        if (out_of_order := ~is_group_start & (digits < np.roll(digits, 1))).any():
            group_ids = np.cumsum(is_group_start)
            indices = np.flatnonzero(
                np.isin(group_ids, group_ids[out_of_order], kind="table")
            )
            order = indices[np.lexsort((digits[indices], group_ids[indices]))]
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
        is_group_start |= digits != np.roll(digits, 1)
    return suffixes[~is_group_start]
