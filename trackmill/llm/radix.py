"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from trackmill.llm import arrays


def find_duplicate_windows(
    content: np.ndarray, starts: np.ndarray, depth_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts`` whose window of ``depth_limit`` bytes also occurs at another start.

    The result is a ragged array with one group per duplicated window, in sorted order. Each pass
    sorts the remaining tied groups by their next digit and drops suffixes that become unique.
    """
    padded = np.append(content, np.zeros(8, np.uint8))
    windows_u64 = np.ndarray(len(content), ">u8", padded, strides=(1,)).astype(
        np.uint64
    )
    is_group_start = np.arange(len(starts)) == 0
    depth = 0
    while depth < depth_limit and len(starts):
        keys = np.cumsum(is_group_start, dtype=np.uint64)
        # Use as many bytes per digit as fit in a 64-bit key alongside the group id and the index.
        index_bits = len(starts).bit_length()
        digit_bytes = min(
            (64 - int(keys[-1]).bit_length() - index_bits) // 8, depth_limit - depth
        )
        if digit_bytes < 1:
            raise ValueError(f"{len(starts)} suffixes are too many for one sort")
        keys <<= 8 * digit_bytes
        keys |= windows_u64[depth:][starts] >> (64 - 8 * digit_bytes)
        if (keys[1:] < keys[:-1]).any():
            keys <<= index_bits
            keys |= np.arange(len(keys), dtype=np.uint64)
            keys.sort()
            starts = starts[(keys & ((1 << index_bits) - 1)).view(np.int64)]
            keys >>= index_bits
        is_group_start = arrays.run_start_mask(keys)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
        depth += digit_bytes
    return starts, arrays.run_offsets(is_group_start)
