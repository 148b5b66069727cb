"""Bitmap filter: an exact upper bound on set similarity (Sandes, Teodoro and Melo, 2020).

Each element of a set flips one bit of a fixed-size bitmap. Shared elements flip the same bits in
both bitmaps, so their Hamming distance is a lower bound on the size of the symmetric difference.
The bound is tight when few elements differ, and the filter has no false negatives.
"""

import numpy as np
import pyarrow as pa

_PARITY_BITS = 1024


def compute_parities(sets: list[np.ndarray]) -> pa.Array:
    """Return the packed parity bitmap for each set of 64-bit hashes."""
    flip_counts = (
        np.bincount((hashes % _PARITY_BITS).astype(np.intp), minlength=_PARITY_BITS)
        for hashes in sets
    )
    return pa.array(
        (np.packbits(counts & 1).tobytes() for counts in flip_counts), pa.binary()
    )


def may_reach_threshold(
    threshold: float, left: np.ndarray, right: np.ndarray, summed_sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the parity bitmap pairs whose sets could reach similarity `threshold`."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
    # Compare twice the intersection with twice the union, adding one as a rounding margin.
    return summed_sizes - hamming_distance + 1 > threshold * (
        summed_sizes + hamming_distance
    )
