"""Bit-sliced Hamming comparison of 64-bit fingerprints, 64 per machine operation.

Each block of 64 fingerprints is transposed into 64 words, one per bit position. A query scans these
bit planes and accumulates mismatches in 64 bit-sliced counters. Unrelated fingerprints exceed the
radius within a few planes, so their block is pruned early.
"""

import numpy as np

from cohortlens.llm.arrays import sizes_to_run_ids, concat_ranges
from cohortlens.llm.succinct import LOW_BITS, pack_bits

_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    planes = [pack_bits((fingerprints >> bit) & 1 == 1) for bit in range(64)]
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < stops, (stops - 1) // 64 - starts // 64 + 1, 0)
    query, block = sizes_to_run_ids(block_counts), concat_ranges(
        starts // 64, block_counts
    )
    low, high = (np.clip(bound[query] - 64 * block, 0, 64) for bound in (starts, stops))
    active = LOW_BITS[high] & ~LOW_BITS[low]

    # Bias the counters so they overflow on the first mismatch beyond the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(query), LOW_BITS[64 * (bias >> j & 1)]) for j in range(counter_bits)
    ]

    def get_mismatch_mask(bit: int) -> np.ndarray:
        return planes[bit][block] ^ LOW_BITS[64 * ((fingerprints[query] >> bit) & 1)]

    for bit in range(0, 64, 2):
        even_mask = get_mismatch_mask(bit)
        odd_mask = get_mismatch_mask(bit + 1)
        carry = (even_mask & odd_mask) | (counters[0] & (even_mask ^ odd_mask))
        counters[0] ^= even_mask ^ odd_mask
        for j in range(1, counter_bits):
            counters[j], carry = counters[j] ^ carry, counters[j] & carry
        active &= ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            idx = np.flatnonzero(active)
            query, block, active, *counters = (
                a[idx] for a in (query, block, active, *counters)
            )

    row, lane = np.nonzero(
        np.unpackbits(active.view(np.uint8), bitorder="little").reshape(-1, 64)
    )
    return query[row], 64 * block[row] + lane
