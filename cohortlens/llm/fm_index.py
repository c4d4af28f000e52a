"""A compressed full-text index (Ferragina and Manzini, 2000) over strings of integer symbols.

Only the Burrows-Wheeler transform is stored, in a wavelet tree that is laid out level by level as a
wavelet matrix. The text and its suffix array are discarded once the index is built.
"""

from functools import reduce

import numpy as np

from cohortlens.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets
from cohortlens.llm.succinct import LOW_BITS, pack_bits

_DIGIT_BITS = 3


class WaveletTree:
    """An 8-ary wavelet tree that uses about seven bits per symbol per level.

    Each level stores one digit of every symbol as bit planes, along with cumulative digit counts
    at every 64-bit word boundary.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in range(0, (alphabet_size - 1).bit_length(), _DIGIT_BITS):
            digits = _digit(symbols, shift).astype(np.uint8)
            planes = [pack_bits(digits & (1 << bit)) for bit in range(_DIGIT_BITS)]
            counts = np.bitwise_count(
                _holding(planes, np.arange(2**_DIGIT_BITS)[:, None])
            )
            # Exclude the padding bits in the last word, which would count as digit 0.
            counts[0, -1] -= 64 - len(digits) % 64
            self._levels.append(
                (shift, planes, sizes_to_offsets(counts).astype(np.uint32))
            )
            symbols = symbols[np.argsort(digits, kind="stable")]

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        Levels start at the least significant digit, so they order the sequence like a radix sort.
        """
        symbols = symbols.astype(np.int64)
        for shift, planes, offsets in self._levels:
            digits, word = _digit(symbols, shift), positions >> 6
            match_mask = _holding([plane.take(word) for plane in planes], digits)
            rank = np.bitwise_count(match_mask & LOW_BITS.take(positions & 63))
            positions = np.add(
                offsets.take(digits * len(planes[0]) + word), rank, dtype=np.int64
            )
        return positions


class FMIndex:
    """FM-index of the strings ``symbols[offsets[i]:offsets[i + 1]]``. No match spans strings."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, alphabet_size: int):
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array(text) - 1], alphabet_size + 1)

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest suffix of each ``symbols[start:stop]`` in the index."""
        lengths = np.zeros(len(stops), np.int64)
        active = np.flatnonzero(starts < stops)
        intervals = np.repeat([[0], [self._size]], len(active), axis=1)
        length = 0
        while len(active):
            length += 1
            position = stops[active] - length
            intervals = self._transform.sorted_rank(symbols[position] + 1, intervals)
            is_match = intervals[0] < intervals[1]
            lengths[active[is_match]] = length
            can_extend = is_match & (position > starts[active])
            active = active[can_extend]
            intervals = intervals.compress(can_extend, axis=1)
        return lengths

    def long_matches(
        self, symbols: np.ndarray, offsets: np.ndarray, min_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of matches of at least ``min_len`` symbols.

        Every window of that length found in the index lies in exactly one match. Each string is
        first searched backward from its end. Any unresolved windows are then searched backward
        from their own ends in a single batch.
        """
        starts, stops = offsets[:-1], offsets[1:]
        match_starts = stops - self.matching_statistics(symbols, starts, stops)
        is_long = stops - match_starts >= min_len
        windows = concat_ranges(
            starts, np.maximum(np.minimum(match_starts, stops - min_len) - starts, 0)
        )
        hits = windows[
            self.matching_statistics(symbols, windows, windows + min_len) == min_len
        ]
        return np.append(match_starts[is_long], hits), np.append(
            stops[is_long], hits + min_len
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of zero-terminated strings by prefix doubling on tied suffixes.

    Terminators are treated as distinct, so the number of iterations depends on the longest string
    rather than the total text length.
    """
    size = len(text)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = np.where(text == 0, order - size, text)
    prefix_len = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        offsets = run_offsets(keys[key_order])
        sizes = np.diff(offsets)
        rank[suffixes] = np.repeat(tied[offsets[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order


def _digit(symbols: np.ndarray, shift: int) -> np.ndarray:
    return (symbols >> shift) & (2**_DIGIT_BITS - 1)


def _holding(planes: list[np.ndarray], digits: np.ndarray) -> np.ndarray:
    """Return a bitmask of the positions in the bit-plane words that equal ``digits``."""
    xor_masks = (
        (((digits >> bit) & 1) - 1).view(np.uint64) for bit in range(_DIGIT_BITS)
    )
    return reduce(np.bitwise_and, map(np.bitwise_xor, planes, xor_masks))
