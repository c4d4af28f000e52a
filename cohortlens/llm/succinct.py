"""Succinct data structures with vectorized queries.

Each structure is encoded as a single array of 64-bit words and read through zero-copy views, so it
can be backed by a memory-mapped file.
"""

import numpy as np

from cohortlens.llm.arrays import sizes_to_offsets

LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()
# At or above this many queries per word, one full scan is cheaper than a binary search per query.
_QUERIES_PER_WORD = 2


def pack_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate arrays of 64-bit words, prefixed by a header with their count and lengths."""
    return np.concatenate(
        [np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays]
    )


def unbundle(words: np.ndarray) -> list[np.ndarray]:
    header_size = 1 + int(words[0])
    offsets = header_size + sizes_to_offsets(words[1:header_size].astype(np.int64))
    return [words[start:stop] for start, stop in zip(offsets, offsets[1:])]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, least significant first, with at least one padding bit."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


class BitVector:
    """A bit vector of fewer than 2 ** 32 bits that supports select queries on ones and zeros."""

    def __init__(self, encoded: np.ndarray):
        self._words, zero_counts, one_counts = unbundle(encoded)
        self._before = zero_counts.view(np.uint32), one_counts.view(np.uint32)

    @staticmethod
    def encode(bits: np.ndarray) -> np.ndarray:
        words = pack_bits(bits)
        words = np.pad(words, (0, len(words) % 2))
        prefix_counts = (
            sizes_to_offsets(np.bitwise_count(bitmap))[:-1]
            for bitmap in (~words, words)
        )
        return pack_arrays(
            words,
            *(counts.astype(np.uint32).view(np.uint64) for counts in prefix_counts)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        if len(ranks) >= _QUERIES_PER_WORD * len(self._words):
            words = self._words if bit else ~self._words
            bits = np.unpackbits(words.view(np.uint8), bitorder="little")
            return np.flatnonzero(bits.view(bool)).take(ranks)
        ranks = ranks.astype(np.uint32)
        word_idx = np.searchsorted(self._before[bit], ranks, side="right") - 1
        remaining_rank = (ranks - self._before[bit].take(word_idx)).astype(np.uint8)
        word_bits = self._words.take(word_idx) if bit else ~self._words.take(word_idx)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_width in np.uint8([32, 16, 8]):
            lower_count = np.bitwise_count(
                (word_bits >> bit_offset) & LOW_BITS[half_width]
            )
            in_upper_half = remaining_rank >= lower_count
            remaining_rank -= lower_count * in_upper_half
            bit_offset += half_width * in_upper_half
        byte = (word_bits >> bit_offset).view(np.int64) & 255
        return (
            64 * word_idx + bit_offset + _SELECT_IN_BYTE.take(8 * byte + remaining_rank)
        )


class PackedInts:
    """A bit-packed integer array whose fixed bit width is determined by the range of its values."""

    def __init__(self, encoded: np.ndarray):
        header, self._words = unbundle(encoded)
        self._lowest, self._width = header.view(np.int64).tolist()

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - min_value).bit_length()
        as_bytes = (values - min_value).astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes[:, : -(-width // 8)], axis=1, bitorder="little")[
            :, :width
        ]
        header = np.array([min_value, width]).view(np.uint64)
        return pack_arrays(header, np.pad(pack_bits(bits.ravel()), (0, 1)))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (self._words.take(word_idx) >> shift) | (
            self._words.take(word_idx + 1) << (64 - shift)
        )
        return (bits & LOW_BITS[self._width]).view(np.int64) + self._lowest


class EliasFano:
    """A non-decreasing sequence of non-negative integers (Elias, 1974; Fano, 1971).

    The low bits of each value are bit-packed. The high bits identify a bucket, and bucket sizes are
    unary-coded as a zero followed by a one for each value in the bucket.
    """

    def __init__(self, encoded: np.ndarray):
        header, low, high = unbundle(encoded)
        self._low_bits, self._buckets = header.tolist()
        self._low = PackedInts(low)
        self._high = BitVector(high)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        n_buckets = (max_value >> low_bits) + 1
        high = np.zeros(len(values) + n_buckets + 2, bool)
        high[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        low = PackedInts.encode(values & ((1 << low_bits) - 1))
        return pack_arrays(
            np.array([low_bits, n_buckets], np.uint64), low, BitVector.encode(high)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bucket = self._high.select(1, indices) - indices - 1
        return (bucket << self._low_bits) | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_bits, self._buckets)
        bucket_bounds = np.concatenate([bucket, bucket + 1])
        start, stop = np.split(self._high.select(0, bucket_bounds) - bucket_bounds, 2)
        target_low = targets & ((1 << self._low_bits) - 1)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < stop)
        first, stop, target_low = (
            start.take(active),
            stop.take(active),
            target_low.take(active),
        )
        while len(active):
            mid = (first + stop) >> 1
            difference = self._low[mid] - target_low
            is_less = difference < 0
            is_match[active.compress(difference == 0)] = True
            first, stop = first + is_less * (mid + 1 - first), mid + is_less * (
                stop - mid
            )
            start[active] = first
            pending = np.flatnonzero(first < stop)
            active, first, stop, target_low = (
                arr.take(pending) for arr in (active, first, stop, target_low)
            )
        return start, is_match
