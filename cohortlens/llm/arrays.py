"""NumPy helpers for ragged arrays stored as flat values and offsets."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each run. Empty runs sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def stable_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integer ``keys``, most significant key first.

    NumPy's sort is much faster than its argsort, so the keys are packed into one integer with the
    row index in the low bits. Keys that do not fit are sorted in additional passes.
    """
    indices, order = np.arange(len(keys[0])), None
    index_bits = len(indices).bit_length()
    pending_keys = [(key, int(key.max(initial=0)).bit_length()) for key in keys]
    if any(index_bits + key_bits > 63 for _, key_bits in pending_keys):
        return np.lexsort(keys[::-1])
    while pending_keys:
        packed = np.zeros(len(indices), np.int64)
        used_bits = index_bits
        while pending_keys and used_bits + pending_keys[-1][1] <= 63:
            key, key_bits = pending_keys.pop()
            packed |= np.left_shift(key, used_bits, dtype=np.int64)
            used_bits += key_bits
        packed = (packed if order is None else packed.take(order)) | indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is None else order.take(packed)
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.astype(np.uint64) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_byte_planes(offsets: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Encode each run of the 32-bit ``columns`` as byte planes, grouping bytes by significance.

    The high bytes of small integers then form runs of zeros, which compress well.
    """
    values = np.array(columns, "<i4").view(np.uint8).reshape(len(columns), -1, 4)
    planes = values.transpose(0, 2, 1)
    return [
        planes[:, :, start:stop].copy().tobytes()
        for start, stop in zip(offsets, offsets[1:])
    ]


def from_byte_planes(runs: pa.BinaryArray, num_columns: int) -> np.ndarray:
    """Decode and concatenate ``runs`` from `to_byte_planes`, with one array row per column."""
    parts = [
        np.frombuffer(run.as_buffer(), np.uint8).reshape(num_columns, 4, -1)
        for run in runs
    ]
    planes = np.concatenate(parts, axis=2)
    values = np.empty((num_columns, planes.shape[2], 4), np.uint8)
    for byte in range(4):
        values[:, :, byte] = planes[:, byte]
    return values.view("<i4")[:, :, 0]


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, allowing the copy that booleans and strings require."""
    return values.to_numpy(zero_copy_only=False)
