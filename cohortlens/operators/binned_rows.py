"""Columnar storage of binned rows, and the histograms used to train a decision tree.

Binary features (*flags*) are bit-packed, eight per byte. Every other feature takes one byte (a
*cell*), encoded as ``2 * bin + label``. Rows are stored in single-class *chunks*, so Spark
transfers a few large values instead of many small ones.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_SCHEMA = "label int, draws binary, columns binary"
NEVER = np.iinfo(np.uint8).max

Splits = tuple[np.ndarray, np.ndarray]


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``. Indices must be valid: wrap mode skips NumPy's bounds check."""
    return values.take(indices, mode="wrap")


def encode_chunks(
    draws: np.ndarray, labels: np.ndarray, bins: np.ndarray, num_bins: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one encoded chunk per class in ``labels``. ``bins`` has one row per feature."""
    is_flag = num_bins == 2
    for label in np.unique(labels).tolist():
        class_bins = bins.compress(labels == label, axis=1)
        columns = np.concatenate(
            [2 * class_bins[~is_flag] + label, np.packbits(class_bins[is_flag], axis=0)]
        )
        values = {
            "draws": [draws[labels == label].tobytes()],
            "columns": [columns.tobytes()],
        }
        yield pa.record_batch({"label": pa.array([label], pa.int32()), **values})


def iter_blocks(
    chunks: Iterable[dict], num_bins: np.ndarray, target_rows: int
) -> Iterator["Block"]:
    """Batch chunks into blocks, flushing each block once it reaches ``target_rows`` rows."""
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk["draws"]) // 8
        if row_count >= target_rows:
            block = Block(buffer, num_bins)
            buffer = []
            row_count = 0
            yield block
    if buffer:
        block, buffer = Block(buffer, num_bins), []
        yield block


class Block:
    """Concatenated chunks, with high performers last. ``num_bins`` is the bin count per feature."""

    def __init__(self, chunks: Sequence[dict], num_bins: np.ndarray):
        chunks = sorted(chunks, key=lambda chunk: chunk["label"])
        draws = [np.frombuffer(chunk["draws"], np.int64) for chunk in chunks]
        columns = [
            np.frombuffer(chunk["columns"], np.uint8).reshape(-1, len(chunk_draws))
            for chunk, chunk_draws in zip(chunks, draws)
        ]
        self.draws = np.concatenate(draws)
        self._columns = list(np.concatenate(columns, axis=1))
        self._others = sum(
            len(chunk_draws)
            for chunk, chunk_draws in zip(chunks, draws)
            if not chunk["label"]
        )
        self._widths = num_bins
        self._is_flag = num_bins == 2
        flag_idx = self._is_flag.cumsum() - 1
        cell_count = (~self._is_flag).cumsum()
        self._column_of = np.where(
            self._is_flag, cell_count[-1] + flag_idx // 8, cell_count - 1
        )
        self._bit_of = (128 >> flag_idx % 8).astype(np.uint8)
        self._cuts = {}

    def counts(
        self, weights: np.ndarray, splits: Splits, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum ``weights`` by class and bin for each open node's candidate features.

        ``splits`` holds the feature and threshold of every node preceding the open nodes, and
        ``candidates`` has one column per open node. Returns one row per bin, in candidate order.
        """
        rows, bounds = self._open_nodes(weights > 0, splits)
        node_slices = list(map(slice, bounds, bounds[1:]))
        row_weights = pick(weights, rows)
        features = candidates.ravel()
        node_ids = np.arange(candidates.size) % len(node_slices)
        num_bins = self._widths[features]
        counts = np.empty((num_bins.sum(), 2), np.uint32)
        is_flag = self._is_flag[features]
        for mask, count_fn in (
            (is_flag, self._count_flags),
            (~is_flag, self._count_cells),
        ):
            if mask.any():
                bin_indices = np.flatnonzero(mask.repeat(num_bins))
                counts[bin_indices] = count_fn(
                    features[mask], node_ids[mask], node_slices, rows, row_weights
                )
        return counts

    def _count_cells(
        self, features, node_ids, node_slices: list[slice], rows, row_weights
    ) -> np.ndarray:
        weights = row_weights.astype(float)
        node_samples = [(rows[node], weights[node]) for node in node_slices]
        counts = [None] * len(features)
        # Process one feature at a time to keep its column in the CPU cache.
        order = features.argsort(kind="stable")
        plan = np.stack(
            [node_ids, self._column_of[features], 2 * self._widths[features]], axis=1
        )
        for i, (node, column, size) in zip(order.tolist(), plan[order].tolist()):
            node_rows, node_weights = node_samples[node]
            counts[i] = np.bincount(
                pick(self._columns[column], node_rows), node_weights, size
            )
        return np.concatenate(counts).reshape(-1, 2)

    def _count_flags(
        self, features, node_ids, node_slices: list[slice], rows, row_weights
    ) -> np.ndarray:
        """Sum the weights where each flag is set, and subtract from the node total for the rest."""
        sizes = np.array([node.stop - node.start for node in node_slices])
        negative_counts = _run_sums(rows < self._others, sizes)
        sizes = np.stack([negative_counts, sizes - negative_counts], axis=1)
        columns = self._column_of[features]
        bits = self._bit_of[features]
        column_values = {
            column: pick(self._columns[column], rows)
            for column in set(columns.tolist())
        }
        node_weights = [row_weights[node] for node in node_slices]
        present = np.empty((len(bits), 2), np.uint32)
        for bit in set(bits.tolist()):
            mask = bits == bit
            pairs = list(zip(columns[mask].tolist(), node_ids[mask].tolist()))
            flagged = (
                np.concatenate(
                    [column_values[column][node_slices[node]] for column, node in pairs]
                )
                & bit
            )
            flag_weights = np.concatenate([node_weights[node] for _, node in pairs])
            flag_weights *= (flagged > 0).view(np.uint8)
            present[mask] = _run_sums(flag_weights, sizes[node_ids[mask]])
        absent = _run_sums(row_weights, sizes)[node_ids] - present
        return np.stack([absent, present], axis=1).reshape(-1, 2)

    def _open_nodes(
        self, sample_mask: np.ndarray, splits: Splits
    ) -> tuple[np.ndarray, list[int]]:
        """Return the sampled row indices, sorted within each open node, and the node boundaries.

        Rows are routed through the splits as bitmaps. Their node ids are recorded as bit planes,
        one bitmap per binary digit.
        """
        features, thresholds = (values.tolist() for values in splits)
        child_offsets = np.append(0, 2 * (splits[1] != NEVER).cumsum()).tolist()
        num_closed = len(features)
        num_open = child_offsets[-1] + 1 - len(features)
        root = np.packbits(sample_mask)
        stack, reached = [(0, root)], np.zeros_like(root)
        bit_planes = [reached.copy() for _ in range((num_open - 1).bit_length())]
        while stack:
            node, rows = stack.pop()
            if node >= num_closed:
                # Open nodes are visited in reverse order. Flip each bit that differs between
                # node_id and node_id - 1 for the rows of this node and all higher-numbered nodes.
                reached |= rows
                node_id = node - num_closed
                for plane in bit_planes[: (node_id & -node_id).bit_length()]:
                    plane ^= reached
            elif thresholds[node] != NEVER:
                right_rows = rows & self._above(features[node], thresholds[node])
                rows ^= right_rows
                stack += (child_offsets[node] + 1, rows), (
                    child_offsets[node] + 2,
                    right_rows,
                )
        node_ids = np.zeros(len(sample_mask), np.min_scalar_type(num_open - 1))
        for plane in reversed(bit_planes):
            node_ids += node_ids
            node_ids += np.unpackbits(plane, count=len(node_ids))
        rows = np.flatnonzero(np.unpackbits(reached).view(bool))
        node_ids = pick(node_ids, rows)
        order = node_ids.argsort(kind="stable")
        starts = node_ids.searchsorted(
            np.arange(num_open, dtype=node_ids.dtype), sorter=order
        )
        return pick(rows, order), [*starts.tolist(), len(rows)]

    def _above(self, feature: int, threshold: int) -> np.ndarray:
        if (feature, threshold) not in self._cuts:
            column = self._columns[self._column_of[feature]]
            is_flag = self._is_flag[feature]
            above = column & self._bit_of[feature] if is_flag else column > threshold
            self._cuts[feature, threshold] = np.packbits(above)
        return self._cuts[feature, threshold]


def _run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments into an array shaped like ``sizes``. Empty segments sum to 0."""
    totals = np.zeros(sizes.shape, np.uint32)
    non_empty = sizes > 0
    starts = sizes[non_empty].cumsum() - sizes[non_empty]
    totals[non_empty] = np.add.reduceat(values, starts, dtype=np.uint32)
    return totals
