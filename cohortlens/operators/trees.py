"""Histogram-based random forest training, with one Spark job per tree level.

Features are binned, so a row takes at most one byte per feature. At each level, every task handles
a subset of the trees on one shard of the rows, computing class counts per open node, candidate
feature and bin. The counts are shuffled by tree and summed, and only the best splits are collected
to the driver. Nothing is cached. Integer counts make the trees independent of the partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode, when, xxhash64

from cohortlens.catalog import LABEL
from cohortlens.execution import checkpoint_table, ship_package, short_lived_work
from cohortlens.functions.sqltext import exprs, ident
from cohortlens.operators.binned_rows import (
    CHUNK_SCHEMA,
    NEVER,
    Block,
    iter_blocks,
    encode_chunks,
    pick,
)
from cohortlens.operators.histograms import with_running_totals
from cohortlens.operators.reshape import union_all

BINS = 32

_SHARD_ROWS = 600_000
_TREES_PER_TASK = 50
_BLOCK_ROWS = 800_000
# Maps 16 random bits to a Poisson(1) draw: a row's count in a tree's bootstrap sample.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each child of a split has at least ``min_split / 2`` rows."""

    trees: int = 200
    depth: int = 10
    min_split: int = 20
    seed: int = 42


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node, with the root at index 0.

    A row is routed to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds
    ``threshold``. Leaves point to themselves. ``share`` is the weighted fraction of high performers
    among the node's sampled rows; the root uses the fraction over all rows, 0.5. ``gain`` is the
    split's decrease in Gini impurity times the node's weight.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray
    gain: np.ndarray


@short_lived_work()
def grow_trees(
    matrix: DataFrame,
    features: Sequence[str],
    class_sizes: Sequence[int],
    settings: ForestSettings,
) -> list[Tree]:
    """Train each tree on its own bootstrap sample of all rows, using balanced class weights.

    Each node uses the best Gini split from a random subset of ``sqrt(len(features))`` features.
    """
    sc = matrix.sparkSession.sparkContext
    num_rows = sum(class_sizes)
    ship_package(matrix.sparkSession)
    bin_edges = compute_bin_edges(matrix, features)
    bins_per_feature = np.array([len(edges) for edges in bin_edges])
    class_weights = num_rows / (2 * np.array(class_sizes))
    # Use at least two shards, since Spark would merge a union of single partitions into one task.
    num_shards = max(math.ceil(num_rows / _SHARD_ROWS), 2)
    parallelism = min(sc.defaultParallelism, math.ceil(num_rows / 1000))
    num_groups = count_tree_groups(settings.trees, num_shards, parallelism)
    binned = checkpoint_table(_bin_features(matrix, features, bin_edges)).coalesce(
        num_shards
    )
    replicated = union_all(
        binned.withColumn("group", lit(group)) for group in range(num_groups)
    )

    trees = [_make_leaves(0, np.array([0.5]))] * settings.trees
    first_open = dict.fromkeys(range(settings.trees), 0)
    for depth in range(settings.depth):
        active_trees = {
            tree_id: (node, *trees[tree_id][:2]) for tree_id, node in first_open.items()
        }
        task = _LevelTask(
            settings,
            depth,
            bins_per_feature,
            class_weights,
            num_groups,
            sc.broadcast(active_trees),
        )
        best_splits = (
            replicated.mapInArrow(task.count, "tree int, counts binary")
            .repartition(max(parallelism, min(num_shards, settings.trees)), "tree")
            .sortWithinPartitions("tree")
            .mapInArrow(task.choose, "tree int, splits binary")
            .collect()
        )
        task.growing.destroy()
        first_open = {tree_id: len(trees[tree_id].left) for tree_id, _ in best_splits}
        for tree_id, splits in best_splits:
            trees[tree_id] = _apply_splits(
                trees[tree_id], np.frombuffer(splits).reshape(6, -1)
            )
        if not first_open:
            break
    padded_edges = np.array(
        [np.append(edges, [np.inf] * (NEVER - len(edges))) for edges in bin_edges]
    )
    return [
        tree._replace(threshold=padded_edges[tree.feature, tree.threshold // 2])
        for tree in trees
    ]


def count_tree_groups(trees: int, num_shards: int, num_cores: int) -> int:
    """Return the number of tree groups per shard, so a level's last task wave idles few cores."""
    num_waves = math.ceil(num_shards * math.ceil(trees / _TREES_PER_TASK) / num_cores)
    return num_waves * num_cores // num_shards


def predict_probability(trees: Sequence[Tree], features: Sequence[str]) -> Column:
    """Predict each row's high-performer probability as its mean leaf ``share`` across trees.

    Values are encoded as their ranks among the thresholds so that a batch fits in the CPU cache.
    """

    def predict_batch(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy().reshape(len(rows), len(features))
        ranks = np.empty(values.shape, rank_dtype)
        for feature, thresholds in enumerate(thresholds_by_feature):
            ranks[:, feature] = thresholds.searchsorted(values[:, feature])
        ranks[np.isnan(values)] = 0
        row_offsets = np.arange(len(rows)) * len(features)
        probability_sum = np.zeros(len(rows))
        for tree, depth, threshold_ranks in zip(trees, depths, ranks_by_tree):
            nodes = np.zeros_like(row_offsets)
            feature = tree.feature.astype(np.intp)
            left = tree.left.astype(np.intp)
            for _ in range(depth):
                flat_indices = pick(feature, nodes)
                flat_indices += row_offsets
                above_threshold = pick(ranks, flat_indices) > pick(
                    threshold_ranks, nodes
                )
                nodes = pick(left, nodes)
                nodes += above_threshold
            probability_sum += pick(tree.share, nodes)
        return pa.array(probability_sum / len(trees))

    depths = [_tree_depth(tree) for tree in trees]
    thresholds_by_feature, ranks_by_tree = _rank_thresholds(trees, len(features))
    rank_dtype = ranks_by_tree[0].dtype
    return arrow_udf(predict_batch, "double")(feature_array(features))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles. Category codes are treated as ordinal."""
    return expr(f"array({', '.join(f'double({ident(f)})' for f in features)})")


def compute_bin_edges(matrix: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Compute each feature's inclusive upper bin edges from all rows.

    Features with at most `BINS` distinct values get one bin per value. The rest use approximately
    equal-frequency bins.
    """
    values = matrix.select(
        posexplode(feature_array(features)).alias("feature", "value")
    )
    counts = checkpoint_table(
        values.groupBy("feature", "value").agg(*exprs("count(*) AS n"))
    )
    low_cardinality = [
        i for i, n in counts.groupBy("feature").count().collect() if n <= BINS
    ]
    quantile_bin = expr(f"(2 * weight_before + n) * {BINS} DIV (2 * weight_total)")
    bin_id = when(col("feature").isin(low_cardinality), col("weight_before")).otherwise(
        quantile_bin
    )
    bins = with_running_totals(counts, ["feature"], ["value"], "n").groupBy(
        "feature", bin_id
    )
    rows = bins.agg(*exprs("max(value) AS edge")).collect()
    return [
        np.sort([edge for index, _, edge in rows if index == i])
        for i in range(len(features))
    ]


def draw_bootstrap_counts(draws: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, given its 64-bit hash in ``draws``."""
    multiplier = np.random.SeedSequence([seed % 2**64, tree]).generate_state(
        1, np.uint64
    )
    bits = draws.view(np.uint64) * (multiplier | np.uint64(1))
    bits >>= np.uint64(48)
    return pick(_POISSON_LOOKUP, bits.view(np.int64))


def _bin_features(
    matrix: DataFrame, features: Sequence[str], bin_edges: list[np.ndarray]
) -> DataFrame:
    """Bin the features and pack the rows with `encode_chunks`, including a 64-bit hash per row.

    Features are passed as a single array column because Spark checks the size of every column in a
    batch after each row.
    """
    bins_per_feature = np.array([len(edges) for edges in bin_edges])

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch["draw"].to_numpy()
            labels = batch[LABEL].to_numpy()
            columns = (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(bin_edges))
                .T
            )
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(bin_edges, columns)], np.uint8
            )
            yield from encode_chunks(draws, labels, bins, bins_per_feature)

    row_hash = xxhash64("employee_id").alias("draw")
    df = matrix.select(row_hash, LABEL, feature_array(features).alias("values"))
    return df.mapInArrow(encode_batches, CHUNK_SCHEMA)


@dataclass(frozen=True)
class _LevelTask:
    """Histogram aggregation and split selection for one tree level.

    ``growing`` maps each active tree to its first open node, split features and thresholds.
    """

    settings: ForestSettings
    depth: int
    widths: np.ndarray
    class_weights: np.ndarray
    groups: int
    growing: Broadcast

    def count(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each tree's sampled row counts by open node, candidate feature, bin and class."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for group, chunks in groupby(rows, itemgetter("group")):
            tree_ids = [
                tree_id
                for tree_id in self.growing.value
                if tree_id % self.groups == group
            ]
            counts_by_tree = dict.fromkeys(tree_ids, 0)
            for block in iter_blocks(chunks, self.widths, _BLOCK_ROWS):
                for tree_id in tree_ids:
                    counts_by_tree[tree_id] += self._count_block(tree_id, block)
            for tree_id, counts in counts_by_tree.items():
                yield _make_tree_batch(tree_id, "counts", counts)

    def choose(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Sum each tree's counts across shards and yield its best splits, if any."""
        rows = (row for batch in batches for row in batch.to_pylist())
        for tree_id, shards in groupby(rows, itemgetter("tree")):
            counts = sum(
                np.frombuffer(row["counts"], np.uint32).astype(np.int64)
                for row in shards
            )
            splits = self._best_splits(tree_id, counts.reshape(-1, 2).T)
            if splits.size:
                yield _make_tree_batch(tree_id, "splits", splits)

    def _candidates(self, tree_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate features (one column per open node) and their histogram offsets."""
        first_open, feature, _ = self.growing.value[tree_id]
        rng = np.random.default_rng(
            [self.settings.seed % 2**64, tree_id, self.depth + 1]
        )
        permutations = rng.random(
            (len(feature) - first_open, len(self.widths))
        ).argsort(axis=1)
        candidates = permutations[:, : math.ceil(math.sqrt(len(self.widths)))].T.copy()
        return candidates, np.append(0, self.widths[candidates].cumsum())

    def _count_block(self, tree_id: int, block: Block) -> np.ndarray:
        first_open, feature, threshold = self.growing.value[tree_id]
        bootstrap_counts = draw_bootstrap_counts(
            block.draws, self.settings.seed, tree_id
        )
        closed_nodes = feature[:first_open], threshold[:first_open]
        return block.counts(
            bootstrap_counts, closed_nodes, self._candidates(tree_id)[0]
        )

    def _best_splits(self, tree_id: int, counts: np.ndarray) -> np.ndarray:
        """Return the best split for each splittable open node, one column per split.

        The rows are the node, feature, last histogram cell on the left, gain, and the ``share`` of
        the left and right children.
        """
        candidates, offsets = self._candidates(tree_id)
        candidate_idx = np.repeat(np.arange(candidates.size), np.diff(offsets))
        cumulative = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))
        left = cumulative[:, 1:] - cumulative.take(offsets[candidate_idx], axis=1)
        right = cumulative.take(offsets[candidate_idx + 1], axis=1) - cumulative[:, 1:]
        min_leaf_size = max(math.ceil(self.settings.min_split / 2), 1)
        valid_idx = np.flatnonzero(
            np.minimum(left.sum(axis=0), right.sum(axis=0)) >= min_leaf_size
        )
        child_counts = (
            np.stack([left, right]).take(valid_idx, axis=2)
            * self.class_weights[:, None]
        )
        weights = child_counts.sum(axis=1)
        candidate_idx = candidate_idx[valid_idx]
        shares = child_counts[:, 1] / weights
        gain = (
            2
            * weights.prod(axis=0)
            / weights.sum(axis=0)
            * (shares[0] - shares[1]) ** 2
        )
        node = candidate_idx % candidates.shape[1]
        max_gain = np.full(candidates.shape[1], 1e-12)
        np.maximum.at(max_gain, node, gain)
        tied_idx = np.flatnonzero(gain == max_gain[node])
        best_idx = tied_idx[np.unique(node[tied_idx], return_index=True)[1]]
        first_open = self.growing.value[tree_id][0]
        last_cell = 2 * (valid_idx - offsets[candidate_idx]) + 1
        split_fields = (
            node + first_open,
            candidates.take(candidate_idx),
            last_cell,
            gain,
            *shares,
        )
        return np.stack([values[best_idx] for values in split_fields])


def _rank_thresholds(trees: Sequence[Tree], features: int) -> tuple[list, list]:
    """Return the sorted distinct thresholds per feature and the threshold ranks per tree."""
    feature, threshold = (np.concatenate(arrays) for arrays in list(zip(*trees))[:2])
    edges, ranks = [], np.zeros(len(feature), np.intp)
    for mask in (feature == i for i in range(features)):
        distinct, ranks[mask] = np.unique(threshold[mask], return_inverse=True)
        edges.append(distinct)
    end_offsets = np.cumsum([len(tree.left) for tree in trees])
    return edges, np.split(
        ranks.astype(np.min_scalar_type(ranks.max() + 1)), end_offsets[:-1]
    )


def _tree_depth(tree: Tree) -> int:
    """Return the last node's depth, which is the maximum as nodes are numbered breadth-first."""
    parents = np.flatnonzero(tree.gain > 0)
    node = len(tree.left) - 1
    depth = 0
    while node:
        node, depth = parents[(node - 1) // 2], depth + 1
    return depth


def _make_leaves(first_node: int, shares: np.ndarray) -> Tree:
    ids = np.arange(first_node, first_node + len(shares), dtype=np.int32)
    return Tree(
        0 * ids, np.full(len(ids), NEVER, np.uint8), ids, shares, np.zeros(len(ids))
    )


def _apply_splits(tree: Tree, splits: np.ndarray) -> Tree:
    children = _make_leaves(len(tree.left), splits[4:].T.ravel())
    nodes = splits[0].astype(int)
    new_tree = Tree(*map(np.concatenate, zip(tree, children)))
    new_tree.feature[nodes], new_tree.threshold[nodes], new_tree.gain[nodes] = splits[
        1:4
    ]
    new_tree.left[nodes] = children.left[::2]
    return new_tree


def _make_tree_batch(tree_id: int, name: str, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": pa.array([tree_id], pa.int32()), name: [values.tobytes()]}
    )
