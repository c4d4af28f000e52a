"""Test the histograms used for decision tree training against brute-force counts."""

import numpy as np
import pytest

from cohortlens.catalog import LABEL
from cohortlens.operators import trees
from cohortlens.operators.binned_rows import NEVER, iter_blocks, encode_chunks


@pytest.mark.parametrize("depth", [0, 3, 10])
@pytest.mark.parametrize("widths", [[32, *[2] * 11, 1, 3, 32], [2, 2], [5, 32]])
def test_block_histograms_match_brute_force(widths, depth):
    rng, widths, size = np.random.default_rng(depth), np.array(widths), 3000
    bins = np.array([rng.integers(width, size=size) for width in widths], np.uint8)
    labels = rng.integers(2, size=size)
    weights = rng.poisson(1, size).astype(np.uint8)
    nodes, features, thresholds = [np.arange(size)], [], []
    for _ in range(depth):
        parents, nodes = nodes, []
        for node_index, rows in enumerate(parents):
            feature = rng.choice(np.flatnonzero(widths > 1))
            split_bin = rng.integers(widths[feature] - 1)
            is_leaf = node_index == 2
            features.append(feature)
            thresholds.append(NEVER if is_leaf else 2 * split_bin + 1)
            if not is_leaf:
                nodes += (
                    rows[bins[feature, rows] <= split_bin],
                    rows[bins[feature, rows] > split_bin],
                )
    candidate_features = rng.integers(len(widths), size=(4, len(nodes)))
    expected = [
        np.bincount(
            2 * bins[feature, rows] + labels[rows], weights[rows], 2 * widths[feature]
        )
        for feature_per_node in candidate_features
        for feature, rows in zip(feature_per_node, nodes)
    ]

    chunks = [
        chunk.to_pylist()[0]
        for rows in np.array_split(np.arange(size), 7)
        for chunk in encode_chunks(rows, labels[rows], bins[:, rows], widths)
    ]
    splits = np.array(features, np.int32), np.array(thresholds, np.uint8)
    histograms = [
        block.counts(weights[block.draws], splits, candidate_features)
        for block in iter_blocks(chunks, widths, 1000)
    ]
    assert len(histograms) == 3
    assert np.array_equal(sum(histograms).ravel(), np.concatenate(expected))


def test_binned_rows_are_packed_into_few_chunks_with_one_bit_per_flag(spark):
    flags = [f"f{n}" for n in range(16)]
    df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "string(id) AS employee_id",
        f"int(id % 3 = 0) AS {LABEL}",
        *(f"pmod(hash(id, '{name}'), 2) AS {name}" for name in flags),
    )
    chunks = trees._bin_features(df, flags, [np.array([0.0, 1.0])] * 16).collect()
    assert len(chunks) == 2
    assert sum(len(chunk["columns"]) for chunk in chunks) == 2 * 5000
