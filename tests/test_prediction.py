"""Tests for random forest prediction on unseen data."""

import numpy as np

from cohortlens.operators import trees
from cohortlens.operators.models import Forest
from cohortlens.operators.reshape import literal_frame
from tests.compare import assert_same_rows


def make_stump(threshold: float) -> trees.Tree:
    fields = [1, 0, 0], [threshold, np.inf, np.inf], [1, 1, 2], [0.5, 0, 1], [1.0, 0, 0]
    return trees.Tree(*map(np.array, fields))


def test_rank_dtype_widens_when_threshold_count_exceeds_uint8(spark):
    values = [-np.inf, -1.0, 0.0, 0.5, 17.0, 255.0, 255.5, 1e9, np.inf, np.nan]
    df = literal_frame(spark, "id int, x double", list(enumerate(values)))
    for num_trees, rank_dtype in ((30, np.uint8), (300, np.uint16)):
        forest = Forest(("id", "x"), [make_stump(n) for n in range(num_trees)])
        assert trees._rank_thresholds(forest.trees, 2)[1][0].dtype == rank_dtype
        expected = [
            (n, np.mean(value > np.arange(num_trees))) for n, value in enumerate(values)
        ]
        assert_same_rows(forest.predict(df).select("id", "probability"), expected)
