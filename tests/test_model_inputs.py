"""Tests for column pruning and packing of inputs to the statistical tests and random forest."""

import numpy as np

from cohortlens.catalog import LABEL
from cohortlens.operators import trees
from cohortlens.plans.study import Study
from cohortlens.sources.tables import HrTables
from tests.compare import assert_same_rows


def test_features_are_packed_into_one_column_for_binning(spark, monkeypatch):
    names = [f"f{n}" for n in range(5)]
    feature_exprs = (f"(id + {n}) % 3 AS {name}" for n, name in enumerate(names))
    df = spark.range(0, 7, 1, 1).selectExpr(
        "id AS employee_id", f"0 AS {LABEL}", *feature_exprs
    )
    column_counts = []
    map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, *args):
        column_counts.append(len(input_df.columns))
        return map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    (chunk,) = trees._bin_features(df, names, [np.arange(3.0)] * 5).collect()
    assert list(chunk.columns) == [
        2 * ((row + n) % 3) for n in range(5) for row in range(7)
    ]
    assert column_counts == [3]


def test_feature_table_has_only_id_label_and_features(spark, awkward_dir):
    study = Study(HrTables(spark, awkward_dir))
    expected_columns = ["employee_id", LABEL, *study.features.all]
    assert study.feature_table.columns == expected_columns
    assert_same_rows(
        study.feature_table, study.wide_table(papi=False).select(*expected_columns)
    )
