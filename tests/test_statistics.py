"""Validate significance tests against worked examples and correlations against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import correlation, significance
from cohortlens.operators.reshape import literal_frame
from tests.compare import assert_same_rows


def make_labelled_df(
    spark, sql_type: str, high_performer_values: list, other_values: list
):
    rows = [(1, value) for value in high_performer_values] + [
        (0, value) for value in other_values
    ]
    return literal_frame(spark, f"is_high_performer int, x {sql_type}", rows)


def test_numeric_feature_statistics_match_worked_example(spark):
    df = make_labelled_df(spark, "int", list(range(31, 41)), list(range(1, 31)))
    row = significance.numeric_feature_tests(df, ["x"]).first()
    assert (row.correlation, row.cohens_d) == pytest.approx(
        (0.7502344849, 3.0382181013)
    )
    assert row.p_value == pytest.approx(2.49956e-8, rel=1e-5)
    assert (row.high_performer_mean, row.other_mean, row.effect_size) == (
        35.5,
        15.5,
        "Large",
    )


def test_constant_feature_is_not_significant(spark):
    df = make_labelled_df(spark, "double", [0.1] * 15, [0.1] * 15 + [None])
    row = significance.numeric_feature_tests(df, ["x"]).first()
    assert (row.correlation, row.p_value, row.significant, row.cohens_d) == (
        None,
        None,
        False,
        0,
    )


@pytest.mark.parametrize(
    "test",
    [
        significance.numeric_feature_tests,
        significance.binary_feature_tests,
        significance.categorical_feature_tests,
    ],
)
def test_features_require_at_least_30_non_null_values(spark, test):
    df = spark.range(40).selectExpr(
        "int(id % 2) AS is_high_performer",
        "IF(id < 29, int(id < 9), NULL) AS few",
        "IF(id < 30, int(id < 9), NULL) AS enough",
    )
    assert_same_rows(test(df, ["few", "enough"]).select("feature"), [("enough",)])


def test_2x2_contingency_tables_use_yates_correction(spark):
    df = make_labelled_df(spark, "int", [1] * 20 + [0] * 10, [1] * 10 + [0] * 20)
    p_value = 0.0201367516
    assert_same_rows(
        significance.binary_feature_tests(df, ["x"]),
        [("x", 5.4, p_value, True, 2 / 3, 1 / 3, 1 / 3, 4.0)],
    )
    assert_same_rows(
        significance.categorical_feature_tests(df, ["x"]),
        [("x", 5.4, p_value, True, 0.3)],
    )


def test_empty_contingency_cell_counts_as_zero(spark):
    df = make_labelled_df(spark, "string", list("ab" * 10), list("abcc" * 10))
    assert_same_rows(
        significance.categorical_feature_tests(df, ["x"]),
        [("x", 15.0, math.exp(-7.5), True, 0.5)],
    )


def test_correlation_matrix_across_partitions_matches_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)).cumsum(axis=0), columns=["a", "b", "c"]
    )
    pdf["b"] += 1e7
    pdf["part"] = np.where(pdf.index < 200, 0.1, pdf.a)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf.loc[200:, "c"] = np.nan
    pdf["blank"] = np.nan
    expected = pdf.corr()
    non_null_mask = pdf.notna().astype(int)
    # 'part' is constant wherever 'c' is non-null, but pandas can miss this due to rounding error.
    expected.loc["c", "part"] = np.nan
    assert_same_rows(
        correlation.correlation_matrix(spark.createDataFrame(pdf), list(pdf)),
        [
            (a, b, None if np.isnan(r) else r, int(non_null_mask[a] @ non_null_mask[b]))
            for a, row in expected.iterrows()
            for b, r in row.items()
            if a < b
        ],
    )
