"""Tests for applying a success formula."""

import pytest

from cohortlens.operators import formula
from cohortlens.operators.features import FeatureGroups
from cohortlens.operators.reshape import literal_frame
from tests.compare import assert_same_rows
from tests.test_reshape import has_codegen_generate


@pytest.mark.parametrize("weight", [1 / 32, None])
def test_formula_with_many_features_uses_whole_stage_codegen(spark, weight):
    names = tuple(f"f{n}" for n in range(32))
    matrix_df = spark.range(3).selectExpr(
        "string(id) AS employee_id", *(f"id AS {n}" for n in names)
    )
    schema = "feature string, weight double, selected boolean"
    weights_df = literal_frame(spark, schema, [(name, weight, True) for name in names])
    scores_df = formula.compute_variable_success_score(
        matrix_df, weights_df, FeatureGroups(names, (), ())
    )
    assert has_codegen_generate(scores_df)
    expected = [
        (str(n), name, n / 2, weight, weight and n / 2)
        for n in range(3)
        for name in names
    ]
    assert_same_rows(scores_df, expected)
