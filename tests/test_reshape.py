"""Tests for unpivoting columns into rows."""

import re

import pytest

from cohortlens.operators.reshape import melt
from tests.compare import assert_same_rows


def has_codegen_generate(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"\*\(\d+\) Generate", plan))


@pytest.mark.parametrize("width", [24, 25, 60])
def test_melt_uses_whole_stage_codegen_for_wide_tables(spark, width):
    value_exprs = {f"it's {n}": f"nullif(id + {n}, 5)" for n in range(width)}
    melted_df = melt(spark.range(3), ["id", "'x' AS label"], value_exprs)
    assert melted_df.columns == ["id", "label", "feature", "value"]
    assert has_codegen_generate(melted_df)
    expected = [
        (key, "x", f"it's {n}", None if key + n == 5 else float(key + n))
        for key in range(3)
        for n in range(width)
    ]
    assert_same_rows(melted_df, expected)
