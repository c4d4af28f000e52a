"""Test class means of per-employee average scores at low and high key cardinality."""

import pytest

from cohortlens.catalog import LABEL
from cohortlens.operators import comparison
from tests.compare import assert_same_rows


@pytest.mark.parametrize("pillars", [3, 29, 53])
def test_gaps_match_pandas_and_low_cardinality_shuffles_one_row_per_employee(
    spark, pillars
):
    scores = spark.range(3000).selectExpr(
        "id % 50 AS employee_id",
        f'concat("it\'s ", nullif(id % {pillars}, 1)) AS pillar_code',
        "nullif(int(id % 7), 0) AS score",
    )
    members = spark.range(40).selectExpr(
        "id AS employee_id", f"int(id % 3 = 0) AS {LABEL}"
    )
    joined_pdf = scores.join(members, "employee_id").toPandas()
    employee_means = joined_pdf.groupby(
        ["pillar_code", LABEL, "employee_id"]
    ).score.mean()
    class_means = employee_means.groupby(["pillar_code", LABEL]).mean().unstack()
    gaps = comparison.compute_competency_gap(scores, members)
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    groupings = [line.partition("]")[0] for line in plan.split("Aggregate [")[1:]]
    assert any("employee_id" in keys and "pillar" in keys for keys in groupings) == (
        pillars > 50
    )
    assert_same_rows(
        gaps,
        [(key, high, low, high - low) for key, low, high in class_means.itertuples()],
    )
