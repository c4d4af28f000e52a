"""Tests that approximate aggregates are within their error bounds of the exact results."""

import numpy as np
import pytest

from cohortlens.definitions import sql_definition
from cohortlens.plans import exploration, matching
from tests.compare import connect_duckdb
from tests.tables import write_tables

SCORE_SERIES_SQL = """
SELECT (table_name, variable), list(value) FROM (
    SELECT 'profiles_psych' AS table_name, *
    FROM (UNPIVOT (SELECT pauli, faxtor, iq, gtq, tiki FROM profiles_psych)
          ON COLUMNS(*) INTO NAME variable VALUE value)
    UNION ALL SELECT 'papi_scores', scale_code, score FROM papi_scores
    UNION ALL SELECT 'competencies_yearly', pillar_code, score FROM competencies_yearly
) WHERE variable IS NOT NULL AND isfinite(value) GROUP BY ALL
"""
REVIEWED_EMPLOYEES_SQL = """
SELECT (pillar_code, year), (count(*), count(DISTINCT employee_id)) FROM competencies_yearly
WHERE score BETWEEN 1 AND 5 AND COLUMNS(*) IS NOT NULL GROUP BY CUBE (pillar_code, year)
"""
EMPLOYEE_RATES_SQL = f"""
SELECT job_vacancy_id, list(final_match_rate)
FROM ({sql_definition("rounded_match_rates")}) SEMI JOIN employees USING (employee_id) GROUP BY ALL
"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, sql: str) -> dict:
    with connect_duckdb(data_dir) as connection:
        return dict(connection.sql(sql).fetchall())


def assert_within_rank_error(
    values: list, estimates: dict, relative_error: float
) -> None:
    values, n = np.array(values), len(values)
    for p, estimate in estimates.items():
        assert estimate in values
        assert (values < estimate).sum() <= (p + relative_error) * n + 1
        assert (values <= estimate).sum() >= (p - relative_error) * n - 1


def test_score_quartiles(spark, data_dir):
    exact_scores = query_exact_values(data_dir, SCORE_SERIES_SQL)
    for row in exploration.approx_score_quartiles(spark, data_dir).collect():
        values = exact_scores.pop((row.table_name, row.variable))
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_within_rank_error(
            values, {0.25: row.q1, 0.5: row.median_value, 0.75: row.q3}, 0.01
        )
    assert not exact_scores


def test_assessment_coverage(spark, data_dir):
    exact_counts = query_exact_values(data_dir, REVIEWED_EMPLOYEES_SQL)
    for row in exploration.approx_assessment_coverage(spark, data_dir).collect():
        row_count, employee_count = exact_counts.pop((row.pillar_code, row.year))
        assert row.row_count == row_count
        assert row.employee_estimate == pytest.approx(employee_count, rel=0.05, abs=2)
    assert not exact_counts


def test_assessment_coverage_is_empty_without_reviews(spark, tmp_path):
    assert (
        exploration.approx_assessment_coverage(spark, write_tables(tmp_path)).collect()
        == []
    )


def test_match_cutoffs(spark, data_dir):
    exact_rates = query_exact_values(data_dir, EMPLOYEE_RATES_SQL)
    for row in matching.approx_match_cutoffs(spark, data_dir).collect():
        values = exact_rates.pop(row.job_vacancy_id)
        assert (row.employee_count, row.max_rate) == (len(values), max(values))
        assert_within_rank_error(
            values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.002
        )
    assert not exact_rates
