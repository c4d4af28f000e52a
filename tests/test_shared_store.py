"""Tests for batch and streaming jobs run sequentially on one store with a separate input path."""

from datetime import timedelta

import pytest

from cohortlens import cli, schemas
from cohortlens.jobs import benchmarking
from cohortlens.operators.cohorts import cohort_members
from cohortlens.plans.scoring import BenchmarkScorer
from cohortlens.sources.published import PublishedTable
from cohortlens.sources.tables import HrTables
from cohortlens.streaming import feeds
from tests.compare import assert_same_rows
from tests.tables import NOON, add_file, make_export_lines, write_tables


def request(request_id: int, role_name: str) -> dict:
    requested_at = NOON + timedelta(days=request_id)
    vacancy_fields = {
        "job_vacancy_id": "V",
        "role_name": role_name,
        "rating_year": 2025,
    }
    return {"request_id": request_id, "requested_at": requested_at, **vacancy_fields}


@pytest.fixture
def data_dir(tmp_path) -> str:
    employees = {"A": (1, 90), "B": (1, 100), "C": (2, 130)}
    return write_tables(
        tmp_path / "data",
        employees=[
            {"employee_id": emp_id, "position_id": position_id}
            for emp_id, (position_id, _) in employees.items()
        ],
        profiles_psych=[
            {"employee_id": emp_id, "iq": iq} for emp_id, (_, iq) in employees.items()
        ],
        papi_scores=[("A", "Papi_01", 8), ("C", "Papi_01", 4)],
        performance_yearly=[("A", 2025, 5), ("B", 2025, 4), ("C", 2025, 3)],
        dim_values=[(1, "position", "Clerk"), (2, "position", "Lead")],
        map_tgv=[
            ("IQ", "IQ", None, None, "Mind"),
            ("Papi_01", "PAPI", None, None, "Drive"),
        ],
        talent_benchmarks=[
            ("V", "Clerk", None, None, ["A"]),
            ("W", "Clerk", None, None, ["A"]),
        ],
    )


def test_rates_are_updated_after_cohort_and_variable_map_changes(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "store")

    def assert_rematch_equals_full_recompute():
        benchmarking.rematch_after_load(spark, data_dir, output_dir)
        expected_df = BenchmarkScorer(HrTables(spark, output_dir, data_dir)).final_rates
        assert_same_rows(
            PublishedTable(spark, output_dir, benchmarking.RATES).read(), expected_df
        )

    benchmarking.rematch_after_load(spark, data_dir, output_dir)
    requests = [request(1, "Lead"), request(2, "Lead") | {"job_vacancy_id": "new"}]
    add_file(data_dir, schemas.REQUESTS, requests)
    benchmarking.benchmark_refresh(spark, data_dir, output_dir)
    add_file(
        data_dir,
        schemas.EXPORT_LINES,
        make_export_lines(("papi_scores", "B,Papi_01,2")),
    )
    assert_rematch_equals_full_recompute()

    updated_map_df = HrTables(spark, data_dir)[schemas.VARIABLE_MAP].filter("tv = 'IQ'")
    PublishedTable.of(spark, output_dir, schemas.VARIABLE_MAP).write(updated_map_df)
    assert_rematch_equals_full_recompute()


def test_late_stale_request_is_ignored_after_refresh(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    add_file(data_dir, schemas.REQUESTS, [request(2, "Lead")])
    feeds.stream_benchmark_requests(spark, data_dir, output_dir)
    benchmarking.benchmark_refresh(spark, data_dir, output_dir)
    add_file(data_dir, schemas.REQUESTS, [request(1, "Clerk")])
    result_df = feeds.stream_benchmark_requests(spark, data_dir, output_dir)
    cohorts_df = result_df.select("job_vacancy_id", "role_name", "selected_talent_ids")
    assert_same_rows(cohorts_df, [("V", "Lead", ["C"]), ("W", "Clerk", ["A"])])
    members_df = PublishedTable(spark, output_dir, benchmarking.MEMBERS).read()
    assert_same_rows(members_df, cohort_members(result_df))


def test_set_vacancy_upserts_from_arguments(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    created_df = benchmarking.set_vacancy(
        spark,
        data_dir,
        "X",
        "Clerk",
        2025,
        output_dir,
        "Junior",
        clock=lambda: NOON.replace(year=2020),
    )
    initial_row = ("X", "Clerk", "Junior", None, ["A"], None, NOON.replace(year=2020))
    assert_same_rows(created_df, [initial_row])
    options = f"--data-dir {data_dir} --output-dir {output_dir} --vacancy-id X --role-name Lead"
    cli.main(
        ["set_vacancy", *options.split(), "--year", "2025", "--weights", '{"Mind": 2}'],
        spark,
    )
    stored_df = HrTables(spark, output_dir)[schemas.BENCHMARKS].filter(
        "job_vacancy_id = 'X'"
    )
    assert_same_rows(
        stored_df,
        [("X", "Lead", "Junior", None, ["C"], '{"Mind": 2}', initial_row[-1])],
    )
    with pytest.raises(ValueError, match="No Lead is rated in 1999"):
        benchmarking.set_vacancy(spark, data_dir, "X", "Lead", 1999, output_dir)
