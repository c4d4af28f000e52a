"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from datetime import timedelta

import pytest

from cohortlens import cli, schemas
from cohortlens.jobs import analysis, benchmarking, loading
from cohortlens.plans.scoring import BenchmarkScorer
from cohortlens.sources.published import PublishedTable
from cohortlens.sources.tables import HrTables
from tests.compare import assert_matches_definition, assert_same_rows
from tests.tables import NOON, add_file, make_export_lines, write_tables


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_each_line_is_loaded_once_across_restarts_and_later_batches(
    spark, tmp_path, output, stop_before
):
    # Synthetic export lines, some of them deliberately corrupted.
    cases = [
        ("papi_scores", "N,Papi_01,5", "loaded"),
        ("employees", 'N,"Li, ""Bo""",01,,,,,,,,,,3', "loaded"),
        ("papi_scores", "N,Papi_01,6", "duplicate"),
        ("papi_scores", "A,Papi_01,6", "duplicate"),
        ("papi_scores", "A,,7", "loaded"),
        ("employees", "M,Mo,02,9,,,,,,,,,3", "orphan"),
        ("papi_scores", "M,Papi_01,6", "orphan"),
        ("competencies_yearly", "A,LONG,2026,1", "invalid"),
        ("papi_scores", "employee_id,scale_code,score", "header"),
        ("papi_scores", "A,Papi_02,n/a", "malformed"),
    ]
    data_dir = write_tables(
        tmp_path,
        employees=[("A",)],
        papi_scores=[("A", "Papi_01", 1)],
        hr_export_lines=make_export_lines(*(line[:2] for line in cases)),
    )
    stop_before("employees")
    with pytest.raises(RuntimeError, match="simulated stop"):
        loading.load_hr_exports(spark, data_dir, output)

    new_cases = [
        ("papi_scores", "N,Papi_01,9", "duplicate"),
        ("papi_scores", "N,Papi_02,2", "loaded"),
    ]
    new_batch = make_export_lines(
        *(line[:2] for line in new_cases), first_id=len(cases) + 1
    )
    add_file(data_dir, schemas.EXPORT_LINES, new_batch)
    cases += new_cases
    statuses = (
        loading.load_hr_exports(spark, data_dir, output).orderBy("line_id").collect()
    )

    assert [row.status for row in statuses] == [line[2] for line in cases]
    loaded_tables = HrTables(spark, output)
    assert_same_rows(
        loaded_tables[schemas.PAPI],
        [("A", "Papi_01", 1), ("A", None, 7), ("N", "Papi_01", 5), ("N", "Papi_02", 2)],
    )
    assert_same_rows(
        loaded_tables[schemas.EMPLOYEES].select("fullname"), [(None,), ('Li, "Bo"',)]
    )
    assert_same_rows(
        PublishedTable(spark, output, loading.QUARANTINE)
        .read()
        .select("csv_line", "status"),
        [line[1:] for line in cases if line[2] != "loaded"],
    )


def test_employee_merge_is_idempotent(spark, awkward_dir, output):
    first_df = loading.merge_employee_exports(spark, awkward_dir, output)
    second_df = loading.merge_employee_exports(spark, awkward_dir, output)
    assert_same_rows(
        second_df, first_df.selectExpr("* EXCEPT (change_type)", "'unchanged'")
    )
    quarantine_df = PublishedTable(spark, output, loading.EMPLOYEE_QUARANTINE).read()
    assert {row.target_table for row in quarantine_df.collect()} == {"employees"}


def test_refresh_creates_table_then_updates_only_role_and_cohort(
    spark, tmp_path, output
):
    roles = {"A": 1, "B": 1, "C": 1, "D": 2, "E": 2}
    employees = [
        {"employee_id": employee_id, "position_id": role}
        for employee_id, role in roles.items()
    ]
    add_file(tmp_path, schemas.EMPLOYEES, employees)
    add_file(
        tmp_path,
        schemas.DIM_VALUES,
        [(1, "position", "Clerk"), (2, "position", "Lead")],
    )
    add_file(tmp_path, schemas.PERFORMANCE, zip(roles, [2025] * 5, [4, 4, 3, 5, 99]))
    requests_dir = str(tmp_path / "requests")

    def refresh(*rows, **options):
        add_file(requests_dir, schemas.REQUESTS, rows)
        return benchmarking.benchmark_refresh(
            spark, str(tmp_path), output, requests_dir, **options
        )

    created_df = refresh((1, "V", "Clerk", "Entry", "Files", 2025, NOON))
    assert_same_rows(
        created_df, [("V", "Clerk", "Entry", "Files", ["A", "B"], None, NOON)]
    )
    next_day = NOON + timedelta(days=1)
    empty_cohort_request = 3, "V", "Clerk", "", "", 1999, next_day
    updated_df = refresh(
        (2, "V", "Lead", "Head", "", 2025, next_day), empty_cohort_request
    )
    assert_same_rows(updated_df, [("V", "Lead", "Entry", "Files", ["E"], None, NOON)])
    assert refresh(valid_ratings_only=True).first().selected_talent_ids == ["D"]


def test_ranking_resumes_after_refresh_and_overwrites_selected_vacancies(
    spark, awkward_dir, output, stop_before
):
    stop_before(benchmarking.RANKINGS)
    with pytest.raises(RuntimeError, match="simulated stop"):
        benchmarking.benchmark_and_match(spark, awkward_dir, output)
    benchmarking.benchmark_and_match(spark, awkward_dir, output)
    rerun_df = benchmarking.benchmark_and_match(
        spark, awkward_dir, output, ["JV001", "N1"]
    )
    assert PublishedTable.of(spark, output, schemas.BENCHMARKS).version() == 1
    assert_matches_definition(rerun_df, "benchmark_and_match", awkward_dir)


def test_rates_after_interrupted_rematch_equal_full_recompute(
    spark, small_dir, output, stop_before
):
    stop_before(benchmarking.RATES, version=2)
    with pytest.raises(RuntimeError, match="simulated stop"):
        benchmarking.rematch_after_load(spark, small_dir, output)
    changes_df = benchmarking.rematch_after_load(spark, small_dir, output)
    assert_matches_definition(changes_df, "rematch_after_load", small_dir)
    assert_same_rows(
        PublishedTable(spark, output, benchmarking.RATES).read(),
        BenchmarkScorer(HrTables(spark, output, small_dir)).final_rates,
    )


def test_each_report_table_matches_its_sql_definition(spark, small_dir, output):
    manifest = analysis.high_performer_report(spark, small_dir, output).collect()
    assert len(manifest) > 20
    for table_name, row_count, _ in manifest:
        df = PublishedTable(spark, output, table_name).read()
        assert df.count() == row_count
        assert_matches_definition(df, table_name, small_dir)


def test_group_formula_reads_mapping_from_cli(spark, small_dir, output):
    mapping = '{"Delivery": ["comp_DLV", "no such feature"]}'
    path_args = ["--data-dir", small_dir, "--output-dir", output]
    cli.main(["group_success_formula", *path_args, "--groups", mapping], spark)
    groups_df = PublishedTable(spark, output, "group_success_formula").read()
    actual_df = groups_df.select("tgv_name", "tv_list", "weight")
    assert_same_rows(actual_df, [("Delivery", "comp_DLV", 1.0)])


def test_cli_prints_and_publishes_query_result(spark, small_dir, output, capsys):
    cli.main(
        ["top_mbti_types", "--data-dir", small_dir, "--k", "2", "--output-dir", output],
        spark,
    )
    assert "employee_count" in capsys.readouterr().out
    assert PublishedTable(spark, output, "top_mbti_types").read().count() == 4
