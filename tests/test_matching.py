"""Tests for matching, using a small hand-computed example and match rate invariants."""

import json

import pytest

from cohortlens.plans import matching
from tests.compare import assert_same_rows, collect_rows
from tests.tables import write_tables

GROUPS = {
    "Mind": {
        "IQ": ["IQ"],
        "TIKI": ["TIKI"],
        "MBTI": ["Thinking"],
        "Themes": ["Scholar"],
    },
    "Lead": {
        "Styles": ["Papi_K"],
        "MBTI": ["Extraversion", "Introversion"],
        "DISC": ["Dominance"],
    },
    "Ideas": {"MBTI": ["Intuition"]},
    "Social": {"MBTI": ["Feeling"], "DISC": ["Influence"], "Themes": ["Host"]},
    "Drive": {"Themes": ["Pacer"]},
    "Calm": {"MBTI": ["Perceiving"], "DISC": ["Steadiness"]},
    "Order": {"MBTI": ["Judging", "Sensing"], "DISC": ["Compliance"]},
    "Values": {"Themes": ["Keeper"]},
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write a dataset with a two-person cohort, two candidates and custom assessment names."""
    data_dir = tmp_path_factory.mktemp("example")
    catalog = {"papi_test": "Styles", "strengths_test": "Themes"}
    (data_dir / "catalog.json").write_text(json.dumps(catalog))
    return write_tables(
        data_dir,
        employees=[("B1",), ("B2",), ("E1",), ("E2",)],
        profiles_psych=[
            {"employee_id": "B1", "iq": 100, "tiki": 0, "mbti": "INTJ", "disc": "DI"},
            {"employee_id": "B2", "iq": 120, "tiki": 0, "mbti": " entj ", "disc": "DC"},
            {"employee_id": "E1", "iq": 99, "tiki": 3, "mbti": "INFP", "disc": "SI"},
            {"employee_id": "E2", "iq": 150, "mbti": "XYZ"},
        ],
        papi_scores=[("B1", "Papi_K", 4), ("B2", "Papi_K", 6), ("E1", "Papi_K", 7)],
        strengths=[
            *[("B1", 1, "Pacer"), ("B1", 2, "Scholar"), ("B2", 1, "Scholar")],
            *[("E1", 1, None), ("E1", 2, "Scholar"), ("E1", 3, "Host")],
        ],
        map_tgv=[
            (
                name,
                test,
                None,
                None,
                group,
                "Inverse Scale" if name == "Papi_K" else None,
            )
            for group, tests in GROUPS.items()
            for test, names in tests.items()
            for name in names
        ],
        talent_benchmarks=[
            ("pair", "Clerk", None, None, ["B1", "B2"], '{"Mind": 3, "Drive": 0}'),
            ("solo", "Clerk", None, None, ["B1"]),
        ],
    )


@pytest.fixture(scope="module")
def report(spark, example):
    return matching.match_report(spark, example, vacancy_id="pair").collect()


def test_report_lists_each_match_with_its_group_rate(report):
    e1_rows = [row for row in report if row.employee_id == "E1"]
    assert_same_rows(
        [
            (r.tgv, r.baseline_score, r.user_score, r.tv_match_rate, r.tgv_match_rate)
            for r in e1_rows
        ],
        [
            ("Mind", "110", "99", 90.0, 97.5),
            ("Mind", "0", "3", 100.0, 97.5),
            ("Mind", "Scholar", "Scholar, Host", 100.0, 97.5),
            ("Mind", "Scholar", "Scholar, Host", 100.0, 97.5),
            ("Lead", "5", "7", 60.0, 53.33),
            ("Lead", "Introversion", "Introversion", 100.0, 53.33),
            ("Lead", "Extraversion", "Introversion", 0.0, 53.33),
            ("Ideas", "Intuition", "Intuition", 100.0, 100.0),
            ("Social", "Thinking", "Feeling", 0.0, 33.33),
            ("Social", "Influence", "Influence", 100.0, 33.33),
            ("Social", "Compliance", "Influence", 0.0, 33.33),
            ("Drive", "Pacer", "Scholar, Host", 0.0, 0.0),
        ],
    )
    # 'Calm' has no baseline, so it is not reported, but it counts as covered.
    assert {(row.final_match_rate, row.final_data_filled) for row in e1_rows} == {
        (56.83, "6/8")
    }


def test_report_excludes_employees_without_valid_variables(report):
    assert {row.employee_id for row in report} == {"B1", "B2", "E1"}


@pytest.mark.usefixtures("at_either_size")
def test_report_is_sorted(spark, awkward_dir):
    rows = matching.match_report(spark, awkward_dir).collect()
    sort_keys = [
        (-row.final_match_rate, row.employee_id, row.tgv, row.sub_tv) for row in rows
    ]
    assert len(sort_keys) > 1000 and sort_keys == sorted(sort_keys)


def test_modal_rates_equal_final_rates_for_single_member_cohort(spark, example):
    final_rates, modal_rates = (
        collect_rows(query(spark, example).filter("job_vacancy_id = 'solo'"))
        for query in (matching.final_match_rates, matching.modal_match_rates)
    )
    assert_same_rows(modal_rates, final_rates)
    assert ("solo", "B1", 100.0, 6, 8) in final_rates


def test_weights_apply_only_to_groups_with_a_rate(spark, example):
    rates_df = matching.weighted_match_rates(spark, example)
    expected = (3 * 97.5 + 160 / 3 + 100 + 100 / 3) / 6
    e1_df = rates_df.filter("job_vacancy_id = 'pair' AND employee_id = 'E1'")
    assert_same_rows(e1_df, [("pair", "E1", expected, 6.0)])
