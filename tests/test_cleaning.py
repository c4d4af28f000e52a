"""Test edge cases in imputation and feature engineering."""

from cohortlens.catalog import Catalog
from cohortlens.operators import cleaning, features, population
from cohortlens.operators.reshape import literal_frame
from cohortlens.schemas import PAPI, PERFORMANCE
from tests.compare import assert_same_rows


def test_latest_year_is_selected_before_validating_ratings(spark):
    ratings = literal_frame(spark, PERFORMANCE.ddl, [("A", 2024, 5), (None, 2025, 99)])
    assert population.get_latest_valid_performance(ratings).isEmpty()


def test_competencies_are_imputed_in_two_passes(spark):
    rows = [("P", 1), ("P", 4), ("P", 99), ("P", None), ("Q", 99), (None, None)]
    scores = literal_frame(spark, "pillar_code string, score int", rows)
    assert_same_rows(
        cleaning.repair_competencies(scores, cleaning.competency_medians(scores)),
        [
            ("P", 1.0, 1.0),
            ("P", 4.0, 4.0),
            ("P", 99.0, 4.0),
            ("P", 4.0, 4.0),
            ("Q", 99.0, None),
            (None, None, None),
        ],
    )


def test_papi_respondents_allow_at_most_three_null_scores(spark):
    papi = literal_frame(
        spark, PAPI.ddl, [("A", "S", None)] * 3 + [("B", "S", None)] * 4
    )
    members = literal_frame(spark, "employee_id string", [("A",), ("B",), ("C",)])
    assert_same_rows(cleaning.papi_respondents(papi, members), [("A",), ("C",)])


def test_observed_iq_is_preserved_unless_reset_is_enabled(spark):
    rows = [
        ("Law", 100.0, 20),
        ("Law", None, None),
        (None, 130.0, 30),
        (None, None, None),
    ]
    profiles = literal_frame(spark, "major_name string, iq double, gtq int", rows)
    common_rows = [("Law", 100.0, 20.0), ("Law", 100.0, 25.0), (None, 100.0, 25.0)]
    assert_same_rows(
        cleaning.impute_cognitive(profiles), [*common_rows, (None, 130.0, 30.0)]
    )
    reset_df = cleaning.impute_cognitive(profiles, reset_without_major=True)
    assert_same_rows(reset_df, [*common_rows, (None, 100.0, 30.0)])


def test_personality_flags_handle_malformed_codes(spark):
    codes = [("\tenxp", "D"), ("INFTJ", "ssi"), (None, None)]
    flags_df = features.with_personality_flags(
        literal_frame(spark, "mbti string, disc string", codes)
    )
    assert [
        {name: row[name] for name in features.PERSONALITY_COLUMNS if row[name] != 0}
        for row in flags_df.collect()
    ] == [
        {
            "mbti_Extraversion": 1,
            "mbti_Intuition": 1,
            "mbti_Perceiving": 1,
            "disc_Dominance_1": 1,
            "disc_Dominance": 0.5,
        },
        {"disc_Steadiness_1": 1, "disc_Steadiness_2": 1, "disc_Steadiness": 1.0},
        {},
    ]


def test_papi_features_are_opt_in():
    assert len(features.FeatureGroups.of(Catalog()).all) == 79
    assert (
        features.FeatureGroups.of(Catalog(), include_papi=True).kinds["Papi_07"]
        == "numeric"
    )


def test_catalog_names_support_special_characters(spark):
    strengths = literal_frame(
        spark, "employee_id string, theme string", [("A", "Self-Starter's v2.0")]
    )
    flags_df = features.pivot_strengths(strengths, ["Self-Starter's v2.0", "Host"])
    assert flags_df.columns == [
        "employee_id",
        "strength_Self-Starter's v2.0",
        "strength_Host",
    ]
    assert_same_rows(
        cleaning.impute_global_median(flags_df, flags_df.columns[1:]), [("A", 1.0, 0.0)]
    )
