"""Queries that match employees to vacancies, from per-variable scores to shortlists."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sqltext import literal
from cohortlens.operators import (
    baselines,
    estimates,
    matches,
    rankings,
    rates,
    report,
    variables,
)
from cohortlens.operators.cohorts import cohort_members
from cohortlens.operators.matches import MATCH_KEY, MATCH_RESULT_COLUMNS
from cohortlens.operators.reshape import union_all
from cohortlens.plans.scoring import BenchmarkScorer
from cohortlens.plans.study import load_population
from cohortlens.schemas import (
    BENCHMARKS,
    DIM_VALUES,
    EMPLOYEES,
    PAPI,
    PROFILES,
    STRENGTHS,
    VARIABLE_MAP,
)
from cohortlens.sources.tables import HrTables

DEFAULT_VACANCY = "JV001"


def numeric_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid test and work-style scores in long format, with their test and group."""
    return _load_scores(HrTables(spark, data_dir)).selectExpr(
        "employee_id", "tv", "sub_tv", "tgv", "tv_score", "is_inverse"
    )


def trait_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each profile's two personality codes into one row per trait."""
    return _load_traits(HrTables(spark, data_dir)).selectExpr(
        "employee_id", "code_column", "pos", "tv", "sub_tv", "tgv"
    )


def top_five_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top five mapped themes in rank order, with their groups."""
    return variables.collect_top_strengths(
        _load_themes(HrTables(spark, data_dir))
    ).drop("tv")


def numeric_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median score of each vacancy's cohort on every test and work-style scale."""
    tables = HrTables(spark, data_dir)
    return baselines.numeric_baselines(
        _load_scores(tables), _members(tables)
    ).selectExpr(
        "job_vacancy_id", "sub_tv", "tv", "tgv", "baseline_score", "score_count"
    )


def categorical_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traits and themes in each vacancy's cohort by position, flagging the mode."""
    tables = HrTables(spark, data_dir)
    traits_and_themes = union_all([_load_traits(tables), _load_themes(tables)])
    cohort_baselines = baselines.categorical_baselines(
        traits_and_themes, _members(tables)
    )
    return baselines.mark_modal(cohort_baselines).selectExpr(
        "job_vacancy_id", "tv", "pos", "sub_tv", "tgv", "holder_count", "is_modal"
    )


def numeric_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each score as a percentage of each cohort's median, reversed if lower is better."""
    tables = HrTables(spark, data_dir)
    scores = _load_scores(tables)
    medians = baselines.numeric_baselines(scores, _members(tables))
    return matches.match_numeric_scores(scores, medians).selectExpr(
        *MATCH_KEY, *MATCH_RESULT_COLUMNS
    )


def trait_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's personality traits with every cohort trait at the same position."""
    tables = HrTables(spark, data_dir)
    traits = _load_traits(tables)
    cohort_traits = baselines.categorical_baselines(traits, _members(tables))
    return matches.match_traits(traits, cohort_traits).selectExpr(
        *MATCH_KEY, "pos", *MATCH_RESULT_COLUMNS
    )


def strength_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the cohort members' top-five themes appear in each employee's top five."""
    tables = HrTables(spark, data_dir)
    themes = _load_themes(tables)
    cohort_themes = baselines.categorical_baselines(themes, _members(tables))
    matched = matches.match_strengths(
        variables.collect_top_strengths(themes), cohort_themes
    )
    return matched.selectExpr(*MATCH_KEY, "pos", *MATCH_RESULT_COLUMNS)


def group_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean match rate per employee, vacancy and variable group, with the tests used."""
    scorer = BenchmarkScorer(HrTables(spark, data_dir))
    return rates.group_match_rates(scorer.candidates, scorer.card)


def final_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall match rate and group coverage per employee and stored vacancy."""
    return BenchmarkScorer(HrTables(spark, data_dir)).final_rates


def modal_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall match rates using only each cohort's modal trait and theme per position."""
    return BenchmarkScorer(HrTables(spark, data_dir), modal=True).final_rates


def weighted_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall match rates using each vacancy's stored group weights."""
    scorer = BenchmarkScorer(HrTables(spark, data_dir))
    return rates.weighted_match_rates(scorer.candidates, scorer.benchmarks)


def match_report(
    spark: SparkSession,
    data_dir: str,
    vacancy_id: str = DEFAULT_VACANCY,
    modal: bool = False,
) -> DataFrame:
    """Report all employees' variable, group and overall match rates for one vacancy, best first."""
    tables = HrTables(spark, data_dir)
    vacancy = tables[BENCHMARKS].filter(f"job_vacancy_id = {literal(vacancy_id)}")
    scorer = BenchmarkScorer(tables, vacancy, modal)
    report_df = report.build_match_report(
        scorer.items, scorer.card, scorer.groups, tables[EMPLOYEES], tables[DIM_VALUES]
    )
    return report_df.drop("job_vacancy_id")


def vacancy_shortlists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` internal candidates for each vacancy, excluding its cohort members."""
    tables = HrTables(spark, data_dir)
    scorer = BenchmarkScorer(tables)
    return rankings.build_shortlists(
        scorer.final_rates, scorer.members, tables[EMPLOYEES], tables[DIM_VALUES], k
    )


def best_vacancy_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's best-matching vacancy and their lowest-scoring group for it."""
    tables = HrTables(spark, data_dir)
    return rankings.select_best_vacancies(
        BenchmarkScorer(tables).candidates, tables[EMPLOYEES]
    )


def match_by_org_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vacancy's match rates by directorate, position and grade."""
    tables = HrTables(spark, data_dir)
    final_rates = BenchmarkScorer(tables).final_rates
    by_unit = rankings.rates_by_org_unit(
        final_rates, tables[EMPLOYEES], tables[DIM_VALUES]
    )
    return by_unit.drop("stddev_rate")


def match_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vacancy's match rates by performance rating, excluding its cohort members."""
    tables = HrTables(spark, data_dir)
    scorer = BenchmarkScorer(tables)
    by_rating = rankings.rates_by_rating(
        scorer.final_rates, scorer.members, load_population(tables)
    )
    return by_rating.drop("max_rate")


def approx_match_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile match rates for each vacancy."""
    tables = HrTables(spark, data_dir)
    final_rates = BenchmarkScorer(tables).final_rates
    return estimates.estimate_match_cutoffs(
        rankings.restrict_to_employees(final_rates, tables[EMPLOYEES])
    )


def _members(tables: HrTables) -> DataFrame:
    return cohort_members(tables[BENCHMARKS])


def _load_scores(tables: HrTables) -> DataFrame:
    return variables.numeric_variables(
        tables[PROFILES], tables[PAPI], tables[VARIABLE_MAP], tables.catalog.papi_test
    )


def _load_traits(tables: HrTables) -> DataFrame:
    return variables.trait_variables(tables[PROFILES], tables[VARIABLE_MAP])


def _load_themes(tables: HrTables) -> DataFrame:
    return variables.strength_variables(
        tables[STRENGTHS], tables[VARIABLE_MAP], tables.catalog.strengths_test
    )
