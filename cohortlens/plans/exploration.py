"""Exploratory queries: missing values, distributions, and high performers versus other employees.

Unless stated otherwise, queries cover the population, defined as employees with a valid rating in
the latest year. High performers are the population members rated 5.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.catalog import CONTEXT_DIMENSIONS
from cohortlens.operators import (
    cleaning,
    comparison,
    correlation,
    estimates,
    features,
    profiling,
    significance,
)
from cohortlens.plans.study import (
    AssessmentStudy,
    Study,
    load_population,
    load_population_profiles,
)
from cohortlens.schemas import COMPETENCIES, PAPI, PROFILES
from cohortlens.sources.tables import HrTables

IMPUTED_MEASURES = ("iq", "gtq")
IMPUTATION_CONTEXT = ("grade", "education", "department", "major")


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the four analysis datasets before cleaning."""
    return profiling.get_table_shapes(Study(HrTables(spark, data_dir)).raw_datasets)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the four analysis datasets before cleaning."""
    return profiling.profile_nulls(Study(HrTables(spark, data_dir)).raw_datasets)


def remaining_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the remaining nulls in the master table and the cleaned long-format tables."""
    return profiling.profile_nulls(Study(HrTables(spark, data_dir)).final_datasets)


def papi_missing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by number of missing PAPI scores, flagging those with too many to impute."""
    tables = HrTables(spark, data_dir)
    return profiling.missing_score_distribution(tables[PAPI], load_population(tables))


def cognitive_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unimputed cognitive scores by context dimension to guide median imputation."""
    profiles = load_population_profiles(HrTables(spark, data_dir), IMPUTATION_CONTEXT)
    return profiling.summarise_by_dimension(
        profiles, IMPUTED_MEASURES, IMPUTATION_CONTEXT
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and quartiles of the cleaned numeric columns."""
    return profiling.describe_numeric(
        Study(HrTables(spark, data_dir), ["major"]).clean_series
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for the cleaned numeric columns."""
    return profiling.compute_box_statistics(
        Study(HrTables(spark, data_dir), ["major"]).clean_series
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of high performers and of other employees."""
    return comparison.compute_class_balance(load_population(HrTables(spark, data_dir)))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by rating."""
    return comparison.compute_rating_histogram(
        load_population(HrTables(spark, data_dir))
    )


def tenure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of tenure in years for each class."""
    members = load_population(HrTables(spark, data_dir))
    return comparison.estimate_tenure_density(features.with_tenure_years(members))


def cognitive_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class means of the four cognitive measures after imputation."""
    return comparison.compute_class_means(
        Study(HrTables(spark, data_dir), ["major"]).clean_profiles
    )


def personality_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each class that has each personality trait."""
    profiles = cleaning.repair_personality_codes(
        load_population_profiles(HrTables(spark, data_dir))
    )
    return comparison.compute_personality_prevalence(
        features.with_personality_flags(profiles)
    )


def strength_prevalence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each theme's difference in prevalence between high performers and other employees."""
    study = AssessmentStudy(HrTables(spark, data_dir))
    return comparison.compute_strength_prevalence_gap(study.theme_mentions)


def competency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competency pillars by the score gap between high performers and other employees."""
    study = AssessmentStudy(HrTables(spark, data_dir))
    return comparison.compute_competency_gap(study.repaired_competencies, study.roster)


def context_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class against six organisation attributes, each with an independence test."""
    return significance.context_crosstab(
        load_population(HrTables(spark, data_dir), CONTEXT_DIMENSIONS)
    )


def context_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test per organisation attribute, with no minimum observation count."""
    members = load_population(HrTables(spark, data_dir), CONTEXT_DIMENSIONS)
    return significance.context_chi_square(members)


def top_mbti_types(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent MBTI personality types in each class."""
    return comparison.top_mbti_types(
        load_population_profiles(HrTables(spark, data_dir)), k
    )


def top_disc_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent DISC behaviour styles in each class."""
    return comparison.top_disc_profiles(
        load_population_profiles(HrTables(spark, data_dir)), k
    )


def top_strengths(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent strength themes in each class."""
    return comparison.top_strengths(
        AssessmentStudy(HrTables(spark, data_dir)).theme_mentions, k
    )


def top_papi_scales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` work-style scales with the highest mean among high performers."""
    return comparison.top_papi_scales(
        AssessmentStudy(HrTables(spark, data_dir)).papi_gaps, k
    )


def top_papi_gaps(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` work-style scales with the largest gap in favour of high performers."""
    return comparison.top_papi_gaps(
        AssessmentStudy(HrTables(spark, data_dir)).papi_gaps, k
    )


def top_correlations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the features most positively correlated with high performance and with the rating."""
    master = Study(HrTables(spark, data_dir), ["major"]).master
    return correlation.top_correlations(
        master, correlation.get_correlation_columns(master), k=k
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric master columns to find redundant features."""
    master = Study(HrTables(spark, data_dir), ["major"]).master
    return correlation.correlation_matrix(
        master, correlation.get_correlation_columns(master)
    )


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per test, scale and pillar over all rows, for use as score norms."""
    tables = HrTables(spark, data_dir)
    return estimates.estimate_score_quartiles(
        tables[PROFILES], tables[PAPI], tables[COMPETENCIES]
    )


def approx_assessment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of employees with a valid review per pillar and year, over all rows."""
    return estimates.estimate_assessment_coverage(
        HrTables(spark, data_dir)[COMPETENCIES]
    )
