"""Data preparation queries, from raw profiles through cleaning to the model matrix.

Unless stated otherwise, each query covers the study population: employees with a valid rating in
the latest year.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.catalog import LABEL
from cohortlens.operators import cleaning, features, profiling
from cohortlens.plans.study import AssessmentStudy, Study, load_population_profiles
from cohortlens.schemas import DIMENSIONS, PERFORMANCE
from cohortlens.sources.tables import HrTables


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's organisation dimension names, rating and raw test results."""
    return load_population_profiles(HrTables(spark, data_dir), DIMENSIONS).drop(LABEL)


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cognitive scores and personality codes per employee, with missing values imputed."""
    study = Study(HrTables(spark, data_dir), dimensions=["major"])
    return study.clean_profiles.selectExpr("employee_id", "iq", "gtq", "mbti", "disc")


def preview_profiles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` cleaned profiles, ordered by employee ID."""
    return profiling.preview(clean_profiles(spark, data_dir), ["employee_id"], n)


def clean_papi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop employees with too many missing PAPI scores and impute the remaining nulls."""
    return AssessmentStudy(HrTables(spark, data_dir)).clean_papi


def clean_competencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing and invalid competency scores with the pillar median."""
    return AssessmentStudy(HrTables(spark, data_dir)).labelled_competencies


def clean_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank strength themes and re-rank the rest from 1."""
    return AssessmentStudy(HrTables(spark, data_dir)).clean_strengths


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees' rating history, imputing missing ratings with the employee's median."""
    return cleaning.impute_ratings(HrTables(spark, data_dir)[PERFORMANCE])


def personality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each employee's MBTI and DISC codes as indicator columns."""
    profiles = cleaning.repair_personality_codes(
        load_population_profiles(HrTables(spark, data_dir))
    )
    return features.with_personality_flags(profiles).selectExpr(
        "employee_id", "mbti", *features.PERSONALITY_COLUMNS
    )


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee: cleaned profile, label, flags, scales, themes and pillars."""
    return Study(HrTables(spark, data_dir)).master


def model_matrix(
    spark: SparkSession, data_dir: str, include_papi: bool = False
) -> DataFrame:
    """Return the model input: each employee's label and features as non-null numeric columns."""
    return Study(HrTables(spark, data_dir), include_papi=include_papi).matrix
