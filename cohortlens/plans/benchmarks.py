"""Queries that identify top performers and audit the stored benchmark cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cohorts
from cohortlens.schemas import BENCHMARKS, DIM_VALUES, EMPLOYEES, PERFORMANCE
from cohortlens.sources.tables import HrTables


def role_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated employees per role and year, with and without invalid ratings."""
    tables = HrTables(spark, data_dir)
    roles = cohorts.employee_roles(tables[EMPLOYEES], tables[DIM_VALUES])
    return cohorts.role_cohorts(tables[PERFORMANCE], roles)


def cohort_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year cohort turnover per role to show how fast a benchmark goes stale."""
    tables = HrTables(spark, data_dir)
    roles = cohorts.employee_roles(tables[EMPLOYEES], tables[DIM_VALUES])
    ratings = cohorts.role_ratings(tables[PERFORMANCE], roles)
    return cohorts.cohort_turnover(cohorts.top_rated(ratings))


def benchmark_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored cohort members, flagging unknown employees and role mismatches."""
    tables = HrTables(spark, data_dir)
    return cohorts.audit_members(
        tables[BENCHMARKS], tables[EMPLOYEES], tables[DIM_VALUES]
    )
