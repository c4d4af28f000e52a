"""Select the analysis population and enrich it with organisational dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortlens.catalog import HIGH_RATING, LABEL, RATING_RANGE
from cohortlens.execution import broadcast_if_small, is_small
from cohortlens.functions.numbers import finite_or_null
from cohortlens.functions.sqltext import exprs, literal, within
from cohortlens.operators.joins import shuffle_hash_join, join_skewed
from cohortlens.operators.reshape import union_all
from cohortlens.schemas import DIMENSIONS, PROFILES


def get_latest_valid_performance(performance: DataFrame) -> DataFrame:
    """Return the latest year's rows with a valid rating, never falling back to an earlier year."""
    latest_year = performance.selectExpr("max(year)").scalar()
    return performance.filter(col("year") == latest_year).filter(
        within("rating", RATING_RANGE)
    )


def build_rated_population(employees: DataFrame, performance: DataFrame) -> DataFrame:
    """Return employees with a valid latest-year rating, plus ``year``, max ``rating`` and label."""
    ratings = (
        get_latest_valid_performance(performance)
        .groupBy("employee_id")
        .agg(*exprs("max(year) AS year", "max(rating) AS rating"))
    )
    if is_small(employees):
        return label_high_performers(employees.join(ratings, "employee_id"))
    attribute_cols = [name for name in employees.columns if name != "employee_id"]
    rated_employees = shuffle_hash_join(ratings, employees, ["employee_id"])
    return label_high_performers(
        rated_employees.select("employee_id", *attribute_cols, "year", "rating")
    )


def label_high_performers(df: DataFrame, rating: int = HIGH_RATING) -> DataFrame:
    """Add ``is_high_performer``: 1 if the row's rating equals ``rating``, else 0."""
    return df.selectExpr("*", f"int(rating <=> {rating}) AS {LABEL}")


def restrict_to_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Keep rows for employees in ``population``, preserving duplicates (semi join)."""
    return join_skewed(
        df, population.select("employee_id"), ["employee_id"], "semi", hashed=True
    )


def exclude_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Keep rows with no matching employee in ``population`` (anti join)."""
    return join_skewed(
        df, population.select("employee_id"), ["employee_id"], "anti", hashed=True
    )


def stack_dimensions(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-dimension lookup tables (``<dimension>_id``, ``name``) into ``dim_values``."""
    return union_all(
        lookup.selectExpr(
            f"{dimension}_id AS dim_id", f"{literal(dimension)} AS dimension", "name"
        )
        for dimension, lookup in lookups.items()
    )


def with_dimension_names(
    employees: DataFrame, dim_values: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Replace each ``<dimension>_id`` with ``<dimension>_name``, which is null for unknown IDs."""
    lookup = broadcast_if_small(dim_values)
    for dimension in dimensions:
        names = lookup.filter(f"dimension = {literal(dimension)}").selectExpr(
            f"dim_id AS {dimension}_id", f"name AS {dimension}_name"
        )
        employees = employees.join(names, f"{dimension}_id", "left")
    return employees.drop(*(f"{dimension}_id" for dimension in dimensions))


def with_pillar_labels(competencies: DataFrame, pillars: DataFrame) -> DataFrame:
    """Add ``pillar_label``, which is null for an unknown code."""
    labelled = competencies.join(broadcast_if_small(pillars), "pillar_code", "left")
    return labelled.selectExpr(*competencies.columns, "pillar_label")


def with_test_results(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each member's raw test results, using null for NaN, infinity and missing profiles."""
    results = profiles.selectExpr(
        *(
            f"{finite_or_null(column)} AS {column}" if dtype == "double" else column
            for column, dtype in PROFILES.columns.items()
        )
    )
    if is_small(profiles):
        return members.join(results, "employee_id", "left")
    return shuffle_hash_join(members, results, ["employee_id"], "left")
