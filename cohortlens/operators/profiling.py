"""Data profiling: dataset shapes, missing values and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.numbers import finite_or_null, percent_half_even
from cohortlens.functions.sqltext import exprs, ident, quote_identifiers, literal
from cohortlens.operators.cleaning import MAX_MISSING_SCORES, count_missing_scores
from cohortlens.operators.histograms import (
    QUARTILES,
    describe,
    value_counts,
    with_quantiles,
)
from cohortlens.operators.reshape import row_weight_sql, melt, union_all

SERIES_KEY = ("dataset", "column_name")

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
_FENCE_TOLERANCE = 1e-9


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in _NUMERIC_TYPES]


def get_table_shapes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each dataset."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS dataset",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
        )
        for name, df in datasets.items()
    )


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``keys``, numbered deterministically in ``place``."""
    non_key_cols = [name for name in df.columns if name not in keys]
    first_rows = df.orderBy(*keys).limit(n)
    sorted_rows_sql = (
        f"sort_array(collect_list(struct({quote_identifiers([*keys, *non_key_cols])})))"
    )
    return first_rows.selectExpr(
        f"posexplode({sorted_rows_sql}) AS (row_index, fields)"
    ).selectExpr(
        "row_index + 1 AS place", *(f"fields.{ident(name)}" for name in df.columns)
    )


def profile_nulls(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return null counts and percentages for columns with nulls, highest first per dataset."""
    counts = union_all(_count_nulls(name, df) for name, df in datasets.items())
    return (
        counts.filter("value > 0")
        .selectExpr(
            *SERIES_KEY,
            "row_count",
            "value AS null_count",
            f"{percent_half_even('value', 'row_count')} AS null_percent",
        )
        .orderBy(
            ["dataset", "null_count", "column_name"], ascending=[True, False, True]
        )
    )


def missing_score_distribution(
    papi: DataFrame, population: DataFrame, threshold: int = MAX_MISSING_SCORES
) -> DataFrame:
    """Count employees in ``population`` by their number of missing work-style scores."""
    return (
        count_missing_scores(papi)
        .join(population, "employee_id", "semi")
        .groupBy("null_scores")
        .agg(
            *exprs(
                "count(*) AS employee_count",
                f"null_scores > {threshold} AS over_threshold",
            )
        )
    )


def summarise_by_dimension(
    df: DataFrame, measures: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute the count, median and standard deviation of each measure per dimension value."""
    name_cols = {dimension: f"{dimension}_name" for dimension in dimensions}
    unpivoted = melt(df, measures, name_cols, name="dimension", sql_type="string")
    measure_values = melt(
        unpivoted.filter("value IS NOT NULL").withColumnRenamed("value", "group_name"),
        ["dimension", "group_name"],
        measures,
        name="measure",
    )
    keys = ["measure", "dimension", "group_name"]
    return describe(value_counts(measure_values, keys), keys).selectExpr(
        *keys, "value_count", "median_value", "stddev_value"
    )


def compute_series_histograms(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Build a histogram per numeric column for `describe_numeric` and `compute_box_statistics`.

    Datasets may be pre-aggregated, with duplicate row counts in ``copies``.
    """
    series = []
    for name, df in datasets.items():
        numeric_cols = get_numeric_columns(df.drop("copies"))
        dataset_sql = f"{literal(name)} AS dataset"
        # Add one null per column so that empty datasets still appear in the report.
        placeholder = df.sparkSession.range(0, 1, numPartitions=1)
        for source, value_cols in (
            (df, numeric_cols),
            (placeholder, dict.fromkeys(numeric_cols, "NULL")),
        ):
            id_cols = [dataset_sql, f"{row_weight_sql(source)} AS copies"]
            series.append(melt(source, id_cols, value_cols, name="column_name"))
    return value_counts(union_all(series), SERIES_KEY, weight="copies")


def describe_numeric(histograms: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles from `compute_series_histograms`."""
    return describe(histograms, SERIES_KEY)


def compute_box_statistics(
    histograms: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per series from `compute_series_histograms`.

    Whiskers extend to the furthest values within ``iqr_multiplier`` times the IQR of the box.
    """
    fence_offset_sql = f"({iqr_multiplier}D * (q3 - q1) + {_FENCE_TOLERANCE})"
    is_inlier = f"value BETWEEN q1 - {fence_offset_sql} AND q3 + {fence_offset_sql}"
    return (
        with_quantiles(histograms, SERIES_KEY, QUARTILES)
        .groupBy(*SERIES_KEY, *QUARTILES)
        .agg(
            *exprs(
                f"least(q1, min(IF({is_inlier}, value, NULL))) AS whisker_low",
                f"greatest(q3, max(IF({is_inlier}, value, NULL))) AS whisker_high",
                f"sum(IF(NOT {is_inlier}, n, 0)) AS outlier_count",
            )
        )
    )


def _count_nulls(dataset_name: str, df: DataFrame) -> DataFrame:
    value_exprs = {
        column: (
            finite_or_null(ident(column))
            if dtype in ("float", "double")
            else ident(column)
        )
        for column, dtype in df.dtypes
    }
    non_null_counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count({expr}) AS {ident(column)}" for column, expr in value_exprs.items()),
    )
    return melt(
        non_null_counts,
        [f"{literal(dataset_name)} AS dataset", "row_count"],
        {column: f"row_count - {ident(column)}" for column in value_exprs},
        name="column_name",
        sql_type="bigint",
    )
