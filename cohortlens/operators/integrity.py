"""Data quality checks that list or count violations of the schema's constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.execution import broadcast_if_small
from cohortlens.functions.numbers import finite_or_null
from cohortlens.functions.sqltext import (
    exprs,
    ident,
    quote_identifiers,
    literal,
    within,
)
from cohortlens.operators.grouping import aggregate_by_key
from cohortlens.operators.reshape import melt
from cohortlens.schemas import DIMENSIONS


@dataclass(frozen=True)
class ColumnRule:
    """A validation rule. ``violation`` is a SQL predicate with a ``{value}`` column placeholder."""

    column: str
    name: str
    violation: str


def required(column: str) -> ColumnRule:
    return ColumnRule(column, "required", "{value} IS NULL")


def max_length(column: str, length: int) -> ColumnRule:
    return ColumnRule(column, "length", f"length({{value}}) > {length}")


def trimmed_length(column: str, length: int) -> ColumnRule:
    return ColumnRule(column, "length", f"length(trim({{value}})) != {length}")


def in_range(column: str, bounds: tuple[int, int]) -> ColumnRule:
    return ColumnRule(column, "range", f"NOT {within('{value}', bounds)}")


def check_columns(df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return the null and violation counts for each rule in a single scan. NaN counts as null."""
    types = dict(df.dtypes)
    rule_exprs = []
    for rule in rules:
        value = (
            finite_or_null(ident(rule.column))
            if types[rule.column] == "double"
            else ident(rule.column)
        )
        rule_exprs.append(
            f"""struct({literal(rule.column)} AS column_name,
                       {literal(rule.name)} AS rule,
                       count(*) AS row_count,
                       count_if({value} IS NULL) AS null_count,
                       count_if({rule.violation.format(value=value)}) AS violation_count)"""
        )
    return df.selectExpr(f"inline(array({', '.join(rule_exprs)}))")


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated values of ``key``, ignoring keys that contain a null.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """

    def count_rows(rows: DataFrame) -> DataFrame:
        variants = rows.groupBy(*exprs(*map(ident, df.columns))).agg(
            *exprs("count(*) AS _copies")
        )
        totals = exprs("sum(_copies) AS row_count", "count(*) AS distinct_rows")
        return variants.groupBy(*key).agg(*totals)

    keyed_rows = df.filter(
        " AND ".join(f"{ident(column)} IS NOT NULL" for column in key)
    )
    return (
        aggregate_by_key(keyed_rows, key, count_rows)
        .filter("row_count > 1")
        .selectExpr(
            f"{literal(','.join(key))} AS key_columns",
            f"concat_ws('|', {quote_identifiers(key)}) AS key_value",
            "row_count",
            "distinct_rows",
        )
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the non-null values of ``column`` missing from ``parent``, with their row counts."""
    key_counts = child.filter(f"{ident(column)} IS NOT NULL").groupBy(column).count()
    return key_counts.join(parent, column, "anti").selectExpr(
        f"{literal(column)} AS child_column",
        f"string({ident(column)}) AS missing_value",
        "count AS row_count",
    )


def find_unknown_dimension_ids(
    employees: DataFrame, dim_values: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per employee row and ``dimension`` with an unknown, non-null ``dim_id``."""
    id_columns = {dimension: f"{dimension}_id" for dimension in DIMENSIONS}
    return (
        melt(employees, keep, id_columns, name="dimension", sql_type="bigint")
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "dim_id")
        .join(broadcast_if_small(dim_values), ["dimension", "dim_id"], "anti")
    )


def check_dimension_keys(employees: DataFrame, dim_values: DataFrame) -> DataFrame:
    """Check all dimension ids of ``employees`` in a single scan, as `check_foreign_key` would."""
    missing = (
        find_unknown_dimension_ids(employees, dim_values)
        .groupBy("dimension", "dim_id")
        .count()
    )
    return missing.selectExpr(
        "concat(dimension, '_id') AS child_column",
        "string(dim_id) AS missing_value",
        "count AS row_count",
    )
