"""DataFrame reshaping utilities shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.execution import hot_key_threshold, spread
from cohortlens.functions.sqltext import ident, literal, quote_literals, over

# Spark skips codegen for a `stack` with more name-value pairs than this.
_MAX_STACK_COLUMNS = 24


def literal_frame(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python task."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str] | Mapping[str, str],
    name: str = "feature",
    sql_type: str = "double",
) -> DataFrame:
    """Unpivot columns or named expressions into rows of ``name`` and ``value``, keeping nulls."""
    if not isinstance(value_cols, Mapping):
        value_cols = {column: ident(column) for column in value_cols}
    if len(value_cols) > _MAX_STACK_COLUMNS:
        values_sql = ", ".join(
            f"CAST({sql} AS {sql_type})" for sql in value_cols.values()
        )
        return df.selectExpr(
            *id_cols, f"posexplode(array({values_sql})) AS (_place, value)"
        ).selectExpr(
            "* EXCEPT (_place, value)",
            f"array({quote_literals(value_cols)})[_place] AS {name}",
            "value",
        )
    pairs_sql = ", ".join(
        f"{literal(key)}, CAST({sql} AS {sql_type})" for key, sql in value_cols.items()
    )
    return df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {pairs_sql}) AS ({name}, value)"
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in column ``name``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    return df.selectExpr("*", f"row_number() {over(keys, order_by)} AS {name}").filter(
        f"{name} <= {k}"
    )


def row_weight_sql(rows: DataFrame) -> str:
    """Return SQL for each row's frequency weight: ``copies`` if that column exists, else 1."""
    return "copies" if "copies" in rows.columns else "1L"


def weighted_mean(rows: DataFrame, value: str) -> str:
    """Return SQL for the frequency-weighted mean of the expression ``value`` over ``rows``."""
    weight_sql = row_weight_sql(rows)
    return f"sum(double({value}) * {weight_sql}) / sum(IF({value} IS NULL, NULL, {weight_sql}))"


def repeat_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index.

    Rows are repartitioned by ``keys`` and chunk, so a large ``copies`` count is split across tasks.
    """
    chunk_size = hot_key_threshold(df)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {chunk_size}L)) AS first_copy"
    )
    return spread(chunks, *keys, "first_copy").selectExpr(
        "* EXCEPT (first_copy, copies)",
        f"explode(sequence(first_copy, least(first_copy + {chunk_size}, copies) - 1)) AS copy",
    )
