"""Exact order statistics for groups of any size.

Rows are first reduced to a histogram: the group keys, a ``value`` and its count ``n``. Scores have
low cardinality, so the histogram is usually small enough for Spark's weighted ``percentile``.
High-cardinality values, such as match rates, use distributed ranking instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    is_small,
    hot_key_threshold,
    with_known_size,
)
from cohortlens.functions.sqltext import exprs, quote_identifiers, over
from cohortlens.operators.joins import join_null_safe

MEDIAN = {"median_value": 0.5}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

_NON_NULL_COUNT_SQL = "sum(IF(value IS NULL, 0, n))"
# ``percentile`` buffers a group's values as objects, which are far larger in memory than on disk.
_TINY_SIZE_FRACTION = 1 / 8


def value_counts(
    df: DataFrame, keys: Sequence[str], value_expr: str = "value", weight: str = "1"
) -> DataFrame:
    """Return the histogram of ``value_expr`` for each group. Null is counted as a value."""
    grouped = df.groupBy(*exprs(*keys, f"double({value_expr}) AS value"))
    counts = grouped.agg(*exprs(f"sum({weight}) AS n"))
    return counts if is_small(counts, _TINY_SIZE_FRACTION) else checkpoint_table(counts)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add each group's exclusive running total, ``weight_before``, and its ``weight_total``.

    A plain window would send a whole group to one task. Instead, the rows are range-partitioned,
    each partition is summed independently, and only the partition totals are combined per group.
    ``order_by`` must uniquely identify each row within its group.
    """
    partitioned = checkpoint_table(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range", f"bigint({weight}) AS _weight"
        )
    )
    range_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*exprs("sum(_weight) AS _size"))
        .selectExpr(
            *range_keys,
            f"sum(_size) {over(keys, '_range')} - _size AS _offset",
            f"sum(_size) {over(keys)} AS weight_total",
        )
    )
    local_sums = partitioned.selectExpr(
        "*",
        f"sum(_weight) {over(range_keys, quote_identifiers(order_by))} - _weight AS _before",
    )
    joined = join_null_safe(
        local_sums, broadcast_if_small(with_known_size(offsets)), range_keys
    )
    return joined.selectExpr(
        "* EXCEPT (_range, _weight, _before, _offset)",
        "_offset + _before AS weight_before",
    )


def compute_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
) -> DataFrame:
    """Return one row per histogram group with its ``value_count`` and the given ``quantiles``.

    Quantiles are linearly interpolated. Nulls are ignored; an all-null group has null quantiles.
    """
    if not _groups_fit_in_task(counts, keys):
        return _quantiles_by_rank(counts, keys, quantiles)
    columns = [f"percentile(value, {p}D, n) AS {name}" for name, p in quantiles.items()]
    return counts.groupBy(*keys).agg(
        *exprs(f"{_NON_NULL_COUNT_SQL} AS value_count", *columns)
    )


def with_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
) -> DataFrame:
    """Add each group's quantiles to its histogram rows. See `compute_quantiles`."""
    if not _groups_fit_in_task(counts, keys):
        stats = checkpoint_table(
            _quantiles_by_rank(counts, keys, quantiles).drop("value_count")
        )
        return join_null_safe(counts, broadcast_if_small(stats), keys)
    columns = [
        f"percentile(value, {p}D, n) {over(keys)} AS {name}"
        for name, p in quantiles.items()
    ]
    return counts.selectExpr("*", *columns)


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min, quartiles and max per histogram group."""
    # Centering on the median avoids precision loss and gives exactly 0 for a constant group.
    sums = (
        with_quantiles(counts, keys, QUARTILES)
        .groupBy(*keys, *QUARTILES)
        .agg(
            *exprs(
                f"{_NON_NULL_COUNT_SQL} AS value_count",
                "sum(n * (value - median_value)) AS shift",
                "sum(n * pow(value - median_value, 2)) AS squares",
                "min(value) AS min_value",
                "max(value) AS max_value",
            )
        )
    )
    return sums.selectExpr(
        *keys,
        "value_count",
        "median_value + try_divide(shift, value_count) AS mean_value",
        """IF(value_count > 1, sqrt((squares - shift * shift / value_count) / (value_count - 1)),
              NULL) AS stddev_value""",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _groups_fit_in_task(counts: DataFrame, keys: Sequence[str]) -> bool:
    if is_small(counts, _TINY_SIZE_FRACTION):
        return True
    return (
        counts.groupBy(*keys)
        .count()
        .filter(f"count > {hot_key_threshold(counts)}")
        .isEmpty()
    )


def _quantiles_by_rank(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    distinct = counts.groupBy(*keys, "value").agg(*exprs(f"{_NON_NULL_COUNT_SQL} AS n"))
    ranked = with_running_totals(distinct, keys, ["value"], "n")
    columns = [
        f"{_interpolated_quantile_sql(p)} AS {name}" for name, p in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(*exprs("sum(n) AS value_count", *columns))


def _interpolated_quantile_sql(probability: float) -> str:
    position = f"{probability}D * (weight_total - 1)"
    lower, upper = (
        f"max(IF({rank} >= weight_before AND {rank} < weight_before + n, value, NULL))"
        for rank in (f"floor({position})", f"ceil({position})")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
