"""Pearson correlations over pairwise-complete observations.

Spark's ``corr`` fails on a constant column in ANSI mode and MLlib's does not support pairwise
deletion of nulls, so the coefficient is computed from sums of squares and cross products.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.catalog import LABEL
from cohortlens.functions.sqltext import exprs, ident, literal, over
from cohortlens.operators.features import DISC_BLENDS
from cohortlens.operators.profiling import get_numeric_columns
from cohortlens.operators.reshape import melt, top_k

TARGETS = (LABEL, "rating")

_VARIANCE_TOLERANCE = 1e-9
_PAIR_COLUMNS = ("feature_a", "feature_b")
_MOMENT_COLUMNS = (
    "n",
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "min_y",
    "max_x",
    "max_y",
)


def get_correlation_columns(master: DataFrame) -> list[str]:
    """Return the master table's numeric columns, except DISC blends (redundant with two flags)."""
    return [name for name in get_numeric_columns(master) if name not in DISC_BLENDS]


def top_correlations(
    df: DataFrame, columns: Sequence[str], targets: Sequence[str] = TARGETS, k: int = 20
) -> DataFrame:
    """Return the ``k`` other columns with the highest signed correlation to each target."""
    target_stats = (
        f"""struct({literal(name)} AS target,
                   regr_count({y}, value) AS pair_count,
                   regr_sxy({y}, value) AS sxy,
                   regr_sxx({y}, value) AS sxx,
                   regr_syy({y}, value) AS syy,
                   min({y}) < max({y}) AND min(IF({y} IS NULL, NULL, value))
                       < max(IF({y} IS NULL, NULL, value)) AS both_vary)"""
        for name, y in zip(targets, map(ident, targets))
    )
    pairs = (
        melt(df, [ident(name) for name in targets], columns)
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(*exprs(f"array({', '.join(target_stats)}) AS sums"))
        .selectExpr("feature", "inline(sums)")
        .filter("feature != target AND both_vary")
        .selectExpr(
            "target", "feature", f"{_correlation_sql()} AS correlation", "pair_count"
        )
    )
    ranked = top_k(pairs, ["target"], "round(correlation, 9) DESC, feature", k)
    return ranked.selectExpr("target", "place", "feature", "correlation", "pair_count")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every pair of ``columns``; null if either is constant over their complete rows.

    Each task reduces its partition to one set of moments per column pair using a few matrix
    products, and Spark merges these partial aggregates.
    """
    columns = sorted(columns)
    numeric_df = df.selectExpr(
        *(f"double({ident(name)}) AS {ident(name)}" for name in columns)
    )
    schema_fields = [f"{name} string" for name in _PAIR_COLUMNS] + [
        f"{name} double" for name in _MOMENT_COLUMNS
    ]
    partial_moments = numeric_df.mapInArrow(
        _make_pair_moments_mapper(columns), ", ".join(schema_fields)
    ).filter("n > 0")
    offsets = (
        f"mean_{axis} - sum(n * mean_{axis}) {over(_PAIR_COLUMNS)} / sum(n) {over(_PAIR_COLUMNS)} AS d{axis}"
        for axis in "xy"
    )
    pooled = (
        partial_moments.selectExpr("*", *offsets)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            *exprs(
                "bigint(sum(n)) AS pair_count",
                "sum(sxx + n * dx * dx) AS sxx",
                "sum(syy + n * dy * dy) AS syy",
                "sum(sxy + n * dx * dy) AS sxy",
                "min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary",
            )
        )
    )
    # A pair may have no complete rows, so generate the list of pairs from the column names.
    names = f"array({', '.join(map(literal, columns))})"
    pairs = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        f"{names}[id] AS feature_a",
        f"explode(slice({names}, int(id) + 2, {len(columns)})) AS feature_b",
    )
    return pairs.join(pooled, list(_PAIR_COLUMNS), "left").selectExpr(
        *_PAIR_COLUMNS,
        f"{_correlation_sql()} AS correlation",
        "coalesce(pair_count, 0) AS pair_count",
    )


def _correlation_sql() -> str:
    r = "sxy / sqrt(sxx * syy)"
    clamped = f"IF(abs({r}) < {_VARIANCE_TOLERANCE}, 0D, greatest(-1D, least(1D, {r})))"
    return f"IF(both_vary AND sxx * syy > 0, {clamped}, NULL)"


def _make_pair_moments_mapper(columns: Sequence[str]) -> Callable:
    """Build the mapper for `correlation_matrix` as a closure, so executors need not import it."""
    names = np.array(columns)

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [i, j] of each matrix describes column i over the rows where column j is non-null.
        shape = (len(names), len(names))
        count, total, squares, products = (np.zeros(shape) for _ in range(4))
        mins = np.full(shape, np.inf)
        maxs = np.full(shape, -np.inf)
        centre = np.zeros((len(names), 1))
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = ~np.isnan(values)
            # Centre on a median to keep the sums numerically stable, even with extreme outliers.
            for i in np.flatnonzero(not_null.any(axis=1) & (count.diagonal() == 0)):
                centre[i] = np.median(values[i, not_null[i]])
            centred = np.where(not_null, values - centre, 0.0)
            weights = not_null.astype(float)
            count += weights @ weights.T
            total += centred @ weights.T
            squares += centred**2 @ weights.T
            products += centred @ centred.T
            # Many columns share a null mask, so compute the min and max once per mask.
            columns_by_mask = {}
            for j, mask in enumerate(not_null):
                columns_by_mask.setdefault(mask.tobytes(), []).append(j)
            for group in columns_by_mask.values():
                group_values = values[:, not_null[group[0]]]
                batch_min = np.fmin.reduce(
                    group_values, axis=1, keepdims=True, initial=np.inf
                )
                batch_max = np.fmax.reduce(
                    group_values, axis=1, keepdims=True, initial=-np.inf
                )
                mins[:, group] = np.minimum(mins[:, group], batch_min)
                maxs[:, group] = np.maximum(maxs[:, group], batch_max)
        shift = total / np.maximum(count, 1)
        mean = centre + shift
        sxx = squares - total * shift
        sxy = products - total * shift.T
        moments = (count, mean, mean.T, sxx, sxx.T, sxy, mins, mins.T, maxs, maxs.T)
        a, b = np.triu_indices(len(names), k=1)
        fields = [names[a], names[b], *(matrix[a, b] for matrix in moments)]
        yield pa.RecordBatch.from_arrays(
            fields, names=[*_PAIR_COLUMNS, *_MOMENT_COLUMNS]
        )

    return compute_moments
