"""High-cardinality aggregation with bounded task size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortlens.execution import (
    checkpoint_table,
    fan_out_partitions,
    rows_per_task,
    required_task_count,
)
from cohortlens.operators.joins import join_null_safe

_SAMPLES_PER_TASK = 100


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)``, which must never combine rows with different ``keys``.

    Spark aggregates map-side before the shuffle, so with nearly unique keys a task would buffer its
    entire input split. Instead, the rows are repartitioned first, with the partition count based on
    the row count. Only hot keys that would fill a task on their own are aggregated map-side. They
    are detected by sampling, which affects only the partitioning. ``df`` should be cheap to rescan.
    """
    num_tasks = required_task_count(df)
    if num_tasks <= 1:
        return aggregate(df)
    num_tasks = max(num_tasks, fan_out_partitions(df))
    sample = df.sample(min(_SAMPLES_PER_TASK / rows_per_task(df), 1.0), seed=0)
    hot_counts = sample.groupBy(*keys).count().filter(f"count >= {_SAMPLES_PER_TASK}")
    hot_keys = checkpoint_table(hot_counts.drop("count"))
    if hot_keys.isEmpty():
        return aggregate(df.repartition(num_tasks, *keys))
    hot_keys = hot_keys.hint("broadcast")
    non_skewed = join_null_safe(df, hot_keys, keys, "anti").repartition(
        num_tasks, *keys
    )
    return aggregate(non_skewed).unionByName(
        aggregate(join_null_safe(df, hot_keys, keys, "semi"))
    )
