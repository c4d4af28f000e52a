"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, lit

from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    fan_out_partitions,
    is_small,
    hot_key_threshold,
    required_task_count,
)
from cohortlens.functions.sqltext import ident

# Any key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_CHUNK = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{ident(key)} <=> {ident(alias)}" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def should_use_hash_join(rows: DataFrame) -> bool:
    """Return whether ``rows`` is too large to broadcast but at most half fills each shuffle task."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return not is_small(rows) and 2 * required_task_count(rows) <= num_partitions


def shuffle_hash_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_tasks: int = 1,
) -> DataFrame:
    """Shuffle hash join in at least ``num_tasks`` tasks, without sorting or buffering ``rows``.

    Each task hashes a bounded part of ``lookup``, which has few rows per key and is cheap to count.
    """
    num_tasks = max(num_tasks, required_task_count(lookup), fan_out_partitions(rows))
    rows = rows.repartition(num_tasks, *keys)
    build_side = lookup.repartition(num_tasks, *keys)
    if how not in ("semi", "anti"):
        return rows.join(build_side.hint("shuffle_hash"), list(keys), how)
    # Spark would push a semi or anti join below the repartition and shuffle the rows twice.
    lookup_keys = build_side.select(*keys).distinct().withColumn("_found", lit(True))
    joined = rows.join(lookup_keys.hint("shuffle_hash"), list(keys), "left")
    return joined.filter("_found" if how == "semi" else "_found IS NULL").drop("_found")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hashed: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all ``rows`` of a hot key to one task.

    ``lookup`` should have few rows per key, and is broadcast if it is small. Otherwise, hot keys
    are detected by sampling, which affects only the partitioning. Their rows are broadcast-joined
    to the matching subset of ``lookup``, and only the remaining rows are shuffled. ``rows`` should
    be cheap to rescan. Set ``hashed`` to use `shuffle_hash_join` for the shuffled rows, which suits
    a narrow lookup. Pass ``sizes`` to skip sampling: it holds the keys and a ``count`` that is an
    upper bound on each key's row count.
    """

    def shuffle_join(df: DataFrame) -> DataFrame:
        return (
            shuffle_hash_join(df, lookup, keys, how)
            if hashed
            else df.join(lookup, keys, how)
        )

    keys = list(keys)
    if is_small(lookup):
        return rows.join(lookup.hint("broadcast"), keys, how)
    sizes = _estimate_key_counts(rows, keys) if sizes is None else sizes
    hot_counts = sizes.filter(f"count > {hot_key_threshold(rows)}")
    hot_keys = checkpoint_table(
        hot_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).drop("count")
    )
    if hot_keys.isEmpty():
        return shuffle_join(rows)
    hot_keys = hot_keys.hint("broadcast")
    hot_lookup = broadcast_if_small(
        checkpoint_table(lookup.join(hot_keys, keys, "semi"))
    )
    hot_joined = join_null_safe(rows, hot_keys, keys, "semi").join(
        hot_lookup, keys, how
    )
    return shuffle_join(join_null_safe(rows, hot_keys, keys, "anti")).unionByName(
        hot_joined
    )


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate frequent keys' ``count`` by sampling; exact counts would buffer all a task's keys."""
    fraction = min(_SAMPLES_PER_CHUNK / hot_key_threshold(rows), 1.0)
    sample = rows.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg((count("*") / fraction).alias("count"))
