"""Deduplicate large tables, recording each row's occurrence count in ``copies``."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    fan_out_partitions,
    rows_per_task,
    ship_package,
    required_task_count,
)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_LIMIT = str(2**31 - 1)


def deduplicate_and_join(
    df: DataFrame, lookup: DataFrame, key: str, once: bool = False
) -> DataFrame:
    """Deduplicate ``df`` with a ``copies`` count, join ``lookup`` on ``key``, and checkpoint.

    Spark's overhead is per row, so a large table is shuffled as blocks of rows, one per target
    partition. That single shuffle serves both the deduplication and the join, with bounded task
    size. It also clusters rows by key, so later partial aggregation reduces them before a shuffle.

    ``lookup`` should have few rows per key; set ``once`` to deduplicate it as well. Both DataFrames
    should be cheap to count.
    """
    lookup = lookup.withColumn(key, col(key).cast(df.schema[key].dataType))
    deduplicated = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    joined = deduplicated.join(
        broadcast_if_small(lookup.distinct() if once else lookup), key
    )
    num_tasks = required_task_count(df)
    if num_tasks <= 1:
        return checkpoint_table(joined)

    ship_package(df.sparkSession)
    num_tasks = max(num_tasks, required_task_count(lookup), fan_out_partitions(df))
    partition_id = pmod(F.hash(key), lit(num_tasks))
    schema = to_arrow_schema(deduplicated.schema)
    pack = partial(_pack_shuffle_blocks, schema, num_tasks, 2 * rows_per_task(df))
    blocks = df.withColumn("_task", partition_id).mapInArrow(
        pack, "_task int, block binary"
    )
    left, right = (
        side.repartitionById(num_tasks, "_task").groupBy("_task")
        for side in (blocks, lookup.withColumn("_task", partition_id))
    )
    output_schema = to_arrow_schema(joined.schema)

    def process_partition(packed: pa.Table, lookup_part: pa.Table) -> pa.Table:
        batches = [
            pa.ipc.read_record_batch(block.as_buffer(), schema)
            for block in packed["block"]
        ]
        lookup_part = lookup_part.drop_columns("_task")
        lookup_part = lookup_part.cast(
            pa.schema([output_schema.field(c) for c in lookup_part.column_names])
        )
        if once:
            lookup_part = lookup_part.group_by(
                lookup_part.column_names, use_threads=False
            ).aggregate([])
        counts = _deduplicate_with_counts(
            pa.Table.from_batches(batches, schema).combine_chunks()
        )
        matched = counts.join(
            lookup_part, key, join_type="inner", use_threads=False
        ).combine_chunks()
        key_codes = matched[key].combine_chunks().dictionary_encode().indices.to_numpy()
        return matched.select(output_schema.names).take(_stable_argsort(key_codes))

    with _disable_arrow_byte_limit(df.sparkSession):
        return checkpoint_table(
            left.cogroup(right).applyInArrow(process_partition, joined.schema)
        )


@contextmanager
def _disable_arrow_byte_limit(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip Spark's per-row Arrow batch size check, unless the session sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, _NO_LIMIT)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)


def _pack_shuffle_blocks(
    layout: pa.Schema, tasks: int, buffer_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each buffer of rows into one block per target partition.

    Blocks over twice the mean size are deduplicated map-side, so a hot key does not overload a task.
    """
    for buffer in _buffer_batches(batches, buffer_rows):
        partition_ids = buffer["_task"].to_numpy()
        ordered = buffer.drop_columns("_task").take(_stable_argsort(partition_ids))
        ordered = pa.record_batch(
            [*ordered.columns, np.ones(len(partition_ids), np.int64)], schema=layout
        )
        sizes, blocks = np.bincount(partition_ids), []
        nonempty_ids = np.flatnonzero(sizes)
        for stop, size in zip(
            sizes.cumsum()[nonempty_ids].tolist(), sizes[nonempty_ids].tolist()
        ):
            block = ordered.slice(stop - size, size)
            if size * tasks > 2 * len(partition_ids):
                block = pa.concat_batches(
                    _deduplicate_with_counts(pa.table(block)).to_batches()
                )
            blocks.append(block.serialize().to_pybytes())
        yield pa.record_batch({"_task": nonempty_ids.astype(np.int32), "block": blocks})


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            buffer = pa.concat_batches(pending)
            pending = []
            row_count = 0
            yield buffer
    if row_count:
        yield pa.concat_batches(pending)


def _deduplicate_with_counts(table: pa.Table) -> pa.Table:
    keys = table.column_names[:-1]
    totals = table.group_by(keys, use_threads=False).aggregate([("copies", "sum")])
    return totals.select([*keys, "copies_sum"]).rename_columns(table.column_names)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Downcast and stably argsort ``values``; NumPy sorts 8- and 16-bit integers in linear time."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).argsort(
        kind="stable"
    )
