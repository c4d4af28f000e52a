"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.execution import Result, ship_package

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 3 * 1024**2
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_VECTORED_IO_CONF = "parquet.hadoop.vectored.io.enabled"

# Per-worker cache. Only holds entries for the step this worker ran most recently.
_worker_cache: dict[uuid.UUID, dict] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package that yields dictionaries of columns.

    Python workers need the executor's non-heap memory. Unless the session already configures them,
    this sets a small Arrow batch size and disables vectored Parquet reads, whose threads each
    retain an off-heap buffer.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
    vectored_io_default = spark.conf.get(f"spark.hadoop.{_VECTORED_IO_CONF}", "false")
    spark.conf.set(
        _VECTORED_IO_CONF, spark.conf.get(_VECTORED_IO_CONF, vectored_io_default)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    step = uuid.uuid4()

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with _task_memory_scope(step):
            yield from (
                pa.RecordBatch.from_pydict(columns, arrow_schema)
                for columns in func(batches)
            )

    return df.mapInArrow(process_partition, schema)


def once_per_worker(factory: Callable[..., Result], *args: Hashable) -> Result:
    """Return ``factory(*args)``, cached across a worker's tasks in the current `map_batches` step.

    The value is evicted as soon as the worker runs a task from another step.
    """
    (step_cache,) = _worker_cache.values()
    if (factory, args) not in step_cache:
        step_cache[factory, args] = factory(*args)
    return step_cache[factory, args]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of ``df`` produced by `text_slices`."""
    return map_batches(df, lambda batches: map(func, text_slices(batches)), schema)


def text_slices(
    batches: Batches, group_col: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices with at most `SLICE_BYTES` of ``text``.

    An oversized text gets its own slice, and a new slice starts whenever ``group_col`` changes.
    Slice boundaries are independent of the input batch boundaries.
    """
    buffered, slice_bytes, current_key = [], 0, None
    for batch in batches:
        sizes = (pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES).tolist()
        group_keys = (
            batch[group_col].to_numpy().tolist() if group_col else [None] * len(sizes)
        )
        start = 0
        for row, (size, key) in enumerate(zip(sizes, group_keys)):
            if slice_bytes and (slice_bytes + size > SLICE_BYTES or key != current_key):
                yield pa.concat_batches([*buffered, batch[start:row]])
                buffered, slice_bytes, start = [], 0, row
            slice_bytes, current_key = slice_bytes + size, key
        buffered.append(batch[start:])
    if slice_bytes:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Batches, group_col: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that consecutive rows with the same ``group_col`` value stay in one batch.

    The caller is responsible for bounding the group size.
    """
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            merged = pa.concat_batches(buffered)
            group_keys = merged[group_col].to_numpy()
            split_idx = (
                np.flatnonzero(group_keys[1:] != group_keys[:-1]).max(initial=-1) + 1
            )
            if split_idx:
                yield merged[:split_idx]
            buffered = [merged[split_idx:]]
            n_rows = n_rows - split_idx
    if n_rows:
        yield pa.concat_batches(buffered)


def document_columns(docs: pa.RecordBatch, rows: np.ndarray | None = None) -> Columns:
    """Return ``doc_id`` and ``doc_key`` for the given row indices, or for all rows by default."""
    keys = docs.select(["doc_id", "doc_key"])
    return dict(
        zip(keys.column_names, (keys if rows is None else keys.take(rows)).columns)
    )


@contextmanager
def _task_memory_scope(step: uuid.UUID) -> Iterator[None]:
    """Evict stale cache entries and release unused Arrow memory around a task.

    Workers are reused, so memory would otherwise accumulate across steps. The task uses the system
    allocator, which shares freed pages with numpy, whereas Arrow's default allocator retains them.
    """
    if step not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step] = {}
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    default_pool.release_unused()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        # A pool only releases its pages while it is the default, so release before switching back.
        system_pool.release_unused()
        pa.set_memory_pool(default_pool)
