"""Intermediate tables, size-checked broadcasts and concurrent Spark jobs."""

import io
import math
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.folders import Folder, WorkFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SMALL_TABLE_SETTING = "spark.cohortlens.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 8 * 1024**2
CHUNK_SETTING = "spark.cohortlens.chunkRows"
DEFAULT_CHUNK_ROWS = 10_000
TASK_SETTING = "spark.cohortlens.taskRows"
DEFAULT_TASK_ROWS = 500_000

_FAN_OUT_BYTES = 4 * 1024**2
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_ship_lock = Lock()


def create_work_dir(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It goes with the enclosing `short_lived_work` or, without one or if ``lasting``, when the
    application ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.gettempdir()
    folder = WorkFolder(spark, root, label)
    if not lasting and (cleanup := _cleanup_stack.get()):
        cleanup.callback(folder.remove)
    return folder.path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a new work directory that outlives the job."""
    return output_dir or create_work_dir(spark, "output", lasting=True)


@contextmanager
def short_lived_work() -> Iterator[ExitStack]:
    """Delete the work directories created inside the block when it exits.

    Call ``pop_all`` on the yielded stack to take over responsibility for cleanup.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield cleanup


def checkpoint_table(df: DataFrame, compressed: bool = True) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and read it back.

    The result survives executor loss, has a known size and supports column pruning. Repetitive
    rows compress to almost nothing, so pass ``compressed=False`` for such data if its size will
    determine whether it is broadcast.
    """
    spark = df.sparkSession
    path = create_work_dir(spark, "table")
    df.write.mode("append").options(
        **({} if compressed else _UNCOMPRESSED_WRITE_OPTIONS)
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Check whether the size of ``df`` is at most ``share`` times the small-table limit.

    The size is the optimizer's estimate, based on the input files.
    """
    limit = int(
        df.sparkSession.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES))
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit * share
    )


def with_known_size(df: DataFrame) -> DataFrame:
    """Return ``df`` if it is known to be small; otherwise checkpoint it to get its actual size."""
    return df if is_small(df) else checkpoint_table(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small; otherwise return it as is for a shuffle join."""
    return df.hint("broadcast") if is_small(df) else df


def hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is treated as skewed and split."""
    return int(df.sparkSession.conf.get(CHUNK_SETTING, str(DEFAULT_CHUNK_ROWS)))


def rows_per_task(df: DataFrame) -> int:
    """Return the target number of long-format rows in each task's hash table."""
    return int(df.sparkSession.conf.get(TASK_SETTING, str(DEFAULT_TASK_ROWS)))


def required_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to process ``df`` at `rows_per_task` rows each.

    ``df`` should be cheap to count. Byte size is a poor proxy here, since a long-format table
    takes only one to four bytes per row in Parquet.
    """
    return math.ceil(df.count() / rows_per_task(df))


def fan_out_partitions(df: DataFrame) -> int:
    """Return the partition count to use before a step that multiplies the rows of ``df``.

    By default, adaptive query execution coalesces partitions based on their size before the
    fan-out. This uses one per few megabytes of input, up to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / _FAN_OUT_BYTES)
    )
    return min(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, using the partition count from `fan_out_partitions`."""
    return df.repartition(fan_out_partitions(df), *keys)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Call ``action`` on each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with `run_concurrently`."""
    return run_concurrently(spark, lambda step: step(), steps)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    with _ship_lock:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_work_dir(spark, "code", lasting=True))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{archive_name}")
