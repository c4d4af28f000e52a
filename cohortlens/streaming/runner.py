"""Helpers for running streaming queries in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens.execution import short_lived_work
from cohortlens.sources.published import PublishedTable


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: PublishedTable,
    every: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, which updates ``table``.

    By default, process the available files and return. If ``every`` sets a trigger interval, such
    as '5 minutes', keep polling for new files. Spark replays the unfinished batch after a restart,
    so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_work():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_pending(table: PublishedTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the table's last committed batch."""
    return batch_id > table.progress().get("batch", -1)


def append_once(table: PublishedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if it has already been committed."""
    if is_pending(table, batch_id):
        table.append(batch_df, {"batch": batch_id})
