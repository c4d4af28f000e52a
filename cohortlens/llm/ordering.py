"""Global ranking and range partitioning without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    pmod,
    row_number,
    spark_partition_id,
    split,
    when,
)

from cohortlens.llm.frames import bind, materialize

MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16


class RankedRows(NamedTuple):
    rows: DataFrame
    count: int
    weight: int


def rank_rows(df: DataFrame, order_by: Sequence[str]) -> RankedRows:
    """Add ``rank`` and ``weight_before``: the count and total ``weight`` of all preceding rows.

    Rows are ranked within range partitions, and only each partition's totals are collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    totals = partitioned.groupBy("part").agg(F.count("*"), F.sum("weight")).collect()
    num_partitions = max((partition_id for partition_id, _, _ in totals), default=0) + 1
    counts = [0] * num_partitions
    weights = [0] * num_partitions
    for partition_id, count, weight in totals:
        counts[partition_id], weights[partition_id] = count, weight

    def partition_offset(values: list[int]) -> Column:
        prefix_sums = ",".join(map(str, accumulate(values, initial=0)))
        return split(lit(prefix_sums), ",").cast("array<long>")[col("part")]

    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_weight_before = F.sum("weight").over(running_window) - col("weight")
    ranked = partitioned.withColumns(
        {
            "rank": partition_offset(counts) + row_number().over(running_window) - 1,
            "weight_before": partition_offset(weights) + local_weight_before,
        }
    )
    return RankedRows(ranked.drop("part"), sum(counts), sum(weights))


def count_at_most(bounds: Column, size: int, value: Column) -> Column:
    """Count how many of the ``size`` ascending ``bounds`` are <= ``value``; 0 if it is null."""
    steps = lit([1 << bit for bit in range(size.bit_length(), -1, -1)])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(bounds, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return bind(value, binary_search)


def document_sort_key() -> Column:
    """Build a string that sorts `to_keyed_documents` rows by id (nulls last), then by key."""
    unsigned_id = lpad(F.hex(col("doc_id").bitwiseXOR(-(2**63))), 16, "0")
    return concat(coalesce(unsigned_id, lit("Z")), lpad(F.hex("doc_key"), 16, "0"))


class DocumentRangePartitioner:
    """Partitions `to_keyed_documents` rows into contiguous ranges of about ``rows_per_range``.

    Ranges are numbered from 0. Boundaries are sampled by document hash, so they depend only on the
    data, not on the cluster. There are at most `MAX_RANGES`; a larger corpus gets larger ranges.
    """

    def __init__(self, docs: DataFrame, rows_per_range: int):
        rows_per_range = max(rows_per_range, 2 * docs.count() // MAX_RANGES)
        samples_per_range = min(_SAMPLES_PER_RANGE, rows_per_range)
        sampled = docs.filter(
            pmod("doc_key", lit(rows_per_range // samples_per_range)) == 0
        )
        sort_keys = (
            sampled.select(document_sort_key())
            .distinct()
            .limit(samples_per_range * MAX_RANGES)
        )
        self.cuts: list[str] = sorted(row[0] for row in sort_keys.collect())[
            samples_per_range::samples_per_range
        ]

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self) -> Column:
        """Return a document's range index. Each boundary is an inclusive lower bound."""
        if not self.cuts:
            return lit(0)
        bounds = split(lit(",".join(self.cuts)), ",")
        return count_at_most(bounds, len(self.cuts), document_sort_key())
