"""Sharding by Hilbert curve clustering over multiple metadata dimensions.

Rows that are close on the curve are close in every dimension. Each shard therefore has a small
bounding box, and a filter on any of the dimensions can skip most files.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    expr,
    getbit,
    greatest,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.functions.sqltext import ident
from cohortlens.llm.frames import materialize, materialize_result
from cohortlens.llm.ordering import count_at_most, rank_rows


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 in each shard).

    Each dimension is quantized into ``2 ** bits`` cells with roughly equal row counts. Rows are
    sorted along the curve and split into contiguous shards. Without ``weight``, shard row counts
    differ by at most one. With it (e.g. size in bytes), each shard is within one row's weight of
    an equal share.

    Null dimension values map to the lowest cell, and weights that are null or below 1 count as 1.
    Ties on the curve are broken by a row hash, which spreads hot keys across tasks and shards.
    Duplicate rows each get their own slot. All input columns are preserved, except that the three
    new ones overwrite any of the same name. Empty input produces an empty result.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Need at least one shard, and 1 to 63 bits over all dimensions"
        )
    weight = greatest(lit(1) if weight is None else weight, lit(1)).cast("long")
    hashable_columns = [ident(name) for name, dtype in df.dtypes if "map<" not in dtype]

    def build_assignments() -> DataFrame:
        cells = [_quantize_by_rank(df, col(ident(name)), bits) for name in dimensions]
        points = df.select(
            struct("*").alias("row"),
            hilbert_index(cells, bits).alias("curve_index"),
            xxhash64(*hashable_columns).alias("tie"),
            weight.alias("weight"),
        )
        ranked = rank_rows(points, ["curve_index", "tie"])
        shard_expr = f"CAST(weight_before AS DECIMAL(20)) * {num_shards} DIV {max(ranked.weight, 1)}"
        return ranked.rows.selectExpr(
            "row", "curve_index", "rank", f"int({shard_expr}) AS shard"
        )

    assignments = materialize_result(df.sparkSession, build_assignments)
    first_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
        .withField("slot", col("rank") - col("first_rank"))
    )
    # The broadcast table has only one row per shard.
    return (
        assignments.join(broadcast(first_ranks), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], path: str
) -> DataFrame:
    """Write `assign_shards` output to a new ``path``, partitioned by shard and sorted by slot.

    Returns a manifest for pruning: each shard's row count and each dimension's ``min_`` and ``max_``.
    """
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
    min_max_stats = [
        agg_func(ident(name)).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return materialize(
        sharded_df.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_stats)
    )


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the position of a grid cell along the Hilbert curve (Skilling, 2004)."""
    num_axes = len(cells)

    def reflect_or_swap(point: Column, step: Column) -> Column:
        """Reflect or swap the lower bits, depending on the current bit of the current axis."""
        axis = step % num_axes
        level = bits - 1 - (step / num_axes).cast("int")
        lower_mask = call_function("shiftleft", lit(1).cast("long"), level) - 1
        should_reflect = getbit(point[axis], level) == 1
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_mask)

        def xor_mask(i: Column) -> Column:
            should_swap = ~should_reflect & ((i == 0) | (i == axis))
            return (
                when(should_reflect & (i == 0), lower_mask)
                .when(should_swap, swap_mask)
                .otherwise(0)
            )

        return transform(point, lambda value, i: value.bitwiseXOR(xor_mask(i)))

    def interleave_bits(point: Column) -> Column:
        shifted_bits = [
            shiftleft(
                getbit(point[num_axes - 1 - pos % num_axes], lit(pos // num_axes)).cast(
                    "long"
                ),
                pos,
            )
            for pos in range(bits * num_axes)
        ]
        return reduce(lambda left, right: left.bitwiseOR(right), shifted_bits)

    steps = sequence(lit(0), lit(bits * num_axes - 1))
    gray_code = aggregate(
        steps, array(*cells).cast("array<long>"), reflect_or_swap, interleave_bits
    )
    return aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        gray_code,
        lambda code, shift: code.bitwiseXOR(call_function("shiftright", code, shift)),
    )


def _quantize_by_rank(df: DataFrame, value: Column, bits: int) -> Column:
    """Quantize by exact rank, assigning each value to the cell that contains its midpoint rank."""
    counts = df.groupBy(value.alias("value")).agg(count("*").alias("weight")).dropna()
    ranked = rank_rows(counts, ["value"])
    cell = expr(
        f"(2 * weight_before + weight) * {2**bits} DIV {2 * max(ranked.weight, 1)}"
    )
    bounds = []
    for cell_index, min_value in sorted(
        ranked.rows.groupBy(cell).agg(F.min("value")).collect()
    ):
        bounds += [lit(min_value)] * (cell_index - len(bounds))
    return count_at_most(array(*bounds), len(bounds), value) if bounds else lit(0)
