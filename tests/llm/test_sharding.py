from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length, lit, shiftright

from cohortlens.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_df, edge_case_rows, random_text


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coords = [shiftright("id", bits * axis) % 2**bits for axis in range(axes)]
    grid = spark.range(2 ** (axes * bits))
    path = sorted(grid.select(hilbert_index(coords, bits), array(*coords)).collect())
    assert [index for index, _ in path] == list(range(2 ** (axes * bits)))
    for (_, cell), (_, next_cell) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_shards_are_balanced_despite_ties_nulls_and_duplicates(spark, as_if_large):
    docs = make_documents(
        spark,
        edge_case_rows() + [(1, "a hot row")] * 40 + [(n, "tie") for n in range(30)],
    )
    sharded_df = assign_shards(docs.withColumn("slot", lit("old")), ["text", "a.b"], 7)
    assert_same_rows(sharded_df.drop("curve_index", "shard", "slot"), docs)
    assignments = sorted(sharded_df.select("shard", "slot").collect())
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(7) for slot in range(sizes[shard])
    ]
    assert set(sizes.values()) == {11, 12}


def test_weighted_shards_are_balanced_and_independent_of_partitioning(spark):
    docs = make_documents(spark, [(n, random_text(n, 1 + n % 30)) for n in range(300)])
    sharded_df, repartitioned_df = (
        assign_shards(df, ["doc_id"], 6, length("text"))
        for df in (docs, docs.repartition(7))
    )
    assert_same_rows(sharded_df, repartitioned_df)
    sizes = [
        row[1]
        for row in sharded_df.groupBy("shard").agg(F.sum(length("text"))).collect()
    ]
    assert len(sizes) == 6 and all(
        abs(size - sum(sizes) / 6) <= 30 * 8 for size in sizes
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(1024).selectExpr(
        "exp(id % 32) AS x", "char(65 + id DIV 32) AS y"
    )
    manifest = write_shards(
        assign_shards(grid, ["x", "y"], 16), ["x", "y"], str(tmp_path / "out")
    )
    assert manifest.filter("exp(3) BETWEEN min_x AND max_x").count() == 4
    assert manifest.filter("'Q' BETWEEN min_y AND max_y").count() == 4
    assert spark.read.parquet(str(tmp_path / "out")).filter("shard = 3").count() == 64


def test_empty_table(spark):
    assert assign_shards(make_df(spark, [], x=pa.string()), ["x"], 3).count() == 0
