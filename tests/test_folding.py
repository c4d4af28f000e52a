"""Tests for block-wise deduplication of long tables, done once for both fitting and scoring."""

import pyarrow as pa
import pytest

from cohortlens.execution import TASK_SETTING
from cohortlens.operators import folding
from tests.compare import assert_same_rows
from tests.conftest import spark_settings


@pytest.mark.parametrize(("once", "owners"), [(True, 300), (False, 300), (True, 3)])
def test_deduplicate_and_join_matches_group_by_count_and_join(spark, once, owners):
    df = spark.range(0, 8000, numPartitions=3).selectExpr(
        f"CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 'É0' ELSE 'É' || (id % {owners}) END AS who",
        "elt(1 + int(id % 3), 'a', '', NULL) AS code",
        "nullif(int(id % 7), 3) AS score",
    )
    lookup_df = spark.range(9).selectExpr(
        "concat('É', nullif(id % 6, 4)) AS who", "id % 2 AS mark"
    )
    counts_df = df.groupBy(*df.columns).count()
    original_batch_limit = spark.conf.get(folding._BATCH_SETTING, None)
    with spark_settings(spark, {TASK_SETTING: "1000"}):
        result_df = folding.deduplicate_and_join(df, lookup_df, "who", once)
    assert_same_rows(
        result_df, counts_df.join(lookup_df.distinct() if once else lookup_df, "who")
    )
    key_files_df = result_df.select("who", "_metadata.file_path").distinct()
    assert key_files_df.count() == key_files_df.select("who").distinct().count()
    assert spark.conf.get(folding._BATCH_SETTING, None) == original_batch_limit


def test_hot_key_is_aggregated_before_shuffle():
    schema = pa.schema({"who": pa.int64(), "copies": pa.int64()})
    keys = [*range(10), *[3] * 1000]
    (packed,) = folding._pack_shuffle_blocks(
        schema, 10, 5000, [pa.record_batch({"who": keys, "_task": keys})]
    )
    blocks = [
        pa.ipc.read_record_batch(block.as_buffer(), schema) for block in packed["block"]
    ]
    expected = [[{"who": n, "copies": 1001 if n == 3 else 1}] for n in range(10)]
    assert [block.to_pylist() for block in blocks] == expected
