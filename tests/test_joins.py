"""Tests that joins of long tables bound the rows held per task and shuffle only once."""

import pytest

from cohortlens import execution
from cohortlens.operators import joins
from cohortlens.plans.study import load_population_profiles
from cohortlens.sources.tables import HrTables
from tests.compare import assert_same_rows
from tests.conftest import LARGE_TABLE_SETTINGS, spark_settings


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_detected_without_counting_every_key(spark):
    df = spark.range(200_000).selectExpr("IF(id % 4 = 0, -1, id) AS key")
    counts_df = joins._estimate_key_counts(df, ["key"])
    assert counts_df.count() < 3000
    assert_same_rows(
        counts_df.filter(f"count > {execution.DEFAULT_CHUNK_ROWS}").select("key"),
        [(-1,)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["semi", "anti"])
def test_semi_and_anti_hash_joins_shuffle_each_side_once(spark, how):
    df = spark.range(100).selectExpr("id", "nullif(id % 10, 0) AS key")
    lookup_df = spark.range(20).selectExpr("nullif(id % 5, 1) AS key")
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        joined_df = joins.shuffle_hash_join(df, lookup_df, ["key"], how)
        assert get_executed_plan(joined_df).count("Exchange") == 2
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_large_population_avoids_sort_merge_join(spark, awkward_dir):
    expected = load_population_profiles(HrTables(spark, awkward_dir)).collect()
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        profiles_df = load_population_profiles(HrTables(spark, awkward_dir))
        assert "SortMergeJoin" not in get_executed_plan(profiles_df)
        assert_same_rows(profiles_df, expected)
