"""Tests for operators that distribute large groups and skewed keys across tasks."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cohortlens import execution
from cohortlens.jobs import benchmarking
from cohortlens.operators import (
    cleaning,
    cohorts,
    histograms,
    integrity,
    profiling,
    rankings,
)
from cohortlens.operators.grouping import aggregate_by_key
from cohortlens.operators.joins import join_skewed
from cohortlens.operators.reshape import literal_frame
from cohortlens.plans import exploration, matching, preparation
from cohortlens.plans.study import load_population
from cohortlens.schemas import PERFORMANCE
from cohortlens.sources.folders import Folder
from cohortlens.sources.published import PublishedTable
from cohortlens.sources.tables import HrTables
from tests.compare import assert_same_rows
from tests.conftest import LARGE_TABLE_SETTINGS, spark_settings
from tests.tables import write_tables


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = (
        df.select("*", spark_partition_id().alias("task")).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@pytest.mark.usefixtures("at_either_size")
def test_describe_matches_numpy(spark):
    rng = random.Random(3)
    groups = {
        "continuous": [rng.gauss(1e6, 1) for _ in range(500)],
        "tied": [float(rng.randint(1, 3)) for _ in range(200)],
        "constant": [0.1] * 7,
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = literal_frame(
        spark, "key string, value double", [*rows, ("one", 4.0), ("none", None)]
    )
    expected = [
        (
            key,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(
        histograms.describe(histograms.value_counts(df, ["key"]), ["key"]),
        [*expected, ("one", 1, 4.0, None, *[4.0] * 5), ("none", 0, *[None] * 7)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_span_range_boundaries(spark):
    weights = [n % 4 for n in range(300)]
    df = literal_frame(
        spark, "key int, place int, n int", [(1, *p) for p in enumerate(weights)]
    )
    totals_df = histograms.with_running_totals(df, ["key"], ["place"], "n")
    prefix_sums = accumulate(weights[:-1], initial=0)
    assert_same_rows(
        totals_df.select("place", "weight_before", "weight_total"),
        [(position, total, sum(weights)) for position, total in enumerate(prefix_sums)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_matches_regular_join_and_distributes_hot_keys(spark, how):
    skewed_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "CASE id % 6 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE 0 END AS key",
        "'x' AS text",
    )
    lookup_df = spark.range(0, 1500).selectExpr("id AS key", "id * 2 AS doubled")
    # The full lookup table is too large to broadcast, but its hot-key rows are small enough.
    spark.conf.set(execution.SMALL_TABLE_SETTING, "4000")
    assert not execution.is_small(lookup_df)
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max_partition_share(joined_df) < 0.15


@pytest.mark.parametrize("ranks", [1, 100])
def test_reranking_distributes_hot_key_across_partitions(spark, ranks):
    strengths_df = spark.range(400_000).selectExpr(
        "'E' AS employee_id", f"int(id % {ranks}) AS rank", "'Host' AS theme"
    )
    ranked_df = cleaning.rerank_present_strengths(strengths_df, strengths_df.limit(1))
    assert np.array_equal(
        np.sort(ranked_df.toArrow()["new_rank"]), np.arange(1, 400_001)
    )
    assert max_partition_share(ranked_df) < 2.5 / execution.fan_out_partitions(
        strengths_df
    )


def test_match_report_distributes_hot_key_mixed_with_regular_keys(spark, tmp_path):
    employee_ids = [f"E{n}" for n in range(3000)]
    data_dir = write_tables(
        tmp_path,
        employees=[(employee_id,) for employee_id in employee_ids],
        papi_scores=[
            (employee_id, "Papi_01", 5)
            for employee_id in employee_ids + ["E0"] * 100_000
        ],
        map_tgv=[{"sub_tv": "Papi_01", "tv": "PAPI", "tgv": "Drive"}],
        talent_benchmarks=[("JV001", "Clerk", None, None, ["E0"])],
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = matching.match_report(spark, data_dir)
        assert report_df.count() == 103_000
        assert max_partition_share(report_df) < 0.25
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Generate inline\(items|\bExchange", plan)[0].startswith(
        "Generate"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (exploration.competency_gap, ["competencies_yearly"]),
        (preparation.master_dataset, ["competencies_yearly", "papi_scores"]),
    ],
)
def test_statistics_scan_each_long_table_once(
    spark, small_dir, monkeypatch, query, tables
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        execution.checkpoint_table(query(spark, small_dir))
    assert ["".join(plans).count(f"/{table}.parquet") for table in tables] == [1] * len(
        tables
    )


def test_rate_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.uniform(0, 100) for _ in range(200)],
        "close": [50 + rng.random() / 50 for _ in range(301)],
        None: [0.0, 100.0, 100.0, 0.0],
    }
    rows = [("V", unit, rate) for unit, rates in groups.items() for rate in rates]
    schema = "job_vacancy_id string, unit string, final_match_rate double"
    rates_df = literal_frame(spark, schema, rows)
    assert_same_rows(
        rankings.summarise_rates(rates_df, ["unit"]).drop("job_vacancy_id", "max_rate"),
        [
            (unit, len(v), np.mean(v), np.median(v), np.std(v, ddof=1))
            for unit, v in groups.items()
        ],
    )


def test_millions_of_members_in_a_small_file_are_not_broadcast(spark):
    ids_expr = (
        "transform(sequence(1, 5000), n -> concat('E', n)) AS selected_talent_ids"
    )
    benchmarks_df = execution.checkpoint_table(
        spark.range(400).selectExpr("id AS job_vacancy_id", ids_expr)
    )
    assert execution.is_small(benchmarks_df)
    assert not execution.is_small(
        cohorts.cohort_members(benchmarks_df).select("employee_id")
    )


def test_job_cleans_up_intermediate_tables(spark, small_dir, tmp_path, monkeypatch):
    work_folders = []

    class TrackedWorkFolder(execution.WorkFolder):
        def __init__(self, *args):
            super().__init__(*args)
            work_folders.append(self)

    monkeypatch.setattr(execution, "WorkFolder", TrackedWorkFolder)
    result_df = benchmarking.benchmark_refresh(spark, small_dir, str(tmp_path))
    assert work_folders and not any(folder.has(".") for folder in work_folders)
    assert result_df.count() > 0


def test_load_population_prunes_columns_and_year_partitions(spark, small_dir, tmp_path):
    ratings_df = HrTables(spark, small_dir)[PERFORMANCE]
    PublishedTable.of(spark, str(tmp_path), PERFORMANCE).write(ratings_df)
    population_df = load_population(HrTables(spark, str(tmp_path), small_dir)).select(
        "rating"
    )
    plan = population_df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<employee_id:string>" in plan and "fullname" not in plan
    assert "GreaterThanOrEqual(rating,1)" in plan
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = Subquery", plan)


def test_broadcast_depends_on_size(spark):
    def has_broadcast_hint(num_rows: int) -> bool:
        df = execution.broadcast_if_small(spark.range(num_rows))
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(1000)
    assert not has_broadcast_hint(10**9)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = execution.checkpoint_table(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_short_lived_work_removes_only_dirs_created_in_scope(spark):
    outer_dir = execution.create_work_dir(spark, "lasting")
    with execution.short_lived_work():
        scoped_dir = execution.create_work_dir(spark, "passing")
        assert Folder(spark, scoped_dir).has(".")
    assert Folder(spark, outer_dir).has(".") and not Folder(spark, scoped_dir).has(".")


@pytest.fixture
def small_tasks(spark):
    with spark_settings(spark, {execution.TASK_SETTING: "1000"}):
        yield


@pytest.mark.usefixtures("small_tasks")
def test_aggregate_by_key_bounds_partition_size_with_hot_keys(spark):
    df = spark.range(0, 20_000, numPartitions=10).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END AS key"
    )
    counts_df = aggregate_by_key(
        df, ["key"], lambda part_df: part_df.groupBy("key").count()
    )
    assert_same_rows(counts_df, df.groupBy("key").count())
    assert (
        max_partition_share(aggregate_by_key(df, ["key"], lambda part_df: part_df))
        <= 0.05
    )


def test_table_is_partitioned_by_year_without_sorting(spark, tmp_path):
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "int(2020 + id % 5) AS year"
    )
    table = PublishedTable(spark, str(tmp_path), "yearly", "year")
    table.write(df)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and not re.search(r"\bSort\b", plan)
    assert_same_rows(table.read(), df)


@pytest.mark.usefixtures("small_tasks")
def test_uniqueness_check_bounds_partition_size(spark):
    df = spark.range(20_000).selectExpr("id DIV 2 AS key", "id % 4 = 0 AS odd_one")
    duplicates_df = integrity.check_unique(df, ["key"])
    assert_same_rows(
        duplicates_df, [("key", str(n), 2, 2 - n % 2) for n in range(10_000)]
    )
    assert max_partition_share(duplicates_df) < 0.07


@pytest.mark.usefixtures("small_tasks", "at_either_size")
def test_score_aggregation_bounds_partition_size(spark):
    scores_df = spark.range(20_000).selectExpr(
        "id DIV 4 AS employee_id", "id % 2 AS k", "id % 2 + 3 AS score"
    )
    members_df = spark.range(0, 5000, 2).selectExpr("id AS employee_id")
    counts_df = cleaning.score_counts(scores_df, "k", members_df)
    assert_same_rows(
        counts_df, [(n, k, k + 3, 2) for n in range(0, 5000, 2) for k in (0, 1)]
    )
    assert len(counts_df.inputFiles()) >= 20


def test_clean_competencies_uses_hash_join_without_preaggregation(
    spark, awkward_dir, monkeypatch
):
    expected = preparation.clean_competencies(spark, awkward_dir).collect()
    monkeypatch.delattr(cleaning, "score_counts")
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        cleaned_df = preparation.clean_competencies(spark, awkward_dir)
        plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [employee_id" in plan
        assert_same_rows(cleaned_df, expected)


def test_series_histograms_weight_preaggregated_rows_by_count(spark):
    aggregated_df = literal_frame(
        spark, "score int, copies long", [(1, 3), (2, 1), (1, 4)]
    )
    counts_df = profiling.compute_series_histograms({"scores": aggregated_df}).filter(
        "value IS NOT NULL"
    )
    assert_same_rows(
        counts_df, [("scores", "score", 1.0, 7), ("scores", "score", 2.0, 1)]
    )
