"""Test that streaming results match batch results regardless of order, batching or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from cohortlens import schemas
from cohortlens.sources.published import PublishedTable
from cohortlens.streaming import feeds
from tests.compare import assert_matches_definition, assert_same_rows
from tests.tables import NOON, add_file, generate_edge_case_rows, write_tables

# (streaming job, source table, reference SQL definition, table whose write is interrupted)
JOBS = [
    (
        feeds.stream_role_cohorts,
        schemas.PERFORMANCE,
        "top_rated_members",
        "role_cohort_members",
    ),
    (
        feeds.stream_benchmark_requests,
        schemas.REQUESTS,
        "benchmark_refresh",
        "talent_benchmarks",
    ),
    (
        feeds.stream_profile_matches,
        schemas.PROFILES,
        "profile_matches",
        "profile_matches",
    ),
    (
        feeds.stream_rating_upserts,
        schemas.EXPORT_LINES,
        "upserted_ratings",
        "performance_yearly",
    ),
    (
        feeds.stream_export_monitor,
        schemas.EXPORT_LINES,
        "export_feed_counts",
        "seen_exports",
    ),
]


@pytest.mark.parametrize(
    ("job", "source", "definition", "stopped"),
    JOBS,
    ids=[job.__name__ for job, *_ in JOBS],
)
def test_out_of_order_stream_matches_batch_after_restart_and_replay(
    spark, tmp_path, stop_before, job, source, definition, stopped
):
    tables = generate_edge_case_rows(seed=2, staff=60)
    rows = random.Random(7).sample(tables[source.name], len(tables[source.name]))
    data_dir = write_tables(tmp_path, **{**tables, source.name: rows[0::3]})
    add_file(data_dir, source, rows[1::3])
    add_file(data_dir, source, rows[2::3])
    output_dir = tmp_path / "output"

    stop_before(stopped, version=3)
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        job(spark, data_dir, str(output_dir), files_per_batch=1)
    job(spark, data_dir, str(output_dir), files_per_batch=1)
    # Without its commit log entry, Spark treats the last micro-batch as incomplete and replays it.
    commit_files = list(output_dir.glob("*/stream/commits/*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    result_df = job(spark, data_dir, str(output_dir), files_per_batch=1)
    assert_matches_definition(result_df, definition, data_dir)


def test_upsert_ignores_stale_export_and_skips_unaffected_partitions(spark, tmp_path):
    def make_export_line(line_id, exported_at, csv_line):
        return line_id, "site", "performance_yearly", exported_at, NOON, csv_line

    data_dir = write_tables(
        tmp_path,
        performance_yearly=[("A", 2024, 1), ("A", 2025, 2), ("A", 2025, 2)],
        hr_export_lines=[
            make_export_line(1, NOON, "A,2025,5"),
            make_export_line(2, NOON, "A,,5"),
        ],
    )
    output_dir = str(tmp_path / "output")
    feeds.stream_rating_upserts(spark, data_dir, output_dir)
    table = PublishedTable.of(spark, output_dir, schemas.PERFORMANCE)
    original_2024_files = table.read([2024]).inputFiles()

    add_file(
        data_dir,
        schemas.EXPORT_LINES,
        [make_export_line(3, None, "A,2025,3"), make_export_line(4, None, "B,2025,4")],
    )
    # A late-arriving file with an old modification time must still be ingested.
    os.utime(max(tmp_path.glob("hr_export_lines.parquet/*")), (1, 1))
    ratings_df = feeds.stream_rating_upserts(spark, data_dir, output_dir)
    assert_same_rows(
        ratings_df, [("A", 2024, 1, None), ("A", 2025, 5, 1), ("B", 2025, 4, 4)]
    )
    assert table.read([2024]).inputFiles() == original_2024_files
    quarantine_df = PublishedTable(spark, output_dir, feeds.RATING_QUARANTINE).read()
    assert_same_rows(quarantine_df.select("csv_line", "status"), [("A,,5", "invalid")])
