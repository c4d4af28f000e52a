"""Structured Streaming jobs.

Each job streams one table from Parquet files, incrementally updates a table in ``output_dir`` and
returns it once all available files are processed. Input files are read from ``feed_dir``, which
defaults to ``data_dir``. ``data_dir`` holds the other tables and may be a store. No job uses a
watermark, so late rows are never dropped and results do not depend on arrival order or batching.

``files_per_batch`` limits the micro-batch size, and ``every`` sets a trigger interval that keeps
the job running; see `run_batches`. Each checkpoint is stored inside the output table's directory,
so the two stay together.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint_table, resolve_output_dir
from cohortlens.jobs.benchmarking import BenchmarkStore
from cohortlens.operators import cohorts, exports
from cohortlens.operators.baselines import numeric_baselines
from cohortlens.operators.rates import compute_score_only_rates
from cohortlens.operators.variables import cognitive_variables
from cohortlens.schemas import (
    BENCHMARKS,
    DIM_VALUES,
    EMPLOYEES,
    EXPORT_LINES,
    PERFORMANCE,
    PROFILES,
    REQUESTS,
    VARIABLE_MAP,
    Table,
)
from cohortlens.sources.published import PublishedTable
from cohortlens.sources.tables import HrTables, empty_table
from cohortlens.streaming.runner import append_once, is_pending, run_batches

ROLE_COHORTS = Table(
    "role_cohort_members",
    {
        "role_name": "string",
        "year": "int",
        "employee_id": "string",
        "top_rating": "int",
        "cohort_size": "bigint",
    },
    partition_by="year",
)
PROFILE_MATCHES = Table(
    "profile_matches",
    {
        "job_vacancy_id": "string",
        "employee_id": "string",
        "score_count": "int",
        "test_match_rate": "double",
    },
)
EXPORT_MONITOR = Table(
    "export_monitor",
    {
        "source_site": "string",
        "export_date": "date",
        "line_count": "bigint",
        "late_count": "bigint",
        "resent_count": "bigint",
        "last_received_at": "timestamp_ntz",
    },
)
SEEN_EXPORTS = Table(
    "seen_exports", {"digest": "binary", "week": "date"}, partition_by="week"
)
TEST_BASELINES = "test_baselines"
RATING_QUARANTINE = "rating_quarantine"
MAX_PARTITIONS_PER_BATCH = 5000


def stream_role_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each role's top-rated cohort as ratings arrive.

    The current members are the only state needed, since a lower rating can never become the top.
    """
    tables = HrTables(spark, data_dir)
    table = _initialize_table(
        spark, resolve_output_dir(spark, output_dir), ROLE_COHORTS
    )
    roles = cohorts.employee_roles(tables[EMPLOYEES], tables[DIM_VALUES])

    def process_batch(ratings: DataFrame, _: int) -> None:
        years = _get_affected_partitions(ratings, "year")
        current_members = table.read(years)
        members = cohorts.update_top_rated(
            current_members, cohorts.role_ratings(ratings, roles)
        )
        table.replace_partitions(members.selectExpr(*ROLE_COHORTS.columns), years)

    stream = HrTables(spark, feed_dir or data_dir).stream(PERFORMANCE, files_per_batch)
    run_batches(stream, process_batch, table, every)
    return table.read()


def stream_benchmark_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Apply vacancy requests to the benchmark table as they arrive.

    Each row tracks its first and last request, so out-of-order requests are merged correctly.
    """
    store = BenchmarkStore(
        HrTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    table = store.table
    table.create_if_absent(store.read())

    def process_batch(requests: DataFrame, _: int) -> None:
        store.write(store.update_for(checkpoint_table(requests)))

    stream = HrTables(spark, feed_dir or data_dir).stream(REQUESTS, files_per_batch)
    run_batches(stream, process_batch, table, every)
    return store.read()


def stream_profile_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Score incoming profiles against every vacancy on the four numeric tests.

    Baselines are persisted on the first run and never updated, so match rates stay comparable.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = HrTables(spark, data_dir)
    baselines = PublishedTable(spark, output_dir, TEST_BASELINES)
    if not baselines.exists():
        scores = cognitive_variables(tables[PROFILES], tables[VARIABLE_MAP])
        baselines.write(
            numeric_baselines(scores, cohorts.cohort_members(tables[BENCHMARKS]))
        )
    table = _initialize_table(spark, output_dir, PROFILE_MATCHES)

    def process_batch(profiles: DataFrame, batch_id: int) -> None:
        batch_scores = cognitive_variables(profiles, tables[VARIABLE_MAP])
        append_once(
            table, compute_score_only_rates(batch_scores, baselines.read()), batch_id
        )

    stream = HrTables(spark, feed_dir or data_dir).stream(PROFILES, files_per_batch)
    run_batches(stream, process_batch, table, every)
    return table.read()


def stream_rating_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert exported ratings into the rating table, keeping the latest export for each key.

    Each batch overwrites only the affected year partitions. Invalid lines are quarantined.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = HrTables(spark, data_dir)
    quarantine = PublishedTable(spark, output_dir, RATING_QUARANTINE)
    table = PublishedTable.of(spark, output_dir, PERFORMANCE)
    table.create_if_absent(tables[PERFORMANCE])

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = checkpoint_table(exports.parse_upserts(lines, PERFORMANCE))
        append_once(quarantine, exports.rejected_lines(parsed), batch_id)
        valid_records = parsed.filter("status IS NULL")
        if years := _get_affected_partitions(valid_records, "year"):
            current_ratings = table.read(years)
            table.replace_partitions(
                exports.upsert_ratings(current_ratings, valid_records), years
            )

    stream = HrTables(spark, feed_dir or data_dir).stream(EXPORT_LINES, files_per_batch)
    run_batches(stream, process_batch, table, every)
    return exports.with_lineage_columns(table.read()).selectExpr(
        *PERFORMANCE.columns, "line_id AS source_line_id"
    )


def stream_export_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Maintain counts of received, late and resent export lines per site and day.

    A line can be resent at any time, so the deduplication state never expires. It is stored as a
    table of digests partitioned by export week, and each batch reads only the partitions it needs.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table, seen = (
        _initialize_table(spark, output_dir, layout)
        for layout in (EXPORT_MONITOR, SEEN_EXPORTS)
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        incoming = checkpoint_table(
            exports.deduplicate_exports(lines).selectExpr(
                "*", "trunc(export_date, 'week') AS week"
            )
        )
        seen_digests = seen.read(_get_affected_partitions(incoming, "week")).selectExpr(
            "digest", "false AS is_new"
        )
        incoming = incoming.join(seen_digests, "digest", "left").fillna(
            {"is_new": True}
        )
        # Commit the counts before the digests, or a replay could count new exports as resent.
        if is_pending(table, batch_id):
            table.write(
                exports.update_feed_counts(table.read(), incoming), {"batch": batch_id}
            )
        append_once(
            seen, incoming.filter("is_new").selectExpr(*SEEN_EXPORTS.columns), batch_id
        )

    stream = HrTables(spark, feed_dir or data_dir).stream(EXPORT_LINES, files_per_batch)
    run_batches(stream, process_batch, table, every)
    return table.read()


def _initialize_table(
    spark: SparkSession, output_dir: str, layout: Table
) -> PublishedTable:
    table = PublishedTable.of(spark, output_dir, layout)
    table.create_if_absent(empty_table(spark, layout))
    return table


def _get_affected_partitions(df: DataFrame, partition_column: str) -> list:
    """Return a batch's distinct partition values, failing the stream if there are too many."""
    rows = (
        df.select(partition_column)
        .distinct()
        .limit(MAX_PARTITIONS_PER_BATCH + 1)
        .collect()
    )
    if len(rows) > MAX_PARTITIONS_PER_BATCH:
        raise ValueError(
            f"Over {MAX_PARTITIONS_PER_BATCH} values of {partition_column} in a batch"
        )
    return [value for (value,) in rows]
