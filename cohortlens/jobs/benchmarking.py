"""Jobs that refresh the benchmark table and the match rates derived from it."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlens.catalog import RATING_RANGE
from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    resolve_output_dir,
    short_lived_work,
)
from cohortlens.jobs.loading import ExportLoader
from cohortlens.operators import cohorts, rankings
from cohortlens.operators.reshape import literal_frame, union_all
from cohortlens.plans.scoring import BenchmarkScorer
from cohortlens.schemas import (
    BENCHMARKS,
    DIM_VALUES,
    EMPLOYEES,
    PAPI,
    PERFORMANCE,
    PROFILES,
    REQUESTS,
    STRENGTHS,
)
from cohortlens.sources.published import Progress, PublishedTable
from cohortlens.sources.tables import HrTables

MEMBERS = "benchmark_member_rows"
RANKINGS = "vacancy_rankings"
RATES = "match_rates"
RATE_BASIS = "match_rate_basis"
RATE_CHANGES = "match_rate_changes"


class BenchmarkStore:
    """Stores the benchmark table and a companion table with one row per cohort member.

    Until a table exists at ``location``, reads fall back to the one in ``tables``, or to an empty
    table. Batch and streaming jobs can alternate as writers, since each row records its first and
    last request.
    """

    def __init__(self, tables: HrTables, location: str):
        self._tables = tables
        self._members = PublishedTable(tables.spark, location, MEMBERS)
        self.table = PublishedTable.of(tables.spark, location, BENCHMARKS)

    def read(self) -> DataFrame:
        return self._stored().select(*BENCHMARKS.columns)

    def members(self) -> DataFrame:
        """Return the member rows, deriving them from the member lists if missing or stale."""
        if self._members.progress() == {"version": self.table.version()}:
            return self._members.read()
        return cohorts.cohort_members(self._stored())

    def update_for(
        self, requests: DataFrame, valid_ratings_only: bool = False
    ) -> cohorts.BenchmarkUpdate:
        """Build the update for ``requests`` from the current ratings, without applying it."""
        tables = self._tables
        rating_range = RATING_RANGE if valid_ratings_only else None
        roles = cohorts.employee_roles(tables[EMPLOYEES], tables[DIM_VALUES])
        members = cohorts.requested_cohorts(
            requests, tables[PERFORMANCE], roles, rating_range
        )
        incoming = cohorts.select_benchmark_cohorts(requests, members)
        return cohorts.BenchmarkUpdate(self._stored(), incoming, members)

    def write(
        self, update: cohorts.BenchmarkUpdate, progress: Progress | None = None
    ) -> None:
        previous_members = self.members()
        self.table.write(update.benchmarks(), progress)
        self._members.write(
            update.members(previous_members), {"version": self.table.version()}
        )

    def _stored(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.exists()
            else self._tables.or_empty(BENCHMARKS)
        )


@short_lived_work()
def benchmark_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    valid_ratings_only: bool = False,
) -> DataFrame:
    """Upsert the top-rated cohort for each requested vacancy's role and year; return all vacancies.

    The benchmark table in ``output_dir`` is seeded from ``data_dir``, or starts empty. Requests
    are read from ``feed_dir`` if provided. Unless ``valid_ratings_only`` is set, an out-of-range
    rating such as 99 counts as the highest. The refresh is skipped if the input files and options
    are unchanged since the last run.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = HrTables(spark, output_dir, data_dir)
    feed = HrTables(spark, feed_dir) if feed_dir else tables
    store = BenchmarkStore(tables, output_dir)
    input_fingerprint = {
        "requests": feed.fingerprint(REQUESTS),
        "files": tables.fingerprint(EMPLOYEES, PERFORMANCE, DIM_VALUES),
        "valid_ratings_only": valid_ratings_only,
    }
    if store.table.progress() != input_fingerprint:
        store.write(
            store.update_for(feed[REQUESTS], valid_ratings_only), input_fingerprint
        )
    return store.read()


@short_lived_work()
def set_vacancy(
    spark: SparkSession,
    data_dir: str,
    vacancy_id: str,
    role_name: str,
    year: int,
    output_dir: str | None = None,
    job_level: str | None = None,
    role_purpose: str | None = None,
    weights: Mapping[str, float] | None = None,
    valid_ratings_only: bool = False,
    clock: Callable[[], datetime] = datetime.now,
) -> DataFrame:
    """Upsert one vacancy with the top-rated cohort for a role and year, and return its row.

    Equivalent to a request with the current timestamp: an existing vacancy keeps its level,
    purpose and creation time. ``weights`` maps variable groups to weights and, if provided,
    replaces the stored weights.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = BenchmarkStore(HrTables(spark, output_dir, data_dir), output_dir)
    fields = {
        "request_id": 0,
        "job_vacancy_id": vacancy_id,
        "role_name": role_name,
        "job_level": job_level,
        "role_purpose": role_purpose,
        "rating_year": year,
        "requested_at": clock(),
    }
    request = literal_frame(
        spark, REQUESTS.ddl, [tuple(fields[name] for name in REQUESTS.columns)]
    )
    update = store.update_for(request, valid_ratings_only)
    if update.renewed.isEmpty():
        raise ValueError(
            f"No {role_name} is rated in {year}, or {vacancy_id} has a later request"
        )
    if weights is not None:
        update.renewed = update.renewed.withColumn(
            "weights_config", lit(json.dumps(weights))
        )
    store.write(update)
    return store.read().filter(col("job_vacancy_id") == vacancy_id)


@short_lived_work()
def benchmark_and_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vacancy_ids: Sequence[str] = (),
    valid_ratings_only: bool = False,
    modal: bool = False,
    feed_dir: str | None = None,
) -> DataFrame:
    """Refresh the benchmarks, then rank all employees against each vacancy.

    The rankings are partitioned by vacancy. If ``vacancy_ids`` is provided, only those partitions
    are overwritten. A rerun skips a completed refresh and resumes at matching. ``feed_dir`` and
    ``valid_ratings_only`` are passed to `benchmark_refresh`, and ``modal`` to `BenchmarkScorer`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    benchmarks = benchmark_refresh(
        spark, data_dir, output_dir, feed_dir, valid_ratings_only
    )
    tables = HrTables(spark, output_dir, data_dir)
    vacancy_filter = (
        col("job_vacancy_id").isin(*vacancy_ids) if vacancy_ids else lit(True)
    )
    members = cohorts.materialize_members(
        BenchmarkStore(tables, output_dir).members().filter(vacancy_filter)
    )
    scorer = BenchmarkScorer(tables, benchmarks.filter(vacancy_filter), modal, members)
    ranked_df = rankings.rank_workforce(
        scorer.final_rates, tables[EMPLOYEES], benchmarks, scorer.members
    )
    rankings_table = PublishedTable(
        spark, output_dir, RANKINGS, partition_by="job_vacancy_id"
    )
    if vacancy_ids:
        rankings_table.replace_partitions(ranked_df, vacancy_ids)
    else:
        rankings_table.write(ranked_df)
    # Partition paths do not distinguish empty strings from nulls, and IDs are never null.
    return rankings_table.read().fillna({"job_vacancy_id": ""})


@short_lived_work()
def rematch_after_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Load new export lines, incrementally update the match rates, and return those that changed.

    The first run snapshots the rates before loading. The updated rates equal a full recompute,
    even if the cohorts or variable map have since changed. Assessments are assumed to change only
    through loads. Lines are read from ``feed_dir`` if provided.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    loader = ExportLoader(spark, data_dir, output_dir, feed_dir)
    rates_table, basis_table, changes_table = (
        PublishedTable(spark, output_dir, name)
        for name in (RATES, RATE_BASIS, RATE_CHANGES)
    )

    def write_rates(rates_df: DataFrame, basis_df: DataFrame, load: int) -> None:
        # Rates reference their basis version, so a failure between writes keeps the old pair valid.
        basis_table.write(basis_df)
        rates_table.write(rates_df, {"load": load, "basis": basis_table.version()})

    if not rates_table.exists():
        scorer = BenchmarkScorer(loader.tables())
        write_rates(scorer.final_rates, scorer.basis, 0)
    loader.run()
    scorer = BenchmarkScorer(loader.tables())
    progress = rates_table.progress()
    latest_load = loader.ledger.version()
    combined_df = scorer.basis.union(basis_table.read(version=progress["basis"]))
    redefined_vacancies = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .filter("count = 1")
        .select("job_vacancy_id")
    )
    if progress["load"] < latest_load or not redefined_vacancies.isEmpty():
        new_lines = loader.lines_after(progress["load"])
        unaffected_df, stale_df, recomputed_df = _recompute_stale_rates(
            rates_table.read(), new_lines, redefined_vacancies, scorer
        )
        changes_table.write(rankings.find_rate_changes(stale_df, recomputed_df))
        write_rates(recomputed_df.unionByName(unaffected_df), scorer.basis, latest_load)
    return changes_table.read()


def _recompute_stale_rates(
    rates_df: DataFrame,
    new_lines: DataFrame,
    redefined_vacancies: DataFrame,
    scorer: BenchmarkScorer,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``rates_df`` into unaffected and stale rates, and recompute the stale ones.

    A new assessment row invalidates that employee's rates. If the employee is in a cohort, it may
    also change the baselines, which invalidates every rate for that vacancy. Rates for
    ``redefined_vacancies`` are always recomputed.
    """
    is_assessment = col("target_table").isin(PROFILES.name, PAPI.name, STRENGTHS.name)
    affected_employees = checkpoint_table(
        new_lines.filter(is_assessment)
        .filter("status = 'loaded'")
        .select("employee_id")
        .distinct()
    )
    member_vacancies = scorer.members.join(
        affected_employees, "employee_id", "semi"
    ).select("job_vacancy_id")
    affected_vacancies = broadcast_if_small(
        checkpoint_table(member_vacancies.union(redefined_vacancies).distinct())
    )
    recomputed_df = checkpoint_table(
        scorer.final_rates_involving(affected_vacancies, affected_employees)
    )

    other_vacancy_rates = rates_df.join(affected_vacancies, "job_vacancy_id", "anti")
    stale_df = union_all(
        [
            rates_df.join(affected_vacancies, "job_vacancy_id", "semi"),
            other_vacancy_rates.join(affected_employees, "employee_id", "semi"),
        ]
    )
    return (
        other_vacancy_rates.join(affected_employees, "employee_id", "anti"),
        stale_df,
        recomputed_df,
    )
