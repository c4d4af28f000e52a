"""Benchmark cohorts: the top-rated employees per role and year, and the table that stores them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortlens.catalog import RATING_RANGE
from cohortlens.execution import broadcast_if_small, checkpoint_table, with_known_size
from cohortlens.functions.sqltext import exprs, within
from cohortlens.operators.joins import join_skewed
from cohortlens.operators.population import with_dimension_names
from cohortlens.operators.reshape import union_all
from cohortlens.schemas import BENCHMARKS

ROLE_YEAR = ("role_name", "year")


def employee_roles(employees: DataFrame, dim_values: DataFrame) -> DataFrame:
    """Return ``employee_id`` and ``role_name`` for employees with a known position."""
    with_positions = with_dimension_names(employees, dim_values, ["position"])
    return with_positions.filter("position_name IS NOT NULL").selectExpr(
        "employee_id", "position_name AS role_name"
    )


def role_ratings(
    performance: DataFrame,
    roles: DataFrame,
    valid_ratings: tuple[int, int] | None = None,
) -> DataFrame:
    """Return each employee's highest rating per year, joined with their role.

    Without ``valid_ratings`` there is no range check, so an invalid 99 outranks every valid rating.
    """
    rated = performance.filter("year IS NOT NULL AND rating IS NOT NULL")
    if valid_ratings:
        rated = rated.filter(within("rating", valid_ratings))
    max_ratings = rated.groupBy("employee_id", "year").agg(
        *exprs("max(rating) AS rating")
    )
    return max_ratings.join(roles, "employee_id")


def top_rated(ratings: DataFrame, keys: Sequence[str] = ROLE_YEAR) -> DataFrame:
    """Return the cohort members: the `role_ratings` rows tied for their group's highest rating.

    Each row includes the group's ``top_rating``, ``cohort_size`` and number of rated employees.
    """
    ratings = checkpoint_table(ratings)
    group_stats = (
        ratings.groupBy(*keys, "rating")
        .count()
        .groupBy(*keys)
        .agg(
            *exprs(
                "max(rating) AS rating",
                "max_by(count, rating) AS cohort_size",
                "sum(count) AS rated_count",
            )
        )
    )
    members = join_skewed(ratings, with_known_size(group_stats), [*keys, "rating"])
    return members.withColumnRenamed("rating", "top_rating")


def update_top_rated(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Incrementally update the `top_rated` members with new `role_ratings`."""
    current_ratings = members.selectExpr(
        *ROLE_YEAR, "employee_id", "top_rating AS rating"
    )
    return top_rated(current_ratings.unionByName(ratings).distinct())


def role_cohorts(performance: DataFrame, roles: DataFrame) -> DataFrame:
    """Collect the cohort's ids per role and year, under both the 'any' and 'valid' rating rules."""
    ratings = union_all(
        role_ratings(performance, roles, bounds).withColumn("rating_rule", lit(rule))
        for rule, bounds in {"any": None, "valid": RATING_RANGE}.items()
    )
    keys = ["rating_rule", *ROLE_YEAR]
    members = top_rated(ratings, keys)
    return _collect_id_lists(
        members, [*keys, "top_rating", "rated_count", "cohort_size"]
    )


def cohort_turnover(members: DataFrame) -> DataFrame:
    """Count the `top_rated` members who stayed, joined and left between consecutive years."""
    # Count each member as current in their own year and as a former member in the next.
    membership = (
        members.selectExpr(
            "role_name",
            "employee_id",
            "stack(2, bigint(year), true, year + 1L, false) AS (year, is_current)",
        )
        .groupBy(*ROLE_YEAR, "employee_id")
        .agg(*exprs("any(is_current) AS is_in", "any(NOT is_current) AS was_in"))
    )
    counts = membership.groupBy(*ROLE_YEAR).agg(
        *exprs(
            "count_if(is_in AND was_in) AS stayed",
            "count_if(is_in) AS size_now",
            "count_if(was_in) AS size_before",
        )
    )
    return counts.filter("size_now > 0 AND size_before > 0").selectExpr(
        "role_name",
        "int(year) AS year",
        "stayed AS stayed_count",
        "size_now - stayed AS joined_count",
        "size_before - stayed AS left_count",
        "stayed / size_before AS retention",
    )


def requested_cohorts(
    requests: DataFrame,
    performance: DataFrame,
    roles: DataFrame,
    valid_ratings: tuple[int, int] | None = None,
) -> DataFrame:
    """Compute the `top_rated` members for only the roles and years in ``requests``."""
    requested_keys = broadcast_if_small(
        requests.selectExpr("role_name", "rating_year AS year")
    )
    ratings = performance.join(requested_keys, "year", "semi")
    return top_rated(
        role_ratings(
            ratings, roles.join(requested_keys, "role_name", "semi"), valid_ratings
        )
    )


def select_benchmark_cohorts(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate requests into one row per vacancy, ready for a `BenchmarkUpdate`.

    Requests without a vacancy or a cohort are ignored. The rest are ordered by timestamp, then id:
    the first supplies the vacancy's metadata and the last sets its role and cohort. Their sort
    keys are kept in ``first_request`` and ``last_request``.
    """
    cohorts = with_known_size(members.select(*ROLE_YEAR).distinct())
    valid_requests = (
        requests.filter("job_vacancy_id IS NOT NULL")
        .selectExpr(
            "*", "rating_year AS year", "struct(requested_at, request_id) AS request"
        )
        .join(broadcast_if_small(cohorts), list(ROLE_YEAR), "semi")
    )
    return valid_requests.groupBy("job_vacancy_id").agg(
        *exprs(
            "min(request) AS first_request",
            "min_by(job_level, request) AS job_level",
            "min_by(role_purpose, request) AS role_purpose",
            "min_by(requested_at, request) AS created_at",
            "max(request) AS last_request",
            "max_by(role_name, request) AS role_name",
            "max_by(year, request) AS year",
        )
    )


class BenchmarkUpdate:
    """An upsert of vacancies into the benchmark table, each with the ``year`` of its new cohort.

    New vacancies are inserted. Existing ones have only their role and cohort updated. A row of
    ``existing`` with no originating request is treated as older than every request. If the result
    is stored with ``first_request`` and ``last_request``, later upserts may arrive in any order.

    The upsert itself excludes employee ids. ``top_members`` holds new cohorts as `top_rated` rows.

    Attributes:
        renewed: The vacancies assigned a new cohort, with all their other columns.
    """

    def __init__(
        self, existing: DataFrame, incoming: DataFrame, top_members: DataFrame
    ):
        self._existing = existing
        self._top_members = top_members
        vacancies = checkpoint_table(
            _upsert(existing.drop("selected_talent_ids"), incoming)
        )
        self.renewed = vacancies.filter("year IS NOT NULL")
        self._unchanged = vacancies.filter("year IS NULL")

    def benchmarks(self) -> DataFrame:
        """Return the benchmark rows to write. Each id array is built once, as the last step."""
        updated = broadcast_if_small(self.renewed)
        new_ids = _collect_id_lists(
            self._top_members.join(updated, list(ROLE_YEAR), "semi"), ROLE_YEAR
        )
        existing_ids = self._existing.select("job_vacancy_id", "selected_talent_ids")
        dfs = [
            new_ids.join(updated, list(ROLE_YEAR)),
            existing_ids.join(broadcast_if_small(self._unchanged), "job_vacancy_id"),
        ]
        return union_all(dfs).select(
            *BENCHMARKS.columns, "first_request", "last_request"
        )

    def members(self, previous_members: DataFrame) -> DataFrame:
        """Derive the new `cohort_members` from the previous ones without building id arrays."""
        vacancies = self.renewed.select("job_vacancy_id", *ROLE_YEAR)
        updated = join_skewed(self._top_members, vacancies, ROLE_YEAR)
        unchanged = previous_members.join(
            broadcast_if_small(self._unchanged), "job_vacancy_id", "semi"
        )
        added = updated.selectExpr("job_vacancy_id", "employee_id", "1L AS listings")
        return unchanged.unionByName(added)


def cohort_members(benchmarks: DataFrame) -> DataFrame:
    """Explode cohorts into one row per vacancy and employee; ``listings`` counts occurrences."""
    return materialize_members(
        benchmarks.selectExpr(
            "job_vacancy_id", "explode(selected_talent_ids) AS employee_id"
        )
        .filter("employee_id IS NOT NULL")
        .groupBy("job_vacancy_id", "employee_id")
        .agg(*exprs("count(*) AS listings"))
    )


def materialize_members(members: DataFrame) -> DataFrame:
    """Checkpoint member rows uncompressed, since a small compressed file can hold millions."""
    return checkpoint_table(members, compressed=False)


def audit_members(
    benchmarks: DataFrame, employees: DataFrame, dim_values: DataFrame
) -> DataFrame:
    """Check whether each stored cohort entry is a known employee in the vacancy's role."""
    entries = benchmarks.selectExpr(
        "job_vacancy_id",
        "role_name",
        "posexplode(selected_talent_ids) AS (list_index, employee_id)",
    )
    employee_lookup = with_dimension_names(
        employees, dim_values, ["position"]
    ).selectExpr("employee_id", "fullname", "position_name AS role", "true AS is_known")
    return entries.join(employee_lookup, "employee_id", "left").selectExpr(
        "job_vacancy_id",
        "list_index + 1 AS list_pos",
        "employee_id",
        "is_known IS NOT NULL AS is_known",
        "fullname",
        "role",
        "coalesce(role = role_name, false) AS holds_role",
    )


def _upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    versions = union_all(
        [
            existing.selectExpr("*", "false AS is_new"),
            incoming.selectExpr("*", "true AS is_new"),
        ]
    )
    latest = "struct(last_request, is_new)"
    earliest = "struct(first_request, is_new)"
    earliest_cols = (
        "job_level",
        "role_purpose",
        "weights_config",
        "created_at",
        "first_request",
    )
    latest_cols = (*ROLE_YEAR, "last_request")
    return versions.groupBy("job_vacancy_id").agg(
        *exprs(*(f"min_by({name}, {earliest}) AS {name}" for name in earliest_cols)),
        *exprs(*(f"max_by({name}, {latest}) AS {name}" for name in latest_cols)),
    )


def _collect_id_lists(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The benchmark table stores each cohort as one array. Build it last, from the ids alone.
    return members.groupBy(*keys).agg(
        *exprs("sort_array(collect_list(employee_id)) AS selected_talent_ids")
    )
