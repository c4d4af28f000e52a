"""Rankings and summaries built on match rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.execution import broadcast_if_small, checkpoint_table, with_known_size
from cohortlens.functions.numbers import round_rate
from cohortlens.functions.sqltext import exprs, over
from cohortlens.operators.joins import join_null_safe, join_skewed
from cohortlens.operators.population import with_dimension_names
from cohortlens.operators.rates import CANDIDATE_KEY
from cohortlens.operators.reshape import melt, top_k

ORG_DIMENSIONS = ("directorate", "position", "grade")

ROUNDED_RATE_SQL = f"{round_rate('final_match_rate')} AS final_match_rate"
COVERAGE_SQL = "concat(filled_tgv_count, '/', total_tgv_count) AS final_data_filled"


def rank_workforce(
    rates: DataFrame, employees: DataFrame, benchmarks: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank all employees for each vacancy by rounded rate. Ties share a rank."""
    candidates = checkpoint_table(
        restrict_to_employees(rates, employees)
        .join(broadcast_if_small(members), list(CANDIDATE_KEY), "left")
        .selectExpr(
            *CANDIDATE_KEY,
            "listings IS NOT NULL AS in_cohort",
            ROUNDED_RATE_SQL,
            COVERAGE_SQL,
        )
    )
    # Derive ranks from counts per distinct rate (at most 10,001) to avoid sorting all employees.
    rank_keys = ["job_vacancy_id", "final_match_rate"]
    rank_window = over(["job_vacancy_id"], "final_match_rate DESC")
    ranks = (
        candidates.groupBy(*rank_keys)
        .count()
        .selectExpr(*rank_keys, f"sum(count) {rank_window} - count + 1 AS match_rank")
    )
    roles = with_known_size(benchmarks.select("job_vacancy_id", "role_name"))
    return (
        join_skewed(candidates, with_known_size(ranks), rank_keys)
        .join(broadcast_if_small(roles), "job_vacancy_id")
        .selectExpr(
            *CANDIDATE_KEY,
            "role_name",
            "in_cohort",
            "final_match_rate",
            "match_rank",
            "final_data_filled",
        )
    )


def build_shortlists(
    rates: DataFrame,
    members: DataFrame,
    employees: DataFrame,
    dim_values: DataFrame,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` employees for each vacancy, excluding its own cohort."""
    employee_details = with_dimension_names(
        employees, dim_values, ["position", "grade"]
    )
    candidates = (
        exclude_cohort(rates, members)
        .join(employee_details, "employee_id")
        .selectExpr(
            *CANDIDATE_KEY,
            "fullname",
            "position_name AS role",
            "grade_name AS grade",
            ROUNDED_RATE_SQL,
            COVERAGE_SQL,
        )
    )
    top_candidates = top_k(
        candidates, ["job_vacancy_id"], "final_match_rate DESC, employee_id", k
    )
    return top_candidates.selectExpr(
        "job_vacancy_id", "place", "* EXCEPT (job_vacancy_id, place)"
    )


def select_best_vacancies(candidates: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each employee's best vacancy and their weakest group for it, by rounded rate."""
    sort_key_sql = f"struct(-{round_rate('final_match_rate')}, job_vacancy_id)"
    best_matches = candidates.groupBy("employee_id").agg(
        *exprs(
            "count(*) AS vacancies",
            f"min_by((job_vacancy_id, final_match_rate, group_rates), {sort_key_sql}) AS best",
        )
    )
    weakest_group_sql = f"""array_min(transform(filter(best.group_rates, g -> g.tgv_match_rate IS NOT NULL),
                    g -> named_struct('rate', {round_rate("g.tgv_match_rate")}, 'tgv', g.tgv)))"""
    match_details = best_matches.selectExpr("*", f"{weakest_group_sql} AS weakest")
    return employees.join(match_details, "employee_id", "left").selectExpr(
        "employee_id",
        "int(coalesce(vacancies, 0)) AS vacancy_count",
        "best.job_vacancy_id",
        f"{round_rate('best.final_match_rate')} AS final_match_rate",
        "weakest.tgv AS weakest_tgv",
        "weakest.rate AS weakest_rate",
    )


def rates_by_org_unit(
    rates: DataFrame, employees: DataFrame, dim_values: DataFrame
) -> DataFrame:
    """Summarise rates per directorate, position and grade. Unknown units are grouped under null."""
    enriched_rates = rates.join(
        with_dimension_names(employees, dim_values, ORG_DIMENSIONS), "employee_id"
    )
    unpivoted = melt(
        enriched_rates,
        ["job_vacancy_id", "final_match_rate"],
        {dimension: f"{dimension}_name" for dimension in ORG_DIMENSIONS},
        name="dimension",
        sql_type="string",
    )
    unit_rates = unpivoted.withColumnRenamed("value", "unit_name")
    return summarise_rates(unit_rates, ["dimension", "unit_name"])


def rates_by_rating(
    rates: DataFrame, members: DataFrame, population: DataFrame
) -> DataFrame:
    """Summarise rates per rating, excluding the cohort because it defines the baseline."""
    rated_candidates = exclude_cohort(rates, members).join(population, "employee_id")
    return summarise_rates(rated_candidates, ["rating"])


def summarise_rates(rates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, exact median, stddev and max of rates per vacancy and ``group_cols``.

    To find the median, rates are first counted in at most 10,001 buckets per group. Only the one or
    two buckets containing the middle ranks are then searched.
    """
    keys = ["job_vacancy_id", *group_cols]
    bucket_keys = [*keys, "bucket"]
    # Checkpoint rates before using them as shuffle keys. A retried task may sum floats in another
    # order, changing the last digit and duplicating or dropping rows across reducers.
    stable_rates = checkpoint_table(rates.selectExpr(*keys, "final_match_rate AS rate"))
    stable_rates = stable_rates.selectExpr("*", "floor(100 * rate) AS bucket")
    median_buckets = checkpoint_table(
        stable_rates.groupBy(*bucket_keys)
        .count()
        .selectExpr(
            "*",
            f"sum(count) {over(keys, 'bucket')} - count AS before",
            f"(sum(count) {over(keys)} - 1) / 2 AS centre",
        )
        .filter("before <= ceil(centre) AND floor(centre) < before + count")
        .drop("count")
    )
    median_bucket_rates = join_null_safe(
        stable_rates, broadcast_if_small(median_buckets), bucket_keys
    )
    ranked = median_bucket_rates.groupBy(
        *bucket_keys, "before", "centre", "rate"
    ).count()
    ranked = ranked.selectExpr(
        "*", f"before + sum(count) {over(bucket_keys, 'rate')} AS through"
    )
    lower_sql, upper_sql = (
        f"min(IF(through > {round_fn}(centre), rate, NULL))"
        for round_fn in ("floor", "ceil")
    )
    medians = ranked.groupBy(*keys).agg(
        *exprs(f"({lower_sql} + {upper_sql}) / 2 AS median_rate")
    )
    agg_fns = ("mean", "stddev", "max")
    stats = stable_rates.groupBy(*keys).agg(
        *exprs(
            "count(*) AS employee_count",
            *(f"{agg_fn}(rate) AS {agg_fn}_rate" for agg_fn in agg_fns),
        )
    )
    return join_null_safe(stats, medians, keys).select(
        *keys, "employee_count", "mean_rate", "median_rate", "stddev_rate", "max_rate"
    )


def find_rate_changes(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return candidates whose rounded overall rate differs between the two tables."""
    before, after = (
        rates.selectExpr(*CANDIDATE_KEY, f"{round_rate('final_match_rate')} AS {name}")
        for name, rates in (("old_rate", old_rates), ("new_rate", new_rates))
    )
    return (
        before.join(after, list(CANDIDATE_KEY), "full")
        .filter("NOT old_rate <=> new_rate")
        .selectExpr("*", "IF(old_rate IS NULL, 'new', 'moved') AS change_type")
    )


def restrict_to_employees(rates: DataFrame, employees: DataFrame) -> DataFrame:
    """Drop rates for orphaned IDs that have assessments but no employee record."""
    return rates.join(employees, "employee_id", "semi")


def exclude_cohort(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Drop each vacancy's rates for its own cohort."""
    return rates.join(broadcast_if_small(members), list(CANDIDATE_KEY), "anti")
