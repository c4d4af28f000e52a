"""Build the sorted match report, with roughly 200 rows per employee."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    fan_out_partitions,
    hot_key_threshold,
)
from cohortlens.functions.numbers import round_rate
from cohortlens.functions.sqltext import quote_literals
from cohortlens.operators.population import with_dimension_names
from cohortlens.operators.rankings import COVERAGE_SQL, ORG_DIMENSIONS, ROUNDED_RATE_SQL
from cohortlens.operators.rates import CANDIDATE_KEY, rate_candidates
from cohortlens.operators.reshape import repeat_rows, union_all
from cohortlens.operators.scorecards import match_items


def build_match_report(
    items: DataFrame,
    scorecard: DataFrame,
    groups: list[str],
    employees: DataFrame,
    dim_values: DataFrame,
) -> DataFrame:
    """Return every employee's variable-level matches with their group and overall rates.

    ``scorecard`` must cover a single vacancy. Groups without a baseline are excluded. Candidates
    are sorted by descending overall rate, and each candidate's rows by group and variable.

    Candidates are range-partitioned before the fan-out, so the far more numerous report rows are
    never shuffled. Hot employee keys are split into chunks about the size of an average candidate.
    """
    employee_items = checkpoint_table(
        _collect_employee_items(items, employees, dim_values)
    )
    rates = checkpoint_table(_compute_rounded_rates(employee_items, scorecard, groups))
    is_hot_key = f"repeats > {hot_key_threshold(employee_items)}"
    avg_item_count = employee_items.selectExpr("ceil(avg(size(items)))").first()[0] or 1
    hot_key_chunks = _split_by_variable(
        employee_items.filter(is_hot_key), scorecard, avg_item_count
    )
    chunks = union_all([employee_items.filter(f"NOT {is_hot_key}"), hot_key_chunks])
    candidates = chunks.join(broadcast_if_small(rates), "employee_id")
    sort_keys = desc("final_match_rate"), "employee_id"
    partitioned = candidates.repartitionByRange(
        fan_out_partitions(candidates), *sort_keys, "only_tgv", "only_sub_tv", "copy"
    )
    sorted_rows = _build_report_rows(
        partitioned, scorecard, groups
    ).sortWithinPartitions(*sort_keys, "tgv", "sub_tv")
    return sorted_rows.selectExpr("*", "explode(sequence(1L, copies)) AS copy").drop(
        "copies", "copy"
    )


def _split_by_variable(
    employee_items: DataFrame, scorecard: DataFrame, chunk_size: int
) -> DataFrame:
    """Split employee rows by item and variable into chunks of at most ``chunk_size`` copies."""
    variables = scorecard.selectExpr(
        "item", "tgv AS only_tgv", "sub_tv AS only_sub_tv"
    ).distinct()
    chunk_counts = (
        employee_items.selectExpr("* EXCEPT (items)", "inline(items)")
        .join(variables.hint("broadcast"), "item")
        .withColumnRenamed("copies", "total")
        .selectExpr("*", f"ceil(total / {chunk_size}) AS copies")
    )
    copies_sql = f"least(total - copy * {chunk_size}, {chunk_size}) AS copies"
    return repeat_rows(chunk_counts, "employee_id", "item", "tv_score").selectExpr(
        "* EXCEPT (item, tv_score, total, top5_themes)",
        f"array(struct(item, tv_score, {copies_sql}, top5_themes)) AS items",
    )


def _collect_employee_items(
    items: DataFrame, employees: DataFrame, dim_values: DataFrame
) -> DataFrame:
    """Return one row per employee with their name, org units and an array of a few dozen items."""
    employee_details = with_dimension_names(
        employees, dim_values, ORG_DIMENSIONS
    ).selectExpr(
        "employee_id",
        "fullname",
        *(f"{dimension}_name" for dimension in ORG_DIMENSIONS),
    )
    return (
        items.repartition("employee_id")
        .groupBy("employee_id")
        .agg(
            expr("collect_list((item, tv_score, copies, top5_themes)) AS items"),
            expr("sum(copies) - count(*) AS repeats"),
        )
        .join(employee_details, "employee_id")
    )


def _compute_rounded_rates(
    employee_items: DataFrame, scorecard: DataFrame, groups: list[str]
) -> DataFrame:
    rates = rate_candidates(
        employee_items.selectExpr("employee_id", "inline(items)"), scorecard, groups
    )
    group_rates_sql = (
        f"transform(group_rates.tgv_match_rate, rate -> {round_rate('rate')})"
    )
    return rates.selectExpr(
        *CANDIDATE_KEY,
        ROUNDED_RATE_SQL,
        COVERAGE_SQL,
        f"{group_rates_sql} AS group_rates",
    )


def _build_report_rows(
    candidates: DataFrame, scorecard: DataFrame, groups: list[str]
) -> DataFrame:
    """Build the report rows, with duplicates represented by a ``copies`` count."""
    indexed_scorecard = scorecard.selectExpr(
        "*", f"int(array_position(array({quote_literals(groups)}), tgv)) AS slot"
    )
    matches = match_items(
        candidates.selectExpr("*", "inline(items)"), indexed_scorecard
    )
    return matches.filter("only_sub_tv IS NULL OR only_sub_tv = sub_tv").selectExpr(
        *CANDIDATE_KEY,
        "fullname",
        "directorate_name AS directorate",
        "position_name AS role",
        "grade_name AS grade",
        "tgv",
        "tv",
        "sub_tv",
        "baseline_score",
        "user_score",
        f"{round_rate('tv_match_rate')} AS tv_match_rate",
        "element_at(group_rates, slot) AS tgv_match_rate",
        "final_match_rate",
        "final_data_filled",
        "copies",
    )
