"""Match rates per variable group and overall.

A group's rate is the mean of the employee's variable-level matches in that group, and the overall
rate is the mean of the group rates. A *candidate* is one employee considered for one vacancy.
"""

from pyspark.sql import DataFrame

from cohortlens.execution import broadcast_if_small, spread, with_known_size
from cohortlens.functions.json_numbers import number_entries
from cohortlens.functions.numbers import count_non_null, mean_non_null
from cohortlens.functions.sqltext import exprs, literal, quote_literals
from cohortlens.operators.matches import match_in_vacancy_batches, match_numeric_scores
from cohortlens.operators.scorecards import SCORE_POINTS_SQL, aggregate_scorecard

CANDIDATE_KEY = ("job_vacancy_id", "employee_id")


def get_variable_groups(variable_map: DataFrame) -> list[str]:
    """Collect the variable map's few distinct group names, in sorted order."""
    return variable_map.selectExpr("sort_array(collect_set(tgv))").first()[0]


def rate_candidates(
    items: DataFrame, scorecard: DataFrame, groups: list[str]
) -> DataFrame:
    """Return one row per candidate with a rate: the `final_match_rates` columns plus two arrays.

    ``group_rates`` holds the ``tgv_match_rate`` for each of ``groups``, or null if the group has no
    match or no baseline. ``group_details`` also includes the match and test counts.
    """
    # Each employee has few items, so partitioning by employee avoids skew. This is the last
    # shuffle: all vacancies are scored within the employee's partition.
    group_names = groups or [""]
    totals = match_in_vacancy_batches(
        items,
        scorecard,
        lambda df, batch: _aggregate_group_totals(
            spread(df, "employee_id"), batch, group_names
        ),
    )
    rate_exprs = []
    match_count_cols = []
    rate_structs = []
    detail_structs = []
    for index, name in enumerate(group_names):
        rate_exprs.append(f"(points_{index} / matches_{index})")
        match_count_cols.append(f"matches_{index}")
        rate_fields = f"{literal(name)} AS tgv, {rate_exprs[index]} AS tgv_match_rate"
        count_fields = f"matches_{index} AS match_count, bit_count(tests_{index}) AS filled_tv_count"
        rate_structs.append(f"struct({rate_fields})")
        detail_structs.append(f"struct({rate_fields}, {count_fields})")
    return totals.selectExpr(
        *CANDIDATE_KEY,
        f"{mean_non_null(rate_exprs)} AS final_match_rate",
        f"{count_non_null(match_count_cols)} AS filled_tgv_count",
        f"{len(groups)} AS total_tgv_count",
        f"array({', '.join(rate_structs)}) AS group_rates",
        f"array({', '.join(detail_structs)}) AS group_details",
    ).filter("final_match_rate IS NOT NULL")


def final_match_rates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's overall rate and count of matched groups, with a baseline or not."""
    return candidates.drop("group_rates", "group_details")


def group_match_rates(candidates: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return non-null rates per candidate and group, with matched and available test counts."""
    join_keys = ["job_vacancy_id", "tgv"]
    test_counts = broadcast_if_small(
        scorecard.select(*join_keys, "total_tv_count").distinct()
    )
    group_details = candidates.selectExpr(*CANDIDATE_KEY, "inline_outer(group_details)")
    group_rates = group_details.filter("tgv_match_rate IS NOT NULL").join(
        test_counts, join_keys
    )
    return group_rates.selectExpr(*group_details.columns, "total_tv_count")


def parse_configured_weights(benchmarks: DataFrame) -> DataFrame:
    """Parse each vacancy's config into a ``weights`` map, keeping only non-negative JSON numbers.

    For duplicate keys, the last value is used.
    """
    entries = benchmarks.selectExpr(
        "job_vacancy_id",
        f"posexplode({number_entries('weights_config')}) AS (place, entry)",
    )
    return (
        entries.repartition("job_vacancy_id")
        .groupBy(*exprs("job_vacancy_id", "entry.key AS tgv"))
        .agg(*exprs("max_by(entry.value, place) AS weight"))
        .filter("weight >= 0")
        .groupBy("job_vacancy_id")
        .agg(*exprs("map_from_entries(collect_list((tgv, weight))) AS weights"))
    )


def weighted_match_rates(candidates: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Compute the weighted mean of each candidate's group rates. Weights default to 1."""
    weights = broadcast_if_small(with_known_size(parse_configured_weights(benchmarks)))

    def weighted_sum_sql(value_sql: str) -> str:
        term_sql = f"IF(g.tgv_match_rate IS NULL, 0, coalesce(weights[g.tgv], 1) * {value_sql})"
        return f"aggregate(group_rates, 0D, (sum, g) -> sum + {term_sql})"

    return (
        candidates.join(weights, "job_vacancy_id", "left")
        .selectExpr(
            "*",
            f"{weighted_sum_sql('g.tgv_match_rate')} AS points",
            f"{weighted_sum_sql('1')} AS weight_sum",
        )
        .selectExpr(
            *CANDIDATE_KEY,
            "try_divide(points, weight_sum) AS weighted_match_rate",
            "weight_sum",
        )
    )


def compute_score_only_rates(scores: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each candidate's overall rate and ``score_count`` from numeric scores only."""
    group_rates = (
        match_numeric_scores(spread(scores, "employee_id"), baselines)
        .groupBy(*CANDIDATE_KEY, "tgv")
        .agg(*exprs("avg(tv_match_rate) AS rate", "count(*) AS scores"))
    )
    return group_rates.groupBy(*CANDIDATE_KEY).agg(
        *exprs("int(sum(scores)) AS score_count", "avg(rate) AS test_match_rate")
    )


def _aggregate_group_totals(
    items: DataFrame, scorecard: DataFrame, groups: list[str]
) -> DataFrame:
    """Compute ``points_<n>``, ``matches_<n>`` and bitmask ``tests_<n>`` per candidate for group n.

    Pivoting groups into columns needs only one aggregation, which is several times faster than
    aggregating by group and then again by candidate.
    """
    scorecard_totals = aggregate_scorecard(
        scorecard, "sub_tv", "baseline_score"
    ).selectExpr(
        "*",
        f"array_position(array({quote_literals(groups)}), tgv) - 1 AS slot",
        "shiftleft(1L, dense_rank() OVER (PARTITION BY job_vacancy_id, tgv ORDER BY tv)) AS tests",
    )
    matched = items.join(scorecard_totals, "item").selectExpr(
        *CANDIDATE_KEY,
        "slot",
        "tests",
        "copies * matches AS matches",
        f"IF(total_tv_count > 0, copies * coalesce(points, {SCORE_POINTS_SQL}), NULL) AS points",
    )
    agg_exprs = (
        f"{agg_fn}(IF(slot = {index}, {column}, NULL)) AS {column}_{index}"
        for index in range(len(groups))
        for agg_fn, column in (
            ("sum", "points"),
            ("sum", "matches"),
            ("bit_or", "tests"),
        )
    )
    return matched.groupBy(*CANDIDATE_KEY).agg(*exprs(*agg_exprs))
