"""Match scores, traits and themes in a single join.

Each employee is reduced to a few dozen *items*: a score on a scale, a trait at a position, or a
top-five theme. Each vacancy has a *scorecard* that maps every possible item to its match count and
points. The variable map bounds the size of both, regardless of raw data quality.
"""

from pyspark.sql import DataFrame

from cohortlens.execution import checkpoint_table
from cohortlens.functions.numbers import decimal_text, match_rate
from cohortlens.functions.sqltext import exprs, over
from cohortlens.operators.baselines import Baselines
from cohortlens.operators.reshape import union_all
from cohortlens.operators.variables import (
    Assessments,
    mapped_variables,
    collect_top_strengths,
)

SCORE_POINTS_SQL = match_rate("tv_score", "baseline_level", "is_inverse")

_SCORE_ITEM_SQL = "concat('score:', sub_tv)"
_TRAIT_ITEM_SQL = "concat('trait:', pos, ':', sub_tv)"
_THEME_ITEM_SQL = "concat('theme:', sub_tv)"
_THEME_LIST_ITEM_SQL = "'themes'"


def build_assessment_items(assessments: Assessments) -> DataFrame:
    """Return one row per employee and ``item``, with ``copies`` and, for scores, ``tv_score``.

    Employees with at least one theme get an extra item holding their ``top5_themes``.
    """
    scores = assessments.counted_scores().selectExpr(
        "employee_id", f"{_SCORE_ITEM_SQL} AS item", "tv_score", "copies"
    )
    traits = assessments.traits().selectExpr(
        "employee_id", f"{_TRAIT_ITEM_SQL} AS item", "1L AS copies"
    )
    themes = (
        collect_top_strengths(assessments.themes())
        .selectExpr(
            "*", "explode(array_append(array_distinct(top5_themes), NULL)) AS sub_tv"
        )
        .selectExpr(
            "employee_id",
            f"coalesce({_THEME_ITEM_SQL}, {_THEME_LIST_ITEM_SQL}) AS item",
            "1L AS copies",
            "IF(sub_tv IS NULL, top5_themes, NULL) AS top5_themes",
        )
    )
    return union_all([scores, traits, themes])


def build_scorecard(baselines: Baselines, variable_map: DataFrame) -> DataFrame:
    """Build a lookup of each item's ``matches`` and ``points`` against each vacancy baseline.

    ``total_tv_count`` is the number of tests with a baseline in the row's group, which may be 0.
    """
    variable_keys = ("job_vacancy_id", "tgv", "tv", "sub_tv")
    # Each score counts as one match. Points depend on the score's value, so they are null here.
    scores = baselines.numeric.selectExpr(
        *variable_keys,
        f"{_SCORE_ITEM_SQL} AS item",
        f"{decimal_text('baseline_score')} AS baseline_score",
        "baseline_score AS baseline_level",
        "is_inverse",
        "1 AS matches",
    )
    # Compare each trait with every baseline at its position; only equal values score points.
    traits = (
        baselines.traits.selectExpr(
            "job_vacancy_id", "tv", "pos", "sub_tv AS baseline_score"
        )
        .join(mapped_variables(variable_map), "tv")
        .selectExpr(
            *variable_keys,
            f"{_TRAIT_ITEM_SQL} AS item",
            "baseline_score",
            "1 AS matches",
            "IF(sub_tv = baseline_score, 100D, 0D) AS points",
        )
    )
    # The theme list item adds one match per baseline theme; the matching theme item adds points.
    themes = baselines.themes.selectExpr(
        *variable_keys,
        "sub_tv AS baseline_score",
        f"stack(2, {_THEME_LIST_ITEM_SQL}, 1, 0D, {_THEME_ITEM_SQL}, 0, 100D) AS (item, matches, points)",
    )
    baseline_tests_sql = (
        f"collect_set(IF(points = 0, NULL, tv)) {over(['job_vacancy_id', 'tgv'])}"
    )
    scorecard = union_all([scores, traits, themes]).selectExpr(
        "*", f"size({baseline_tests_sql}) AS total_tv_count"
    )
    return checkpoint_table(scorecard)


def aggregate_scorecard(scorecard: DataFrame, *exclude_cols: str) -> DataFrame:
    """Sum ``matches`` and ``points``, grouping by all other columns except ``exclude_cols``."""
    group_cols = [
        name
        for name in scorecard.columns
        if name not in (*exclude_cols, "matches", "points")
    ]
    agg_exprs = exprs("sum(matches) AS matches", "sum(points) AS points")
    return scorecard.groupBy(*exprs(*group_cols)).agg(*agg_exprs)


def match_items(items: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Return variable-level matches with scores as strings and duplicate counts in ``copies``.

    ``scorecard`` must cover a single vacancy. The variable map bounds its size, so it is broadcast
    to avoid shuffling ``items``. Groups without a baseline are excluded.
    """
    scorecard_totals = aggregate_scorecard(
        scorecard.filter("matches > 0 AND total_tv_count > 0")
    )
    join_keys = [name for name in ("job_vacancy_id", "item") if name in items.columns]
    score_text_sql = f"IF(tv_score IS NULL, array_join(top5_themes, ', '), {decimal_text('tv_score')})"
    return (
        items.selectExpr("*", f"{score_text_sql} AS own_text")
        .join(scorecard_totals.hint("broadcast"), join_keys)
        .selectExpr(
            "* EXCEPT (copies)",
            "coalesce(own_text, sub_tv) AS user_score",
            f"""CASE WHEN tv_score IS NOT NULL THEN {SCORE_POINTS_SQL}
                     WHEN array_contains(top5_themes, sub_tv) THEN 100D
                     ELSE points END AS tv_match_rate""",
            "copies * matches AS copies",
        )
    )
