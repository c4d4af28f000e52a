"""Variable-level matches: one employee variable compared with one vacancy baseline.

Every join uses the variable as its join key, and the variable map bounds the number of baselines
per vacancy, so the output grows linearly with the number of employees.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens.execution import checkpoint_table, hot_key_threshold, spread
from cohortlens.functions.numbers import match_rate
from cohortlens.operators.reshape import union_all

MATCH_KEY = ("job_vacancy_id", "employee_id", "tgv", "tv", "sub_tv")
MATCH_RESULT_COLUMNS = ("baseline_score", "user_score", "tv_match_rate")

_CHUNKS_PER_BROADCAST = 30


def match_in_vacancy_batches(
    df: DataFrame,
    baselines: DataFrame,
    match_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``match_fn`` to ``df`` and the baselines, broadcast in batches sized by row count.

    A shuffle join is unsuitable because the join key has only a few dozen distinct values. If the
    baselines are too large for one broadcast, ``df`` is checkpointed once and matched against each
    batch of vacancies.
    """
    num_batches = math.ceil(
        baselines.count() / (_CHUNKS_PER_BROADCAST * hot_key_threshold(baselines))
    )
    if num_batches <= 1:
        return match_fn(df, baselines.hint("broadcast"))
    df = checkpoint_table(df)
    batches = (
        baselines.filter(f"pmod(hash(job_vacancy_id), {num_batches}) = {i}")
        for i in range(num_batches)
    )
    return union_all(
        checkpoint_table(match_fn(df, batch.hint("broadcast"))) for batch in batches
    )


def match_numeric_scores(scores: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each score's match rate against each vacancy's median for that variable."""
    baseline_scores = baselines.selectExpr("job_vacancy_id", "sub_tv", "baseline_score")
    return match_in_vacancy_batches(
        scores, baseline_scores, _make_join_fn("sub_tv")
    ).selectExpr(
        "* EXCEPT (tv_score, is_inverse)",
        "tv_score AS user_score",
        f"{match_rate('tv_score', 'baseline_score', 'is_inverse')} AS tv_match_rate",
    )


def match_traits(traits: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compare every trait with each baseline at its position: 100 if they are equal, else 0.

    The match counts towards the group of the employee's trait, not the baseline's.
    """
    baseline_traits = baselines.selectExpr(
        "job_vacancy_id", "tv", "pos", "sub_tv AS baseline_score"
    )
    return match_in_vacancy_batches(
        traits, baseline_traits, _make_join_fn("tv", "pos")
    ).selectExpr(
        "*",
        "sub_tv AS user_score",
        "IF(sub_tv = baseline_score, 100D, 0D) AS tv_match_rate",
    )


def match_strengths(top_themes: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each baseline theme as 100 if it is in the employee's top five, else 0."""
    employee_themes = spread(top_themes, "tv", "employee_id").selectExpr(
        "employee_id",
        "tv",
        "top5_themes",
        "array_join(top5_themes, ', ') AS user_score",
    )
    return match_in_vacancy_batches(
        employee_themes, baselines, _make_join_fn("tv")
    ).selectExpr(
        "* EXCEPT (top5_themes)",
        "sub_tv AS baseline_score",
        "IF(array_contains(top5_themes, sub_tv), 100D, 0D) AS tv_match_rate",
    )


def _make_join_fn(*join_keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda df, baselines: df.join(baselines, list(join_keys))
