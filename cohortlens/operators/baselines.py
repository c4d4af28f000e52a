"""Per-vacancy cohort baselines: the scores, traits and themes candidates are compared against."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cohortlens.execution import broadcast_if_small, checkpoint_table
from cohortlens.functions.sqltext import exprs, over
from cohortlens.operators.histograms import compute_quantiles, value_counts
from cohortlens.operators.joins import join_skewed
from cohortlens.operators.reshape import union_all
from cohortlens.operators.variables import Assessments

_VARIABLE_KEYS = ("job_vacancy_id", "tv", "sub_tv", "tgv")
_SCALE_KEYS = (*_VARIABLE_KEYS, "is_inverse")


@dataclass(frozen=True)
class Baselines:
    """Numeric and categorical baselines for any number of vacancies.

    The row count per vacancy is bounded by the variable map, regardless of cohort size.

    Attributes:
        numeric: The cohort's median ``baseline_score`` and its ``score_count`` for each variable.
        categorical: Every trait and theme observed in the cohort at each position ``pos``, with its
            ``holder_count``. ``kind`` is 'trait' or 'theme'.
    """

    numeric: DataFrame
    categorical: DataFrame

    @property
    def traits(self) -> DataFrame:
        return self.categorical.filter("kind = 'trait'").selectExpr(
            *_VARIABLE_KEYS, "pos"
        )

    @property
    def themes(self) -> DataFrame:
        return self.categorical.filter("kind = 'theme'").selectExpr(
            *_VARIABLE_KEYS, "pos"
        )

    def modal(self) -> "Baselines":
        """Keep only the most frequent trait or theme at each position.

        A large cohort contains nearly every value, so all candidates would otherwise score alike.
        """
        return replace(
            self, categorical=mark_modal(self.categorical).filter("is_modal")
        )


def cohort_baselines(assessments: Assessments, members: DataFrame) -> Baselines:
    """Compute all baselines in a single pass over the assessments.

    ``members`` has columns ``job_vacancy_id``, ``employee_id`` and ``listings`` (member weight).
    """
    cohort = assessments.narrowed_to(members)
    observations = union_all(
        [
            cohort.counted_scores().selectExpr("*", "'score' AS kind"),
            cohort.traits().selectExpr("*", "'trait' AS kind", "1L AS copies"),
            cohort.themes().selectExpr("*", "'theme' AS kind", "1L AS copies"),
        ]
    )
    member_values = observations.join(broadcast_if_small(members), "employee_id")
    counts = value_counts(
        member_values, [*_SCALE_KEYS, "kind", "pos"], "tv_score", "listings * copies"
    )
    holder_counts = counts.selectExpr(
        *_VARIABLE_KEYS, "kind", "pos", "n AS holder_count"
    )
    return Baselines(
        numeric=_medians(counts.filter("kind = 'score'")),
        categorical=holder_counts.filter("kind != 'score'"),
    )


def numeric_baselines(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Compute only the ``numeric`` part of `Baselines` from a table of scores."""
    member_scores = join_skewed(scores, members, ["employee_id"])
    return _medians(value_counts(member_scores, _SCALE_KEYS, "tv_score", "listings"))


def categorical_baselines(variables: DataFrame, members: DataFrame) -> DataFrame:
    """Compute only the values and holder counts of `Baselines` from a table of traits or themes."""
    grouped = variables.join(broadcast_if_small(members), "employee_id").groupBy(
        *_VARIABLE_KEYS, "pos"
    )
    return checkpoint_table(grouped.agg(*exprs("sum(listings) AS holder_count")))


def mark_modal(categorical: DataFrame) -> DataFrame:
    """Flag each position's most frequent value as ``is_modal``, breaking ties by ascending name."""
    window_spec = over(["job_vacancy_id", "tv", "pos"], "holder_count DESC, sub_tv")
    return categorical.selectExpr("*", f"row_number() {window_spec} = 1 AS is_modal")


def _medians(counts: DataFrame) -> DataFrame:
    medians = compute_quantiles(counts, _SCALE_KEYS, {"baseline_score": 0.5})
    return medians.withColumnRenamed("value_count", "score_count")
