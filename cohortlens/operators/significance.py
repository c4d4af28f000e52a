"""Significance tests for the association between each feature and high performance.

Each test type aggregates all its features to counts in a single pass and derives the statistics
from those counts. No multiple-testing correction is applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cohortlens.catalog import LABEL
from cohortlens.functions.distributions import chi_square_tail, correlation_p_value
from cohortlens.functions.sqltext import exprs, over
from cohortlens.operators.comparison import value_if_class
from cohortlens.operators.features import CONTEXT_COLUMNS
from cohortlens.operators.histograms import value_counts, with_quantiles
from cohortlens.operators.reshape import melt

MIN_OBSERVATIONS = 30
SIGNIFICANCE_LEVEL = 0.05
LARGE_EFFECT, MEDIUM_EFFECT = 0.8, 0.5

_SIGNIFICANT_SQL = f"coalesce(p_value < {SIGNIFICANCE_LEVEL}D, false) AS significant"


def numeric_feature_tests(
    members: DataFrame,
    features: Sequence[str],
    within: Sequence[str] = (),
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Compute point-biserial correlation and Cohen's d per feature, strongest correlation first.

    Nulls are imputed with the feature's median for the correlation, and excluded from the means
    and Cohen's d. If ``within`` is given, each group of those columns is tested separately and its
    size is included in the output.
    """
    keys = [*within, "feature"]
    counts = value_counts(melt(members, [*within, LABEL], features), [*keys, LABEL])
    # Centring on the median makes imputed values 0, so the same sums give the statistics with and
    # without imputation. Only the counts differ.
    class_stats = (
        with_quantiles(counts, keys)
        .groupBy(*keys, LABEL, "median_value")
        .agg(
            *exprs(
                "sum(n) AS size",
                "sum(IF(value IS NULL, 0, n)) AS observed",
                "sum(n * (value - median_value)) AS shift",
                "sum(n * pow(value - median_value, 2)) AS squares",
                "min(value) = max(value) AS is_constant",
            )
        )
        .selectExpr(
            "*",
            "median_value + try_divide(shift, observed) AS mean",
            """CASE WHEN observed < 2 THEN NULL WHEN is_constant THEN 0D
                    ELSE (squares - shift * shift / observed) / (observed - 1) END AS variance""",
        )
    )
    feature_stats = class_stats.groupBy(*keys).agg(
        *exprs(
            "sum(size) AS employee_count",
            "sum(observed) AS observed",
            f"sum(size * {LABEL}) / sum(size) AS high_share",
            f"sum(shift * {LABEL}) AS high_shift",
            "sum(shift) AS shift",
            "sum(squares) - pow(sum(shift), 2) / sum(size) AS scatter",
            f"max({value_if_class(1, 'mean')}) AS high_performer_mean",
            f"max({value_if_class(0, 'mean')}) AS other_mean",
            "IF(count(variance) = 2, sqrt(avg(variance)), NULL) AS pooled_deviation",
        )
    )
    denominator = "sqrt(scatter * employee_count * high_share * (1 - high_share))"
    r = f"greatest(-1D, least(1D, (high_shift - high_share * shift) / {denominator}))"
    mean_diff = "high_performer_mean - other_mean"
    return (
        feature_stats.filter(f"observed >= {min_observations}")
        .selectExpr(
            "*",
            f"IF({denominator} > 0, {r}, NULL) AS correlation",
            f"coalesce(try_divide({mean_diff}, pooled_deviation), 0D) AS cohens_d",
        )
        .selectExpr(
            "*", f"{correlation_p_value('correlation', 'employee_count')} AS p_value"
        )
        .selectExpr(
            *keys,
            *(["employee_count"] if within else []),
            "correlation",
            "abs(correlation) AS abs_correlation",
            "p_value",
            _SIGNIFICANT_SQL,
            "high_performer_mean",
            "other_mean",
            f"{mean_diff} AS mean_diff",
            "cohens_d",
            f"""CASE WHEN abs(cohens_d) > {LARGE_EFFECT}D THEN 'Large'
                     WHEN abs(cohens_d) > {MEDIUM_EFFECT}D THEN 'Medium'
                     ELSE 'Small' END AS effect_size""",
        )
        .orderBy(*within, desc("abs_correlation"), "feature")
    )


def binary_feature_tests(
    members: DataFrame,
    features: Sequence[str],
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Compute the Yates-corrected chi-square statistic and odds ratio per binary feature.

    Nulls are treated as 0 in the test and excluded from the prevalences. Features without a 2x2
    contingency table are dropped. Results are sorted by descending chi-square.
    """
    level_counts = (
        melt(members, [LABEL], features)
        .groupBy(*exprs("feature", "coalesce(value, 0) AS level"))
        .agg(
            *exprs(
                f"double(count_if({LABEL} = 1)) AS high",
                f"double(count_if({LABEL} = 0)) AS other",
                f"count({value_if_class(1, 'value')}) AS high_observed",
                f"count({value_if_class(0, 'value')}) AS other_observed",
            )
        )
    )
    tables = level_counts.groupBy("feature").agg(
        *exprs(
            "count(*) AS levels",
            "sum(high_observed + other_observed) AS observed",
            "sum(high + other) AS n",
            "max_by(high, level) AS a",
            "min_by(high, level) AS b",
            "max_by(other, level) AS c",
            "min_by(other, level) AS d",
            """try_divide(sum(level * high_observed), sum(high_observed))
               AS high_performer_prevalence""",
            "try_divide(sum(level * other_observed), sum(other_observed)) AS other_prevalence",
        )
    )
    diff = "greatest(abs(a * d - b * c) - n / 2, 0)"
    return (
        tables.filter(
            f"levels = 2 AND observed >= {min_observations} AND a + b > 0 AND c + d > 0"
        )
        .selectExpr(
            "*", f"n * pow({diff}, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi2"
        )
        .selectExpr("*", f"{chi_square_tail('chi2', '1')} AS p_value")
        .selectExpr(
            "feature",
            "chi2",
            "p_value",
            _SIGNIFICANT_SQL,
            "high_performer_prevalence",
            "other_prevalence",
            "high_performer_prevalence - other_prevalence AS prevalence_diff",
            "try_divide(a * d, b * c) AS odds_ratio",
        )
        .orderBy(desc("chi2"), "feature")
    )


def categorical_feature_tests(
    members: DataFrame,
    features: Sequence[str] = CONTEXT_COLUMNS,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Compute chi-square and Cramer's V per categorical feature, largest chi-square first."""
    grouped = _build_contingency_table(members, features).groupBy(
        "feature", "n", "categories", "classes"
    )
    return (
        grouped.agg(*exprs("max(chi2) AS chi2", "max(p_value) AS p_value"))
        .filter(f"n >= {min_observations}")
        .selectExpr(
            "feature",
            "chi2",
            "p_value",
            _SIGNIFICANT_SQL,
            "sqrt(try_divide(chi2, n * (least(categories, classes) - 1))) AS cramers_v",
        )
        .orderBy(desc("chi2"), "feature")
    )


def context_chi_square(
    members: DataFrame, features: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Run a chi-square test per categorical feature, with no minimum observation count."""
    return categorical_feature_tests(members, features, min_observations=0).drop(
        "cramers_v"
    )


def context_crosstab(
    members: DataFrame, features: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Return category counts and percentages per class, with each feature's chi-square test."""
    cells = _build_contingency_table(members, features).selectExpr(
        "*",
        f"""stack(2, 1, high, high_total, 0, other, other_total)
            AS ({LABEL}, employee_count, class_total)""",
    )
    return cells.filter("employee_count > 0").selectExpr(
        "feature",
        "category",
        LABEL,
        "employee_count",
        "100 * employee_count / class_total AS class_percent",
        "chi2",
        "p_value",
        _SIGNIFICANT_SQL,
    )


def _build_contingency_table(members: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return class counts per feature and category, with the feature's chi-square and p-value."""
    feature_window = over(["feature"])
    cells = (
        melt(members, [LABEL], features, sql_type="string")
        .filter("value IS NOT NULL")
        .groupBy(*exprs("feature", "value AS category"))
        .agg(
            *exprs(f"count_if({LABEL} = 1) AS high", f"count_if({LABEL} = 0) AS other")
        )
        .selectExpr(
            "*",
            f"sum(high) {feature_window} AS high_total",
            f"sum(other) {feature_window} AS other_total",
            f"count(*) {feature_window} AS categories",
        )
        .selectExpr(
            "*",
            "high_total + other_total AS n",
            "int(high_total > 0) + int(other_total > 0) AS classes",
        )
    )
    dof = "((categories - 1) * (classes - 1))"
    expected_high = "((high + other) / n * high_total)"
    expected_other = "((high + other) / n * other_total)"
    # With two classes, both cells of a category have the same absolute residual.
    residual = f"greatest(abs(high - {expected_high}) - IF({dof} = 1, 0.5D, 0D), 0)"
    term = f"IF({dof} = 0, 0D, pow({residual}, 2) * (1 / {expected_high} + 1 / {expected_other}))"
    return cells.selectExpr("*", f"sum({term}) {feature_window} AS chi2").selectExpr(
        "*", f"{chi_square_tail('chi2', dof)} AS p_value"
    )
