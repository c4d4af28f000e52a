"""Comparisons of high performers with other employees, used by the exploratory charts.

``members`` is any DataFrame with one row per employee and the ``is_high_performer`` label.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr

from cohortlens.catalog import LABEL, PAPI_SCALE_PREFIX
from cohortlens.execution import broadcast_if_small, with_known_size
from cohortlens.functions.sqltext import exprs, ident, literal
from cohortlens.functions.text import normalize_code
from cohortlens.operators.features import PERSONALITY_COLUMNS
from cohortlens.operators.folding import deduplicate_and_join
from cohortlens.operators.histograms import describe, value_counts
from cohortlens.operators.reshape import melt, top_k, weighted_mean

COGNITIVE_MEASURES = ("iq", "gtq", "faxtor", "pauli")
RATING_BIN_EDGES = (1, 2, 3, 4, 5, 6)

_MIN_DENSITY = 1e-300
_MAX_PIVOT_VALUES = 40


def value_if_class(label: int, value: str) -> str:
    """Return SQL that yields ``value`` for one class and null otherwise, for use in aggregates."""
    return f"IF({LABEL} = {label}, {value}, NULL)"


def compute_class_balance(members: DataFrame) -> DataFrame:
    """Return the employee count and percentage for each class and overall."""
    sizes = members.selectExpr(f"count_if({LABEL} = 1) AS high", "count(*) AS total")
    segments = "stack(3, 'high', high, 'other', total - high, 'total', total)"
    return sizes.selectExpr(
        "total", f"{segments} AS (segment, employee_count)"
    ).selectExpr(
        "segment",
        "employee_count",
        "try_divide(100 * employee_count, total) AS percent",
    )


def compute_rating_histogram(
    members: DataFrame, edges: Sequence[int] = RATING_BIN_EDGES
) -> DataFrame:
    """Count the members in each rating bin. Only the last bin includes its upper edge."""
    bins = (f"""struct({low} AS bin_low, {high} AS bin_high,
                   count_if(rating >= {low} AND rating {"<=" if high == edges[-1] else "<"} {high})
                   AS employee_count)""" for low, high in pairwise(edges))
    return members.selectExpr(f"inline(array({', '.join(bins)}))")


def compute_class_means(
    members: DataFrame, columns: Sequence[str] = COGNITIVE_MEASURES
) -> DataFrame:
    """Return the per-class means of ``columns``, one row per ``measure``."""
    structs = (
        f"""struct({literal(name)} AS measure,
                   avg({value_if_class(1, ident(name))}) AS high_mean,
                   avg({value_if_class(0, ident(name))}) AS other_mean)"""
        for name in columns
    )
    return members.selectExpr(f"inline(array({', '.join(structs)}))")


def compute_personality_prevalence(personality_flags: DataFrame) -> DataFrame:
    """Return each personality flag's percentage per class. Unknown codes count as unset."""
    return compute_class_means(personality_flags, PERSONALITY_COLUMNS).selectExpr(
        "measure AS feature",
        "100 * high_mean AS high_percent",
        "100 * other_mean AS other_percent",
    )


def theme_mentions(strengths: DataFrame, members: DataFrame) -> DataFrame:
    """Return one labelled row per member and distinct theme, regardless of rank."""
    themes = strengths.filter("theme IS NOT NULL").select("employee_id", "theme")
    return deduplicate_and_join(
        themes, members.select("employee_id", LABEL), "employee_id"
    ).drop("copies")


def compute_strength_prevalence_gap(mentions: DataFrame) -> DataFrame:
    """Return each theme's prevalence gap (high minus other) in percentage points, ascending.

    The denominator is the number of members in the class with at least one theme.
    """
    theme_counts = mentions.groupBy("theme").agg(
        *exprs(f"count_if({LABEL} = 1) AS high", f"count_if({LABEL} = 0) AS other")
    )
    sizes = (
        mentions.select("employee_id", LABEL)
        .distinct()
        .selectExpr(
            f"struct(count_if({LABEL} = 1) AS high, count_if({LABEL} = 0) AS other)"
        )
    )
    return (
        theme_counts.withColumn("sizes", sizes.scalar())
        .selectExpr(
            "theme",
            "try_divide(100 * high, sizes.high) AS high_percent",
            "try_divide(100 * other, sizes.other) AS other_percent",
        )
        .selectExpr("*", "high_percent - other_percent AS gap")
        .orderBy(asc_nulls_last("gap"), "theme")
    )


def compute_competency_gap(competencies: DataFrame, members: DataFrame) -> DataFrame:
    """Average the members' mean scores by pillar and class, sorted by descending gap."""
    gaps = _compute_class_mean_gaps(
        competencies, members, "pillar_code", partial(weighted_mean, competencies)
    )
    return gaps.orderBy(desc_nulls_last("gap"), "pillar_code")


def papi_gaps(papi: DataFrame, members: DataFrame) -> DataFrame:
    """Average the members' maximum scores by PAPI scale and class, and compute the class gap."""
    scales = papi.filter(f"startswith(scale_code, {literal(PAPI_SCALE_PREFIX)})")
    return _compute_class_mean_gaps(
        scales, members, "scale_code", lambda score: f"max({score})"
    )


def top_papi_scales(gaps: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` scales from `papi_gaps` by high-performer mean."""
    return _top_scales_by(gaps, "high_mean", k).drop("gap")


def top_papi_gaps(gaps: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` scales from `papi_gaps` by gap in favour of high performers."""
    return _top_scales_by(gaps, "gap", k)


def top_mbti_types(members: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` MBTI types per class, as a share of members with a known type."""
    codes = members.selectExpr(LABEL, f"{normalize_code('mbti')} AS mbti")
    return top_values_by_class(codes.filter("mbti != 'UNKNOWN'"), "mbti", k)


def top_disc_profiles(members: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` DISC profiles per class, without normalizing their spelling."""
    return top_values_by_class(members, "disc_word", k)


def top_strengths(mentions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` themes per class, as a share of mentions rather than members."""
    return top_values_by_class(mentions, "theme", k).withColumnRenamed(
        "employee_count", "mention_count"
    )


def top_values_by_class(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``column`` per class, with their share."""
    name = ident(column)
    counts = df.filter(f"{name} IS NOT NULL").groupBy(LABEL, column).count()
    totals = counts.groupBy(LABEL).agg(*exprs("sum(count) AS total"))
    return (
        top_k(counts, [LABEL], f"count DESC, {name}", k)
        .join(totals, LABEL)
        .selectExpr(
            LABEL,
            "place",
            name,
            "count AS employee_count",
            "100 * count / total AS percent",
        )
    )


def estimate_tenure_density(members: DataFrame, num_points: int = 200) -> DataFrame:
    """Estimate the Gaussian kernel density of ``tenure_years`` per class, with Scott's bandwidth.

    The grid extends three bandwidths beyond the minimum and maximum tenure. Kernels are summed
    over distinct tenures, so the evaluation cost does not grow with the number of employees.
    """
    counts = value_counts(
        members.filter("tenure_years IS NOT NULL"), [LABEL], "tenure_years"
    )
    stats = (
        describe(counts, [LABEL])
        .filter("min_value < max_value")
        .selectExpr("*", "stddev_value * pow(value_count, -0.2D) AS bandwidth")
    )
    step = f"(max_value - min_value + 6 * bandwidth) / {num_points - 1}"
    kernel = "exp(-pow((tenure_years - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    return (
        counts.join(broadcast_if_small(with_known_size(stats)), LABEL)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS grid_index")
        .selectExpr(
            "*", f"min_value - 3 * bandwidth + grid_index * {step} AS tenure_years"
        )
        .groupBy(LABEL, "grid_index", "tenure_years")
        .agg(*exprs(f"sum(n * {kernel}) / sum(n) AS density"))
        .withColumn("density", expr(f"IF(density < {_MIN_DENSITY}, 0D, density)"))
    )


def _join_labels(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(members.select("employee_id", LABEL)), "employee_id"
    )


def _levels(
    scores: DataFrame, members: DataFrame, key: str, agg_sql: Callable[[str], str]
) -> DataFrame:
    """Aggregate scores into a labelled ``value`` per member and key; ``agg_sql`` builds the SQL.

    Low-cardinality keys are pivoted into columns, so only one row per employee is shuffled.
    """
    observed = scores.filter(f"{key} IS NOT NULL AND score IS NOT NULL")
    distinct_keys = (
        observed.select(key).distinct().limit(_MAX_PIVOT_VALUES + 1).collect()
    )
    if not 0 < len(distinct_keys) <= _MAX_PIVOT_VALUES:
        aggregated = observed.groupBy("employee_id", key).agg(
            *exprs(f"{agg_sql('score')} AS value")
        )
        return _join_labels(aggregated, members)
    columns = {name: f"level_{i}" for i, (name,) in enumerate(sorted(distinct_keys))}
    score_exprs = {
        name: f"IF({key} = {literal(name)}, score, NULL)" for name in columns
    }
    wide = observed.groupBy("employee_id").agg(
        *exprs(
            *(
                f"{agg_sql(score_exprs[name])} AS {column}"
                for name, column in columns.items()
            )
        )
    )
    return melt(_join_labels(wide, members), [LABEL], columns, key).filter(
        "value IS NOT NULL"
    )


def _compute_class_mean_gaps(
    scores: DataFrame, members: DataFrame, key: str, agg_sql: Callable[[str], str]
) -> DataFrame:
    high, other = (f"avg({value_if_class(label, 'value')})" for label in (1, 0))
    return (
        _levels(scores, members, key, agg_sql)
        .groupBy(key)
        .agg(
            *exprs(
                f"{high} AS high_mean",
                f"{other} AS other_mean",
                f"{high} - {other} AS gap",
            )
        )
    )


def _top_scales_by(gaps: DataFrame, metric: str, k: int) -> DataFrame:
    # Round so that means differing only by floating-point summation order are treated as ties.
    ranked = top_k(
        gaps.filter(f"{metric} IS NOT NULL"),
        [],
        f"round({metric}, 9) DESC, scale_code",
        k,
    )
    return ranked.selectExpr("place", *gaps.columns)
