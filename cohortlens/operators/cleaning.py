"""Imputation and cleaning of assessment data.

Medians are aggregated and joined back rather than computed over a window, because a pillar or
scale has far too many rows for one task. Computing and applying them are separate steps, so they
can be fitted on the population and then applied to raw rows without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, posexplode

from cohortlens.catalog import COMPETENCY_RANGE
from cohortlens.execution import checkpoint_table, required_task_count, with_known_size
from cohortlens.functions.sqltext import exprs, ident, number, over, within
from cohortlens.functions.text import initials
from cohortlens.operators.folding import deduplicate_and_join
from cohortlens.operators.grouping import aggregate_by_key
from cohortlens.operators.histograms import (
    compute_quantiles,
    value_counts,
    with_quantiles,
)
from cohortlens.operators.joins import shuffle_hash_join, join_skewed
from cohortlens.operators.reshape import row_weight_sql, repeat_rows

MAX_MISSING_SCORES = 3


def score_counts(
    scores: DataFrame, key: str, population: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the population's long-format scores into ``employee_id, key, score, copies``.

    Even a heavily skewed employee reduces to one row per key and score, which is enough for
    medians, pivots and gaps. ``keep`` adds ``population`` columns that have one value per member.
    """
    rows = scores.select("employee_id", key, "score")
    members = population.select("employee_id", *keep)
    return deduplicate_and_join(rows, members, "employee_id", once=True)


def group_medians(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Compute the exact ``median_value`` of ``column`` for each non-null value of ``group_col``."""
    observed = df.where(
        f"{ident(group_col)} IS NOT NULL AND {ident(column)} IS NOT NULL"
    )
    medians = compute_quantiles(
        value_counts(observed, [group_col], ident(column), row_weight_sql(df)),
        [group_col],
    )
    return with_known_size(medians.drop("value_count"))


def fill_from_medians(
    df: DataFrame, column: str, group_col: str, medians: DataFrame
) -> DataFrame:
    """Fill nulls in ``column`` from `group_medians` and flag them in ``was_imputed``."""
    value = ident(column)
    return join_skewed(df, medians, [group_col], "left").selectExpr(
        *(
            (
                f"coalesce({value}, median_value) AS {value}"
                if name == column
                else ident(name)
            )
            for name in df.columns
        ),
        f"{value} IS NULL AND median_value IS NOT NULL AS was_imputed",
    )


def impute_group_median(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Fill nulls with the group median. Nulls remain if the group key or median is missing."""
    return fill_from_medians(
        df, column, group_col, group_medians(df, column, group_col)
    ).drop("was_imputed")


def global_medians(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> dict[str, float | None]:
    """Return the median of each of ``columns``, or ``default`` for a column with no values."""
    # Spark skips codegen for `stack` beyond 50 columns, and integers group faster than names.
    value_array = array(*(expr(f"double({ident(name)})") for name in columns))
    values = df.select(posexplode(value_array).alias("feature", "value"))
    counts = value_counts(values.where("value IS NOT NULL"), ["feature"])
    medians = (
        compute_quantiles(counts, ["feature"])
        .select("feature", "median_value")
        .collect()
    )
    return dict.fromkeys(columns, default) | {
        columns[i]: median for i, median in medians
    }


def impute_global_median(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Fill nulls in ``columns`` with their `global_medians`."""
    return fill_nulls(df, global_medians(df, columns, default))


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls in numeric columns with the given values. The columns become doubles."""
    return df.selectExpr(
        *(
            (
                f"coalesce({ident(name)}, {number(fill_values[name])}) AS {ident(name)}"
                if name in fill_values
                else ident(name)
            )
            for name in df.columns
        )
    )


def impute_cognitive(
    profiles: DataFrame, reset_without_major: bool = False
) -> DataFrame:
    """Impute ``iq`` with the median per major, then ``iq`` and ``gtq`` with their global medians.

    ``reset_without_major`` also discards the observed ``iq`` of members who have no major, as a
    pandas group transform does. Use it only to reproduce results computed that way.
    """
    if reset_without_major:
        profiles = profiles.withColumn("iq", expr("IF(major_name IS NULL, NULL, iq)"))
    return impute_global_median(
        impute_group_median(profiles, "iq", "major_name"), ["iq", "gtq"]
    )


def fill_unknown_mbti(profiles: DataFrame) -> DataFrame:
    """Fill null MBTI types with 'Unknown'."""
    return profiles.withColumn("mbti", expr("coalesce(mbti, 'Unknown')"))


def recover_disc_code(profiles: DataFrame) -> DataFrame:
    """Fill null DISC codes with the initials of ``disc_word``."""
    return profiles.withColumn("disc", expr(f"coalesce(disc, {initials('disc_word')})"))


def repair_personality_codes(profiles: DataFrame) -> DataFrame:
    """Fill missing MBTI types and DISC codes."""
    return recover_disc_code(fill_unknown_mbti(profiles))


def count_missing_scores(papi: DataFrame) -> DataFrame:
    """Count ``null_scores`` for each employee who has any. Absent rows are not counted."""
    nulls_by_employee = papi.where("score IS NULL").groupBy("employee_id")
    return nulls_by_employee.agg(*exprs(f"sum({row_weight_sql(papi)}) AS null_scores"))


def papi_respondents(
    papi: DataFrame, population: DataFrame, max_nulls: int = MAX_MISSING_SCORES
) -> DataFrame:
    """Return the members eligible for imputation, with at most ``max_nulls`` null PAPI scores."""
    too_sparse = count_missing_scores(papi).where(f"null_scores > {max_nulls}")
    return with_known_size(population.join(too_sparse, "employee_id", "anti"))


def fill_papi(papi: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill null PAPI scores from the per-scale `group_medians`."""
    return fill_from_medians(papi, "score", "scale_code", medians)


def competency_medians(
    competencies: DataFrame, valid: tuple[int, int] = COMPETENCY_RANGE
) -> DataFrame:
    """Compute both per-pillar medians for `repair_competencies` in a single scan.

    ``raw_median`` covers all scores. ``valid_median`` covers the in-range scores after nulls have
    been filled with ``raw_median``.
    """
    pillar_scores = competencies.where("pillar_code IS NOT NULL")
    counts = value_counts(
        pillar_scores, ["pillar_code"], "score", row_weight_sql(pillar_scores)
    )
    filled = "coalesce(value, median_value)"
    in_range = with_quantiles(counts, ["pillar_code"]).selectExpr(
        "pillar_code",
        "median_value AS raw_median",
        f"IF({within(filled, valid)}, {filled}, NULL) AS value",
        "n",
    )
    medians = compute_quantiles(
        in_range, ["pillar_code", "raw_median"], {"valid_median": 0.5}
    )
    return with_known_size(medians.drop("value_count"))


def repair_competencies(
    competencies: DataFrame,
    medians: DataFrame,
    valid: tuple[int, int] = COMPETENCY_RANGE,
) -> DataFrame:
    """Impute null scores into ``filled_score``, then replace out-of-range values in ``score``."""
    filled = "coalesce(score, raw_median)"
    return join_skewed(competencies, medians, ["pillar_code"], "left").selectExpr(
        "* EXCEPT (score, raw_median, valid_median)",
        f"{filled} AS filled_score",
        f"IF({within(filled, valid)}, {filled}, valid_median) AS score",
    )


def rerank_present_strengths(strengths: DataFrame, population: DataFrame) -> DataFrame:
    """Drop the population's rows with a null theme and renumber non-null ranks consecutively.

    Duplicate rows are collapsed before the window and expanded in chunks afterwards, so an
    employee with millions of rows never overloads a single task.
    """
    non_null_themes = strengths.where("theme IS NOT NULL").select(
        "employee_id", "rank", "theme"
    )
    rank_window = over(["employee_id"], "rank NULLS LAST, theme")

    def compute_offsets(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*df.columns).agg(*exprs("count(*) AS copies"))
        return counts.selectExpr(
            "*", f"sum(copies) {rank_window} - copies AS rows_before"
        )

    keys = ["employee_id"]
    members = population.select("employee_id")
    all_offsets = aggregate_by_key(non_null_themes, keys, compute_offsets)
    num_tasks = required_task_count(non_null_themes)
    offsets = checkpoint_table(
        shuffle_hash_join(all_offsets, members, keys, "semi", num_tasks)
    )
    # Most rows are unique and can skip the extra shuffle that expands duplicates.
    unique_rows = offsets.where("copies = 1").selectExpr(
        "* EXCEPT (copies)", "0L AS copy"
    )
    duplicate_rows = repeat_rows(
        offsets.where("copies > 1"), "employee_id", "rows_before"
    )
    return unique_rows.unionByName(duplicate_rows).selectExpr(
        "employee_id",
        "theme",
        "rank AS old_rank",
        "IF(rank IS NULL, NULL, int(rows_before + copy + 1)) AS new_rank",
    )


def impute_ratings(performance: DataFrame) -> DataFrame:
    """Fill null ratings with the employee's median. Only rows with a null rating are joined."""
    unrated = performance.where("rating IS NULL")
    rated = performance.where("rating IS NOT NULL")
    # One row per employee and distinct rating, however many rows the employee has.
    counts = rated.groupBy("employee_id", "rating").count()
    medians = (
        counts.join(unrated.select("employee_id").distinct(), "employee_id", "semi")
        .groupBy("employee_id")
        .agg(*exprs("percentile(rating, 0.5, count) AS median_value"))
    )
    filled = fill_from_medians(
        unrated, "rating", "employee_id", with_known_size(medians)
    )
    return filled.unionByName(rated.selectExpr("*", "false AS was_imputed"))
