"""Build the wide master table (one row per employee) and the model matrix derived from it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.catalog import (
    CONTEXT_DIMENSIONS,
    DISC_TRAITS,
    LABEL,
    PERSONALITY_CODES,
    TEST_COLUMNS,
    Catalog,
)
from cohortlens.execution import broadcast_if_small, checkpoint_table
from cohortlens.functions.numbers import mean_non_null
from cohortlens.functions.sqltext import exprs, ident, literal, over
from cohortlens.functions.text import normalize_code
from cohortlens.operators.cleaning import fill_nulls, global_medians
from cohortlens.operators.reshape import melt, weighted_mean

# Maps each indicator column to the (position, letter) that sets it.
MBTI_FLAGS = {
    f"mbti_{trait}": (position, letter)
    for position, traits in enumerate(PERSONALITY_CODES["mbti"], 1)
    for letter, trait in traits.items()
}
DISC_FLAGS = {
    f"disc_{trait}_{position}": (position, letter)
    for position, traits in enumerate(PERSONALITY_CODES["disc"], 1)
    for letter, trait in traits.items()
}
DISC_BLENDS = tuple(f"disc_{trait}" for trait in DISC_TRAITS.values())
PERSONALITY_COLUMNS = (*MBTI_FLAGS, *DISC_FLAGS, *DISC_BLENDS)
CONTEXT_COLUMNS = tuple(f"{dimension}_name" for dimension in CONTEXT_DIMENSIONS)

MISSING_CATEGORY = "None"


@dataclass(frozen=True)
class FeatureGroups:
    """Candidate features of the master table, grouped by the statistical test that applies."""

    numeric: tuple[str, ...]
    binary: tuple[str, ...]
    categorical: tuple[str, ...] = CONTEXT_COLUMNS

    @classmethod
    def of(cls, catalog: Catalog, include_papi: bool = False) -> "FeatureGroups":
        return cls(
            numeric=(
                *TEST_COLUMNS,
                "years_of_service_months",
                *(catalog.scales if include_papi else ()),
                *(f"comp_{pillar}" for pillar in catalog.pillars),
            ),
            binary=(
                *PERSONALITY_COLUMNS,
                *(f"strength_{theme}" for theme in catalog.themes),
            ),
        )

    @property
    def all(self) -> tuple[str, ...]:
        return self.numeric + self.binary + self.categorical

    @property
    def kinds(self) -> dict[str, str]:
        return {
            feature: kind
            for kind, features in vars(self).items()
            for feature in features
        }


def with_mbti_indicators(profiles: DataFrame) -> DataFrame:
    """Normalize ``mbti`` and add its eight indicators, all 0 unless the code has four letters."""
    normalized = profiles.withColumn("mbti", expr(normalize_code("mbti")))
    return normalized.selectExpr(
        "*",
        *(
            f"IF(length(mbti) = 4 AND substring(mbti, {position}, 1) = '{letter}', 1, 0) AS {flag}"
            for flag, (position, letter) in MBTI_FLAGS.items()
        ),
    )


def with_disc_indicators(profiles: DataFrame) -> DataFrame:
    """One-hot encode each of the first two letters of ``disc``, regardless of its length."""
    return profiles.selectExpr("*", f"{normalize_code('disc')} AS _code").selectExpr(
        "* EXCEPT (_code)",
        *(
            f"IF(substring(_code, {position}, 1) = '{letter}', 1, 0) AS {flag}"
            for flag, (position, letter) in DISC_FLAGS.items()
        ),
    )


def with_disc_blends(indicators: DataFrame) -> DataFrame:
    """Add the mean of each DISC trait's two positional indicators: 0, 0.5 or 1."""
    blends = [f"({name}_1 + {name}_2) / 2 AS {name}" for name in DISC_BLENDS]
    return indicators.selectExpr("*", *blends)


def with_personality_flags(profiles: DataFrame) -> DataFrame:
    """Add all `PERSONALITY_COLUMNS`."""
    return with_disc_blends(with_disc_indicators(with_mbti_indicators(profiles)))


def with_tenure_years(employees: DataFrame) -> DataFrame:
    """Add ``tenure_years``."""
    return employees.selectExpr("*", "years_of_service_months / 12 AS tenure_years")


def pivot_papi(papi: DataFrame, scales: Sequence[str]) -> DataFrame:
    """Pivot to one column per scale, holding each employee's maximum score."""
    return papi.groupBy("employee_id").agg(
        *exprs(
            *(
                f"max(IF(scale_code = {literal(s)}, score, NULL)) AS {ident(s)}"
                for s in scales
            )
        )
    )


def pivot_strengths(strengths: DataFrame, themes: Sequence[str]) -> DataFrame:
    """Pivot to ``strength_<theme>`` flags, ignoring rank. Employees without themes are omitted."""
    flags = (
        f"max(int(theme = {literal(name)})) AS {ident(f'strength_{name}')}"
        for name in themes
    )
    return (
        strengths.filter("theme IS NOT NULL").groupBy("employee_id").agg(*exprs(*flags))
    )


def pivot_competencies(competencies: DataFrame, pillars: Sequence[str]) -> DataFrame:
    """Pivot to ``comp_<pillar>`` means over all years, and add their mean as ``competency_avg``."""
    columns = {code: ident(f"comp_{code}") for code in pillars}
    scores = {
        code: f"IF(pillar_code = {literal(code)}, score, NULL)" for code in pillars
    }
    means = (
        f"{weighted_mean(competencies, scores[code])} AS {columns[code]}"
        for code in pillars
    )
    return (
        competencies.groupBy("employee_id")
        .agg(*exprs(*means))
        .selectExpr("*", f"{mean_non_null(list(columns.values()))} AS competency_avg")
    )


def join_feature_blocks(employees: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left join the pivoted ``feature_dfs``. Unmatched employees get nulls, not zeros."""
    for feature_df in feature_dfs:
        employees = employees.join(feature_df, "employee_id", "left")
    return employees


def build_master(profiles: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Join cleaned profiles to ``feature_dfs``, then add personality flags and tenure in years."""
    return with_tenure_years(
        with_personality_flags(join_feature_blocks(profiles, *feature_dfs))
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature, value, code`` rows, coded from 0 in sorted order. Null is a category."""
    categories = melt(
        df, [], _category_label_exprs(columns), sql_type="string"
    ).distinct()
    return checkpoint_table(
        categories.selectExpr(
            "*", f"row_number() {over(['feature'], 'value')} - 1 AS code"
        )
    )


def encode_categories(
    df: DataFrame, columns: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Label-encode ``columns`` with their `category_codes`. Unseen categories become -1."""
    labels = _category_label_exprs(columns)
    lookup, encoded = broadcast_if_small(codes), df
    for name, label in labels.items():
        value_column = ident(f"_known_{name}")
        code_column = ident(f"_code_{name}")
        feature_codes = lookup.filter(f"feature = {literal(name)}").selectExpr(
            f"value AS {value_column}", f"code AS {code_column}"
        )
        encoded = encoded.join(feature_codes, expr(f"{label} = {value_column}"), "left")
    return encoded.selectExpr(
        *(
            (
                f"coalesce({ident(f'_code_{name}')}, -1) AS {ident(name)}"
                if name in labels
                else ident(name)
            )
            for name in df.columns
        )
    )


def compute_fill_values(master: DataFrame, groups: FeatureGroups) -> dict[str, float]:
    """Return the median of each numeric and binary feature for imputation, or 0 if all null."""
    return global_medians(master, [*groups.numeric, *groups.binary], default=0.0)


def build_model_matrix(
    master: DataFrame,
    groups: FeatureGroups,
    fill_values: Mapping[str, float],
    codes: DataFrame,
) -> DataFrame:
    """Return id, label and features, imputed by `compute_fill_values` and label-encoded."""
    features = master.selectExpr("employee_id", LABEL, *map(ident, groups.all))
    return encode_categories(
        fill_nulls(features, fill_values), groups.categorical, codes
    )


def _category_label_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {
        name: f"coalesce({ident(name)}, {literal(MISSING_CATEGORY)})"
        for name in columns
    }
