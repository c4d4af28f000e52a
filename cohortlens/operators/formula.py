"""Build the success formula by selecting and weighting features that identify high performers.

Until the formula is applied, every DataFrame in this module has one row per feature.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.catalog import LABEL
from cohortlens.execution import broadcast_if_small, with_known_size
from cohortlens.functions.numbers import min_max_scaled
from cohortlens.functions.sqltext import (
    choose,
    exprs,
    ident,
    literal,
    quote_literals,
    number,
    over,
)
from cohortlens.operators.features import FeatureGroups
from cohortlens.operators.reshape import literal_frame, union_all

FOREST_SHARE, TEST_SHARE = 0.6, 0.4
FALLBACK_FEATURE_COUNT = 15


def min_max_normalize(column: str, keys: Sequence[str] = ()) -> str:
    """Return SQL that min-max scales ``column`` per group of ``keys``, or 0 where undefined."""
    return min_max_scaled(
        column, f"min({column}) {over(keys)}", f"max({column}) {over(keys)}"
    )


def blend_feature_scores(
    importances: DataFrame,
    numeric: DataFrame,
    binary: DataFrame,
    categorical: DataFrame,
    groups: FeatureGroups,
) -> DataFrame:
    """Blend each feature's random forest importance and test statistic into ``final_score``.

    Statistics from different tests are not comparable, so they are scaled per feature type.
    """
    test_results = union_all(
        df.selectExpr("feature", "significant", f"{statistic} AS statistic")
        for df, statistic in (
            (numeric, "abs_correlation"),
            (binary, "chi2"),
            (categorical, "chi2"),
        )
    )
    kind = choose(
        "feature", {feature: literal(kind) for feature, kind in groups.kinds.items()}
    )
    return (
        importances.join(test_results, "feature", "left")
        .selectExpr("*", f"{kind} AS kind")
        .selectExpr(
            "feature",
            "kind",
            "coalesce(significant, false) AS significant",
            f"{min_max_normalize('statistic', ['kind'])} AS stat_score",
            "rf_importance",
            f"{min_max_normalize('rf_importance')} AS rf_score",
        )
        .selectExpr(
            "*",
            f"{FOREST_SHARE}D * rf_score + {TEST_SHARE}D * stat_score AS final_score",
        )
    )


def select_features(
    scores: DataFrame, fallback: int = FALLBACK_FEATURE_COUNT
) -> DataFrame:
    """Mark significant features as ``selected``, or the top ``fallback`` if there are none."""
    is_top_ranked = (
        f"row_number() OVER (ORDER BY final_score DESC, feature) <= {fallback}"
    )
    is_selected = f"IF(any(significant) OVER (), significant, {is_top_ranked})"
    return scores.selectExpr("*", f"{is_selected} AS selected")


def compute_variable_weights(scores: DataFrame) -> DataFrame:
    """Normalize selected features' scores into a ``weight`` summing to 1, highest score first."""
    score = "IF(selected, final_score, NULL)"
    weighted = scores.selectExpr(
        "*", f"try_divide({score}, sum({score}) OVER ()) AS weight"
    )
    return weighted.orderBy(["final_score", "feature"], ascending=[False, True])


def map_business_groups(
    scores: DataFrame, mapping: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the selected features in ``mapping``, with their business group as ``tgv_name``."""
    pairs = sorted(
        {(group, name) for group, features in mapping.items() for name in features}
    )
    groups = literal_frame(
        scores.sparkSession, "tgv_name string, feature string", pairs
    )
    return scores.filter("selected").join(groups, "feature")


def compute_group_weights(mapped: DataFrame) -> DataFrame:
    """Weight each business group by its share of the total score and list its features by rank."""
    groups = mapped.groupBy("tgv_name").agg(
        *exprs(
            "int(count(*)) AS tv_count",
            "concat_ws(', ', sort_array(collect_list((-final_score, feature))).feature) AS tv_list",
            "avg(final_score) AS avg_importance",
            "sum(final_score) AS total_importance",
        )
    )
    weighted = groups.selectExpr(
        "*", "try_divide(total_importance, sum(total_importance) OVER ()) AS weight"
    )
    return weighted.orderBy(["weight", "tgv_name"], ascending=[False, True])


def scale_features(
    matrix: DataFrame, features: Sequence[str], groups: FeatureGroups
) -> DataFrame:
    """Return ``employee_id`` and the model matrix's ``features``, min-max scaled to [0, 1].

    Category codes are not ordinal, so they are first target-encoded as the high-performer rate.
    """
    encoded = matrix
    for name in features:
        if name in groups.categorical:
            rates = with_known_size(
                matrix.groupBy(name).agg(*exprs(f"avg({LABEL}) AS _share"))
            )
            encoded = encoded.join(broadcast_if_small(rates), name).drop(name)
            encoded = encoded.withColumnRenamed("_share", name)
    columns = [ident(name) for name in features]
    ranges = encoded.selectExpr(
        "count(*)", *(f"(min({c}), max({c}))" for c in columns)
    ).first()[1:]
    return encoded.selectExpr(
        "employee_id",
        *(
            f"{min_max_scaled(column, number(low), number(high))} AS {column}"
            for column, (low, high) in zip(columns, ranges)
        ),
    )


def compute_variable_success_score(
    matrix: DataFrame, formula: DataFrame, groups: FeatureGroups
) -> DataFrame:
    """Compute each employee's weighted ``success_score``, with one row per selected feature."""
    weights = dict(formula.filter("selected").select("feature", "weight").collect())
    terms = {feature: (ident(feature), weight) for feature, weight in weights.items()}
    return _apply_weighted_terms(
        scale_features(matrix, list(weights), groups), terms, "feature", "scaled_value"
    )


def compute_group_success_score(
    matrix: DataFrame, mapped: DataFrame, groups: FeatureGroups
) -> DataFrame:
    """Return one row per employee and business group, scored as the mean of its scaled features."""
    members = mapped.groupBy("tgv_name").agg(
        *exprs("sort_array(collect_set(feature)) AS features")
    )
    rows = compute_group_weights(mapped).join(members, "tgv_name").collect()
    terms = {
        row.tgv_name: (
            f"({' + '.join(map(ident, row.features))}) / {row.tv_count}",
            row.weight,
        )
        for row in rows
    }
    features = sorted({feature for row in rows for feature in row.features})
    return _apply_weighted_terms(
        scale_features(matrix, features, groups), terms, "tgv_name", "group_score"
    )


def _apply_weighted_terms(
    scaled: DataFrame,
    terms: Mapping[str, tuple[str, float | None]],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Compute each employee's weighted sum of ``terms``, then unpivot to one row per term."""
    if not terms:
        columns = f"{name_col} string, {value_col} double, weight double, success_score double"
        return literal_frame(scaled.sparkSession, f"employee_id string, {columns}", [])
    total = " + ".join(f"{number(weight)} * {term}" for term, weight in terms.values())
    terms_sql = ", ".join(term for term, _ in terms.values())
    weights_sql = ", ".join(number(weight) for _, weight in terms.values())
    scored = scaled.selectExpr(
        "employee_id", f"{total} AS _total", f"array({terms_sql}) AS _terms"
    )
    return scored.selectExpr(
        "*", f"posexplode_outer(_terms) AS (_place, {value_col})"
    ).selectExpr(
        "employee_id",
        f"array({quote_literals(terms)})[_place] AS {name_col}",
        value_col,
        f"array({weights_sql})[_place] AS weight",
        "IF(_total > 1, 1D, _total) AS success_score",
    )
