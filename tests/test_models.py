"""Tests for fitted models: held-out accuracy, brute-force reference checks and invariants."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from cohortlens.catalog import LABEL
from cohortlens.operators import formula, models, trees
from cohortlens.operators.features import DISC_BLENDS, FeatureGroups
from cohortlens.operators.reshape import literal_frame
from cohortlens.plans.study import Study
from cohortlens.sources.tables import HrTables
from tests.compare import assert_same_rows
from tests.conftest import spark_settings

SMALL_FOREST = models.ForestSettings(trees=10)


@pytest.fixture(scope="module")
def study(spark, medium_dir):
    return Study(HrTables(spark, medium_dir))


@pytest.fixture(scope="module")
def matrix(study) -> pd.DataFrame:
    return study.matrix.toPandas().set_index("employee_id").sort_index()


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_forest_importances_agree_with_statistical_tests(spark, study):
    ranked = study.forest.importances(spark).toPandas()
    numeric_tests = study.feature_tests["numeric"].toPandas()
    assert (
        ranked.rf_importance.sum() == pytest.approx(1)
        and ranked.rf_importance.min() >= 0
    )
    assert ranked.feature[0] in set(
        numeric_tests.nlargest(3, "abs_correlation").feature
    )
    assert ranked[ranked.feature.str.startswith("comp_")].rf_importance.sum() > 0.4


def test_cross_validated_auc_is_at_least_best_single_feature_auc(study, matrix):
    scored = study.probabilities.toPandas()
    folds = (
        models.cross_validated_auc(study.probabilities).toPandas().sort_values("fold")
    )
    assert sorted(scored.employee_id) == list(matrix.index)
    counts = pd.crosstab(scored.fold, scored[LABEL])
    assert (counts.max() - counts.min()).max() <= 1
    assert list(folds.high_count) == list(counts[1]) and list(folds.row_count) == list(
        counts.T.sum()
    )

    aucs = [
        pairwise_auc(rows[LABEL], rows.probability)
        for _, rows in scored.groupby("fold")
    ]
    assert list(folds.auc) == pytest.approx(aucs)
    assert (folds.mean_auc[0], folds.std_auc[0]) == pytest.approx(
        (np.mean(aucs), np.std(aucs))
    )
    baseline_auc = max(
        pairwise_auc(matrix[LABEL], matrix[name]) for name in study.features.all
    )
    assert baseline_auc <= np.mean(aucs) < 0.95
    assert baseline_auc <= pairwise_auc(scored[LABEL], scored.probability) < 0.95


def test_single_positive_is_scored_by_model_trained_without_positives(spark):
    df = spark.range(12).selectExpr(
        "string(id) AS employee_id", f"int(id = 0) AS {LABEL}", "id AS x"
    )
    scored_df = models.predict_out_of_fold(df, ["x"], SMALL_FOREST)
    assert scored_df.where(f"{LABEL} = 1").first().probability == 0
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == 12
    assert_same_rows(models.cross_validated_auc(scored_df).select("auc"), [(None,)] * 5)


def test_constant_features_have_zero_importance(spark):
    df = spark.range(200).selectExpr(
        "string(id) AS employee_id",
        f"int(id < 50) AS {LABEL}",
        "id AS telling",
        "7 AS constant",
    )
    mixed_forest = models.fit_forest(df, ["constant", "telling"], SMALL_FOREST)
    assert_same_rows(
        mixed_forest.importances(spark), [("telling", 1.0, 1), ("constant", 0.0, 2)]
    )
    constant_forest = models.fit_forest(df, ["constant"], SMALL_FOREST)
    assert_same_rows(constant_forest.importances(spark), [("constant", 0.0, 1)])


def test_logistic_coefficients_match_newtons_method(study, matrix):
    names = [
        n
        for n in study.features.numeric + study.features.binary
        if n not in DISC_BLENDS
    ]
    standardised = (matrix[names] - matrix[names].mean()) / matrix[names].std()
    x = standardised.assign(intercept=1).to_numpy()
    penalty = np.diag([0.01] * len(names) + [0])
    weights = np.zeros(len(names) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - matrix[LABEL].to_numpy()) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)

    with_constant_df = study.matrix.selectExpr("*", "0.1D AS constant")
    actual = models.fit_logistic_coefficients(
        with_constant_df, [*names, "constant"]
    ).collect()
    expected = {**dict(zip([*names, "intercept"], weights)), "constant": 0}
    assert {row.feature: row.coefficient for row in actual} == pytest.approx(
        expected, abs=1e-4
    )


def make_blended_scores(spark, significant: bool):
    importances = [("n1", 0.4), ("n2", 0.3), ("b1", 0.2), ("b2", 0.1), ("c", 0.1)]
    numeric_tests = [("n1", 0.5, significant), ("n2", 0.1, False)]
    binary_tests = [("b1", 9.0, significant), ("b2", 1.0, False)]
    return formula.blend_feature_scores(
        literal_frame(spark, "feature string, rf_importance double", importances),
        literal_frame(
            spark,
            "feature string, abs_correlation double, significant boolean",
            numeric_tests,
        ),
        literal_frame(
            spark, "feature string, chi2 double, significant boolean", binary_tests
        ),
        literal_frame(spark, "feature string, chi2 double, significant boolean", []),
        FeatureGroups(("n1", "n2"), ("b1", "b2"), ("c",)),
    )


def test_formula_worked_example(spark):
    weights_df = formula.compute_variable_weights(
        formula.select_features(make_blended_scores(spark, significant=True))
    )
    assert_same_rows(
        weights_df.select(
            "feature", "kind", "stat_score", "rf_score", "final_score", "weight"
        ),
        [
            ("n1", "numeric", 1.0, 1.0, 1.0, 0.625),
            ("n2", "numeric", 0.0, 2 / 3, 0.4, None),
            ("b1", "binary", 1.0, 1 / 3, 0.6, 0.375),
            ("b2", "binary", 0.0, 0.0, 0.0, None),
            ("c", "categorical", 0.0, 0.0, 0.0, None),
        ],
    )


def test_group_weights_fall_back_to_top_features_when_none_are_significant(spark):
    selected_df = formula.select_features(
        make_blended_scores(spark, significant=False), fallback=4
    )
    mapped_df = formula.map_business_groups(
        selected_df, {"G": ["n2", "b1"], "H": ["b2"], "I": ["c"]}
    )
    assert_same_rows(
        formula.compute_group_weights(mapped_df),
        [("G", 2, "b1, n2", 0.5, 1.0, 1.0), ("H", 1, "b2", 0.0, 0.0, 0.0)],
    )


def test_success_scores_match_pandas_reference(study, matrix):
    encoded = matrix[list(study.features.all)].assign(
        **{
            n: matrix.groupby(n)[LABEL].transform("mean")
            for n in study.features.categorical
        }
    )
    scaled = ((encoded - encoded.min()) / (encoded.max() - encoded.min())).fillna(0)
    scores = study.formula.where("selected").toPandas().set_index("feature").final_score

    def assert_weighted_scores(
        result_df, components: pd.DataFrame, importance: pd.Series
    ) -> None:
        weights = importance / importance.sum()
        totals = components @ weights
        expected = [
            (employee_id, name, component, weights[name], totals[employee_id])
            for (employee_id, name), component in components.stack().items()
        ]
        assert_same_rows(result_df, expected)

    feature_scores_df = formula.compute_variable_success_score(
        study.matrix, study.formula, study.features
    )
    assert_weighted_scores(feature_scores_df, scaled[scores.index], scores)

    mapping = study.tables.catalog.business_groups
    groups = {
        group: scores.index.intersection(names) for group, names in mapping.items()
    }
    groups = {group: names for group, names in groups.items() if len(names)}
    mapped_df = formula.map_business_groups(study.formula, mapping)
    assert_weighted_scores(
        formula.compute_group_success_score(study.matrix, mapped_df, study.features),
        pd.DataFrame(
            {group: scaled[names].mean(axis=1) for group, names in groups.items()}
        ),
        pd.Series({group: scores[names].sum() for group, names in groups.items()}),
    )


def test_forest_is_independent_of_cluster_parallelism(spark, monkeypatch):
    noise_exprs = [f"pmod(hash(id, {n}), 100) AS f{n}" for n in range(4)]
    df = spark.range(20_000).selectExpr("string(id) AS employee_id", *noise_exprs)
    df = df.selectExpr("*", f"int(f0 + f1 + f3 > 200) AS {LABEL}")

    def compute_importances(cores: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with spark_settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            settings = models.ForestSettings(trees=5, depth=4)
            forest = models.fit_forest(
                df.repartition(cores), ["f0", "f1", "f2"], settings
            )
        return forest.importances(spark).collect()

    assert_same_rows(compute_importances(2), compute_importances(8))


def make_noisy_matrix(spark, num_rows: int):
    noise_exprs = [
        f"pmod(hash(id, {n}), {cardinality}) AS f{n}"
        for n, cardinality in enumerate((20, 7, 30))
    ]
    df = spark.range(num_rows).selectExpr("string(id) AS employee_id", *noise_exprs)
    return df.selectExpr("*", f"int(f0 + 2 * f1 + f2 > 38) AS {LABEL}")


def test_node_splits_match_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(trees, "_SHARD_ROWS", 100)
    df = make_noisy_matrix(spark, 600)
    settings = models.ForestSettings(trees=3, depth=5)
    forest = models.fit_forest(df, ["f0", "f1"], settings)
    scored = (
        forest.predict(df).selectExpr("*", "xxhash64(employee_id) AS draw").toPandas()
    )
    class_weights = len(scored) / (2 * scored.groupby(LABEL)[LABEL].transform("size"))
    expected = pd.Series(0.0, scored.index)

    def weighted_gini(rows: pd.DataFrame) -> float:
        positive_rate = np.average(rows[LABEL], weights=rows.weight)
        return 2 * positive_rate * (1 - positive_rate) * rows.weight.sum()

    def check_subtree(tree, node: int, rows: pd.DataFrame, depth: int) -> None:
        weights = rows.weight if node else class_weights
        assert tree.share[node] == pytest.approx(
            np.average(rows[LABEL], weights=weights)
        )
        split_masks = [
            rows[name] <= value for name in forest.features for value in set(rows[name])
        ]
        gains = [
            weighted_gini(rows) - weighted_gini(rows[mask]) - weighted_gini(rows[~mask])
            for mask in split_masks
            if depth < settings.depth
            and min(rows.copies[mask].sum(), rows.copies[~mask].sum()) >= 10
        ]
        assert tree.gain[node] == pytest.approx(max(gains, default=0), abs=1e-9)
        if tree.left[node] == node:
            expected[rows.index] += tree.share[node] / settings.trees
        else:
            mask = rows[forest.features[tree.feature[node]]] <= tree.threshold[node]
            check_subtree(tree, tree.left[node], rows[mask], depth + 1)
            check_subtree(tree, tree.left[node] + 1, rows[~mask], depth + 1)

    for tree_index, tree in enumerate(forest.trees):
        counts = trees.draw_bootstrap_counts(
            scored.draw.to_numpy(), settings.seed, tree_index
        )
        check_subtree(
            tree, 0, scored.assign(copies=counts, weight=counts * class_weights), 0
        )
    assert np.allclose(scored.probability, expected)


def test_bootstrap_samples_are_poisson_and_independent(spark):
    hashes = (
        spark.range(50_000).selectExpr("xxhash64(string(id))").toArrow()[0].to_numpy()
    )
    counts = np.array(
        [
            trees.draw_bootstrap_counts(hashes, 42, tree_index)
            for tree_index in range(200)
        ]
    )
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.01)
    assert np.abs(np.corrcoef(counts) - np.eye(200)).max() < 0.03
    assert counts.any(axis=0).all()


def test_bins_are_equal_frequency_and_preserve_rare_values(spark):
    df = spark.range(64_000).selectExpr("id AS even", "int(id = 7) AS rare")
    uniform_edges, rare_edges = trees.compute_bin_edges(df, ["even", "rare"])
    assert list(uniform_edges) == list(range(1999, 64_000, 2000)) and list(
        rare_edges
    ) == [0, 1]


def test_logistic_fit_raises_when_not_converged(study):
    with pytest.raises(ArithmeticError):
        models.fit_logistic_coefficients(
            study.matrix, study.features.numeric, max_iterations=2
        )


def collect_and_check(df, expected_schema: str, *key_columns: str) -> pd.DataFrame:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema
    rows = df.toPandas()
    assert len(rows) and not rows.duplicated(list(key_columns)).any()
    return rows
