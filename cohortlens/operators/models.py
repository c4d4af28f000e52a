"""Binary classifiers for identifying high performers.

``matrix`` is the output of `features.build_model_matrix`: one row per employee, no missing values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.catalog import LABEL
from cohortlens.execution import checkpoint_table, run_concurrently, ship_package
from cohortlens.functions.sqltext import exprs
from cohortlens.operators.histograms import with_running_totals
from cohortlens.operators.reshape import literal_frame, union_all
from cohortlens.operators.trees import (
    ForestSettings,
    Tree,
    feature_array,
    grow_trees,
    predict_probability,
)

FOLDS = 5


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its feature order.

    If the training data has fewer than two classes, ``trees`` is empty and the predicted
    probability is always ``only_class``.
    """

    features: tuple[str, ...]
    trees: Sequence[Tree]
    only_class: int = 0

    def predict(self, matrix: DataFrame) -> DataFrame:
        """Add each row's ``probability`` of being a high performer."""
        if not self.trees:
            return matrix.withColumn("probability", lit(float(self.only_class)))
        ship_package(matrix.sparkSession)
        return matrix.withColumn(
            "probability", predict_probability(self.trees, self.features)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalised Gini importance, with its rank in ``place``."""
        gains = [
            np.bincount(tree.feature, tree.gain, len(self.features))
            for tree in self.trees
        ]
        tree_importances = [gain / gain.sum() for gain in gains if gain.any()]
        mean_importances = (
            np.mean(tree_importances, axis=0)
            if tree_importances
            else [0.0] * len(self.features)
        )
        ranked = sorted(
            zip(self.features, mean_importances), key=lambda pair: (-pair[1], pair[0])
        )
        return literal_frame(
            spark,
            "feature string, rf_importance double, place int",
            [
                (name, importance, rank)
                for rank, (name, importance) in enumerate(ranked, 1)
            ],
        )


def fit_forest(
    matrix: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a random forest with balanced class weights."""
    class_counts = _count_by_class(matrix)
    if len(class_counts) < 2:
        return Forest(tuple(features), [], only_class=next(iter(class_counts), 0))
    return Forest(
        tuple(features),
        grow_trees(matrix, features, (class_counts[0], class_counts[1]), settings),
    )


def assign_folds(matrix: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin within each class in hashed ID order."""
    hashed = matrix.selectExpr("employee_id", LABEL, "xxhash64(employee_id) AS draw")
    assignments = with_running_totals(
        hashed, [LABEL], ["draw", "employee_id"]
    ).selectExpr("employee_id", f"int(weight_before % {num_folds}) AS fold")
    return matrix.join(assignments, "employee_id")


def predict_out_of_fold(
    matrix: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    num_folds: int = FOLDS,
) -> DataFrame:
    """Predict each employee's ``probability`` with a forest trained on the other folds."""
    matrix_with_folds = checkpoint_table(assign_folds(matrix, num_folds))

    def predict_fold(fold: int) -> DataFrame:
        forest = fit_forest(
            matrix_with_folds.filter(f"fold != {fold}"), features, settings
        )
        predictions = forest.predict(matrix_with_folds.filter(f"fold = {fold}"))
        return checkpoint_table(
            predictions.selectExpr("employee_id", LABEL, "fold", "probability")
        )

    return union_all(
        run_concurrently(matrix.sparkSession, predict_fold, range(num_folds))
    )


def cross_validated_auc(probabilities: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Compute exact ROC-AUC per fold, plus its mean and population standard deviation.

    AUC is the fraction of positive-negative pairs in which the positive (high performer) scores
    higher, with ties counting as half. Cumulative counts avoid materialising the pairs.
    """
    class_counts = probabilities.groupBy("fold", "probability").agg(
        *exprs(f"count_if({LABEL} = 1) AS high", f"count_if({LABEL} = 0) AS other")
    )
    cumulative_counts = with_running_totals(
        class_counts, ["fold"], ["probability"], weight="other"
    )
    all_folds = probabilities.sparkSession.range(
        0, num_folds, numPartitions=1
    ).selectExpr("int(id) AS fold", "0L AS high", "0L AS other")
    totals = (
        union_all([cumulative_counts, all_folds])
        .groupBy("fold")
        .agg(
            *exprs(
                "sum(high) AS high",
                "sum(other) AS other",
                "sum(high * (weight_before + other / 2)) AS wins",
            )
        )
    )
    train_has_both_classes = "sum(high) OVER () > high AND sum(other) OVER () > other"
    return totals.selectExpr(
        "fold",
        "high + other AS row_count",
        "high AS high_count",
        f"IF({train_has_both_classes}, try_divide(wins, double(high) * other), NULL) AS auc",
    ).selectExpr(
        "*", "avg(auc) OVER () AS mean_auc", "stddev_pop(auc) OVER () AS std_auc"
    )


def fit_logistic_coefficients(
    matrix: DataFrame,
    features: Sequence[str],
    reg_param: float = 0.01,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Fit an L2-regularised logistic regression and return its standardised coefficients.

    The result has one row per feature plus an 'intercept' row, and is empty unless both classes are
    present. Raises ``ArithmeticError`` if the fit does not converge within ``max_iterations``.
    """
    coefficient_rows = []
    if len(_count_by_class(matrix)) == 2:
        training_data = matrix.select(
            LABEL, array_to_vector(feature_array(features)).alias("features")
        )
        stats = training_data.select(
            Summarizer.metrics("mean", "std").summary(training_data.features)
        ).first()[0]
        estimator = LogisticRegression(labelCol=LABEL, regParam=reg_param, tol=1e-10)
        model = estimator.setMaxIter(max_iterations).fit(training_data)
        if model.summary.totalIterations >= max_iterations:
            raise ArithmeticError(
                f"The logistic fit did not converge in {max_iterations} steps"
            )
        # MLlib regularises on the standardised scale but returns original-scale coefficients.
        slopes = model.coefficients.toArray()
        intercept = model.intercept + slopes @ stats.mean.toArray()
        coefficient_rows = [
            *zip(features, slopes * stats.std.toArray()),
            ("intercept", intercept),
        ]
    coefficients = literal_frame(
        matrix.sparkSession, "feature string, coefficient double", coefficient_rows
    )
    return coefficients.selectExpr("*", "exp(coefficient) AS odds_ratio")


def _count_by_class(matrix: DataFrame) -> dict[int, int]:
    return dict(matrix.groupBy(LABEL).count().collect())
