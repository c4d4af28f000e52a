"""End-to-end jobs for the high-performer report and the success formula."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import (
    checkpoint_table,
    resolve_output_dir,
    run_concurrently,
    short_lived_work,
    run_steps_concurrently,
)
from cohortlens.operators import (
    comparison,
    correlation,
    formula,
    models,
    profiling,
    significance,
)
from cohortlens.plans.exploration import IMPUTATION_CONTEXT, IMPUTED_MEASURES
from cohortlens.plans.fitted import FORMULA_TABLE, publish_model, study_with_formula
from cohortlens.plans.study import Study
from cohortlens.schemas import PAPI
from cohortlens.sources.published import PublishedTable, publish
from cohortlens.sources.tables import HrTables


@short_lived_work()
def high_performer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the master table and all exploratory summaries, and return each table's shape.

    The data is cleaned and pivoted once. Each table has the same name and contents as its query.
    """
    study = Study(HrTables(spark, data_dir), many_uses=True)
    master, series = study.master, study.clean_series
    raw_datasets = study.raw_datasets
    final_datasets = study.final_datasets
    mentions = study.theme_mentions
    papi_gaps = checkpoint_table(study.papi_gaps)
    profile_columns = ["employee_id", "iq", "gtq", "mbti", "disc"]
    builders = {
        "master_dataset": lambda: master,
        "dataset_shapes": lambda: profiling.get_table_shapes(raw_datasets),
        "null_profile": lambda: profiling.profile_nulls(raw_datasets),
        "papi_missing_distribution": lambda: profiling.missing_score_distribution(
            study.tables[PAPI], study.roster
        ),
        "cognitive_by_context": lambda: profiling.summarise_by_dimension(
            study.profiles, IMPUTED_MEASURES, IMPUTATION_CONTEXT
        ),
        "remaining_null_profile": lambda: profiling.profile_nulls(final_datasets),
        "numeric_summary": lambda: profiling.describe_numeric(series),
        "box_statistics": lambda: profiling.compute_box_statistics(series),
        "preview_profiles": lambda: profiling.preview(
            study.clean_profiles.select(*profile_columns), ["employee_id"]
        ),
        "class_balance": lambda: comparison.compute_class_balance(master),
        "rating_histogram": lambda: comparison.compute_rating_histogram(master),
        "top_correlations": lambda: correlation.top_correlations(
            master, correlation.get_correlation_columns(master)
        ),
        "cognitive_class_means": lambda: comparison.compute_class_means(master),
        "top_mbti_types": lambda: comparison.top_mbti_types(master),
        "top_disc_profiles": lambda: comparison.top_disc_profiles(master),
        "personality_prevalence": lambda: comparison.compute_personality_prevalence(
            master
        ),
        "top_strengths": lambda: comparison.top_strengths(mentions),
        "strength_prevalence_gap": lambda: comparison.compute_strength_prevalence_gap(
            mentions
        ),
        "top_papi_scales": lambda: comparison.top_papi_scales(papi_gaps),
        "top_papi_gaps": lambda: comparison.top_papi_gaps(papi_gaps),
        "competency_gap": lambda: comparison.compute_competency_gap(
            study.repaired_competencies, master
        ),
        "context_crosstab": lambda: significance.context_crosstab(master),
        "context_chi_square": lambda: significance.context_chi_square(master),
        "tenure_density": lambda: comparison.estimate_tenure_density(master),
    }
    published_dfs = _publish_all(spark, builders, resolve_output_dir(spark, output_dir))
    return profiling.get_table_shapes(published_dfs).withColumnRenamed(
        "dataset", "table_name"
    )


@short_lived_work()
def forest_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the random forest on the full dataset, save it, and rank the features by importance."""
    return publish_model(
        Study(HrTables(spark, data_dir)), resolve_output_dir(spark, output_dir)
    )


@short_lived_work()
def success_formula(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_papi: bool = False,
) -> DataFrame:
    """Weight the relevant features by combining statistical tests with random forest importance.

    Also publishes the test results, the model and its cross-validated AUC.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    study = Study(HrTables(spark, data_dir), include_papi=include_papi)

    def publish_tests() -> None:
        for kind, tests in study.feature_tests.items():
            publish(tests, output_dir, f"{kind}_feature_tests")

    def publish_auc() -> None:
        publish(
            models.cross_validated_auc(study.probabilities),
            output_dir,
            "cross_validated_auc",
        )

    def publish_forest() -> None:
        publish_model(study, output_dir)

    # Once the feature matrix is materialized, the three steps are independent.
    run_steps_concurrently(
        study.matrix.sparkSession, publish_tests, publish_auc, publish_forest
    )
    formula_table = PublishedTable(spark, output_dir, FORMULA_TABLE)
    formula_table.write(study.formula, {"include_papi": include_papi})
    return formula_table.read()


@short_lived_work()
def group_success_formula(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    groups: Mapping[str, Sequence[str]] | None = None,
    formula_dir: str | None = None,
) -> DataFrame:
    """Aggregate the formula's features into business groups and publish the group weights.

    ``groups`` maps each group to its features and defaults to the catalog's groups.
    ``formula_dir`` is the output directory of `success_formula`; if omitted, the formula is refit.
    """
    study = study_with_formula(spark, data_dir, formula_dir)
    mapping = study.tables.catalog.business_groups if groups is None else groups
    weights = formula.compute_group_weights(
        formula.map_business_groups(study.formula, mapping)
    )
    return publish(
        weights, resolve_output_dir(spark, output_dir), "group_success_formula"
    )


def _publish_all(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    def build_and_publish(name: str) -> DataFrame:
        return publish(builders[name](), output_dir, name)

    return dict(zip(builders, run_concurrently(spark, build_and_publish, builders)))
