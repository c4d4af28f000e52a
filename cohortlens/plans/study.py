"""Intermediate DataFrames for an analysis, built lazily and reused."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cohortlens.catalog import LABEL
from cohortlens.execution import (
    checkpoint_table,
    is_small,
    run_concurrently,
    run_steps_concurrently,
    with_known_size,
)
from cohortlens.functions.sqltext import ident
from cohortlens.operators import (
    cleaning,
    comparison,
    features,
    formula,
    models,
    significance,
)
from cohortlens.operators.joins import should_use_hash_join
from cohortlens.operators.population import (
    exclude_population,
    build_rated_population,
    restrict_to_population,
    with_dimension_names,
    with_pillar_labels,
    with_test_results,
)
from cohortlens.operators.profiling import compute_series_histograms
from cohortlens.schemas import (
    COMPETENCIES,
    DIM_VALUES,
    DIMENSIONS,
    EMPLOYEES,
    PAPI,
    PERFORMANCE,
    PILLARS,
    PROFILES,
    STRENGTHS,
)
from cohortlens.sources.tables import HrTables


def load_population(tables: HrTables, dimensions: Sequence[str] = ()) -> DataFrame:
    """Load employees with a valid latest-year rating, adding the label and dimension names."""
    population = build_rated_population(tables[EMPLOYEES], tables[PERFORMANCE])
    if dimensions:
        population = with_dimension_names(population, tables[DIM_VALUES], dimensions)
    return population.selectExpr(
        "employee_id",
        "fullname",
        "nip",
        *(f"{dimension}_name" for dimension in dimensions),
        "years_of_service_months",
        "year",
        "rating",
        LABEL,
    )


def load_population_profiles(
    tables: HrTables, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Join the output of `load_population` with the raw test results."""
    return with_test_results(load_population(tables, dimensions), tables[PROFILES])


class AssessmentStudy:
    """Cleans and pivots the population's PAPI (work-style), strengths and competency data.

    Args:
        tables: The HR tables.
        many_uses: Whether the long-format tables will be read multiple times. If so, they are
            checkpointed for large populations to avoid repeating the shuffle on each read.
    """

    def __init__(self, tables: HrTables, many_uses: bool = False):
        self.tables = tables
        self._many_uses = many_uses

    @cached_property
    def roster(self) -> DataFrame:
        """The population's employee IDs and labels."""
        return checkpoint_table(
            load_population(self.tables).select("employee_id", LABEL)
        )

    @cached_property
    def papi_counts(self) -> DataFrame:
        return cleaning.score_counts(self.tables[PAPI], "scale_code", self.roster)

    @cached_property
    def competency_counts(self) -> DataFrame:
        return cleaning.score_counts(
            self.tables[COMPETENCIES], "pillar_code", self.roster
        )

    @cached_property
    def papi_respondents(self) -> DataFrame:
        return cleaning.papi_respondents(self.papi_counts, self.roster)

    @cached_property
    def non_respondents(self) -> DataFrame:
        """Employees not in `papi_respondents`, usually few enough for a broadcast anti join."""
        employee_ids = self.roster.select("employee_id")
        return with_known_size(exclude_population(employee_ids, self.papi_respondents))

    @cached_property
    def respondents_counts(self) -> DataFrame:
        return exclude_population(self.papi_counts, self.non_respondents)

    @cached_property
    def respondents_papi(self) -> DataFrame:
        if self._many_uses:
            return exclude_population(self.members_papi, self.non_respondents)
        return restrict_to_population(self.tables[PAPI], self.papi_respondents)

    @cached_property
    def members_papi(self) -> DataFrame:
        return self._shared(restrict_to_population(self.tables[PAPI], self.roster))

    @cached_property
    def members_competencies(self) -> DataFrame:
        return self._shared(
            restrict_to_population(self.tables[COMPETENCIES], self.roster)
        )

    @cached_property
    def scale_medians(self) -> DataFrame:
        return cleaning.group_medians(self.respondents_counts, "score", "scale_code")

    @cached_property
    def pillar_medians(self) -> DataFrame:
        return cleaning.competency_medians(self.competency_counts)

    @cached_property
    def competency_totals(self) -> DataFrame:
        """The population's row count (``copies``) per pillar, year and score."""
        totals = self.members_competencies.groupBy(
            "pillar_code", "year", "score"
        ).count()
        return checkpoint_table(totals.withColumnRenamed("count", "copies"))

    @cached_property
    def medians_of_totals(self) -> DataFrame:
        """Same as `pillar_medians`, but much cheaper when per-employee counts are not needed."""
        return cleaning.competency_medians(self.competency_totals)

    @cached_property
    def filled_papi(self) -> DataFrame:
        """`clean_papi` as distinct rows with a ``copies`` count, for downstream aggregations."""
        return cleaning.fill_papi(self.respondents_counts, self.scale_medians)

    @cached_property
    def repaired_competencies(self) -> DataFrame:
        """`clean_competencies` without the year, as distinct rows with a ``copies`` count."""
        return cleaning.repair_competencies(self.competency_counts, self.pillar_medians)

    @cached_property
    def clean_papi(self) -> DataFrame:
        return cleaning.fill_papi(self.respondents_papi, self.scale_medians)

    @cached_property
    def clean_competencies(self) -> DataFrame:
        return cleaning.repair_competencies(
            self.members_competencies, self.medians_of_totals
        )

    @cached_property
    def labelled_competencies(self) -> DataFrame:
        return with_pillar_labels(
            self.clean_competencies, self.tables[PILLARS]
        ).selectExpr(
            "employee_id",
            "year",
            "pillar_code",
            "pillar_label",
            "filled_score",
            "score",
        )

    @cached_property
    def clean_strengths(self) -> DataFrame:
        return cleaning.rerank_present_strengths(self.tables[STRENGTHS], self.roster)

    @cached_property
    def theme_mentions(self) -> DataFrame:
        return comparison.theme_mentions(self.tables[STRENGTHS], self.roster)

    @cached_property
    def papi_gaps(self) -> DataFrame:
        return comparison.papi_gaps(self.filled_papi, self.papi_respondents)

    @cached_property
    def papi_columns(self) -> DataFrame:
        return features.pivot_papi(self.filled_papi, self.tables.catalog.scales)

    @cached_property
    def strength_columns(self) -> DataFrame:
        return features.pivot_strengths(
            self.tables[STRENGTHS], self.tables.catalog.themes
        )

    @cached_property
    def competency_columns(self) -> DataFrame:
        return features.pivot_competencies(
            self.repaired_competencies, self.tables.catalog.pillars
        )

    def _shared(self, df: DataFrame) -> DataFrame:
        # Even a broadcast roster is slow to probe repeatedly once it exceeds the CPU cache.
        should_checkpoint = self._many_uses and not is_small(self.roster, share=1 / 8)
        return checkpoint_table(df) if should_checkpoint else df


class Study(AssessmentStudy):
    """Extends `AssessmentStudy` with profiles, the master table, significance tests and models.

    Args:
        tables: The HR tables.
        dimensions: The organisation dimensions to look up. Imputation requires 'major', and the
            model requires the context dimensions.
        include_papi: Whether to use PAPI scales as features in the significance tests and model.
        forest: The random forest training settings.
        many_uses: See `AssessmentStudy`.
    """

    def __init__(
        self,
        tables: HrTables,
        dimensions: Sequence[str] = DIMENSIONS,
        include_papi: bool = False,
        forest: models.ForestSettings = models.ForestSettings(),
        many_uses: bool = False,
    ):
        super().__init__(tables, many_uses)
        self.features = features.FeatureGroups.of(tables.catalog, include_papi)
        self._dimensions = dimensions
        self.include_papi = include_papi
        self._forest_settings = forest

    @cached_property
    def profiles(self) -> DataFrame:
        return checkpoint_table(load_population_profiles(self.tables, self._dimensions))

    @cached_property
    def roster(self) -> DataFrame:
        return self.profiles.select("employee_id", LABEL)

    @cached_property
    def major_medians(self) -> DataFrame:
        return cleaning.group_medians(self.profiles, "iq", "major_name")

    @cached_property
    def clean_profiles(self) -> DataFrame:
        return cleaning.repair_personality_codes(
            cleaning.impute_cognitive(self.profiles)
        )

    @cached_property
    def raw_datasets(self) -> dict[str, DataFrame]:
        """The four analysis datasets before cleaning."""
        strengths = self._shared(
            restrict_to_population(self.tables[STRENGTHS], self.roster)
        )
        return {
            "employees": self.profiles.drop(LABEL),
            "competencies": with_pillar_labels(
                self.members_competencies, self.tables[PILLARS]
            ),
            "strengths": strengths,
            "papi": self.members_papi,
        }

    @cached_property
    def clean_series(self) -> DataFrame:
        """Histograms of the numeric columns in the four cleaned datasets."""
        return compute_series_histograms(
            {
                "employees": self.clean_profiles.drop(LABEL),
                "competencies": cleaning.repair_competencies(
                    self.competency_totals, self.medians_of_totals
                ),
                "strengths": self.clean_strengths.select("new_rank"),
                "papi": self.filled_papi,
            }
        )

    @cached_property
    def final_datasets(self) -> dict[str, DataFrame]:
        """The master table and the three cleaned long-format tables."""
        return {
            "master": self.master,
            "competencies": self.labelled_competencies,
            "strengths": self.clean_strengths,
            "papi": self.clean_papi,
        }

    def wide_table(self, papi: bool = True, strengths: bool = True) -> DataFrame:
        """Build the unmaterialised master table, optionally omitting PAPI or strengths columns."""
        steps = [lambda: self.clean_profiles]
        if papi:
            steps.append(lambda: self.papi_columns)
        if strengths:
            steps.append(lambda: self.strength_columns)
        steps.append(lambda: self.competency_columns)
        # Once the profiles are checkpointed, the steps can compute their medians concurrently.
        profiles, *pivoted_dfs = run_steps_concurrently(
            self.profiles.sparkSession, *steps
        )
        if should_use_hash_join(self.profiles):
            pivoted_dfs = [df.hint("shuffle_hash") for df in pivoted_dfs]
        return features.build_master(profiles, *pivoted_dfs)

    @cached_property
    def master(self) -> DataFrame:
        return checkpoint_table(self.wide_table())

    @cached_property
    def feature_table(self) -> DataFrame:
        """The master table columns needed by the significance tests and models."""
        if self.include_papi:
            return self.master
        required_columns = ["employee_id", LABEL, *map(ident, self.features.all)]
        return checkpoint_table(
            self.wide_table(papi=False).selectExpr(*required_columns)
        )

    @cached_property
    def fills(self) -> dict[str, float]:
        return features.compute_fill_values(self.feature_table, self.features)

    @cached_property
    def category_codes(self) -> DataFrame:
        return features.category_codes(self.feature_table, self.features.categorical)

    @cached_property
    def matrix(self) -> DataFrame:
        df = self.feature_table
        codes = self.category_codes
        return checkpoint_table(
            features.build_model_matrix(df, self.features, self.fills, codes)
        )

    @cached_property
    def forest(self) -> models.Forest:
        """The random forest fitted on the full population."""
        return models.fit_forest(self.matrix, self.features.all, self._forest_settings)

    @cached_property
    def probabilities(self) -> DataFrame:
        """Each employee's out-of-fold probability of being a high performer."""
        settings = self._forest_settings
        return models.predict_out_of_fold(self.matrix, self.features.all, settings)

    @cached_property
    def feature_tests(self) -> dict[str, DataFrame]:
        """Significance test results, keyed by feature type."""
        df, groups = self.feature_table, self.features
        tests = {
            "numeric": significance.numeric_feature_tests(df, groups.numeric),
            "binary": significance.binary_feature_tests(df, groups.binary),
            "categorical": significance.categorical_feature_tests(
                df, groups.categorical
            ),
        }
        results = run_concurrently(self.tables.spark, checkpoint_table, tests.values())
        return dict(zip(tests, results))

    @cached_property
    def formula(self) -> DataFrame:
        """Each feature's scores, selection flag and weight."""
        # Once the matrix is checkpointed, the tests can use cores left idle by forest training.
        spark = self.matrix.sparkSession
        forest, tests = run_steps_concurrently(
            spark, lambda: self.forest, lambda: self.feature_tests
        )
        importances = forest.importances(spark)
        scores = formula.blend_feature_scores(
            importances, **tests, groups=self.features
        )
        return checkpoint_table(
            formula.compute_variable_weights(formula.select_features(scores))
        )
