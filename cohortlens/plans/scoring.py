"""Intermediate DataFrames for a matching run, built lazily and reused."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, lit, xxhash64

from cohortlens.execution import run_steps_concurrently
from cohortlens.operators import rates
from cohortlens.operators.baselines import cohort_baselines
from cohortlens.operators.cohorts import cohort_members
from cohortlens.operators.reshape import union_all
from cohortlens.operators.scorecards import build_assessment_items, build_scorecard
from cohortlens.operators.variables import Assessments
from cohortlens.schemas import BENCHMARKS, PAPI, PROFILES, STRENGTHS, VARIABLE_MAP
from cohortlens.sources.tables import HrTables


class BenchmarkScorer:
    """Scores all employees' raw assessments against benchmark cohorts, without imputation.

    Args:
        tables: The HR tables.
        benchmarks: The vacancies to score against. Defaults to all stored vacancies.
        modal: Whether to use only a cohort's most frequent trait or theme at each position as the
            baseline.
        members: Precomputed `cohort_members` of ``benchmarks``, if available.
    """

    def __init__(
        self,
        tables: HrTables,
        benchmarks: DataFrame | None = None,
        modal: bool = False,
        members: DataFrame | None = None,
    ):
        self.tables = tables
        self.benchmarks = tables[BENCHMARKS] if benchmarks is None else benchmarks
        self.members = cohort_members(self.benchmarks) if members is None else members
        self.assessments = Assessments(
            tables[PROFILES],
            tables[PAPI],
            tables[STRENGTHS],
            tables[VARIABLE_MAP],
            tables.catalog,
        )
        self._modal = modal

    @cached_property
    def basis(self) -> DataFrame:
        """A hash (``digest``) of each vacancy's scoring inputs, excluding the assessments."""
        variable_map = self.assessments.variable_map
        catalog = self.assessments.catalog
        rules_hash = variable_map.selectExpr(
            "bit_xor(xxhash64(sub_tv, tv, tgv, note))"
        ).first()[0]
        shared_inputs = lit(
            repr((rules_hash, catalog.papi_test, catalog.strengths_test))
        )
        digest = xxhash64(bit_xor(xxhash64("employee_id", "listings")), shared_inputs)
        return self.members.groupBy("job_vacancy_id").agg(digest.alias("digest"))

    @cached_property
    def card(self) -> DataFrame:
        """The scorecard built from each vacancy's cohort baselines."""
        observed = cohort_baselines(self.assessments, self.members)
        baselines = observed.modal() if self._modal else observed
        return build_scorecard(baselines, self.assessments.variable_map)

    @cached_property
    def groups(self) -> list[str]:
        return rates.get_variable_groups(self.assessments.variable_map)

    @cached_property
    def items(self) -> DataFrame:
        return build_assessment_items(self.assessments)

    @cached_property
    def candidates(self) -> DataFrame:
        steps = [lambda: self.items, lambda: self.card, lambda: self.groups]
        return rates.rate_candidates(*run_steps_concurrently(self.tables.spark, *steps))

    @cached_property
    def final_rates(self) -> DataFrame:
        return rates.final_match_rates(self.candidates)

    def final_rates_involving(
        self, vacancies: DataFrame, employees: DataFrame
    ) -> DataFrame:
        """Compute only the `final_rates` rows that match ``vacancies`` or ``employees``."""
        prefiltered_items = build_assessment_items(
            self.assessments.narrowed_to(employees)
        )
        employee_items = prefiltered_items.join(employees, "employee_id", "semi")
        selected_cards = self.card.join(vacancies, "job_vacancy_id", "semi")
        remaining_cards = self.card.join(vacancies, "job_vacancy_id", "anti")
        return union_all(
            rates.final_match_rates(rates.rate_candidates(items, card, self.groups))
            for items, card in (
                (self.items, selected_cards),
                (employee_items, remaining_cards),
            )
        )
