"""Approximate statistics from mergeable sketches, trading exactness for a single pass."""

from pyspark.sql import DataFrame

from cohortlens.catalog import COMPETENCY_RANGE, TEST_COLUMNS
from cohortlens.functions.numbers import finite_or_null, round_rate
from cohortlens.functions.sqltext import exprs, literal, within
from cohortlens.operators.reshape import melt, union_all
from cohortlens.schemas import COMPETENCIES, PAPI, PROFILES

# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_score_quartiles(
    profiles: DataFrame, papi: DataFrame, competencies: DataFrame
) -> DataFrame:
    """Estimate quartiles for every test, scale and pillar, with exact count, min and max."""
    scores_by_table = {
        PROFILES.name: melt(profiles, [], TEST_COLUMNS, name="variable"),
        PAPI.name: papi.selectExpr("scale_code AS variable", "double(score) AS value"),
        COMPETENCIES.name: competencies.selectExpr(
            "pillar_code AS variable", "double(score) AS value"
        ),
    }
    return union_all(
        scores.filter(f"variable IS NOT NULL AND {finite_or_null('value')} IS NOT NULL")
        .groupBy("variable")
        .agg(
            *exprs(
                "count(*) AS value_count",
                "min(value) AS min_value",
                f"percentile_approx(value, array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY}) AS q",
                "max(value) AS max_value",
            )
        )
        .selectExpr(
            f"{literal(table)} AS table_name",
            "variable",
            "value_count",
            "min_value",
            "q[0] AS q1",
            "q[1] AS median_value",
            "q[2] AS q3",
            "max_value",
        )
        for table, scores in scores_by_table.items()
    )


def estimate_assessment_coverage(competencies: DataFrame) -> DataFrame:
    """Estimate distinct employees with a valid score per pillar and year; null marks a subtotal.

    One HyperLogLog sketch is built per pillar and year, and the subtotals merge those sketches.
    """
    sketches = (
        competencies.filter(within("score", COMPETENCY_RANGE))
        .filter(
            "employee_id IS NOT NULL AND pillar_code IS NOT NULL AND year IS NOT NULL"
        )
        .groupBy("pillar_code", "year")
        # Hash the id because the sketch skips empty strings.
        .agg(
            *exprs(
                "count(*) AS n",
                f"hll_sketch_agg(xxhash64(employee_id), {_HLL_LG_CONFIG_K}) AS ids",
            )
        )
    )
    return sketches.cube("pillar_code", "year").agg(
        *exprs(
            "sum(n) AS row_count",
            "hll_sketch_estimate(hll_union_agg(ids)) AS employee_estimate",
        )
    )


def estimate_match_cutoffs(rates: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile match rates for each vacancy."""
    return (
        rates.selectExpr("job_vacancy_id", f"{round_rate('final_match_rate')} AS rate")
        .groupBy("job_vacancy_id")
        .agg(
            *exprs(
                "count(*) AS employee_count",
                f"percentile_approx(rate, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q",
                "max(rate) AS max_rate",
            )
        )
        .selectExpr(
            "job_vacancy_id",
            "employee_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_rate",
        )
    )
