"""Reshape raw assessments into long-format variable tables.

The variable map assigns every scale, trait and theme (``sub_tv``) to a test (``tv``) and a group
(``tgv``). Unmapped variables are excluded from matching.
"""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from cohortlens.catalog import (
    IQ_RANGE,
    MATCHED_TESTS,
    PAPI_RANGE,
    PERSONALITY_CODES,
    Catalog,
)
from cohortlens.execution import broadcast_if_small, is_small
from cohortlens.functions.numbers import finite_or_null
from cohortlens.functions.sqltext import exprs, literal, within
from cohortlens.functions.text import trait_at
from cohortlens.operators.grouping import aggregate_by_key
from cohortlens.operators.reshape import melt, top_k

TOP_THEMES = 5


@dataclass(frozen=True)
class Assessments:
    """The three raw assessment tables, with the variable map and catalog that describe them."""

    profiles: DataFrame
    papi: DataFrame
    strengths: DataFrame
    variable_map: DataFrame
    catalog: Catalog = field(default_factory=Catalog)

    def counted_scores(self) -> DataFrame:
        """Return `numeric_variables` with duplicate PAPI rows aggregated into a ``copies`` count.

        This keeps the number of rows per employee small.
        """
        keys = ["employee_id", "scale_code", "score"]
        aggs = exprs("count(*) AS copies")
        papi = aggregate_by_key(
            self.papi, keys, lambda df: df.groupBy(*keys).agg(*aggs)
        )
        cognitive = cognitive_variables(self.profiles, self.variable_map)
        cognitive = cognitive.selectExpr("*", "1L AS copies")
        return cognitive.unionByName(
            papi_variables(papi, self.variable_map, self.catalog.papi_test)
        )

    def traits(self) -> DataFrame:
        return trait_variables(self.profiles, self.variable_map)

    def themes(self) -> DataFrame:
        return strength_variables(
            self.strengths, self.variable_map, self.catalog.strengths_test
        )

    def narrowed_to(self, employees: DataFrame) -> "Assessments":
        """Pre-filter the tables with a semi join if ``employees`` is small enough to broadcast.

        This is only an optimisation. For larger inputs all rows are kept, so callers must still
        apply their own filter.
        """
        ids = employees.select("employee_id")
        if not is_small(ids):
            return self
        ids = ids.hint("broadcast")
        return replace(
            self,
            profiles=self.profiles.join(ids, "employee_id", "semi"),
            papi=self.papi.join(ids, "employee_id", "semi"),
            strengths=self.strengths.join(ids, "employee_id", "semi"),
        )


def numeric_variables(
    profiles: DataFrame,
    papi: DataFrame,
    variable_map: DataFrame,
    test: str = Catalog.papi_test,
) -> DataFrame:
    """Return all valid numeric scores, including duplicates, with a lower-is-better flag."""
    cognitive = cognitive_variables(profiles, variable_map)
    return cognitive.unionByName(papi_variables(papi, variable_map, test))


def cognitive_variables(profiles: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Unpivot the four matched tests into ``tv_score``, keeping finite scores and in-range IQs."""
    score_exprs = {
        test: (
            f"IF({within('iq', IQ_RANGE)}, iq, NULL)"
            if column == "iq"
            else finite_or_null(f"double({column})")
        )
        for column, test in MATCHED_TESTS.items()
    }
    return (
        melt(profiles, ["employee_id"], score_exprs, name="tv")
        .filter("employee_id IS NOT NULL AND value IS NOT NULL")
        .withColumnRenamed("value", "tv_score")
        .join(_variables_with_inverse_flag(variable_map), "tv")
    )


def papi_variables(
    papi: DataFrame, variable_map: DataFrame, test: str = Catalog.papi_test
) -> DataFrame:
    """Return the valid scores on the mapped work-style scales as ``tv_score``."""
    return (
        papi.filter(f"employee_id IS NOT NULL AND {within('score', PAPI_RANGE)}")
        .selectExpr(
            "* EXCEPT (scale_code, score)",
            "scale_code AS sub_tv",
            "double(score) AS tv_score",
        )
        .join(
            _variables_with_inverse_flag(variable_map).filter(f"tv = {literal(test)}"),
            "sub_tv",
        )
    )


def decode_personality(profiles: DataFrame) -> DataFrame:
    """Return one row per profile, personality code and position, with the trait as ``sub_tv``.

    A code of the wrong length produces no rows. An invalid letter drops only that position.
    """
    stack_rows = [
        f"""{literal(code)}, {pos},
            CASE WHEN length(trim({code})) = {len(layout)}
                 THEN {trait_at(f"trim({code})", pos, traits)} END"""
        for code, layout in PERSONALITY_CODES.items()
        for pos, traits in enumerate(layout, 1)
    ]
    return profiles.selectExpr(
        "employee_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (code_column, pos, sub_tv)",
    ).filter("sub_tv IS NOT NULL")


def trait_variables(profiles: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Join decoded personality traits to their test and group, dropping unmapped traits."""
    return decode_personality(profiles).join(mapped_variables(variable_map), "sub_tv")


def strength_variables(
    strengths: DataFrame,
    variable_map: DataFrame,
    test: str = Catalog.strengths_test,
    k: int = TOP_THEMES,
) -> DataFrame:
    """Return each employee's top ``k`` mapped themes, renumbered from 1 in ``pos``."""
    themes = mapped_variables(variable_map).filter(f"tv = {literal(test)}")

    def select_top_themes(df: DataFrame) -> DataFrame:
        mapped = (
            df.filter("employee_id IS NOT NULL")
            .withColumnRenamed("theme", "sub_tv")
            .join(themes, "sub_tv", "semi")
        )
        return top_k(mapped, ["employee_id"], "rank NULLS LAST, sub_tv", k, name="pos")

    top_themes = aggregate_by_key(strengths, ["employee_id"], select_top_themes)
    return top_themes.drop("rank").join(themes, "sub_tv")


def collect_top_strengths(themes: DataFrame) -> DataFrame:
    """Aggregate `strength_variables` into ordered arrays of themes and groups per employee."""
    aggregated = themes.groupBy("employee_id", "tv").agg(
        *exprs("sort_array(collect_list(struct(pos, sub_tv, tgv))) AS ranked")
    )
    return aggregated.selectExpr(
        "employee_id", "tv", "ranked.sub_tv AS top5_themes", "ranked.tgv AS top5_groups"
    )


def mapped_variables(variable_map: DataFrame) -> DataFrame:
    """Return the map's ``tv``, ``sub_tv`` and ``tgv`` as a lookup table, broadcast if small."""
    return broadcast_if_small(variable_map).selectExpr("tv", "sub_tv", "tgv")


def _variables_with_inverse_flag(variable_map: DataFrame) -> DataFrame:
    return broadcast_if_small(variable_map).selectExpr(
        "tv", "sub_tv", "tgv", "lower(trim(note)) <=> 'inverse scale' AS is_inverse"
    )
