"""Test that long-format assessment tables are aggregated in partitions of bounded size."""

from cohortlens.catalog import Catalog
from cohortlens.execution import TASK_SETTING
from cohortlens.operators.reshape import literal_frame
from cohortlens.operators.variables import Assessments
from cohortlens.schemas import PROFILES
from cohortlens.sources.tables import empty_table
from tests.compare import assert_same_rows
from tests.conftest import spark_settings
from tests.test_scale import max_partition_share


def test_score_and_theme_aggregation_bounds_partition_size(spark):
    df = spark.range(0, 24_000, numPartitions=1).selectExpr(
        "CASE WHEN id < 20000 THEN string(id DIV 8) WHEN id < 23000 THEN 'hot' END AS employee_id",
        "IF(id < 23500, 'P', 'unmapped') AS scale_code",
        "int(id % 4 + 1) AS score",
        "int(id % 8) AS rank",
        "IF(id < 23500, 'Host', 'unmapped') AS theme",
    )
    papi_df = df.drop("rank", "theme")
    strengths_df = df.drop("scale_code", "score")
    variables_df = literal_frame(
        spark,
        "sub_tv string, tv string, tgv string, note string",
        [
            ("P", Catalog.papi_test, "Drive", ""),
            ("Host", Catalog.strengths_test, "Care", ""),
        ],
    )
    assessments = Assessments(
        empty_table(spark, PROFILES), papi_df, strengths_df, variables_df
    )
    for aggregate, rows_per_employee in (
        (assessments.counted_scores, 4),
        (assessments.themes, 5),
    ):
        expected = aggregate().collect()
        assert len(expected) == 2501 * rows_per_employee
        with spark_settings(spark, {TASK_SETTING: "1000"}):
            bounded_df = aggregate()
            assert_same_rows(bounded_df, expected)
            assert max_partition_share(bounded_df) < 0.1
