"""Test that input with unexpected names is reported rather than silently dropped."""

import warnings

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cohortlens.operators.correlation import get_correlation_columns
from cohortlens.operators.features import FeatureGroups
from cohortlens.plans import matching, preparation
from cohortlens.schemas import SchemaError
from cohortlens.sources.tables import HrTables
from tests.tables import write_tables


@pytest.fixture
def renamed(tmp_path) -> str:
    return write_tables(
        tmp_path,
        map_tgv=[
            ("S1", "Styles"),
            ("S2", "Styles"),
            ("Host", "Strengths"),
            ("Seer", "Strengths"),
        ],
        dim_competency_pillars=[("ADP", "Adapts"), ("NEW", "Delivers")],
        papi_scores=[("A", "S1", 5), ("B", "S1", 4), ("B", None, 4)],
        strengths=[("A", 1, "Host"), ("A", 2, "host ")],
        competencies_yearly=[("A", "ADP", 2025, 3), ("A", "NEW", 2025, 3)],
    )


def test_renamed_column_raises_schema_error(spark, renamed):
    scores = pa.table({"employee_id": ["A"], "scale_code": ["S1"], "points": [5]})
    pq.write_table(scores, f"{renamed}/papi_scores.parquet/part-000.parquet")
    with pytest.raises(SchemaError, match="papi_scores: score is missing"):
        matching.final_match_rates(spark, renamed)


def test_default_catalog_matches_sample_data(spark, small_dir):
    tables = HrTables(spark, small_dir)
    assert tables.catalog.left_out(*tables.lookup_names()) == []
    assert len(FeatureGroups.of(tables.catalog).all) == 79
    assert (
        len(get_correlation_columns(preparation.master_dataset(spark, small_dir))) == 94
    )
