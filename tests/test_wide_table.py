"""Test that large wide-table joins avoid sorting and forest training uses all cores."""

import pytest

from cohortlens.operators import trees
from cohortlens.plans.study import Study
from cohortlens.sources.tables import HrTables


@pytest.mark.usefixtures("as_if_large")
def test_wide_table_uses_shuffled_hash_join_for_large_population(spark, awkward_dir):
    wide_df = Study(HrTables(spark, awkward_dir), ["major"]).wide_table(papi=False)
    plan = wide_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "ShuffledHashJoin [employee_id" in plan
        and "SortMergeJoin [employee_id" not in plan
    )


@pytest.mark.parametrize(
    ("shards", "cores", "groups"), [(4, 12, 6), (3, 12, 4), (2, 1, 4)]
)
def test_task_count_per_tree_level_is_multiple_of_core_count(shards, cores, groups):
    assert trees.count_tree_groups(200, shards, cores) == groups
