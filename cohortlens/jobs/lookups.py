"""Load the lookup tables and the variable map from CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import checkpoint_table, resolve_output_dir, run_concurrently
from cohortlens.functions.sqltext import literal
from cohortlens.operators.integrity import check_unique
from cohortlens.operators.population import stack_dimensions
from cohortlens.operators.reshape import union_all
from cohortlens.schemas import (
    DIM_VALUES,
    DIMENSION_TABLES,
    PILLARS,
    VARIABLE_MAP,
    SchemaError,
    Table,
)
from cohortlens.sources.csv_files import read_csv_table
from cohortlens.sources.published import publish

LOOKUPS = {**DIMENSION_TABLES, "pillar": PILLARS}

# Maps the variable map's CSV headers, in file order, to output column names.
VARIABLE_MAP_TITLES = {
    "Test as Talent Variable (TV)": "tv",
    "Sub-test": "sub_tv",
    "Meaning": "meaning",
    "Behavior Example": "behavior_example",
    "Talent Group Variable (TGV)": "tgv",
    "Note": "note",
}
VARIABLE_MAP_ENCODING = "ISO-8859-1"


def load_lookup_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each of the ten lookup files into a typed table and return the union of their entries.

    Each file name must end with its table name, e.g. ``dim_areas.csv``. The nine dimension tables
    are also unioned into ``dim_values``, which downstream queries read.
    """
    output_dir = resolve_output_dir(spark, output_dir)

    def load_table(table: Table) -> DataFrame:
        df = read_csv_table(spark, f"{csv_dir}/*{table.name}.csv", table)
        return publish(df, output_dir, table.name)

    lookup_dfs = dict(
        zip(LOOKUPS, run_concurrently(spark, load_table, LOOKUPS.values()))
    )
    dim_values = stack_dimensions({name: lookup_dfs[name] for name in DIMENSION_TABLES})
    publish(dim_values, output_dir, DIM_VALUES.name)
    return union_all(
        df.toDF("key", "label").selectExpr(
            f"{literal(name)} AS lookup", "string(key) AS lookup_key", "label"
        )
        for name, df in lookup_dfs.items()
    )


def load_variable_map(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Latin-1 CSV that maps each scale, trait and theme to a test and group.

    Raises `SchemaError` on duplicate variables, which would fan out downstream joins.
    """
    csv_table = Table(
        VARIABLE_MAP.name, dict.fromkeys(VARIABLE_MAP_TITLES.values(), "string")
    )
    df = checkpoint_table(
        read_csv_table(
            spark, csv_path, csv_table, list(VARIABLE_MAP_TITLES), VARIABLE_MAP_ENCODING
        )
    )
    duplicate = check_unique(df, VARIABLE_MAP.primary_key).first()
    if duplicate:
        raise SchemaError(
            f"{csv_path} lists the variable {duplicate.key_value!r} more than once"
        )
    return publish(df, resolve_output_dir(spark, output_dir), VARIABLE_MAP.name)
