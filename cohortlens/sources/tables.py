"""Locate and read HR tables using their declared schemas."""

import warnings
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortlens.catalog import Catalog, CatalogWarning
from cohortlens.schemas import PILLARS, VARIABLE_MAP, SchemaError, Table
from cohortlens.sources.folders import Folder, has_files, read_parquet_columns
from cohortlens.sources.published import PublishedTable

CATALOG_FILE = "catalog.json"

_ROW_METADATA_SQL = ", ".join(
    f"_metadata.{field}"
    for field in ("file_path", "file_size", "file_modification_time", "row_index")
)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.createDataFrame([], table.ddl).limit(0)


class HrTables:
    """Reads each table from the first of ``locations`` that contains it.

    A table is stored either as raw Parquet (``<name>.parquet``) or as a `PublishedTable` written by
    a job. List a job's output location before its input to see the tables as updated by that job.
    """

    def __init__(self, spark: SparkSession, *locations: str):
        self.spark = spark
        self._folders = [Folder(spark, location) for location in locations]
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        """Return a snapshot of the table as of its first read by this instance.

        Raises `SchemaError` if it lacks a declared column, which would otherwise read as nulls.
        """
        if table.name not in self._frames:
            source = self._locate(table)
            if isinstance(source, PublishedTable):
                df = source.read()
                actual_columns = df.columns
            else:
                df = self.spark.read.schema(table.ddl).parquet(source)
                actual_columns = read_parquet_columns(df) or table.columns
            if missing := set(table.columns) - {
                name.lower() for name in actual_columns
            }:
                raise SchemaError(
                    f"{table.name}: {', '.join(sorted(missing))} is missing"
                )
            self._frames[table.name] = df.selectExpr(*table.columns)
        return self._frames[table.name]

    def or_empty(self, table: Table) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is not found."""
        try:
            return self[table]
        except FileNotFoundError:
            return empty_table(self.spark, table)

    def verify(self, table: Table) -> None:
        """Raise `SchemaError` if a declared column is missing or stored with the wrong type."""
        source = self._locate(table)
        if isinstance(source, PublishedTable):
            actual_types = dict(source.read().dtypes)
        else:
            actual_types = dict(
                self.spark.read.parquet(source, mergeSchema=True).dtypes
            )
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in table.columns.items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving raw Parquet files as a stream."""
        source = self._locate(table, published=False)
        # By default, Spark skips files more than a week older than the newest it has seen.
        reader = self.spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # File streams require a directory or a glob. This glob also matches a single file.
        return reader.parquet(source.removesuffix("parquet") + "{parquet}")

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash of the paths, sizes and modification times of the tables' data files.

        The hash is computed on the executors from file metadata, without reading data columns.
        """
        hash_dfs = [
            df.selectExpr(f"xxhash64({_ROW_METADATA_SQL}) AS origin")
            for df in map(self.or_empty, tables)
            if has_files(df)
        ]
        if not hash_dfs:
            return ""
        return str(
            reduce(DataFrame.union, hash_dfs).selectExpr("bit_xor(origin)").first()[0]
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The `stated_catalog`. Warns if it omits names present in the lookup tables."""
        catalog = self.stated_catalog
        if missing := catalog.left_out(*self.lookup_names()):
            details = ", ".join(f"{kind} {name!r}" for kind, name in missing)
            hint = "Run check_catalog to see what is lost, and write_catalog to include them."
            message = f"The catalog leaves out {details}. {hint}"
            warnings.warn(message, CatalogWarning, stacklevel=3)
        return catalog

    @cached_property
    def stated_catalog(self) -> Catalog:
        """The vocabulary in the first ``catalog.json`` of the locations, or else the default."""
        for folder in self._folders:
            if folder.has(CATALOG_FILE):
                return Catalog.from_json(folder.read_bytes(CATALOG_FILE).decode())
        return Catalog()

    def lookup_names(self) -> tuple[dict[str, list[str]], list[str]]:
        """Return the variable map's variable names grouped by test, and the pillar codes."""
        pillars = self.or_empty(PILLARS).selectExpr("NULL", "pillar_code")
        variables = self.or_empty(VARIABLE_MAP).select("tv", "sub_tv")
        by_test = {}
        for test, name in variables.union(pillars).collect():
            by_test.setdefault(test, []).append(name)
        return {k: v for k, v in by_test.items() if k is not None}, by_test.get(
            None, []
        )

    def _locate(self, table: Table, published: bool = True) -> PublishedTable | str:
        for folder in self._folders:
            if published and folder.has(table.name):
                published_table = PublishedTable.of(self.spark, folder.path, table)
                if published_table.exists():
                    return published_table
            if folder.has(f"{table.name}.parquet"):
                return folder / f"{table.name}.parquet"
        searched = ", ".join(folder.path for folder in self._folders)
        raise FileNotFoundError(
            f"No {'table' if published else 'feed'} {table.name} in {searched}"
        )
