"""Jobs that ingest site export lines into the HR tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.execution import (
    checkpoint_table,
    resolve_output_dir,
    run_concurrently,
    short_lived_work,
)
from cohortlens.operators import exports
from cohortlens.schemas import (
    DIM_VALUES,
    EMPLOYEES,
    EXPORT_LINES,
    EXPORT_TARGETS,
    PILLARS,
    Table,
)
from cohortlens.sources.published import PublishedTable, publish
from cohortlens.sources.tables import HrTables

LEDGER = "export_ledger"
QUARANTINE = "export_quarantine"
EMPLOYEE_QUARANTINE = "employee_quarantine"


class ExportLoader:
    """Loads each export line exactly once, even across reruns and failures.

    New lines are validated and appended to a ledger as a numbered batch, called a *load*. Each
    table then appends its rows from the ledger and records the last applied load in the same write.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        feed_dir: str | None = None,
    ):
        self._feed_dir = feed_dir or data_dir
        self._spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir
        self.ledger = PublishedTable(spark, output_dir, LEDGER, partition_by="load")

    def tables(self) -> HrTables:
        """Return the HR tables, including all rows loaded so far."""
        return HrTables(self._spark, self._output_dir, self._data_dir)

    def run(self) -> None:
        lines = HrTables(self._spark, self._feed_dir)[EXPORT_LINES]
        if self.ledger.exists():
            # Validation needs up-to-date tables, so finish any interrupted load first.
            self._catch_up()
            lines = lines.join(self.ledger.read(), "line_id", "anti")
            if lines.isEmpty():
                return
        tables = self.tables()
        target_dfs = {table.name: tables[table] for table in EXPORT_TARGETS}
        validated_df = exports.validate_inserts(
            lines, target_dfs, tables[DIM_VALUES], tables[PILLARS]
        )
        self.ledger.append(
            validated_df.selectExpr("*", f"{self.ledger.version() + 1} AS load")
        )
        self._catch_up()

    def lines_after(self, load: int) -> DataFrame:
        """Return the ledger lines, with their validation status, for all loads after ``load``."""
        return self.ledger.read().filter(f"load > {load}")

    def _catch_up(self) -> None:
        run_concurrently(self._spark, self._fill_target, EXPORT_TARGETS)
        quarantine = PublishedTable(self._spark, self._output_dir, QUARANTINE)
        self._append_new_loads(quarantine, exports.rejected_lines)

    def _fill_target(self, target: Table) -> None:
        table = PublishedTable.of(self._spark, self._output_dir, target)

        def build_rows(lines: DataFrame) -> DataFrame:
            loaded_df = exports.get_loaded_rows(lines, target)
            return (
                loaded_df
                if table.exists()
                else self.tables()[target].unionByName(loaded_df)
            )

        self._append_new_loads(table, build_rows)

    def _append_new_loads(
        self, table: PublishedTable, build_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        last_applied_load = table.progress().get("load", 0)
        latest_load = self.ledger.version()
        if last_applied_load < latest_load:
            table.append(
                build_rows(self.lines_after(last_applied_load)), {"load": latest_load}
            )


@short_lived_work()
def load_hr_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Append export lines that pass schema validation to the HR tables and quarantine the rest.

    Returns the status of every line. ``output_dir`` may be the store itself. Lines are read from
    ``feed_dir`` if provided.
    """
    loader = ExportLoader(
        spark, data_dir, resolve_output_dir(spark, output_dir), feed_dir
    )
    loader.run()
    return loader.ledger.read().selectExpr(
        "line_id", "target_table", "employee_id", "status"
    )


def merge_employee_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest exported record for each employee ID into the employee table.

    Returns the merged table with each row's ``change_type``. Invalid lines are quarantined. Lines
    are read from ``feed_dir`` if provided.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = HrTables(spark, output_dir, data_dir)
    lines = HrTables(spark, feed_dir or data_dir)[EXPORT_LINES]
    parsed_df = checkpoint_table(exports.parse_upserts(lines, EMPLOYEES))
    publish(exports.rejected_lines(parsed_df), output_dir, EMPLOYEE_QUARANTINE)
    valid_df = parsed_df.filter("status IS NULL")
    merged_df = checkpoint_table(exports.merge_employees(tables[EMPLOYEES], valid_df))
    employees_table = PublishedTable.of(spark, output_dir, EMPLOYEES)
    employees_table.write(merged_df.drop("change_type"), employees_table.progress())
    return merged_df
