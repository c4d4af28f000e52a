"""Parse and validate CSV lines exported by source sites, and merge them into target tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.catalog import PILLAR_CODE_LENGTH
from cohortlens.execution import (
    broadcast_if_small,
    checkpoint_table,
    is_small,
    with_known_size,
)
from cohortlens.functions.csv_fields import fields_match_types, split_record
from cohortlens.functions.sqltext import (
    choose,
    exprs,
    quote_identifiers,
    literal,
    quote_literals,
)
from cohortlens.operators.grouping import aggregate_by_key
from cohortlens.operators.integrity import find_unknown_dimension_ids
from cohortlens.operators.joins import join_skewed
from cohortlens.operators.reshape import union_all
from cohortlens.schemas import EMPLOYEES, EXPORT_TARGETS, PERFORMANCE, PROFILES, Table

LATE_AFTER_HOURS = 24


def parse_lines(
    lines: DataFrame, targets: Sequence[Table] = EXPORT_TARGETS
) -> DataFrame:
    """Parse each ``csv_line`` using the schema of its ``target_table``.

    Adds the columns of all ``targets`` and a ``status``: 'header', 'malformed', or null for a
    well-formed record. Only well-formed records are populated, and only in their target's columns.
    """
    column_types = {
        name: dtype for table in targets for name, dtype in table.columns.items()
    }
    header = choose(
        "target_table", {t.name: literal(",".join(t.columns)) for t in targets}
    )
    types_by_table = {
        t.name: f"array({quote_literals(t.columns.values())})" for t in targets
    }
    expected_types = choose("target_table", types_by_table)

    def cast_column(name: str) -> str:
        positions = {
            t.name: str(list(t.columns).index(name))
            for t in targets
            if name in t.columns
        }
        field = f"get(_fields, {choose('_target', positions)})"
        return f"try_cast(nullif({field}, '') AS {column_types[name]}) AS {name}"

    return (
        lines.selectExpr("*", f"{split_record('csv_line')} AS _fields")
        .selectExpr(
            "*",
            f"""CASE WHEN csv_line = {header} THEN 'header'
                     WHEN {fields_match_types("_fields", expected_types)} THEN NULL
                     ELSE 'malformed' END AS status""",
        )
        .selectExpr("*", "IF(status IS NULL, target_table, NULL) AS _target")
        .selectExpr(*lines.columns, "status", *map(cast_column, column_types))
    )


def parse_upserts(lines: DataFrame, table: Table) -> DataFrame:
    """Run `parse_lines` on one table's lines, marking those with a null key column 'invalid'."""
    parsed = parse_lines(lines.filter(f"target_table = {literal(table.name)}"), [table])
    return _reject_where(parsed, f"NOT ({_key_not_null_sql(table)})", "invalid")


def validate_inserts(
    lines: DataFrame,
    existing: Mapping[str, DataFrame],
    dim_values: DataFrame,
    pillars: DataFrame,
) -> DataFrame:
    """Parse lines and validate them for insertion into the ``existing`` tables, keyed by name.

    ``status`` is the first of these that applies:

    * 'header' or 'malformed': see `parse_lines`;
    * 'invalid': an employee or profile has no id, or the pillar code is too long;
    * 'orphan': the record references an unknown dimension value, pillar or employee (employees
      inserted by this batch count as known, regardless of line order);
    * 'duplicate': the primary key already exists in the table or on a lower ``line_id``;
    * 'loaded'.
    """
    is_invalid = f"""(target_table IN ('{EMPLOYEES.name}', '{PROFILES.name}') AND employee_id IS NULL)
                 OR length(pillar_code) > {PILLAR_CODE_LENGTH}"""
    parsed = checkpoint_table(_reject_where(parse_lines(lines), is_invalid, "invalid"))
    valid = parsed.filter("status IS NULL")
    orphans = checkpoint_table(
        _find_orphan_records(valid, existing[EMPLOYEES.name], dim_values, pillars)
    )
    has_key = choose(
        "target_table",
        {table.name: _key_not_null_sql(table) for table in EXPORT_TARGETS},
    )
    candidates = valid.filter(has_key).join(
        broadcast_if_small(orphans), "line_id", "anti"
    )
    # Join the results back on the unique line id, so heavily duplicated keys cause no skew.
    statuses = orphans.selectExpr("line_id", "'orphan' AS verdict").unionByName(
        _first_line_per_new_key(candidates, existing).selectExpr(
            "line_id", "'loaded' AS verdict"
        )
    )
    return parsed.join(statuses, "line_id", "left").selectExpr(
        "* EXCEPT (status, verdict)",
        f"coalesce(status, verdict, IF({has_key}, 'duplicate', 'loaded')) AS status",
    )


def get_loaded_rows(judged: DataFrame, table: Table) -> DataFrame:
    """Return the typed rows that `validate_inserts` accepted for ``table``."""
    loaded = judged.filter(
        f"status = 'loaded' AND target_table = {literal(table.name)}"
    )
    return loaded.selectExpr(*table.columns)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and rejection reason, for the quarantine table."""
    return judged.filter("status != 'loaded'").selectExpr(
        "line_id", "source_site", "target_table", "received_at", "csv_line", "status"
    )


def get_latest_exports(records: DataFrame, table: Table) -> DataFrame:
    """Return the latest export per key. Null times sort oldest; the highest line id breaks ties."""
    value_columns = [name for name in table.columns if name not in table.primary_key]
    latest_expr = f"max(struct(exported_at, line_id, {quote_identifiers(value_columns)})) AS newest"
    latest = records.groupBy(*table.primary_key).agg(*exprs(latest_expr))
    return latest.selectExpr(*table.primary_key, "newest.*")


def merge_employees(employees: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert whole rows from `get_latest_exports` and add a ``change_type`` column."""
    row_struct = f"struct({quote_identifiers(EMPLOYEES.columns)})"
    old = employees.selectExpr("employee_id", f"{row_struct} AS old")
    new = get_latest_exports(records, EMPLOYEES).selectExpr(
        "employee_id", f"{row_struct} AS new"
    )
    merged = old.join(new, "employee_id", "full").selectExpr(
        "coalesce(new, old) AS merged",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated'
                ELSE 'unchanged' END AS change_type""",
    )
    return merged.selectExpr("merged.*", "change_type")


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add null ``line_id`` and ``exported_at`` columns, unless ``df`` already has lineage."""
    if "line_id" in df.columns:
        return df
    return df.selectExpr(
        "*", "bigint(NULL) AS line_id", "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at"
    )


def upsert_ratings(ratings: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert exported ``records`` into ``ratings``, tracking the source line of each rating.

    Rows without lineage are replaced by any record with the same key; other rows only by a later
    record. The upsert is therefore idempotent and independent of record order.
    """
    key = list(PERFORMANCE.primary_key)
    ratings = with_lineage_columns(ratings)
    exported = union_all(
        [ratings.filter("line_id IS NOT NULL"), records.select(*ratings.columns)]
    )
    incoming_keys = with_known_size(records.select(*key).distinct())
    unchanged = join_skewed(
        ratings.filter("line_id IS NULL"), incoming_keys, key, "anti"
    )
    return unchanged.unionByName(get_latest_exports(exported, PERFORMANCE))


def deduplicate_exports(lines: DataFrame) -> DataFrame:
    """Deduplicate resent lines into one row per export, identified by a ``digest``."""
    dedup_key = (
        "struct(source_site, target_table, string(exported_at) AS sent, csv_line)"
    )
    is_late = f"received_at > exported_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    return lines.groupBy(
        *exprs(
            "source_site",
            "date(exported_at) AS export_date",
            f"unhex(sha2(to_json({dedup_key}), 256)) AS digest",
        )
    ).agg(
        *exprs(
            "count(*) AS line_count",
            f"count_if({is_late}) AS late_count",
            "max(received_at) AS last_received_at",
        )
    )


def update_feed_counts(counts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add the output of `deduplicate_exports` to the counts per site and day.

    ``is_new`` marks a previously unseen export, whose first line does not count as a resend.
    """
    increments = incoming.selectExpr("*", "line_count - int(is_new) AS resent_count")
    return (
        union_all([counts, increments])
        .groupBy("source_site", "export_date")
        .agg(
            *exprs(
                "sum(line_count) AS line_count",
                "sum(late_count) AS late_count",
                "sum(resent_count) AS resent_count",
                "max(last_received_at) AS last_received_at",
            )
        )
    )


def _key_not_null_sql(table: Table) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in table.primary_key)


def _reject_where(parsed: DataFrame, condition: str, status: str) -> DataFrame:
    status_expr = (
        f"coalesce(status, IF({condition}, {literal(status)}, NULL)) AS status"
    )
    return parsed.selectExpr("* EXCEPT (status)", status_expr)


def _find_orphan_records(
    records: DataFrame, employees: DataFrame, dim_values: DataFrame, pillars: DataFrame
) -> DataFrame:
    employee_records = records.filter(f"target_table = '{EMPLOYEES.name}'")
    child_records = records.filter(f"target_table != '{EMPLOYEES.name}'")
    unknown_dims = find_unknown_dimension_ids(
        employee_records, dim_values, keep=["line_id"]
    )
    # Every remaining employee id either already exists or is about to be loaded.
    new_ids = (
        employee_records.join(unknown_dims, "line_id", "anti")
        .select("employee_id")
        .distinct()
    )
    known_ids = employees.select("employee_id").union(new_ids)
    unknown_employees = join_skewed(
        child_records.filter("employee_id IS NOT NULL"),
        known_ids,
        ["employee_id"],
        "anti",
    )
    unknown_pillars = child_records.filter("pillar_code IS NOT NULL").join(
        broadcast_if_small(pillars), "pillar_code", "anti"
    )
    orphans = union_all(
        df.select("line_id")
        for df in (unknown_dims, unknown_employees, unknown_pillars)
    )
    return orphans.distinct()


def _first_line_per_new_key(
    candidates: DataFrame, existing: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the lowest ``line_id`` for each key that is not already in its target table."""
    key_columns = dict.fromkeys(
        name for table in EXPORT_TARGETS for name in table.primary_key
    )
    first_lines = checkpoint_table(
        candidates.groupBy("target_table", *key_columns).agg(
            *exprs("min(line_id) AS line_id")
        )
    )

    def find_conflicts(table: Table) -> DataFrame:
        key = list(table.primary_key)
        incoming = first_lines.filter(f"target_table = '{table.name}'").select(
            "line_id", *key
        )
        existing_keys = existing[table.name].select(*key)
        if is_small(incoming):
            return existing_keys.join(incoming.hint("broadcast"), key).select("line_id")
        # Deduplicate the existing keys before the join.
        distinct = aggregate_by_key(
            existing_keys.filter(_key_not_null_sql(table)),
            key,
            lambda df: df.distinct(),
        )
        return distinct.join(incoming, key).select("line_id")

    return first_lines.join(
        union_all(map(find_conflicts, EXPORT_TARGETS)).distinct(), "line_id", "anti"
    )
