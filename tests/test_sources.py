"""Round-trip and failure-handling tests for published tables, CSV files and the database."""

import csv
import uuid

import pytest

from cohortlens import schemas
from cohortlens.jobs import lookups
from cohortlens.operators.reshape import literal_frame
from cohortlens.sources.csv_files import read_csv_table
from cohortlens.sources.published import PublishedTable
from cohortlens.sources.tables import HrTables
from tests.compare import assert_same_rows

LABELS = [
    " padded ",
    'say "hi", twice',
    "two\r\nlines",
    "a\nb",
    "back\\",
    "#é",
    '""',
    None,
]


def make_partition_value_df(spark, *rows):
    return literal_frame(spark, "part string, value int", rows)


def write_csv(path, rows, encoding="utf-8", line_end="\r\n") -> str:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def test_replace_partitions_overwrites_only_selected_partitions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "t", partition_by="part")
    table.write(
        make_partition_value_df(
            spark, ("a/b=é", 1), ("007", 2), (None, 3), ("gone", 4)
        ),
        {"step": 1},
    )
    snapshot_df = table.read()
    table.replace_partitions(
        make_partition_value_df(spark, ("a/b=é", 5)), ["a/b=é", "gone"]
    )
    table.append(make_partition_value_df(spark, ("007", 6)))
    assert_same_rows(table.read(), [("a/b=é", 5), ("007", 2), ("007", 6), (None, 3)])
    assert_same_rows(table.read([None, "gone"]), [(None, 3)])
    assert (table.version(), table.progress(), len(table.folders())) == (
        3,
        {"step": 1},
        4,
    )
    assert snapshot_df.count() == 4


def test_ordered_read_preserves_sort_order(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "t")
    table.write(spark.range(0, 4000, numPartitions=6).filter("id < 10 OR id > 1500"))
    ids = [row.id for row in table.read(ordered=True).collect()]
    assert ids == [*range(10), *range(1501, 4000)]


def test_interrupted_write_preserves_previous_version(spark, tmp_path, stop_before):
    table = PublishedTable(spark, str(tmp_path), "t")
    table.write(make_partition_value_df(spark, ("old", 1)))
    stop_before("t", version=2)
    with pytest.raises(RuntimeError, match="simulated stop"):
        table.write(make_partition_value_df(spark, ("lost", 2)))
    assert_same_rows(table.read(), [("old", 1)])
    table.write(make_partition_value_df(spark, ("new", 3)))
    assert_same_rows(table.read(), [("new", 3)])


@pytest.fixture
def lookup_files(tmp_path):
    """Return a directory containing a header-only CSV file for each lookup table."""
    for table in lookups.LOOKUPS.values():
        write_csv(tmp_path / f"export - {table.name}.csv", [table.columns])
    return tmp_path


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_lookup_files_round_trip(spark, lookup_files, line_end):
    rows = [("area_id", "name"), *enumerate(LABELS)]
    write_csv(lookup_files / "export - dim_areas.csv", rows, line_end=line_end)
    output_dir = str(lookup_files / "output")
    entries_df = lookups.load_lookup_files(spark, str(lookup_files), output_dir)
    assert_same_rows(
        entries_df, [("area", str(key), label) for key, label in enumerate(LABELS)]
    )
    expected_dim_values = [(key, "area", label) for key, label in enumerate(LABELS)]
    assert_same_rows(
        HrTables(spark, output_dir)[schemas.DIM_VALUES], expected_dim_values
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_reads_csv_without_trailing_newline(spark, tmp_path, line_end):
    path = tmp_path / "dim_areas.csv"
    for last_line, name in [
        ("2,Yard", "Yard"),
        ('2,"Yard, east"', "Yard, east"),
        ("2,", None),
    ]:
        path.write_bytes(line_end.join(["area_id,name", "1,Depot", last_line]).encode())
        df = read_csv_table(spark, str(path), lookups.LOOKUPS["area"])
        assert_same_rows(df, [(1, "Depot"), (2, name)])


def test_rejects_mismatched_csv_header(spark, lookup_files):
    write_csv(
        lookup_files / "export - dim_grades.csv", [("area_id", "name"), (1, "Depot")]
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        lookups.load_lookup_files(spark, str(lookup_files))


def test_variable_map_round_trip(spark, tmp_path):
    rows = [
        ("PAPI", f"Échelle {n}", label, "ÿ", "Drive", None)
        for n, label in enumerate(LABELS)
    ]
    path = write_csv(
        tmp_path / "map.csv", [lookups.VARIABLE_MAP_TITLES, *rows], "latin-1"
    )
    assert_same_rows(lookups.load_variable_map(spark, path), rows)


def test_rejects_duplicate_variable(spark, tmp_path):
    rows = [lookups.VARIABLE_MAP_TITLES, *[("IQ", "total", "", "", "Mind", "")] * 2]
    with pytest.raises(schemas.SchemaError, match="'total' more than once"):
        lookups.load_variable_map(
            spark, write_csv(tmp_path / "map.csv", rows), str(tmp_path)
        )
    assert not PublishedTable.of(spark, str(tmp_path), schemas.VARIABLE_MAP).exists()


@pytest.fixture
def url(monkeypatch) -> str:
    """Point HR_DB_URL at an empty in-memory Derby database and return its JDBC URL."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    monkeypatch.setenv("HR_DB_URL", jdbc_url)
    return jdbc_url


def create_table(spark, url: str, table: schemas.Table, rows: list[tuple]) -> None:
    """Create and populate a Derby table.

    Derby can only compare IDs stored as VARCHAR, but Spark cannot write explicit nulls to
    that type, so rows with a null employee_id are appended without the column.
    """
    df = literal_frame(spark, table.ddl, rows)
    if "employee_id" in table.columns:
        writer = df.filter("employee_id IS NOT NULL").write
        writer.option("createTableColumnTypes", "employee_id VARCHAR(20)").jdbc(
            url, table.name
        )
        df = df.filter("employee_id IS NULL").drop("employee_id")
    df.write.jdbc(url, table.name, mode="append")


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortlens.sources.published.APPENDS_PER_MERGE", 3)
    table = PublishedTable(spark, str(tmp_path), "log", partition_by="part")
    for batch in range(10):
        table.append(make_partition_value_df(spark, ("a", batch)), {"batch": batch})
    assert_same_rows(table.read(), [("a", batch) for batch in range(10)])
    assert (len(table.folders()), table.version(), table.progress()) == (
        4,
        10,
        {"batch": 9},
    )


def test_fingerprint_changes_only_when_table_files_change(spark, tmp_path):
    location = tmp_path / "with a space"
    df = literal_frame(spark, schemas.PILLARS.ddl, [("ADP", "Adapts"), ("OWN", "Owns")])

    def get_fingerprint() -> str:
        return HrTables(spark, str(location)).fingerprint(
            schemas.PILLARS, schemas.VARIABLE_MAP
        )

    fingerprints = [get_fingerprint()]
    for _ in range(2):
        df.coalesce(1).write.mode("append").parquet(
            f"{location}/{schemas.PILLARS.name}.parquet"
        )
        fingerprints.append(get_fingerprint())
    assert len(set(fingerprints)) == 3 and fingerprints[-1] == get_fingerprint()
