"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old table before the new one is complete. Instead, each
write goes to a new folder and is committed by a numbered manifest listing the table's folders::

    performance_yearly/
        data/write=3f9c.../year=2025/part-....parquet
        versions/1.json

If a job fails before committing, the previous version remains current. Data is never deleted, and
each table supports only one writer at a time.
"""

import bisect
import json
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.functions.sqltext import ident
from cohortlens.schemas import Table
from cohortlens.sources.folders import Folder

Progress = Mapping[str, int | str]

APPENDS_PER_MERGE = 200

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_WRITERS = "32"


class PublishedTable:
    """A versioned table ``name`` under ``location``, optionally partitioned by one column.

    Each write can record ``progress``, such as the last batch applied. Progress is committed
    atomically with the data, so a restarted job can apply each step exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, f"{location}/{name}")
        self._partition_by = partition_by
        self.path = self._folder.path

    @classmethod
    def of(cls, spark: SparkSession, location: str, table: Table) -> "PublishedTable":
        """Create an instance using the name and partition column declared by ``table``."""
        return cls(spark, location, table.name, table.partition_by)

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self) -> int:
        """Return the latest version, or 0. Uses binary search, since versions are contiguous."""
        bound = 1
        while self._has_version(bound):
            bound *= 2
        return bisect.bisect_left(
            range(1, bound),
            True,
            lo=bound // 2,
            key=lambda version: not self._has_version(version),
        )

    def progress(self) -> Progress:
        return self._current()["progress"]

    def folders(self) -> list[str]:
        """Return the current version's Parquet folders. Cleanup jobs may remove all others."""
        return [self._folder / folder for folder in self._current()["folders"]]

    def read(
        self,
        partitions: Iterable[object] | None = None,
        ordered: bool = False,
        version: int | None = None,
    ) -> DataFrame:
        """Read the latest or a given ``version``, optionally pruned to the given partition values.

        The result is a snapshot, unaffected by later writes. Spark does not guarantee file read
        order, so set ``ordered`` to return rows in the order they were written.
        """
        manifest = self._listing(version or self.version())
        if "schema" not in manifest:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["folders"]
        if partitions is not None:
            folders = self._holding(partitions, folders)
        return self._read_folders(schema, folders, ordered)

    def write(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table and all recorded progress."""
        self._publish(df, [], progress or {})

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.exists():
            self.write(df)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows, periodically compacting recent appends to limit the folder count."""
        manifest = self._current()
        retained, recent = manifest["folders"], manifest.get("recent", [])
        if len(recent) >= APPENDS_PER_MERGE:
            compacted = [
                folder for folder in retained if folder.startswith(tuple(recent))
            ]
            prior_df = self._read_folders(
                StructType.fromJson(manifest["schema"]), compacted, False
            )
            df = df.unionByName(prior_df, allowMissingColumns=True).hint("rebalance")
            retained, recent = [
                folder for folder in retained if folder not in compacted
            ], None
        self._publish(
            df, retained, {**manifest["progress"], **(progress or {})}, recent
        )

    def replace_partitions(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the given ``partitions`` with ``df``, without rewriting the others."""
        manifest = self._current()
        replaced = set(self._holding(partitions, manifest["folders"]))
        retained = [folder for folder in manifest["folders"] if folder not in replaced]
        self._publish(df, retained, manifest["progress"])

    def _read_folders(
        self, schema: StructType, folders: list[str], ordered: bool
    ) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option(
            "basePath", self._folder / "data"
        )
        df = reader.parquet(*(self._folder / folder for folder in folders))
        if ordered:
            df = df.orderBy("_metadata.file_path", "_metadata.row_index")
        return df.selectExpr(*map(ident, schema.names))

    def _holding(self, partitions: Iterable[object], folders: list[str]) -> list[str]:
        """Return the ``folders`` whose partition value is in ``partitions``."""
        if any(f"/{self._partition_by}=" not in folder for folder in folders):
            raise ValueError(f"{self.path} is not split by {self._partition_by}")
        requested = {
            _NULL_PARTITION if value in (None, "") else str(value)
            for value in partitions
        }
        return [
            folder
            for folder in folders
            if unquote(folder.rpartition("=")[2]) in requested
        ]

    def _publish(
        self,
        df: DataFrame,
        retained: list[str],
        progress: Progress,
        recent: list[str] | None = None,
    ) -> None:
        """Write ``df`` and commit a new version that also includes the ``retained`` folders.

        ``recent`` lists the appends awaiting compaction. Pass it to add this write to that list.
        """
        next_version = self.version() + 1
        schema = df.schema.jsonValue()
        if retained:
            prior_fields = self._current()["schema"]["fields"]
            schema["fields"] += [
                field for field in prior_fields if field["name"] not in df.columns
            ]
        target = f"data/write={uuid.uuid4()}"
        if self._partition_by:
            # Concurrent writers keep a file open per partition, so tasks can skip sorting first.
            self._spark.conf.set(
                _WRITERS_SETTING, self._spark.conf.get(_WRITERS_SETTING, _WRITERS)
            )
        df.write.parquet(self._folder / target, partitionBy=self._partition_by)
        if self._partition_by:
            new_folders = [
                f"{target}/{partition}" for partition in self._folder.subfolders(target)
            ]
        else:
            new_folders = [target]
        manifest = {
            "schema": schema,
            "folders": retained + new_folders,
            "progress": progress,
        }
        if retained and recent is not None:
            manifest["recent"] = [*recent, target]
        self._folder.create_file(
            f"versions/{next_version}.json", json.dumps(manifest).encode()
        )

    def _has_version(self, version: int) -> bool:
        return self._folder.has(f"versions/{version}.json")

    def _current(self) -> dict:
        return self._listing(self.version())

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"folders": [], "progress": {}}
        return json.loads(self._folder.read_bytes(f"versions/{version}.json"))


def publish(
    df: DataFrame, location: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table ``name`` under ``location`` and read back the new version."""
    table = PublishedTable(df.sparkSession, location, name, partition_by)
    table.write(df)
    return table.read()
