"""Small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. All ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Hadoop's default file system."""
        return self._files.makeQualified(self._root).toUri().toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._files.listStatus(self._resolve(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` instead of overwriting."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._resolve(name)):
            raise FileExistsError(self / name)

    def _resolve(self, name: str):
        return self._path_class(self / name)


class WorkFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/cohortlens-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)


def has_files(df: DataFrame) -> bool:
    """Return whether ``df`` has input files, without copying their paths out of the JVM."""
    return len(df._jdf.inputFiles()) > 0


def read_parquet_columns(df: DataFrame) -> list[str]:
    """Return the column names in the first input file's Parquet footer, or [] if there is none."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return []
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsparkSession.sessionState().newHadoopConf(), path
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
