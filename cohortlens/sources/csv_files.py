"""CSV reader with strict header and schema validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sqltext import ident
from cohortlens.schemas import SchemaError, Table


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: Table,
    header: Sequence[str] | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read an RFC 4180 CSV file with LF or CRLF line endings using the schema of ``table``.

    Strings are preserved verbatim and empty fields become null. Reading fails on a malformed record
    or if the file's header does not match ``header``, which defaults to the column names.
    """
    names = header or list(table.columns)
    ddl = ", ".join(
        f"{ident(name)} {dtype}" for name, dtype in zip(names, table.columns.values())
    )
    # Detect the line ending here, as Spark's auto-detection also rewrites quoted line breaks.
    crlf_check = (
        spark.read.text(path, lineSep="\n").selectExpr("endswith(value, '\\r')").first()
    )
    if crlf_check is None:
        raise SchemaError(f"{path} has no header")
    df = spark.read.schema(ddl).csv(
        path,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        lineSep="\r\n" if crlf_check[0] else "\n",
        encoding=encoding,
    )
    return df.toDF(*table.columns)
