"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "doc_key",
    "count",
    "start",
    "score",
    "node",
    "part",
    "range",
    "drop",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_df(spark, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a DataFrame with up to three partitions. Keyword arguments define the schema."""
    schema = pa.schema(column_types.items())
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def make_documents(spark, rows) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal names."""
    docs = make_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicates and one ID with two texts."""
    duplicate_text = random_text(9001, 30)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b "),
        (9003, "\n".join(random_text(9100 + line, 100) + "." for line in range(300))),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(9002, 25)),
        (9005, random_text(9003, 25)),
        (9006, "x" * 20_000),
        (9007, "Ünïcode\u00a0İ 😀 \x00 <|endoftext|> it's J\u030c."),
        (None, random_text(9004, 25)),
        (None, None),
        (-(2**63), "lowest id"),
    ]
