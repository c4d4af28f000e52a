"""Shared DataFrame helpers for corpus operators: document keys and intermediate tables."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small, short_lived_work, create_work_dir
from cohortlens.operators.joins import join_null_safe

DOCUMENT_KEY_COLUMNS = ["doc_id", "doc_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Convert documents to the common operator input schema: ``doc_id, doc_key, text, doc``.

    Null text becomes an empty string. ``doc_key`` hashes the id and text, so ``doc_id, doc_key``
    distinguishes documents even when ids are null or duplicated. ``doc`` holds the original row as
    a struct, so its columns cannot collide with those an operator adds.
    """
    doc_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    return docs.select(
        doc_id.alias("doc_id"),
        xxhash64(doc_id, text).alias("doc_key"),
        text.alias("text"),
        struct("*").alias("doc"),
    )


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join `to_keyed_documents` output to materialized results with at most one row per key.

    The texts are shuffled only if ``results`` is too large to broadcast.
    """
    return join_null_safe(docs, broadcast_if_small(results), DOCUMENT_KEY_COLUMNS, how)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back."""
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate tables it wrote."""
    path = create_work_dir(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_work():
            result = build()
            result.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result.schema).parquet(path)


def run_stages(
    docs: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Chain ``stages``, materializing each output and then deleting the previous one."""
    previous_cleanup = ExitStack()
    for stage in stages:
        with previous_cleanup, short_lived_work() as stage_cleanup:
            docs = materialize_result(docs.sparkSession, partial(stage, docs))
            previous_cleanup = stage_cleanup.pop_all()
    return docs


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), func)[0]


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))
