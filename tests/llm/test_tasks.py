"""Test that executor memory usage does not accumulate across pipeline steps."""

import gc
import os
import uuid

import pyarrow as pa
import pytest

from cohortlens.llm.encoding import TextEncoder
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.tasks import map_batches, once_per_worker
from tests.conftest import spark_settings
from tests.llm.corpus import make_documents, random_text
from tests.llm.test_packing import tokenizer_path

VECTORED_IO_SETTING = "parquet.hadoop.vectored.io.enabled"


def make_many_partition_df(spark):
    return spark.range(0, 1, numPartitions=4 * spark.sparkContext.defaultParallelism)


def test_tokenizer_is_released_after_packing(spark):
    def inspect_worker(batches):
        list(batches)
        encoder_count = sum(
            issubclass(type(obj), TextEncoder) for obj in gc.get_objects()
        )
        yield {
            "encoders": [encoder_count],
            "pool": [pa.default_memory_pool().backend_name],
        }

    pack_documents(
        make_documents(spark, [(1, random_text(1, 20))]), tokenizer_path(), 1
    ).collect()
    actual = map_batches(
        make_many_partition_df(spark), inspect_worker, "encoders int, pool string"
    ).collect()
    assert set(actual) == {(0, "system")}


def test_worker_cache_is_shared_only_within_a_step(spark):
    def report_cached_value(batches):
        list(batches)
        yield {"worker": [os.getpid()], "built": [once_per_worker(uuid.uuid4).hex]}

    first_run, second_run = (
        set(
            map_batches(
                make_many_partition_df(spark),
                report_cached_value,
                "worker int, built string",
            ).collect()
        )
        for _ in range(2)
    )
    assert len(first_run) == len(dict(first_run)) and not first_run & second_run


@pytest.mark.parametrize(
    "chosen", [[], [VECTORED_IO_SETTING], [f"spark.hadoop.{VECTORED_IO_SETTING}"]]
)
def test_vectored_reads_are_disabled_unless_enabled_in_session(spark, chosen):
    spark.conf.unset(VECTORED_IO_SETTING)
    with spark_settings(spark, dict.fromkeys(chosen, "true")):
        map_batches(spark.range(1), lambda batches: [], "id long")
        actual = spark.conf.get(VECTORED_IO_SETTING, "true")
    spark.conf.unset(VECTORED_IO_SETTING)
    assert actual == ("true" if chosen else "false")
