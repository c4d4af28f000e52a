"""Queries that run the corpus operators with production parameters on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from cohortlens.llm.decontamination import contamination_report
from cohortlens.llm.frames import read_table
from cohortlens.llm.language_model import fit_language_model, score_documents
from cohortlens.llm.line_templates import drop_recurring_lines
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.sharding import assign_shards
from cohortlens.llm.simhash import near_duplicate_groups
from cohortlens.llm.substrings import remove_repeated_spans
from cohortlens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document."""
    cleaned = drop_recurring_lines(
        read_table(spark, data_dir, "documents"), "n_dropped_lines"
    )
    return cleaned.select("doc_id", "text", "n_dropped_lines")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def hilbert_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, clustering by language, source and length."""
    content = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        *SHARD_DIMENSIONS,
    )
    return assign_shards(metadata, SHARD_DIMENSIONS, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat an earlier passage, and hash the rest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return training_pieces(docs, tokenizer_dir).drop("token_ids")


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_in_fold(1, of=3)))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a checksum to each piece.

    The tokenizer is loaded from ``tokenizer_dir``, falling back to $TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by id hash, stable as the corpus grows. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
