"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of
their names. Null text is treated as empty but remains null in the output. Rows with null or
duplicate IDs are evaluated individually on their own text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.frames import read_table, run_stages
from cohortlens.llm.line_templates import drop_recurring_lines
from cohortlens.llm.queries import toxicity_model, training_pieces
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template and update ``n_chars``. No rows are dropped."""
    cleaned = drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    length = coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return cleaned.withColumn("n_chars", length)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first row by ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into segments packed into 2,048-token sequences."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    stages = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)
