"""Test the named queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents, edge_case_rows
from tests.llm.test_language_model import BruteForceModel
from tests.llm.test_packing import tokenizer_path
from tests.llm.test_simhash import brute_force_components
from tests.llm.test_substrings import brute_force_kept_words


def sample(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_contaminated_ids(rows, data_dir: str) -> set[int]:
    benchmark_items = [text for text, in sample(data_dir, "benchmark", ["text"])]
    return {
        doc_id
        for doc_id, text in rows
        if any(item in (text or "") for item in benchmark_items)
    }


def test_line_dedup(spark, small_dir):
    texts = dict(sample(small_dir))
    doc_freq = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    rows = queries.line_dedup(spark, small_dir).collect()
    assert len(rows) == len(texts)
    assert max(doc_freq[line] for row in rows for line in row.text.split("\n")) < 5
    exact_count = sum(
        doc_freq[line] >= 5 for text in texts.values() for line in text.split("\n")
    )
    assert (
        0 < exact_count <= sum(row.n_dropped_lines for row in rows) < 1.5 * exact_count
    )


def test_simhash_components(spark, small_dir):
    expected = brute_force_components(sample(small_dir))
    assert_same_rows(queries.simhash_components(spark, small_dir), expected)


def test_benchmark_contamination(spark, medium_dir):
    flagged = (
        queries.benchmark_contamination(spark, medium_dir)
        .filter("contaminated")
        .collect()
    )
    assert (
        {row.doc_id for row in flagged}
        == find_contaminated_ids(sample(medium_dir), medium_dir)
        != set()
    )


def test_substring_dedup(spark, medium_dir):
    deduped_rows = brute_force_kept_words(sample(medium_dir), 20)
    expected = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in deduped_rows
    ]
    assert_same_rows(queries.substring_dedup(spark, medium_dir), expected)


def test_hilbert_shards(spark, small_dir):
    rows = queries.hilbert_shards(spark, small_dir).collect()
    encoded = [(doc_id, text.encode()) for doc_id, text in sample(small_dir)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {(row.shard, row.slot) for row in rows} == {divmod(n, 5) for n in range(200)}


def test_toxicity_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = dict(sample(medium_dir, "labels", ["doc_id", "toxic"]))
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert (
        confusion_matrix[0, 1] <= 1 and confusion_matrix[1, 1] >= confusion_matrix[1, 0]
    )


def test_language_model_outperforms_baseline_on_held_out_texts(spark, small_dir):
    texts = dict(sample(small_dir))
    model = BruteForceModel(
        [text for doc_id, text in texts.items() if fold(doc_id, 7) != 2]
    )
    scores = queries.language_model_scores(spark, small_dir)
    expected = [
        (doc_id, fold(doc_id, 7) == 2, model.counts.total(), model.base_score(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        scores.select("doc_id", "held_out", "train_tokens", "base_score"), expected
    )
    assert (
        scores.filter("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )


def test_packed_pieces(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in sample(small_dir)
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    token_count = sum(piece.length for piece in pieces)
    assert token_count == sum(map(len, token_ids.values()))
    assert token_count > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})


def test_each_stage_transforms_input_and_handles_edge_cases(
    spark, medium_dir, tmp_path
):
    docs = source_df = make_documents(
        spark, sample(medium_dir)[:600] + edge_case_rows()
    )
    snapshots = [collect_rows(docs.select("doc_id", "text"))]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, medium_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source_df.dtypes
        snapshots.append(collect_rows(docs.select("doc_id", "text")))
    raw, non_toxic, line_deduped, doc_deduped, decontaminated = snapshots

    labels = dict(sample(medium_dir, "labels", ["doc_id", "toxic"]))
    dropped_by_label = Counter(
        labels.get(doc_id) for doc_id, _ in set(raw) - set(non_toxic)
    )
    assert (
        dropped_by_label[1] >= 10
        and dropped_by_label[0] <= 1
        and set(edge_case_rows()) <= set(non_toxic)
    )
    assert len(line_deduped) == len(non_toxic) and set(line_deduped) != set(non_toxic)
    component_ids = {row[2] for row in brute_force_components(line_deduped)}
    assert {doc_id for doc_id, _ in doc_deduped} == component_ids
    assert {
        doc_id for doc_id, _ in set(doc_deduped) - set(decontaminated)
    } == find_contaminated_ids(doc_deduped, medium_dir)
    first_pieces = corpus_pipeline.pack(spark, docs, medium_dir).filter("start = 0")
    assert_same_rows(first_pieces.select("doc_id"), [row[:1] for row in decontaminated])


@pytest.mark.parametrize("size", [0, 40])
def test_pipeline_runs_from_input_directory(spark, small_dir, tmp_path, size):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")[:size]
        pq.write_table(table, tmp_path / f"{name}.parquet")
    packed_doc_count = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
    )
    assert 0.8 * size <= packed_doc_count <= size
