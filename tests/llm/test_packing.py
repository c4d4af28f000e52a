import os
from collections import Counter
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm.encoding import TextEncoder, WordEncoder, encoder_for
from cohortlens.llm.packing import (
    PackingConfig,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from tests.compare import assert_same_rows
from tests.conftest import spark_settings
from tests.llm.corpus import make_documents, edge_case_rows, random_text
from tests.llm.test_succinct import no_deadline


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@no_deadline
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cuts_are_optimal(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(cuts):
        windows = pairwise([0, *cuts, positions[-1]])
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf for a, b in windows
        )

    candidate_cuts = (
        c for n in range(len(steps)) for c in combinations(positions[1:-1], n)
    )
    chosen_cuts = choose_cuts(positions, list(penalties.values()), 10)
    assert cost(chosen_cuts[1:-1]) == min(map(cost, candidate_cuts))


def test_word_encoder_matches_tokenizer():
    encoder = encoder_for(Path(tokenizer_path()).read_text("utf-8"))
    assert isinstance(encoder, WordEncoder)
    edge_case_text = st.text("aJsİÉßÿ'.,!9 \n\x0b\x1c\x85\u00a0\u030c<|>", max_size=30)

    @no_deadline
    @given(st.lists(edge_case_text | st.text(max_size=30), min_size=1, max_size=20))
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array(texts))
        expected = TextEncoder.encode(encoder, pa.array(texts))
        assert actual.ids.tolist() == expected.ids.tolist()
        assert actual.offsets.tolist() == expected.offsets.tolist()

    assert_encodings_match()
    code_point_texts = pa.array(
        [" ".join(f"{c} a{c}. {c}{c}z," for c in map(chr, range(400)))]
    )
    expected = TextEncoder.encode(encoder, code_point_texts).ids
    assert encoder.encode(code_point_texts).ids.tolist() == expected.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_in_order(spark, name):
    rows = [
        (n, ". ".join(random_text(n + k, 5) for k in range(n % 17))) for n in range(200)
    ] + edge_case_rows()
    docs = make_documents(spark, rows)
    packed_df = pack_documents(
        docs, tokenizer_path(name), 1, PackingConfig(256, 4, 16), rows_per_range=48
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        ends = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= 256
    assert sum(piece.length for piece in pieces) > 0.95 * 256 * len(sequences)

    rebuilt = []
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoded = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert_same_rows(rebuilt, [(n, len(ids) + 1, [*ids, 1]) for n, ids in encoded])
    sort_keys = [(doc_id is None, doc_id or 0) for doc_id, _, _ in rebuilt]
    assert sort_keys == sorted(sort_keys)


def test_cuts_prefer_document_then_sentence_boundaries_and_sequences_are_padded(spark):
    rows = [(1, "a b c d e f"), (2, "a b c. d e f. g h i. j k")]
    pieces = pack_documents(
        make_documents(spark, rows), tokenizer_path(), 1, PackingConfig(9, 1, 5)
    )
    assert_same_rows(
        pieces.select("doc_id", "start", "length"), [(1, 0, 7), (2, 0, 8), (2, 8, 7)]
    )
    first_sequence = (
        assemble_sequences(pieces, 9, pad_id=300).orderBy("sequence_id").first()
    )
    assert (first_sequence.n_tokens, first_sequence.offsets) == (7, [0])
    assert np.frombuffer(first_sequence.token_ids, "<u4").tolist()[6:] == [1, 300, 300]


def test_packing_is_independent_of_partitioning_and_batch_size(spark):
    docs = make_documents(spark, [(n % 90, random_text(n, n % 40)) for n in range(120)])
    expected = pack_documents(
        docs, tokenizer_path(), 1, PackingConfig(64), 16
    ).collect()
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = pack_documents(
            docs.repartition(5), tokenizer_path(), 1, PackingConfig(64), 16
        ).collect()
    assert Counter(expected) == Counter(actual)


def test_empty_table(spark):
    assert pack_documents(make_documents(spark, []), tokenizer_path(), 1).count() == 0
