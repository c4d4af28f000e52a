"""Order-preserving packing of documents into training sequences, using dynamic programming."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from cohortlens.llm.arrays import concat_ranges
from cohortlens.llm.encoding import EncodedTexts, encoder_for
from cohortlens.llm.frames import to_keyed_documents
from cohortlens.llm.ordering import DocumentRangePartitioner
from cohortlens.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    once_per_worker,
    text_slices,
)

_SEQUENCES_PER_RANGE = 2**32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length, and penalties (in padding tokens) for splitting a document."""

    max_tokens: int = 2048
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or not 0 <= self.sentence_penalty <= self.mid_sentence_penalty
        ):
            raise ValueError(
                "Need room for a token, and 0 <= sentence <= mid-sentence penalty"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    rows_per_range: int = 2048,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences in id order.

    Returns one row per piece: ``doc_id``, its ``start`` in the document and ``length``, the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and
    ``token_ids`` as little-endian 32-bit integers. Sequence ids increase in document order but are
    not consecutive.

    Each range of about ``rows_per_range`` documents is packed independently, a few megabytes at a
    time, minimizing padding plus penalties. The result does not depend on the cluster.

    A null or empty text produces only ``eos_id``. Long texts span as many sequences as needed. Null
    ids sort last, and duplicate rows are all packed. Other columns are ignored, and empty input
    produces an empty result.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = to_keyed_documents(docs).drop("doc")
    ordered = (
        texts.withColumn(
            "range", DocumentRangePartitioner(texts, rows_per_range).number()
        )
        .repartition("range")
        .sortWithinPartitions("range", asc_nulls_last("doc_id"), "doc_key")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for range_id, range_batches in groupby(
            text_slices(batches, "range"), lambda batch: batch["range"][0]
        ):
            sequence_id = range_id.as_py() * _SEQUENCES_PER_RANGE
            for batch in range_batches:
                encoded = once_per_worker(encoder_for, tokenizer_json.value).encode(
                    batch["text"]
                )
                pieces = _pack_run(
                    batch["doc_id"], encoded, eos_id, config, sequence_id
                )
                sequence_id = pieces["sequence_id"][-1] + 1
                yield pieces

    return map_batches(ordered, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Concatenate `pack_documents` pieces into ``sequence_id, n_tokens, offsets, token_ids``.

    ``token_ids`` is padded to ``max_tokens``, and ``offsets`` marks where attention should reset.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * max_tokens, lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    offsets = col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded.alias("token_ids")
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Choose minimum-cost split points from ascending ``positions``, including the first and last.

    A window from ``a`` to ``b`` costs its padding, ``max_tokens - (b - a)``, plus the penalty of
    ``b``. The optimal window ending at ``b`` therefore starts at the reachable ``a`` that minimizes
    ``cost(a) + a``, and a monotonic queue tracks that minimum in amortized constant time.
    """
    queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        min_cost, predecessors[position] = queue[0]
        cost = min_cost + max_tokens + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _pack_run(
    doc_ids: pa.Array,
    encoded: EncodedTexts,
    eos_id: int,
    config: PackingConfig,
    first_sequence_id: int,
) -> Columns:
    token_ids = np.insert(encoded.ids, encoded.offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_offsets = encoded.offsets + np.arange(len(encoded.offsets))
    positions, penalties = _candidate_cuts(encoded, doc_offsets, config)
    cuts = np.array(
        choose_cuts(positions.tolist(), penalties.tolist(), config.max_tokens)
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_offsets, cuts)
    )
    buffers = [
        None,
        pa.py_buffer((4 * piece_offsets).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
    }


def _candidate_cuts(
    encoded: EncodedTexts, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split points and their penalties.

    Candidates are document ends, sentence ends, and regular intervals within long sentences.
    """
    doc_indices = (
        np.searchsorted(encoded.offsets, encoded.sentence_ends, side="right") - 1
    )
    is_boundary = np.zeros(doc_offsets[-1] + 1, bool)
    is_boundary[encoded.sentence_ends + doc_indices] = is_boundary[doc_offsets] = True
    positions = np.flatnonzero(is_boundary)
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, doc_offsets)] = 0

    # A split can save more padding than it costs only if the sentence is longer than the penalty.
    step = max(config.max_tokens // 64, 1)
    sentence_lengths = np.diff(positions)
    long_sentences = np.flatnonzero(
        sentence_lengths > min(config.mid_sentence_penalty, config.max_tokens)
    )
    counts = (sentence_lengths[long_sentences] - 1) // step
    sentence_indices = np.repeat(long_sentences, counts)
    mid_sentence_cuts = positions[sentence_indices] + step * concat_ranges(
        np.ones_like(counts), counts
    )
    return (
        np.insert(positions, sentence_indices + 1, mid_sentence_cuts),
        np.insert(penalties, sentence_indices + 1, config.mid_sentence_penalty),
    )
