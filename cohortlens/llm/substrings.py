"""Exact substring deduplication at the word level, using one FM-index per shard.

Querying every document against every shard would be quadratic, so the corpus is sharded by content.
A window's *anchor* is its minimum 8-gram hash (a minimizer), and consecutive windows with the same
anchor form a *passage*. Identical windows have the same anchor and land in the same shard, which
indexes the earlier passages and queries the later ones against that index. Hashes are only used for
partitioning; duplicates are confirmed by backward search on the words themselves.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    isnull,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from cohortlens.llm.arrays import (
    as_numpy,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    run_sums,
)
from cohortlens.llm.fm_index import FMIndex
from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_document_results,
    to_keyed_documents,
    materialize,
    materialize_result,
    word_count,
)
from cohortlens.llm.tasks import (
    Batches,
    Columns,
    document_columns,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from cohortlens.llm.words import Words
from cohortlens.operators.joins import join_skewed

_ANCHOR_WORDS = 8
_GRAM_BASE = np.uint64(1_000_003)
_PASSAGES_PER_SHARD = 30_000


def find_repeated_spans(
    docs: DataFrame, window: int = 20, route_rows: int = 1024
) -> DataFrame:
    """Return ``doc_id, doc_key, spans`` for each document that repeats an earlier word window.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier
    if it has a smaller document id, or a smaller offset in the same document. ``spans`` holds the
    sorted, disjoint ``{start, stop}`` word ranges covered by repeated windows. ``route_rows`` is
    the number of passages per anchor above which the key is salted; it never affects the result.

    Null or empty texts and texts shorter than ``window`` have no windows. Null ids sort last, and
    different texts with the same id are ordered by ``doc_key``. Rows with the same id and text
    count as one document. Other columns are ignored, and empty input returns an empty result.
    """
    if window < 1 or route_rows < 2:
        raise ValueError(
            "Need a window of at least one word, and routes of at least two rows"
        )
    spark = docs.sparkSession

    def compute_spans() -> DataFrame:
        pending = materialize(
            _find_candidate_passages(to_keyed_documents(docs).drop("doc"), window)
        )
        matches = []
        while pending is not None:
            pass_matches, pending = _search_pass(pending, window, route_rows)
            matches.append(pass_matches)
        intervals = collect_set(struct("start", "stop"))
        matches_by_doc = reduce(DataFrame.union, matches).groupBy(*DOCUMENT_KEY_COLUMNS)
        return matches_by_doc.agg(bind(intervals, _merge_intervals).alias("spans"))

    return materialize_result(spark, compute_spans)


def remove_repeated_spans(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document.

    Returns ``doc_id, text, n_words, n_removed, spans`` for every input row. Words are removed with
    their trailing whitespace. The rest of ``text`` is unchanged, and null becomes an empty string.
    """

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(col("spans.stop"), 0)
        stops = array_append(col("spans.start"), size(words))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return concat_ws("", regexp_extract("text", r"^\s*", 0), flatten(segments))

    cleaned_text = bind(regexp_extract_all("text", lit(r"\S+\s*"), 0), remove_spans)
    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return join_document_results(
        to_keyed_documents(docs), find_repeated_spans(docs, **options), "left"
    ).select(
        "doc_id",
        when(isnull("spans"), col("text")).otherwise(cleaned_text).alias("text"),
        word_count("text").cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages whose anchor occurs more than once, with the anchor as the ``route`` key."""
    schema = "doc_key long, start int, anchor long, shared boolean"
    anchors = map_texts(texts.drop("doc_id"), partial(_list_anchors, window), schema)
    is_shared = col("shared") | (count("*").over(Window.partitionBy("anchor")) > 1)
    candidates = anchors.withColumn("shared", is_shared).filter("shared")
    starts = candidates.groupBy("doc_key").agg(collect_set("start").alias("starts"))
    candidate_docs = texts.join(starts, "doc_key").dropDuplicates(["doc_key", "doc_id"])
    schema = "doc_id long, doc_key long, start int, route long, text string"
    return map_texts(candidate_docs, partial(_extract_passages, window), schema)


def _search_pass(
    passages: DataFrame, window: int, route_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matches within each ``route`` key, and the next pass's input (None when done).

    Skewed keys are salted, so their windows are only compared within a salt bucket. Passages that
    are not fully matched are exploded into single windows for the next pass, each keyed by a hash
    of its full text. This spreads hot anchors across partitions and reduces the copies of a window
    by a factor of ``route_rows`` per pass.
    """
    salt_counts = passages.groupBy("route").agg(
        ceil(count("*") / route_rows).alias("parts")
    )
    skewed_keys = materialize(salt_counts.filter("parts > 1"))
    position_hash = xxhash64("doc_key", "start")
    shards = (
        join_skewed(passages, skewed_keys, ["route"], "left")
        .withColumn(
            "unit", when(isnull("parts"), col("route")).otherwise(position_hash)
        )
        .repartition("route", pmod(position_hash, col("parts")))
        .sortWithinPartitions("route", asc_nulls_last("doc_id"), "doc_key", "start")
    )
    schema = "doc_id long, doc_key long, start int, stop int, text string"
    results = materialize(map_batches(shards, partial(_search_shards, window), schema))
    matches = results.filter("stop IS NOT NULL").drop("text")
    if skewed_keys.isEmpty():
        return matches, None
    pending_windows = (
        results.filter("stop IS NULL")
        .withColumn("words", F.split("text", " "))
        .withColumn("shift", expr(f"explode(sequence(0, size(words) - {window}))"))
        .withColumn("text", expr(f"concat_ws(' ', slice(words, shift + 1, {window}))"))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start + shift AS start",
            "xxhash64(text) AS route",
            "text",
        )
    )
    return matches, pending_windows


class _Passages(NamedTuple):
    doc: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def _group_passages(words: Words, window: int) -> _Passages:
    """Group windows by anchor position, so that no passage contains duplicate windows."""
    window_counts = np.maximum(words.sizes - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    vocab_bytes = as_numpy(words.vocabulary.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    n_words = len(hashes)
    ngram_size = min(_ANCHOR_WORDS, window)
    hashes = np.pad(hashes, (0, window))
    ngram_hashes = np.zeros(n_words, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _GRAM_BASE
        ngram_hashes += hashes[shift : shift + n_words]
    # Pack the shift into the low bits, so a single minimum finds the leftmost smallest n-gram hash.
    shift_mask = np.uint64(2 ** window.bit_length() - 1)
    minimizers = ngram_hashes & ~shift_mask
    ngram_hashes = np.pad(minimizers, (0, window))
    for shift in range(1, window - ngram_size + 1):
        np.minimum(
            minimizers, ngram_hashes[shift : shift + n_words] | shift, out=minimizers
        )
    minimizers, anchor_shifts = minimizers & ~shift_mask, (
        minimizers & shift_mask
    ).view(np.int64)
    offsets = run_offsets(window_starts + anchor_shifts[window_starts])
    first = window_starts[offsets[:-1]]
    last = window_starts[offsets[1:] - 1]
    return _Passages(
        sizes_to_run_ids(window_counts)[offsets[:-1]],
        first,
        last + window,
        minimizers[first].view(np.int64),
    )


def _list_anchors(window: int, docs: pa.RecordBatch) -> Columns:
    """Return one anchor per passage, flagging anchors that repeat within the batch as ``shared``.

    Only an anchor's first row keeps its value. The others get a position hash to avoid skew.
    """
    words = Words.of(docs["text"])
    doc_idx, first, _, anchor = _group_passages(words, window)
    _, first_rows, inverse, counts = np.unique_all(anchor)
    doc_key = docs["doc_key"].to_numpy()[doc_idx]
    start = first - words.offsets[doc_idx]
    shuffle_keys = mix64(doc_key + start).view(np.int64)
    shuffle_keys[first_rows] = anchor[first_rows]
    return {
        "doc_key": doc_key,
        "start": start,
        "anchor": shuffle_keys,
        "shared": counts[inverse] > 1,
    }


def _extract_passages(window: int, docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"])
    starts = docs["starts"]
    candidate_starts = (
        words.offsets[starts.value_parent_indices().to_numpy()]
        + starts.flatten().to_numpy()
    )
    passages = _group_passages(words, window)
    is_candidate = np.isin(passages.first, candidate_starts)
    doc_idx, first, stop, anchor = (column[is_candidate] for column in passages)
    return {
        **document_columns(docs, doc_idx),
        "start": first - words.offsets[doc_idx],
        "route": anchor,
        "text": list(words.phrases(first, stop)),
    }


def _search_shards(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield matches as ``start, stop``, and salted passages not yet fully matched as ``text``."""
    for shard in rebatch_by_group(batches, "unit", _PASSAGES_PER_SHARD):
        representatives, rep_idx = _select_representatives(shard["text"])
        words = Words.of(shard["text"].take(representatives))
        starts = shard["start"].to_numpy()
        route_offsets = run_offsets(shard["route"].to_numpy()[representatives])
        ranks = np.arange(len(representatives)) - np.repeat(
            route_offsets[:-1], np.diff(route_offsets)
        )
        match_starts, unresolved = _find_repeated_windows(words, ranks, window)

        passage_idx = sizes_to_run_ids(words.sizes)[match_starts]
        span_offsets = run_offsets(
            match_starts - np.arange(len(match_starts)) + passage_idx
        )
        relative_starts = match_starts - words.offsets[passage_idx]
        span_counts = np.bincount(
            passage_idx[span_offsets[:-1]], minlength=len(representatives)
        )
        rows = sizes_to_run_ids(span_counts[rep_idx])
        span_idx = concat_ranges(
            sizes_to_offsets(span_counts)[rep_idx], span_counts[rep_idx]
        )
        yield {
            **document_columns(shard, rows),
            "start": starts[rows] + relative_starts[span_offsets[span_idx]],
            "stop": starts[rows]
            + relative_starts[span_offsets[span_idx + 1] - 1]
            + window,
            "text": pa.nulls(len(rows), pa.string()),
        }
        rows = np.flatnonzero(
            np.isin(rep_idx, unresolved) & as_numpy(shard["parts"].is_valid())
        )
        yield {
            **document_columns(shard, rows),
            "start": starts[rows],
            "stop": pa.nulls(len(rows), pa.int32()),
            "text": shard["text"].take(rows),
        }


def _select_representatives(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the representative rows to search, and each input row's index into them.

    All copies of a passage after the first have the same matches, so the second represents them.
    """
    codes = texts.dictionary_encode().indices.to_numpy()
    group_ids = 2 * codes + 1
    group_ids[np.unique(codes, return_index=True)[1]] -= 1
    _, first_rows, inverse = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    return np.unique(first_rows[inverse], return_inverse=True)


def _find_repeated_windows(
    words: Words, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find windows that also occur in a lower-ranked passage.

    Returns their start positions and the indices of the passages that still have unmatched windows.

    As in a bottom-up merge sort, blocks of ranks double in size at each level. The first half of
    each block is indexed and queried with the second half, using a separate alphabet per block.
    Fully matched passages are pruned, since all of their windows already occur earlier.
    """
    sizes = words.sizes
    is_repeated = np.zeros(len(words.codes), bool)
    active = np.arange(len(ranks))
    for level in range(int(ranks.max()).bit_length()):
        block_start = active - ranks[active] % (2 << level)
        in_second_half = ranks[active] >> level & 1 == 1
        index_rows = active[
            ~in_second_half & np.isin(block_start, block_start[in_second_half])
        ]
        query_rows = active[
            in_second_half & np.isin(block_start, block_start[~in_second_half])
        ]
        rows = np.concatenate([index_rows, query_rows])
        positions = concat_ranges(words.offsets[rows], sizes[rows])
        symbol_offsets = np.repeat(ranks[rows] >> (level + 1), sizes[rows]) * len(
            words.vocabulary
        )
        encoded = pa.array(symbol_offsets + words.codes[positions]).dictionary_encode()
        symbols = encoded.indices.to_numpy()
        split = sizes[index_rows].sum()

        index = FMIndex(
            symbols[:split],
            sizes_to_offsets(sizes[index_rows]),
            len(encoded.dictionary),
        )
        starts, stops = index.long_matches(
            symbols[split:], sizes_to_offsets(sizes[query_rows]), window
        )
        is_repeated[
            concat_ranges(positions[split + starts], stops - starts - window + 1)
        ] = True
        active = np.flatnonzero(run_sums(is_repeated, words.offsets) <= sizes - window)
    return np.flatnonzero(is_repeated), active


def _merge_intervals(intervals: Column) -> Column:
    """Merge overlapping and adjacent intervals.

    Starts and stops are sorted independently; a gap occurs where a start exceeds the previous stop.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, stops = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops, lambda stop, i: coalesce(get(starts, i + 1) > stop, lit(True))
        )
        return arrays_zip(merged_starts, merged_stops).cast(
            "array<struct<start: int, stop: int>>"
        )

    return bind(
        array(sort_array(intervals["start"]), sort_array(intervals["stop"])),
        merge_sorted,
    )
