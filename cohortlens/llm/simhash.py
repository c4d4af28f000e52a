"""Near-duplicate detection by SimHash (Charikar, 2002) and bit-sliced comparison."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from cohortlens.llm.arrays import sizes_to_run_ids, concat_ranges, run_offsets
from cohortlens.llm.bit_planes import find_hamming_pairs
from cohortlens.llm.components import connected_components, find_local_roots
from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    to_keyed_documents,
    materialize,
    materialize_result,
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

SEED = 42

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, bucket_rows: int = 1024
) -> DataFrame:
    """Return ``doc_id, doc_key, fingerprint, component_id, is_first`` for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    over half of the XXH64 hashes of the text's shingles; a text shorter than ``shingle_words`` is
    one shingle. Fingerprints within Hamming distance ``radius`` are connected, and ``component_id``
    is the smallest id in the connected component. ``bucket_rows`` bounds the work per task and does
    not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other. Null ids sort last, and
    ties are broken by ``doc_key``; ``is_first`` marks the first document of each component,
    including all its duplicate rows. Other columns are ignored, and empty input produces an empty
    result.
    """
    if shingle_words < 1 or not 0 <= radius < 16:
        raise ValueError("Need shingles of at least one word and a radius under 16")

    def build_groups() -> DataFrame:
        texts = to_keyed_documents(docs).drop("doc")
        schema = "doc_id long, doc_key long, node long"
        fingerprints = materialize(
            map_texts(texts, partial(_compute_fingerprints, shingle_words), schema)
        )
        buckets = _buckets(
            fingerprints.select("node"), radius, max(bucket_rows, 2**radius)
        )
        ordered = buckets.repartition("bucket").sortWithinPartitions("bucket")
        edges = map_batches(
            ordered, partial(_link_near_duplicates, radius), "node long, parent long"
        )
        with_roots = join_skewed(
            fingerprints, connected_components(edges), ["node"], "left"
        )
        with_roots = materialize(
            with_roots.withColumn("root", coalesce("root", "node"))
        )
        first_doc = F.min(
            struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
        ).alias("first")
        representatives = materialize(with_roots.groupBy("root").agg(first_doc))
        return join_skewed(with_roots, representatives, ["root"]).selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "node AS fingerprint",
            "first.doc_id AS component_id",
            "doc_id <=> first.doc_id AND doc_key = first.doc_key AS is_first",
        )

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one input row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept. Ties on id and text are broken by the other column values.
    """
    row_counts = (
        near_duplicate_groups(docs, **options)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = materialize(row_counts.filter("NOT is_first OR count > 1"))
    deduplicated = join_document_results(
        to_keyed_documents(docs), duplicate_keys, "anti"
    ).select("doc")
    if not (tied_keys := duplicate_keys.filter("is_first")).isEmpty():
        tied_groups = join_document_results(
            to_keyed_documents(docs), tied_keys, "semi"
        ).groupBy(*DOCUMENT_KEY_COLUMNS)
        deduplicated = deduplicated.union(
            tied_groups.agg(min_by("doc", to_json("doc")).alias("doc")).select("doc")
        )
    return deduplicated.select("doc.*")


def _compute_fingerprints(shingle_words: int, docs: pa.RecordBatch) -> Columns:
    words = Words.of(pc.ascii_lower(docs["text"]))
    shingle_lengths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(shingle_lengths > 0, words.sizes - shingle_lengths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_indices = sizes_to_run_ids(shingle_counts)
    shingles = words.phrases(starts, starts + shingle_lengths[doc_indices])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    bit_counts = [
        np.bincount(256 * doc_indices + byte, minlength=256 * len(docs)).reshape(
            -1, 256
        )
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    )
    return {**document_columns(docs), "node": majority_bits.view("<i8")}


def _buckets(fingerprints: DataFrame, radius: int, max_rows: int) -> DataFrame:
    """Assign distinct fingerprints to buckets of at most ``max_rows``, co-locating all close pairs.

    Fingerprints within ``radius`` match on at least one of any ``radius + 1`` disjoint bit blocks.
    A bucket holds those that match under a mask, and oversized buckets are split recursively on
    their remaining bits.
    """
    oversized, masks, final_buckets = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({_finer_masks(mask, radius + 1)})" for mask in masks
        )
        exploded = oversized.distinct().withColumn(
            "mask", expr(f"explode(map({mask_map_sql})[mask])")
        )
        entries = materialize(
            exploded.withColumn("bucket", expr("xxhash64(mask, node & mask)"))
        )
        bucket_sizes = entries.groupBy("mask", "bucket").count().filter("count > 1")
        bucket_sizes = materialize(
            bucket_sizes.withColumn(
                "splits", expr(f"count > {max_rows} AND bit_count(~mask) > {radius}")
            )
        )
        with_sizes = join_skewed(entries, bucket_sizes, ["mask", "bucket"])
        final_buckets.append(with_sizes.filter("NOT splits").select("bucket", "node"))
        oversized = with_sizes.filter("splits").select("node", "mask")
        masks = bucket_sizes.filter("splits").agg(collect_set("mask")).first()[0]
    return reduce(DataFrame.union, final_buckets)


def _finer_masks(mask: int, num_blocks: int) -> str:
    unmasked_bits = np.array(
        [1 << bit for bit in range(64) if not mask >> bit & 1], np.uint64
    )
    blocks = np.array_split(unmasked_bits.view(np.int64), num_blocks)
    return ", ".join(f"{mask | int(np.bitwise_or.reduce(block))}L" for block in blocks)


def _link_near_duplicates(radius: int, batches: Batches) -> Iterator[Columns]:
    """Compare fingerprints within each bucket and emit only a spanning forest of the matches."""
    for batch in rebatch_by_group(batches, "bucket"):
        fingerprints = batch["node"].to_numpy()
        offsets = run_offsets(batch["bucket"].to_numpy())
        left, right = find_hamming_pairs(
            fingerprints, np.repeat(offsets[1:], np.diff(offsets)), radius
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            find_local_roots(len(nodes), node_indices[left], node_indices[right])
        ]
        yield {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}
