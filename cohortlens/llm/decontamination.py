"""Benchmark decontamination using SimHash over item-sized sliding windows.

Each document window's fingerprint probes a multi-index of benchmark item fingerprints (Norouzi et
al., 2012). Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4``
bits in one of their four blocks, so no such pair is missed. An edited copy can fall outside any
practical radius, so a second search uses windows short and dense enough that every shingle contains
one. All candidates are verified against the actual shingles. Windows are generated and probed in a
single stage, and only matches are shuffled.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    bind,
    join_document_results,
    to_keyed_documents,
    materialize,
    materialize_result,
)
from cohortlens.llm.window_simhash import window_fingerprints
from cohortlens.operators.joins import join_skewed

BLOCKS, BLOCK_BITS = 4, 16
MIN_WIDTH, MAX_WIDTH = 4, 64


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    index_rows: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id, doc_key, item_id, similarity, start, distance`` per document-item match.

    Words are lowercased runs of letters and digits. Similarity is the weighted fraction of the
    item's shingles contained in one item-sized span, padded by ``shingle_words`` words at each end.
    Shingles shared by more items have lower weight. Every span that reaches ``similarity`` is
    found, and the most similar is reported, with ties broken by earliest position. ``start`` is the
    item's word offset in the document, inferred from the span's first shared shingle.

    ``distance`` is the minimum Hamming distance between item-sized windows of the document and the
    item: 0 for a verbatim copy, and null if it exceeds ``radius`` or the item is too short for such
    a window. Window width is capped at `MAX_WIDTH` words. Each index is broadcast in chunks of
    about ``index_rows`` rows, with one corpus scan per chunk.

    Null text is treated as empty. Items with fewer than ``shingle_words`` words never match. Null
    IDs are kept, duplicate rows count once, other columns are ignored, and an empty input produces
    no matches.
    """
    if shingle_words < MIN_WIDTH or not 0 <= radius < 16 or not 0 < similarity <= 1:
        raise ValueError(
            "Need shingles of 4 or more words, a radius under 16 and a similarity"
        )

    def compute_leaks() -> DataFrame:
        items = materialize(_weighted_items(benchmark, shingle_words))
        index_shingles = materialize(
            _select_index_shingles(items, similarity, shingle_words)
        )
        candidates = materialize_result(
            docs.sparkSession,
            lambda: _candidates(
                to_keyed_documents(docs),
                items,
                index_shingles,
                shingle_words,
                radius,
                index_rows,
            ),
        )
        scored = _verify_candidates(
            to_keyed_documents(docs), candidates, items, shingle_words
        )
        best_match = F.max(struct("similarity", (-col("start")).alias("earliness")))
        return (
            scored.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id")
            .agg(best_match.alias("best"), F.min("distance").alias("distance"))
            .selectExpr(
                *DOCUMENT_KEY_COLUMNS,
                "item_id",
                "best.similarity",
                "-best.earliness AS start",
                "distance",
            )
            .filter(col("similarity") >= similarity)
        )

    return materialize_result(docs.sparkSession, compute_leaks)


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, similarity`` for every input row; see `find_leaks`.

    Uncontaminated documents have empty ``item_ids`` and a similarity of 0.
    """
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy(*DOCUMENT_KEY_COLUMNS)
    summary = leaks_by_doc.agg(
        sort_array(collect_list("item_id")).alias("items"),
        F.max("similarity").alias("best"),
    )
    return join_document_results(
        to_keyed_documents(docs), materialize(summary), "left"
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("items", array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all input columns."""
    leak_keys = materialize(
        find_leaks(docs, benchmark, **options).select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    return join_document_results(to_keyed_documents(docs), leak_keys, "anti").select(
        "doc.*"
    )


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """Index each ``fingerprint`` by all block values within ``radius // BLOCKS`` bit flips."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), num_flips)
    ]
    flip_mask = expr(f"explode(array({', '.join(map(str, flip_masks))}))")
    variants = _with_block_keys(windows).withColumn("flip", flip_mask)
    index = variants.withColumn("block_key", expr("block_key ^ flip"))
    return index.withColumnRenamed("fingerprint", "indexed").drop("flip", "width")


def probe_hamming_index(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join windows to `build_hamming_index` rows of the same width within ``radius`` bits."""
    in_radius = expr(f"bit_count(fingerprint ^ indexed) <= {radius}")
    return (
        _with_block_keys(windows)
        .join(index, "block_key")
        .filter(in_radius)
        .drop("block_key")
    )


def _with_block_keys(windows: DataFrame) -> DataFrame:
    bits_sql = f"shiftright(fingerprint, block * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
    block_key = expr(
        f"shiftleft(width * {BLOCKS} + block, {BLOCK_BITS}) | ({bits_sql})"
    )
    blocks = windows.withColumn("block", explode(lit(list(range(BLOCKS)))))
    return blocks.withColumn("block_key", block_key).drop("block")


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Tokenize each item into ``words`` and group its shingles by IDF weight into ``classes``."""
    items = materialize(
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") >= shingle_words)
        .distinct()
        .selectExpr("*", "xxhash64(item_id, words) AS item", "size(words) AS length")
    )
    shingle = explode(array_distinct(_shingles(col("words"), shingle_words)))
    shingles = items.select("item", shingle.alias("shingle"))
    idf = log1p(items.count() / count("*"))
    weights = materialize(shingles.groupBy("shingle").agg(idf.alias("weight")))
    classes = (
        join_skewed(shingles, weights, ["shingle"])
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("classes"))
    )
    return items.join(classes, "item")


def _select_index_shingles(
    items: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Select the shingles to index, with their ``position`` and minimum match count (``needed``).

    Frequent shingles, such as those from a common prompt, would match a document to many items.
    They are excluded from the index and assumed present, up to half the weight a match requires.
    """
    classes = col("classes")
    total_weight = _weighted_shingle_count(classes)
    index_classes = F.filter(
        classes,
        lambda _, i: _weighted_shingle_count(F.slice(classes, 1, i + 1))
        > total_weight * similarity / 2,
    )
    min_matches = (
        _weighted_shingle_count(index_classes) - total_weight * (1 - similarity)
    ) / array_max("classes.weight")
    shingles = _shingles(col("words"), shingle_words)
    masked = bind(
        flatten(index_classes["shingles"]),
        lambda selected: transform(
            shingles, lambda s: when(array_contains(selected, s), s)
        ),
    )
    return (
        items.select(
            "item", "length", floor(min_matches).alias("needed"), masked.alias("marked")
        )
        .select(
            "item",
            "length",
            "needed",
            posexplode("marked").alias("position", "shingle"),
        )
        .filter(isnotnull("shingle"))
    )


def _candidates(
    docs: DataFrame,
    items: DataFrame,
    index_shingles: DataFrame,
    shingle_words: int,
    radius: int,
    index_rows: int,
) -> DataFrame:
    """Return each document's ``places``: word ranges bounding all possible matches of an item."""
    hashed_docs = materialize(docs.select(*DOCUMENT_KEY_COLUMNS, _hashes(_words())))
    simhash_candidates = _find_simhash_candidates(
        hashed_docs, items, radius, index_rows
    )
    shingle_candidates = _find_shingle_candidates(
        hashed_docs, index_shingles, shingle_words, index_rows
    )
    padding = col("length") + 2 * shingle_words
    return (
        simhash_candidates.unionByName(shingle_candidates, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "item")
        .agg(
            greatest(F.min(col("first") - padding), lit(0)).alias("first"),
            F.max(col("last") + padding).alias("stop"),
            F.min("distance").alias("distance"),
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("item", "first", "stop", "distance")).alias("places"))
    )


def _find_simhash_candidates(
    hashed_docs: DataFrame, items: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Find the first and last item-sized windows within ``radius``, and the minimum ``distance``.

    Document windows have a stride of four words. Each item is indexed by all its windows of a width
    just below its length, so a verbatim copy always matches one of them exactly.
    """
    width_sql = f"int(least((length + 1 - {MIN_WIDTH}) DIV {MIN_WIDTH} * {MIN_WIDTH}, {MAX_WIDTH}))"
    hashed_items = items.select(
        "item", "length", expr(width_sql).alias("own"), _hashes(col("words"))
    )
    width_rows = hashed_items.select("own").filter("own > 0").distinct().collect()
    widths = sorted(row.own for row in width_rows) or [MIN_WIDTH]
    item_windows = window_fingerprints(
        hashed_items, ["item", "length", "own"], widths, 1
    ).filter("width = own")
    doc_windows = window_fingerprints(
        hashed_docs, DOCUMENT_KEY_COLUMNS, widths, MIN_WIDTH
    )
    matches = _match_windows(
        doc_windows,
        item_windows.withColumnRenamed("start", "within"),
        radius,
        index_rows,
    )
    return matches.groupBy(*DOCUMENT_KEY_COLUMNS, "item", "length").agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        expr("min(bit_count(fingerprint ^ indexed)) AS distance"),
    )


def _find_shingle_candidates(
    hashed_docs: DataFrame,
    index_shingles: DataFrame,
    shingle_words: int,
    index_rows: int,
) -> DataFrame:
    """Find the first and last shared short windows for pairs that meet the minimum match count."""
    width = min(shingle_words // 2 * 2, MAX_WIDTH)
    stride = shingle_words - width + 1
    item_cols = ["item", "length", "needed"]
    hashed_shingles = index_shingles.select(
        *item_cols, "position", _hashes(split("shingle", " "))
    )
    item_windows = window_fingerprints(
        hashed_shingles, [*item_cols, "position"], [width], 1
    )
    item_windows = item_windows.selectExpr(
        *item_cols, "position + start AS within", "width", "fingerprint"
    ).distinct()
    # A window belongs to at most ``stride`` shingles, in both the document and the item.
    has_min_matches = least(F.size("starts"), F.size("withins")) * stride >= col(
        "needed"
    )
    bounds = ("array_min(starts) AS first", "array_max(starts) AS last")
    return (
        _match_windows(
            window_fingerprints(hashed_docs, DOCUMENT_KEY_COLUMNS, [width], stride),
            item_windows,
            0,
            index_rows,
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, *item_cols)
        .agg(
            collect_set("start").alias("starts"), collect_set("within").alias("withins")
        )
        .filter(has_min_matches)
        .selectExpr(*DOCUMENT_KEY_COLUMNS, "item", "length", *bounds)
    )


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Join document windows to item windows within Hamming distance ``radius``."""
    index = materialize(build_hamming_index(item_windows, radius))
    num_chunks = max(math.ceil(index.count() / index_rows), 1)
    chunk_id = pmod(xxhash64("item", "within", "block_key"), lit(num_chunks))
    matches = (
        probe_hamming_index(doc_windows, broadcast(index.filter(chunk_id == i)), radius)
        for i in range(num_chunks)
    )
    return reduce(DataFrame.unionByName, matches)


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``similarity`` for spans starting at a shared shingle; no others can score higher."""
    passage = F.slice("words", col("first") + 1, col("stop") - col("first"))
    passages = materialize(
        join_document_results(docs, candidates, "inner")
        .select(*DOCUMENT_KEY_COLUMNS, "places", _words().alias("words"))
        .select(*DOCUMENT_KEY_COLUMNS, "words", inline("places"))
        .select(
            *DOCUMENT_KEY_COLUMNS, "item", "first", "distance", passage.alias("passage")
        )
    )

    def score_span(shingle: Column, offset: Column) -> Column:
        classes = col("classes")
        item_offset = array_position("own", shingle).cast("int") - 1
        span = F.slice("found", offset + 1, col("length") + shingle_words + 1)
        score = _weighted_shingle_count(
            classes, lambda c: F.size(array_intersect(c, span))
        ) / _weighted_shingle_count(classes)
        start = greatest(col("first") + offset - item_offset, lit(0))
        return when(
            item_offset >= 0, struct(start.alias("start"), score.alias("similarity"))
        )

    spans = inline(array_compact(transform("found", score_span)))
    return (
        join_skewed(passages, items, ["item"])
        .withColumn("own", _shingles(col("words"), shingle_words))
        .withColumn("found", _shingles(col("passage"), shingle_words))
        .select(*DOCUMENT_KEY_COLUMNS, "item_id", "distance", spans)
    )


def _weighted_shingle_count(
    classes: Column, count_fn: Callable[[Column], Column] = F.size
) -> Column:
    return aggregate(
        classes, lit(0.0), lambda acc, c: acc + c["weight"] * count_fn(c["shingles"])
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)


def _hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("hashes")


def _shingles(words: Column, size: int) -> Column:
    def build_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(tokens) - size + 1, lit(1)))
        return transform(
            starts, lambda start: concat_ws(" ", F.slice(tokens, start, size))
        )

    return bind(words, build_shingles)
