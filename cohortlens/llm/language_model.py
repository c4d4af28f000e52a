"""A word trigram model trained on a whole corpus and stored in Elias-Fano tries.

Each text is ASCII-lowercased, split on ASCII whitespace, and terminated with an end token. The
model uses interpolated absolute discounting, backing off to add-one smoothed unigrams. A text's log
probability is its unigram score plus one term for each stored n-gram in it: the log of the ratio of
that n-gram's smoothed to backed-off probability, with the ratio scaled by its own backoff weight.
These terms are quantised, and because they are additive, n-grams can be sharded across many tries.

Every word has its own unigram count, and every word frequent enough to appear in a stored n-gram
has its own id. The most frequent ids are broadcast and the rest are looked up with a join. Words
below the minimum count share a rare-word class with out-of-vocabulary words, and are distinguished
by their unigram counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    xxhash64,
)

from cohortlens.execution import broadcast_if_small, create_work_dir
from cohortlens.llm.arrays import (
    to_byte_planes,
    from_byte_planes,
    list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    run_offsets,
    run_sums,
    stable_argsort,
)
from cohortlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    to_keyed_documents,
    materialize,
    materialize_result,
)
from cohortlens.llm.ngram_trie import WORD_BITS, WORD_MASK, NgramTrie
from cohortlens.llm.tasks import (
    Batches,
    Columns,
    document_columns,
    map_batches,
    map_texts,
    text_slices,
)
from cohortlens.llm.words import Words
from cohortlens.operators.joins import join_skewed
from cohortlens.sources.folders import Folder

DISCOUNT = 0.9
STEPS_PER_DECADE = 128

_BOUNDARY, _RARE, _FIRST_WORD = 1, 2, 3
_KEYS_PER_MERGE = 1_000_000
_SLICES_PER_MERGE = 8
_WORDS_PER_BUCKET = 200

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FrequentWords:
    """The size-limited vocabulary broadcast to every task. The arrays are indexed by word id."""

    words: pa.StringArray
    counts: np.ndarray
    probabilities: np.ndarray
    backoff: np.ndarray

    def ids(self, words: Words) -> np.ndarray:
        positions = pc.index_in(self.words, words.vocabulary).fill_null(-1).to_numpy()
        vocab_ids = np.full(len(words.vocabulary), _RARE)
        matched = np.flatnonzero(positions >= 0)
        vocab_ids[positions[matched]] = matched + _FIRST_WORD
        return vocab_ids.take(words.codes)

    @cached_property
    def terms(self) -> dict[str, np.ndarray]:
        """Each token's contribution to the per-document sums, indexed by word id."""
        not_rare = np.arange(len(self.counts)) != _RARE
        return {
            "known": not_rare & (self.counts > 0),
            "unigrams": np.log10(self.probabilities) * not_rare,
            "backoffs": np.log10(self.backoff),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its files remain in the shared work directory until the application ends."""

    train_tokens: int
    distinct_tokens: int
    frequent: Broadcast
    rare: DataFrame
    tries: str
    shards: int


def fit_language_model(
    docs: DataFrame,
    min_count: int = 2,
    frequent_words: int = 250_000,
    ngrams_per_shard: int = 1_500_000,
) -> LanguageModel:
    """Fit a trigram model on ``docs``, storing n-grams that occur at least ``min_count`` times.

    The probability mass of pruned n-grams goes to the backoff weights, so the model stays
    normalised. ``frequent_words`` limits the broadcast vocabulary, and ``ngrams_per_shard`` limits
    the memory needed to build a trie. Neither affects scores. Fitting fails if word ids exceed
    31 bits.

    Null text is treated as empty, and duplicate rows are all counted. A model fitted on an empty
    DataFrame has a single unknown token with probability 1.
    """
    if min_count < 1 or frequent_words < 0:
        raise ValueError(
            "Need a min_count of at least 1, and no negative number of frequent words"
        )
    spark, texts = docs.sparkSession, to_keyed_documents(docs).drop("doc")
    partial_counts = map_batches(
        texts.select("text"), _count_words, "word string, count long"
    )
    by_word = partial_counts.repartition("word").groupBy("word")
    vocabulary = materialize(by_word.agg(F.sum("count").alias("count")))
    n_docs = texts.count()
    n_tokens, n_distinct, min_frequent_count = n_docs, min(n_docs, 1), min_count
    n_rare_tokens = n_rare_words = 0
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    for count, n_words in sorted(
        vocabulary.groupBy("count").agg(F.count("*")).collect()
    )[::-1]:
        n_tokens, n_distinct = n_tokens + count * n_words, n_distinct + n_words
        if n_distinct - 1 > frequent_words:
            min_frequent_count = max(min_frequent_count, count + 1)
        if count < min_count:
            n_rare_tokens, n_rare_words = (
                n_rare_tokens + count * n_words,
                n_rare_words + n_words,
            )
    is_frequent, denominator = (
        col("count") >= min_frequent_count,
        n_tokens + n_distinct + 1,
    )
    frequent = _collect_frequent(
        vocabulary.filter(is_frequent), n_docs, n_rare_tokens, n_rare_words, denominator
    )

    trie_dir = Folder(spark, create_work_dir(spark, "tries")).uri
    rare = materialize(
        _assign_word_ids(vocabulary.filter(~is_frequent), frequent, min_count)
    )
    if not rare.filter(col("id") > WORD_MASK).isEmpty():
        raise ValueError(
            f"The ids of the recurring words do not fit in {WORD_BITS} bits"
        )
    tail_vocab = rare.filter(col("id") != _RARE)

    def count_ngrams() -> DataFrame:
        shared = spark.sparkContext.broadcast(frequent)
        tail_ids = tail_vocab.select("word", "id")
        encoded = materialize_result(
            spark,
            lambda: _encode_texts(texts, shared, tail_ids).select("text", "joined_ids"),
        )
        return _count_ngrams(encoded, n_tokens, min_count)

    n_shards = 1

    def store_ngrams() -> DataFrame:
        nonlocal n_shards
        ngrams = materialize_result(spark, count_ngrams)
        unigrams = materialize(_unigrams(frequent, tail_vocab, ngrams, denominator))
        n_shards = math.ceil(ngrams.count() / ngrams_per_shard) or 1
        _write_tries(ngrams, unigrams, len(frequent.counts), trie_dir, n_shards)
        return unigrams

    # The intermediate n-gram tables are deleted as soon as the tries are written.
    unigrams = materialize_result(spark, store_ngrams)
    frequent_broadcast = spark.sparkContext.broadcast(_with_backoff(frequent, unigrams))
    pruned = rare.filter(col("id") == _RARE).withColumn(
        "backoff", lit(None).cast("double")
    )
    rare = materialize(
        tail_vocab.join(unigrams.select("id", "backoff"), "id").unionByName(pruned)
    )
    return LanguageModel(
        n_tokens, n_distinct, frequent_broadcast, rare, trie_dir, n_shards
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, doc_key, n_tokens, n_known, base_score, score`` for every input row.

    ``score`` is the log10 probability of the whole text, ``base_score`` is its unigram-only score,
    and ``n_known`` is the number of its tokens seen in training. N-grams are shuffled to the tasks
    that memory-map their trie shard, so no executor needs the whole model.

    Null or empty text is scored as just the end token. Rows with null or duplicate ids are kept
    and scored independently. Other columns are ignored, and empty input gives an empty result.
    """
    texts = to_keyed_documents(docs).drop("doc")
    oov_score = -math.log10(model.train_tokens + model.distinct_tokens + 1)
    rare_backoff = float(model.frequent.value.backoff[_RARE])

    def score_words() -> DataFrame:
        aggs = (
            F.count("*").alias("seen"),
            F.sum(log10(col("count") + 1)).alias("gain"),
            F.sum(log10(col("backoff") / rare_backoff)).alias("own_backoffs"),
        )
        return _encode_texts(texts, model.frequent, model.rare, *aggs).select(
            *DOCUMENT_KEY_COLUMNS,
            "row",
            "text",
            "joined_ids",
            "n_tokens",
            expr("known + coalesce(seen, 0) AS n_known"),
            (expr("unigrams + coalesce(gain, 0)") + col("n_rare") * oov_score).alias(
                "base_score"
            ),
            expr("backoffs + coalesce(own_backoffs, 0) AS backoffs"),
        )

    def compute_scores() -> DataFrame:
        word_scores = materialize_result(docs.sparkSession, score_words)
        trie_terms = materialize(
            _trie_terms(word_scores.select("row", "text", "joined_ids"), model)
        )
        return word_scores.join(broadcast_if_small(trie_terms), "row").selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "n_tokens",
            "n_known",
            "base_score",
            f"base_score + backoffs + steps / {STEPS_PER_DECADE} AS score",
        )

    return materialize_result(docs.sparkSession, compute_scores)


def _tokenize(docs: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(docs["text"]))


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate word counts over several slices, which is much cheaper than row by row."""

    def count_slice(docs: pa.RecordBatch) -> tuple[pa.StringArray, np.ndarray]:
        words = _tokenize(docs)
        return words.vocabulary, np.bincount(words.codes)

    slice_counts = map(count_slice, text_slices(batches))
    while buffer := list(islice(slice_counts, _SLICES_PER_MERGE)):
        vocabularies, counts = zip(*buffer)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        totals = np.bincount(merged.indices.to_numpy(), np.concatenate(counts))
        yield {"word": merged.dictionary, "count": totals.astype(np.int64)}


def _collect_frequent(
    words: DataFrame,
    n_docs: int,
    n_rare_tokens: int,
    n_rare_words: int,
    denominator: int,
) -> FrequentWords:
    table = words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    counts = np.concatenate([[0, n_docs, n_rare_tokens], table["count"].to_numpy()])
    pseudocounts = np.ones(len(counts))
    pseudocounts[_RARE] += n_rare_words
    probabilities = (counts + pseudocounts) / denominator
    backoff = np.ones(len(counts))
    return FrequentWords(table["word"].combine_chunks(), counts, probabilities, backoff)


def _assign_word_ids(
    words: DataFrame, frequent: FrequentWords, min_count: int
) -> DataFrame:
    """Add an ``id`` after the frequent-word range, interleaving hash buckets to limit gaps."""
    recurring = words.filter(col("count") >= min_count)
    n_buckets = recurring.count() // _WORDS_PER_BUCKET + 1
    rank = (
        row_number().over(Window.partitionBy("bucket").orderBy("word")).cast("long") - 1
    )
    return (
        recurring.withColumn("bucket", pmod(xxhash64("word"), lit(n_buckets)))
        .withColumn("id", rank * n_buckets + col("bucket") + len(frequent.counts))
        .drop("bucket")
        .unionByName(
            words.filter(col("count") < min_count).withColumn("id", lit(_RARE))
        )
    )


def _encode_texts(
    texts: DataFrame, frequent: Broadcast, tail_vocab: DataFrame, *aggs: Column
) -> DataFrame:
    """Add a ``row`` id and encode ``text`` as 32-bit word ids using `to_byte_planes`.

    Words missing from ``frequent`` are encoded as the rare class. Those with an id in
    ``tail_vocab`` are listed in ``joined_ids`` with their position among the row's rare words.
    ``aggs`` aggregate the ``tail_vocab`` rows matching a text's words, and are null if none match.
    """
    schema = (
        "doc_id long, doc_key long, text binary, n_tokens long, known long, unigrams double, "
        "backoffs double, n_rare long, rare array<string>"
    )
    tokenized = map_texts(texts, partial(_score_frequent, frequent), schema)
    encoded = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    rare = encoded.select("row", posexplode("rare").alias("place", "word"))
    packed_id = expr(f"shiftleft(bigint(place), {WORD_BITS}) | nullif(id, {_RARE})")
    # The join spreads a text's words across partitions, so map-side aggregation would not help.
    by_row = (
        join_skewed(rare, tail_vocab, ["word"], hashed=True)
        .repartition("row")
        .groupBy("row")
    )
    matches = materialize(
        by_row.agg(collect_list(packed_id).alias("joined_ids"), *aggs)
    )
    joined = encoded.join(broadcast_if_small(matches), "row", "left")
    return joined.withColumn("joined_ids", coalesce("joined_ids", array()))


def _trigrams(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's packed (previous, current) ids, next id (or 0), and document index."""
    ids = from_byte_planes(docs["text"], 1)[0]
    sizes = pc.binary_length(docs["text"]).to_numpy() // ids.itemsize
    starts = sizes_to_offsets(sizes)[:-1]
    rare = np.flatnonzero(ids == _RARE)
    joined_ids = docs["joined_ids"].flatten().to_numpy()
    offset = np.repeat(
        np.searchsorted(rare, starts), docs["joined_ids"].value_lengths().to_numpy()
    )
    ids[rare[offset + (joined_ids >> WORD_BITS)]] = joined_ids & WORD_MASK

    first = np.insert(ids, starts, _BOUNDARY)
    second = np.roll(first, -1)
    third = np.where(second == _BOUNDARY, 0, np.roll(second, -1))
    return (
        (first.astype(np.int64) << WORD_BITS) | second,
        third,
        sizes_to_run_ids(sizes + 1),
    )


def _hash(values: np.ndarray) -> np.ndarray:
    """Hash row ids or n-gram prefixes for partitioning.

    N-grams are hashed on their first two words to avoid skew from common words.
    """
    return (mix64(mix64(values)) >> np.uint64(33)).view(np.int64)


def _unpack_trigram_ids(pairs: np.ndarray, thirds: np.ndarray) -> np.ndarray:
    return np.array([pairs >> WORD_BITS, pairs & WORD_MASK, thirds], np.int32)


def _pack_pairs(ids: np.ndarray) -> np.ndarray:
    return np.left_shift(ids[0], WORD_BITS, dtype=np.int64) | ids[1]


def _count_ngrams(encoded: DataFrame, n_tokens: int, min_count: int) -> DataFrame:
    """Return ``pair, third, count, pair_hash`` per n-gram to store. ``third`` is 0 for bigrams."""
    n_buckets = n_tokens // _KEYS_PER_MERGE + 1

    def count_slice(docs: pa.RecordBatch) -> Columns:
        pairs, thirds, _ = _trigrams(docs)
        ids, counts = _sum_counts(_unpack_trigram_ids(pairs, thirds))
        part = _hash(_pack_pairs(ids)) % n_buckets
        order = _stable_order(part)
        offsets = run_offsets(part[order])
        trigrams = to_byte_planes(
            offsets, *(values.take(order) for values in (*ids, counts))
        )
        return {"part": part[order[offsets[:-1]]], "trigrams": trigrams}

    def prune_ngrams(
        pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray
    ) -> Columns:
        pairs, thirds, counts = (
            values[counts >= min_count] for values in (pairs, thirds, counts)
        )
        return {
            "pair": pairs,
            "third": thirds,
            "count": counts,
            "pair_hash": _hash(pairs),
        }

    def merge_buckets(batches: Batches) -> Iterator[Columns]:
        for _, bucket_batches in _iter_parts(batches):
            ids, counts = _merge_counts(bucket_batches)
            pairs, thirds = _pack_pairs(ids), ids[2]
            offsets = run_offsets(pairs)
            is_trigram = thirds > 0
            bigrams = pairs[offsets[:-1]]
            yield prune_ngrams(
                bigrams, np.zeros(len(bigrams), np.int32), run_sums(counts, offsets)
            )
            yield prune_ngrams(
                pairs[is_trigram], thirds[is_trigram], counts[is_trigram]
            )

    partials = _repartition_and_sort(
        map_texts(encoded, count_slice, "part int, trigrams binary")
    )
    return map_batches(
        partials, merge_buckets, "pair long, third int, count long, pair_hash int"
    )


def _sum_counts(ids: np.ndarray, counts: np.ndarray | None = None) -> NgramCounts:
    """Return sorted distinct trigrams with their summed ``counts`` (by default, 1 per entry)."""
    order = stable_argsort(*ids)
    ids = ids.take(order, axis=1)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (ids[:, 1:] != ids[:, :-1]).any(axis=0)
    offsets = np.flatnonzero(is_boundary)
    totals = (
        np.diff(offsets) if counts is None else run_sums(counts.take(order), offsets)
    )
    return ids.take(offsets[:-1], axis=1), totals


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> NgramCounts:
    def merge(partials: list[NgramCounts]) -> NgramCounts:
        return _sum_counts(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*partials))
        )

    buffer, n_pending = [], 0
    for batch in batches:
        values = from_byte_planes(batch["trigrams"], 4)
        buffer.append((values[:3], values[3]))
        n_pending += values.shape[1]
        if n_pending > 2 * _KEYS_PER_MERGE:
            buffer, n_pending = [merge(buffer)], 0
    return merge(buffer)


def _unigrams(
    frequent: FrequentWords, tail_vocab: DataFrame, ngrams: DataFrame, denominator: int
) -> DataFrame:
    """Return each id's ``total``, ``probability``, and ``backoff`` given its stored bigrams."""
    columns = [np.arange(len(frequent.counts)), frequent.counts, frequent.probabilities]
    head = ngrams.sparkSession.createDataFrame(
        pa.table(columns, ["id", "total", "probability"])
    )
    words = head.union(
        tail_vocab.select("id", "count", (col("count") + 1) / denominator)
    )
    by_context = ngrams.filter("third = 0").groupBy(
        shiftright("pair", WORD_BITS).alias("id")
    )
    discounted_counts = by_context.agg(
        (F.sum("count") - DISCOUNT * F.count("*")).alias("taken")
    )
    backoff = expr("1 - coalesce(try_divide(taken, total), 0)")
    return (
        words.join(discounted_counts, "id", "left")
        .withColumn("backoff", backoff)
        .drop("taken")
    )


def _with_backoff(frequent: FrequentWords, unigrams: DataFrame) -> FrequentWords:
    weights = unigrams.filter(col("id") < len(frequent.counts)).select("id", "backoff")
    return replace(
        frequent, backoff=weights.toArrow().sort_by("id")["backoff"].to_numpy()
    )


def _smoothed_bigrams(
    bigrams: DataFrame, unigrams: DataFrame, frequent_ids: int
) -> DataFrame:
    """Add each bigram's probability (``shorter``) and its ratio to the backoff estimate (``gain``).

    Most bigrams consist of two frequent words. These use a broadcast join to avoid a shuffle.
    """
    first = shiftright("pair", WORD_BITS)
    second = expr(f"pair & {WORD_MASK}")
    contexts = unigrams.drop("probability")
    words = unigrams.select("id", "probability")
    both_frequent = greatest(first, second) < frequent_ids
    frequent_bigrams = bigrams.filter(both_frequent)
    tail_bigrams = bigrams.filter(~both_frequent)
    for word_id, lookup in ((first, contexts), (second, words)):
        frequent_lookup = lookup.filter(col("id") < frequent_ids).hint("broadcast")
        frequent_bigrams = frequent_bigrams.withColumn("id", word_id).join(
            frequent_lookup, "id"
        )
    tail_bigrams = materialize(
        join_skewed(tail_bigrams.withColumn("id", first), contexts, ["id"])
    )
    return (
        frequent_bigrams.unionByName(
            join_skewed(tail_bigrams.withColumn("id", second), words, ["id"])
        )
        .withColumn("backed_off", expr("backoff * probability"))
        .withColumn(
            "shorter", (col("count") - DISCOUNT) / col("total") + col("backed_off")
        )
        .selectExpr(*bigrams.columns, "shorter", "shorter / backed_off AS gain")
    )


def _write_tries(
    ngrams: DataFrame,
    unigrams: DataFrame,
    frequent_ids: int,
    trie_dir: str,
    n_shards: int,
) -> None:
    columns = ["pair", "third", "count", "shorter", "gain"]

    def write_shards(batches: Batches) -> Iterator[Columns]:
        for shard, shard_batches in _iter_parts(batches):
            table = pa.Table.from_batches(shard_batches).select(columns)
            pairs, thirds, *statistics = (
                column.to_numpy() for column in table.drop_null()
            )
            ids = _unpack_trigram_ids(pairs, thirds)
            order = stable_argsort(*ids)
            ids, *statistics = (
                values.take(order, axis=-1) for values in (ids, *statistics)
            )
            steps = np.rint(_log_terms(ids[2] > 0, *statistics) * STEPS_PER_DECADE)
            encoded = NgramTrie.encode(ids, steps.astype(np.int64))
            NgramTrie.save(encoded, f"{trie_dir}/{shard}.trie")
            yield {"part": [shard]}

    # Replace the hash with the shard number, which takes far less space in tables and shuffles.
    ngrams = ngrams.selectExpr(
        "pair", "third", "count", f"pair_hash % {n_shards} AS part"
    )
    smooth_bigrams = partial(
        _smoothed_bigrams, ngrams.filter("third = 0"), unigrams, frequent_ids
    )
    bigrams = materialize_result(ngrams.sparkSession, smooth_bigrams)
    suffix = expr(f"shiftleft(pair & {WORD_MASK}, {WORD_BITS}) | third")
    trigrams = ngrams.filter("third > 0").withColumns(
        {"suffix": suffix, "gain": lit(1.0)}
    )
    suffixes = bigrams.selectExpr("pair AS suffix", "shorter")
    # A bigram's count is an upper bound on the number of trigrams that end with it.
    key_sizes = bigrams.selectExpr("pair AS suffix", "count")
    entries = (
        join_skewed(trigrams, suffixes, ["suffix"], hashed=True, sizes=key_sizes)
        .drop("suffix")
        .unionByName(bigrams)
        .select("part", *columns)
    )
    # Add a null placeholder row per shard so that empty shards still get a file.
    placeholders = ngrams.sparkSession.range(n_shards).selectExpr("int(id) AS part")
    entries = entries.unionByName(placeholders, allowMissingColumns=True)
    materialize(map_batches(_repartition_and_sort(entries), write_shards, "part int"))


def _log_terms(
    is_trigram: np.ndarray,
    counts: np.ndarray,
    bigram_probs: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Compute each n-gram's log10 term. Input must be sorted, so trigrams follow their bigram.

    ``bigram_probs`` holds the bigram probability of the last two words. For bigrams, ``gains``
    holds the ratio of that probability to the backoff estimate.
    """
    context = (np.cumsum(~is_trigram) - 1)[is_trigram]
    pair_counts = counts[~is_trigram]
    discounted_probs = (counts[is_trigram] - DISCOUNT) / pair_counts[context]
    backoff = 1 - np.bincount(context, discounted_probs, len(pair_counts))

    ratios = np.empty(len(counts))
    ratios[~is_trigram] = gains[~is_trigram] * backoff
    ratios[is_trigram] = 1 + discounted_probs / (
        backoff[context] * bigram_probs[is_trigram]
    )
    return np.log10(ratios)


def _score_frequent(shared: Broadcast, docs: pa.RecordBatch) -> Columns:
    """Encode and score each text with the broadcast vocabulary, and list its unmatched words."""
    frequent, words = shared.value, _tokenize(docs)
    ids = frequent.ids(words)
    is_rare = ids == _RARE
    tokens = np.insert(ids, words.offsets[1:], _BOUNDARY)
    starts = sizes_to_offsets(words.sizes + 1)[:-1]
    rare_words = words.vocabulary.take(words.codes[is_rare])
    rare_offsets = np.flatnonzero(is_rare).searchsorted(words.offsets)
    return {
        **document_columns(docs),
        "text": to_byte_planes(words.offsets, ids),
        "n_tokens": words.sizes + 1,
        **{
            name: np.add.reduceat(term.take(tokens), starts)
            for name, term in frequent.terms.items()
        },
        "n_rare": np.diff(rare_offsets),
        "rare": list_array(rare_offsets, rare_words),
    }


def _trie_terms(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the quantised terms of each row's stored n-grams into ``steps``.

    Lookup requests and results are shuffled as arrays, one row per batch and partition key. The key
    depends only on the n-gram and the materialized row id, so task retries send the same data to
    each partition.
    """
    trie_dir, n_shards = model.tries, model.shards
    n_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Any task can memory-map any trie, so salt the key to keep hot shards from causing stragglers.
    n_salts = max(16, 4 * n_partitions // n_shards)

    def build_requests(docs: pa.RecordBatch) -> Columns:
        (pairs, thirds, doc_idx), row_ids = _trigrams(docs), docs["row"].to_numpy()
        part = _hash(pairs) % n_shards * n_salts + (_hash(row_ids) % n_salts)[doc_idx]
        order = _stable_order(part)
        part, doc_idx = part[order], doc_idx[order]
        offsets = run_offsets(part * len(docs) + doc_idx)
        part_offsets = run_offsets(part)
        return {
            **_group_into_arrays(
                part[offsets[:-1]],
                row=row_ids[doc_idx[offsets[:-1]]],
                sizes=np.diff(offsets),
            ),
            "trigrams": to_byte_planes(
                part_offsets,
                *_unpack_trigram_ids(pairs.take(order), thirds.take(order)),
            ),
        }

    def look_up(batches: Batches) -> Iterator[Columns]:
        for part, part_batches in _iter_parts(batches):
            trie = NgramTrie.open(f"{trie_dir}/{part // n_salts}.trie")
            for batch in part_batches:
                row_ids, sizes = _flatten_columns(batch, "row", "sizes")
                ids = from_byte_planes(batch["trigrams"], 3)
                chunks = np.array_split(
                    ids, 2 * ids.shape[1] // _KEYS_PER_MERGE + 1, axis=1
                )
                terms = np.concatenate([trie.path_sums(chunk) for chunk in chunks])
                output_part = _hash(row_ids) % (4 * n_partitions)
                yield _group_into_arrays(
                    output_part,
                    row=row_ids,
                    steps=run_sums(terms, sizes_to_offsets(sizes)),
                )

    def sum_steps(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            table = pa.table({name: batch[name].flatten() for name in ("row", "steps")})
            sums = table.group_by("row", use_threads=False).aggregate(
                [("steps", "sum")]
            )
            for output_batch in sums.to_batches():
                yield {"row": output_batch["row"], "steps": output_batch["steps_sum"]}

    key_schema = "part long, row array<long>"
    requests = map_texts(
        encoded, build_requests, f"{key_schema}, sizes array<long>, trigrams binary"
    )
    results = map_batches(
        _repartition_and_sort(requests), look_up, f"{key_schema}, steps array<long>"
    )
    partial_sums = map_batches(
        _repartition_and_sort(results), sum_steps, "row long, steps long"
    )
    return partial_sums.groupBy("row").agg(F.sum("steps").alias("steps"))


def _flatten_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].flatten().to_numpy() for name in names]


def _stable_order(part: np.ndarray) -> np.ndarray:
    return np.argsort(part.astype(np.min_scalar_type(part.max())), kind="stable")


def _group_into_arrays(part: np.ndarray, **columns: np.ndarray | pa.Array) -> Columns:
    """Group by ``part`` and collect each column's values into an array."""
    order = _stable_order(part)
    offsets = run_offsets(part[order])
    arrays = {
        name: list_array(offsets, values.take(order))
        for name, values in columns.items()
    }
    return {"part": part[order[offsets[:-1]]], **arrays}


def _repartition_and_sort(df: DataFrame) -> DataFrame:
    return df.repartition("part").sortWithinPartitions("part")


def _iter_parts(batches: Batches) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches by ``part``. The rows must already be sorted by that column."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            offsets = run_offsets(parts := batch["part"].to_numpy())
            for start, stop in zip(offsets, offsets[1:]):
                yield int(parts[start]), batch[start:stop]

    return (
        (part, map(itemgetter(1), group))
        for part, group in groupby(split_batches(), itemgetter(0))
    )
