"""Test the array-based data structures against brute-force implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.arrays import (
    to_byte_planes,
    from_byte_planes,
    sizes_to_offsets,
    stable_argsort,
)
from cohortlens.llm.bit_planes import find_hamming_pairs
from cohortlens.llm.fm_index import FMIndex, WaveletTree
from cohortlens.llm.ngram_trie import WORD_BITS, NgramTrie
from cohortlens.llm.succinct import BitVector, EliasFano, PackedInts

no_deadline = settings(deadline=None, derandomize=True, database=None)
strings = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=12), max_size=5)


def integers(values) -> np.ndarray:
    return np.array(list(values), np.int64)


@no_deadline
@given(st.integers(0, 500), st.floats(0, 1), st.integers(0, 99))
def test_bit_vector_select(size, density, seed):
    bits = np.random.default_rng(seed).random(size) < density
    vector = BitVector(BitVector.encode(bits))
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert (
            vector.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@no_deadline
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_integers_round_trip(values):
    packed = PackedInts(PackedInts.encode(integers(values)))
    assert packed[np.arange(len(values))].tolist() == values


@no_deadline
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 10**9)),
    st.lists(st.integers(0, 2 * 10**9)),
)
def test_elias_fano_access_and_successor(values, extra_targets):
    values = sorted(values)
    sequence = EliasFano(EliasFano.encode(integers(values)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = integers([*values, *(value + 1 for value in values), *extra_targets])
    indices, is_exact_match = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_trie_is_compact_and_supports_memory_mapped_lookups(tmp_path):
    rng = np.random.default_rng(1)

    def random_ngrams(count):
        first, second, third = rng.integers([1, 0, 0], 60, (count, 3)).T
        return np.stack([first, second, third * (second > 0)])

    ngrams = np.unique(random_ngrams(40_000), axis=1)
    values = rng.integers(-100, 100, ngrams.shape[1])
    NgramTrie.save(NgramTrie.encode(ngrams, values), (tmp_path / "one.trie").as_uri())
    assert (tmp_path / "one.trie").stat().st_size < 2.5 * len(values)

    ngram_values = dict(zip(zip(*ngrams.tolist()), values.tolist()))
    queries = random_ngrams(5000)
    expected = [
        sum(ngram_values.get(prefix, 0) for prefix in {(a, 0, 0), (a, b, 0), (a, b, c)})
        for a, b, c in queries.T.tolist()
    ]
    assert (
        NgramTrie.open((tmp_path / "one.trie").as_uri()).path_sums(queries).tolist()
        == expected
    )


def test_trie_distinguishes_large_word_ids():
    ids = [1, 2**21 + 1, 2**WORD_BITS - 1]
    ngrams = np.array([(a, b, c) for a in ids for b in ids for c in ids]).T
    trie = NgramTrie(NgramTrie.encode(ngrams, np.arange(27)))
    assert trie.path_sums(ngrams).tolist() == list(range(27))


@no_deadline
@given(st.integers(0, 300), st.integers(2, 700), st.integers(0, 99))
def test_wavelet_ranks(size, alphabet_size, seed):
    rng = np.random.default_rng(seed)
    sequence = rng.integers(alphabet_size, size=size)
    symbols, positions = rng.integers([alphabet_size, size + 1], size=(50, 2)).T
    expected = [
        sum(sequence < s) + sum(sequence[:p] == s) for s, p in zip(symbols, positions)
    ]
    assert (
        WaveletTree(sequence, alphabet_size).sorted_rank(symbols, positions).tolist()
        == expected
    )


@no_deadline
@given(strings, strings, st.integers(1, 5))
def test_backward_search_finds_each_indexed_window_once(corpus, queries, min_length):
    def flatten(texts):
        return integers(sum(texts, [])), sizes_to_offsets(integers(map(len, texts)))

    substrings = {
        tuple(text[a:b])
        for text in corpus
        for a, b in combinations(range(len(text) + 1), 2)
    }
    symbols, offsets = flatten(queries)
    expected = [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - min_length + 1)
        if tuple(symbols[pos : pos + min_length]) in substrings
    ]
    matches = list(
        zip(*FMIndex(*flatten(corpus), 3).long_matches(symbols, offsets, min_length))
    )
    assert all(tuple(symbols[a:b]) in substrings for a, b in matches)
    assert (
        sorted(pos for a, b in matches for pos in range(a, b - min_length + 1))
        == expected
    )


@no_deadline
@given(
    st.lists(st.integers(1, 90), min_size=1, max_size=3),
    st.integers(0, 9),
    st.integers(0, 99),
)
def test_bit_planes_find_pairs_within_hamming_radius(sizes, radius, seed):
    flips = np.random.default_rng(seed).random((sum(sizes), 64)) < 0.04
    fingerprints = np.packbits(flips).view(np.int64) ^ -0x1234_5678_9ABC
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = [
        (i, j) for i, j in np.argwhere(distances <= radius) if i < j < bucket_ends[i]
    ]
    assert (
        sorted(zip(*find_hamming_pairs(fingerprints, bucket_ends, radius))) == expected
    )


@no_deadline
@given(st.integers(0, 500), st.floats(0, 1), st.integers(0, 99))
def test_bit_vector_select_with_batches_below_scan_threshold(size, density, seed):
    bits = np.random.default_rng(seed).random(size) < density
    vector = BitVector(BitVector.encode(bits))
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        for ranks in np.array_split(np.arange(len(positions)), len(positions) // 3 + 1):
            assert vector.select(bit, ranks).tolist() == positions[ranks].tolist()


@no_deadline
@given(st.integers(0, 300), st.lists(st.integers(0, 60), min_size=1, max_size=4))
def test_argsort_is_stable_for_any_key_width(size, shifts):
    rng = np.random.default_rng(size)
    keys = [rng.integers(4, size=size) << shift for shift in shifts]
    assert stable_argsort(*keys).tolist() == np.lexsort(keys[::-1]).tolist()


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2**31 - 1), min_size=1), min_size=1))
def test_byte_planes_round_trip(runs):
    values = integers(value for run in runs for value in run)
    packed = to_byte_planes(sizes_to_offsets(list(map(len, runs))), values, values // 3)
    assert len(packed) == len(runs)
    assert np.array_equal(from_byte_planes(pa.array(packed), 2), [values, values // 3])
