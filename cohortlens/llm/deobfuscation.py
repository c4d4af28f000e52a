"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

Each character of a potentially obfuscated token has a few candidates: itself, a lookalike letter, a
word break, or deletion. These form a lattice. Viterbi decoding finds the most likely path under the
channel log odds below and a character language model trained on the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.llm.arrays import (
    as_numpy,
    list_array,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
)
from cohortlens.llm.frames import to_keyed_documents
from cohortlens.llm.tasks import Batches, Columns, map_batches, text_slices
from cohortlens.llm.words import Words

# Maps each digit or symbol to the letters it may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
SEPARATORS = " ._-*~"
PUNCTUATION = ".,;:?\"'()[]"

# Channel model: natural log odds for each candidate type.
_LETTER_LOG_ODDS = -2.0
_BREAK_LOG_ODDS = -4.0
_SEPARATOR_LOG_ODDS = -1.0
_DROP_DOUBLE_LOG_ODDS = -7.0
_DROP_ELONGATION_LOG_ODDS = -0.5

# The language model's alphabet is a word break, a-z, and five buckets for all other letters.
_ORDER, _SYMBOLS = 4, 32
_NOTHING, _BREAK, _END = 0, ord(" "), ord("\n")
_MAX_CANDIDATES = 4
_LATTICE_CHARS, _LATTICES_AT_ONCE = 64, 8192
_MIN_SPACED_LETTERS = 3
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL\PL", r"\PL\pL", *(2 * letter for letter in string.ascii_lowercase)]
)


class CharacterModel:
    """A character 4-gram model of words with Witten-Bell smoothing. Its size is fixed at 4 MB."""

    def __init__(self, counts: np.ndarray):
        probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
            num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            total = ngram_counts.sum(axis=-1, keepdims=True)
            probabilities = (ngram_counts + num_types * probabilities) / (
                total + num_types
            )
        self._log_probability = np.log(probabilities).astype(np.float32).ravel()

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model on the purely alphabetic words in ``docs``."""
        partial_counts = map_batches(
            to_keyed_documents(docs).select("text"),
            _count_grams,
            "gram int, count long",
        )
        ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
        return cls(np.bincount(ngrams.to_numpy(), totals.to_numpy(), _SYMBOLS**_ORDER))

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the most likely deobfuscated texts, lowercased and without punctuation.

        Unambiguous tokens skip the decoder. Very long tokens are decoded in consecutive chunks.
        """
        words = _join_spaced_letters(_normalize_words(texts))
        is_ambiguous = pc.match_substring_regex(words.vocabulary, _OBFUSCATION_PATTERN)
        tokens = words.vocabulary.filter(is_ambiguous)
        chunks = [
            token[start : start + _LATTICE_CHARS]
            for token in as_numpy(tokens)
            for start in range(0, len(token), _LATTICE_CHARS)
        ]
        decoded = []
        for start in range(0, len(chunks), _LATTICES_AT_ONCE):
            decoded += self.decode(chunks[start : start + _LATTICES_AT_ONCE])
        chunk_offsets = sizes_to_offsets(
            -(-pc.utf8_length(tokens).to_numpy() // _LATTICE_CHARS)
        )
        restored = pc.binary_join(
            list_array(chunk_offsets, pa.array(decoded, pa.string())), ""
        )
        vocabulary = pc.replace_with_mask(
            words.vocabulary, is_ambiguous, pc.utf8_trim(restored, " ")
        )
        return replace(words, vocabulary=vocabulary).texts()

    def decode(self, tokens: list[str]) -> list[str]:
        """Run Viterbi decoding on each token's lattice, vectorized across tokens."""
        emissions, log_odds = build_lattice("\n".join([*tokens, ""]))
        lengths = np.array([len(token) + 1 for token in tokens])
        starts = sizes_to_offsets(lengths)[:-1]

        token_idx = np.arange(len(tokens))
        state = np.zeros_like(token_idx)
        score = np.zeros(len(tokens))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[token_idx] > step)
            prev_idx, candidate = np.nonzero(
                log_odds[starts[token_idx[active]] + step] > -np.inf
            )
            prev_idx = active[prev_idx]
            token_idx, position = (
                token_idx[prev_idx],
                starts[token_idx[prev_idx]] + step,
            )
            emitted, state, log_prob = self.advance(
                state[prev_idx], emissions[position, candidate]
            )
            score = score[prev_idx] + log_odds[position, candidate] + log_prob
            state_key = token_idx * _SYMBOLS ** (_ORDER - 1) + state
            order = np.lexsort((-score, state_key))
            best = order[run_offsets(state_key[order])[:-1]]
            token_idx = token_idx[best]
            state = state[best]
            score = score[best]
            backpointers.append((token_idx, prev_idx[best], emitted[best]))

        output = np.zeros(len(emissions), "<u4")
        path = np.empty(0, np.int64)
        for step, (token_idx, prev_idx, emitted) in reversed(
            list(enumerate(backpointers))
        ):
            path = np.concatenate([path, np.flatnonzero(emitted == _END)])
            output[starts[token_idx[path]] + step], path = emitted[path], prev_idx[path]
        return output[output != _NOTHING].tobytes().decode("utf-32-le").split("\n")[:-1]

    def advance(self, state: np.ndarray, emitted: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the emission, next state and log probability. Repeated breaks emit nothing."""
        symbol = _symbols(emitted)
        ngram = state * _SYMBOLS + symbol
        is_epsilon = (emitted == _NOTHING) | (ngram == 0)
        next_state = np.where(symbol == 0, 0, ngram % _SYMBOLS ** (_ORDER - 1))
        return (
            np.where(is_epsilon & (emitted != _END), _NOTHING, emitted),
            np.where(is_epsilon, state, next_state),
            np.where(is_epsilon, 0, self._log_probability[ngram]),
        )


def build_lattice(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate code points and their log odds for each character.

    The first candidate is always deletion. Impossible candidates have log odds of ``-inf``.
    """
    code_points = _code_points(text)
    distinct, inverse = np.unique(code_points, return_inverse=True)
    emissions = np.zeros((len(distinct), _MAX_CANDIDATES), np.int32)
    log_odds = np.full(emissions.shape, -np.inf, np.float32)
    for i, char in enumerate(map(chr, distinct)):
        candidates = {_NOTHING: -np.inf} | _char_candidates(char)
        emissions[i, : len(candidates)], log_odds[i, : len(candidates)] = zip(
            *candidates.items()
        )
    emissions = emissions[inverse]
    log_odds = log_odds[inverse]
    offsets = run_offsets(code_points)
    num_repeats = np.diff(offsets) - 1
    repeat_idx = concat_ranges(offsets[:-1] + 1, num_repeats)
    drop_log_odds = np.repeat(
        np.where(num_repeats == 1, _DROP_DOUBLE_LOG_ODDS, _DROP_ELONGATION_LOG_ODDS),
        num_repeats,
    )
    log_odds[repeat_idx, 0] = np.maximum(log_odds[repeat_idx, 0], drop_log_odds)
    return emissions, log_odds


def _char_candidates(char: str) -> dict[int, float]:
    if char.isalpha() or ord(char) == _END:
        return {ord(char): 0.0}
    if char in SEPARATORS:
        return dict.fromkeys((_NOTHING, _BREAK), _SEPARATOR_LOG_ODDS)
    return {_BREAK: _BREAK_LOG_ODDS} | dict.fromkeys(
        map(ord, LOOKALIKES.get(char, "")), _LETTER_LOG_ODDS
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _symbols(code_points: np.ndarray) -> np.ndarray:
    return np.where(
        code_points > ord("z"),
        27 + code_points % 5,
        np.maximum(code_points - ord("a") + 1, 0),
    )


def _normalize_words(texts: pa.StringArray) -> Words:
    words = Words.of(texts)
    return replace(
        words, vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION)
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of single characters into one token so the decoder can drop its spaces."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    offsets = run_offsets(np.where(is_single_char, sizes_to_run_ids(words.sizes), -1))
    is_spaced = is_single_char[offsets[:-1]] & (np.diff(offsets) >= _MIN_SPACED_LETTERS)
    starts = offsets[:-1][is_spaced]
    sizes = np.diff(offsets)[is_spaced]
    runs = Words(
        sizes_to_offsets(sizes),
        words.codes[concat_ranges(starts, sizes)],
        words.vocabulary,
    )
    codes = words.codes.copy()
    keep_mask = np.ones(len(is_single_char), bool)
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, sizes - 1)] = False
    vocabulary = pa.concat_arrays([words.vocabulary, runs.texts()])
    return Words(
        sizes_to_offsets(keep_mask)[words.offsets], codes[keep_mask], vocabulary
    )


def _count_grams(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(_SYMBOLS**_ORDER)
    padding = " " * (_ORDER - 1)
    for docs in text_slices(batches):
        words = _normalize_words(docs["text"])
        is_alpha = pc.utf8_is_alpha(words.vocabulary)
        alpha_words = words.vocabulary.filter(is_alpha)
        symbols = _symbols(_code_points(padding.join(["", *as_numpy(alpha_words), ""])))
        num_ngrams = len(symbols) - len(padding)
        ngrams = np.zeros(num_ngrams, np.int32)
        for shift in range(_ORDER):
            ngrams = ngrams * _SYMBOLS + symbols[shift : shift + num_ngrams]
        padded_lengths = pc.utf8_length(alpha_words).to_numpy() + len(padding)
        weights = np.repeat(
            np.bincount(words.codes)[as_numpy(is_alpha)], padded_lengths
        )
        # Count only the first break after each word; the rest are padding.
        counts += np.bincount(ngrams, weights * (ngrams % _SYMBOLS**2 > 0), len(counts))
    observed = np.flatnonzero(counts)
    yield {"gram": observed, "count": counts[observed].astype(np.int64)}
