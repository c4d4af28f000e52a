"""Encode batches of texts into token ids and sentence boundaries with ``tokenizers``."""

import re
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortlens.llm.arrays import as_numpy, sizes_to_offsets
from cohortlens.llm.words import Words

_SENTENCE_END = r"[.!?。！？][\"')\]]*"
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_STEM = re.compile("[a-zß-öø-ÿ]+")
_PROBE_TEXT = "  Some Words,\tÉlan.\n\nit's 12x... (so) straße unbelievably\r\nend "
_CACHE_BYTES = 24 * 1024**2


class EncodedTexts(NamedTuple):
    """Concatenated token ids, with the offsets of text boundaries and sentence ends."""

    ids: np.ndarray
    offsets: np.ndarray
    sentence_ends: np.ndarray


class TextEncoder:
    """Encoder that tokenizes each text in full. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> EncodedTexts:
        ids, sizes, ends = array("I"), [], []
        for text in as_numpy(texts):
            tokens = self._tokenizer.encode(text, add_special_tokens=False)
            char_ends = [
                m.end() for m in re.finditer(rf"{_SENTENCE_END}(?!\S)", text, re.ASCII)
            ]
            ends.append(
                len(ids)
                + np.searchsorted([pos for pos, _ in tokens.offsets], char_ends)
            )
            ids.extend(tokens.ids)
            sizes.append(len(tokens))
        return EncodedTexts(
            np.array(ids, np.uint32), sizes_to_offsets(sizes), np.concatenate(ends)
        )


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct word once, which is much faster than `TextEncoder`.

    Both produce the same ids if the tokenizer drops whitespace, is case-insensitive, and splits a
    trailing period or comma from its word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._ids = _WordTokenCache(self._tokenizer)

    def encode(self, texts: pa.StringArray) -> EncodedTexts:
        words = Words.of(texts)
        vocab = words.vocabulary
        is_plain = pc.match_substring_regex(vocab, _PLAIN_WORD)
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(vocab, ".,")), vocab)
        stems = stems.dictionary_encode()
        stem_ids = self._ids.of(stems.dictionary)
        punct_ids = pa.scalar(b"")
        for punct in ".,":
            has_punct = pc.and_(is_plain, pc.ends_with(vocab, punct))
            punct_ids = pc.if_else(has_punct, self._ids.encode(punct), punct_ids)
        word_ids = pc.binary_join_element_wise(
            stem_ids.take(stems.indices), punct_ids, b""
        )

        packed_ids = word_ids.take(words.codes)
        token_offsets = sizes_to_offsets(pc.binary_length(packed_ids).to_numpy()) // 4
        ids = np.frombuffer(
            packed_ids.buffers()[2] or b"", np.uint32, token_offsets[-1]
        )
        ends_sentence = as_numpy(pc.match_substring_regex(vocab, f"{_SENTENCE_END}$"))[
            words.codes
        ]
        return EncodedTexts(
            ids, token_offsets[words.offsets], token_offsets[1:][ends_sentence]
        )


def encoder_for(definition: str) -> TextEncoder:
    """Return a `WordEncoder` if it matches the tokenizer on a probe text, else a `TextEncoder`."""
    encoder = WordEncoder(definition)
    probe = pa.array([_PROBE_TEXT])
    ids_match = np.array_equal(
        encoder.encode(probe).ids, TextEncoder.encode(encoder, probe).ids
    )
    return encoder if ids_match else TextEncoder(definition)


class _WordTokenCache:
    """Lazily populated cache of the packed token ids for each word.

    Entries are stored in arrays, which use a fifth of the memory of a dict. The cache stops growing
    once it reaches `_CACHE_BYTES`; common words tend to be seen early, so they are cached by then.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._spelling = {}
        if tokenizer.pre_tokenizer and not any(
            token.content.isalpha() for token in added_tokens
        ):
            pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
            letters = filter(_STEM.fullmatch, map(chr, range(256)))
            self._spelling = {
                ord(letter): pre_tokenize(letter)[0][0] for letter in letters
            }
        self._known = pa.record_batch({"word": [""], "ids": [b""]})
        self._hashes = np.array([hash("")])
        self._rows = np.zeros(1, np.int32)

    def of(self, words: pa.StringArray) -> pa.BinaryArray:
        strings = as_numpy(words)
        hashes = np.fromiter(map(hash, strings), np.int64, len(strings))
        cached = self._known.take(
            self._rows[np.searchsorted(self._hashes, hashes, "right") - 1]
        )
        is_miss = pc.not_equal(cached["word"], words)
        misses = np.flatnonzero(as_numpy(is_miss))
        ids = pa.array(map(self.encode, strings[misses]), pa.binary())
        if self._known.nbytes < _CACHE_BYTES:
            self._remember(
                pa.record_batch({"word": words.take(misses), "ids": ids}),
                hashes[misses],
            )
        return pc.replace_with_mask(cached["ids"], is_miss, ids)

    def encode(self, word: str) -> bytes:
        if self._spelling and _STEM.fullmatch(word):
            # Normalisation and pre-tokenization only remap these letters; call the model directly.
            pre_tokenized = word if word.isascii() else word.translate(self._spelling)
            ids = [token.id for token in self._merge(pre_tokenized)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _remember(self, entries: pa.RecordBatch, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._rows = np.insert(self._rows, insert_positions, len(self._known) + order)
        self._known = pa.concat_batches([self._known, entries])
