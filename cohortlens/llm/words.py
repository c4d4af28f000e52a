"""Whitespace tokenization of text batches into dictionary-encoded arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.arrays import list_array, sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_nonempty.all() else tokens.filter(is_nonempty)
        ).dictionary_encode()
        offsets = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> pa.StringArray:
        """Rebuild each text by joining its words with single spaces."""
        return pc.binary_join(
            list_array(self.offsets, self.vocabulary.take(self.codes)), " "
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words for each range of ``codes``. Ranges must be non-empty."""
        if not len(starts):
            return iter(())
        padded_tokens = pc.binary_join_element_wise(self.vocabulary, "", " ").take(
            self.codes
        )
        byte_offsets = sizes_to_offsets(pc.binary_length(padded_tokens).to_numpy())
        data = padded_tokens.buffers()[2].to_pybytes()
        slices = map(
            slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[stops] - 1)
        )
        return map(data.__getitem__, slices)
