"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini, 2017).

Each n-gram is a column of word ids in a three-row array, padded with trailing zeros. Ids start at 1
and fit in `WORD_BITS`. Each trie level stores three sequences. *Pointers* are the start offsets of
each parent's children. *Words* are made monotonic by offsetting each id by the last value before
its sibling group. *Values* are small integers.
"""

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cohortlens.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    run_offsets,
    stable_argsort,
)
from cohortlens.llm.succinct import EliasFano, PackedInts, pack_arrays, unbundle

WORD_BITS = 31
WORD_MASK = 2**WORD_BITS - 1


class NgramTrie:
    def __init__(self, encoded: np.ndarray):
        self._levels = [
            (EliasFano(pointers), EliasFano(words), PackedInts(values))
            for pointers, words, values in map(unbundle, unbundle(encoded))
        ]

    @staticmethod
    def encode(ngrams: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Encode distinct n-grams sorted in ascending order. Unlisted prefixes get the value 0."""
        levels = []
        parents = np.zeros(len(values), np.int64)
        parent_count = 1
        for depth, ids in enumerate(ngrams):
            active_indices = np.flatnonzero(ids)
            prefixes = (parents[active_indices] << WORD_BITS) | ids[active_indices]
            offsets = run_offsets(prefixes)
            run_starts = active_indices[offsets[:-1]]
            nodes = prefixes[offsets[:-1]]
            pointers = np.searchsorted(nodes >> WORD_BITS, np.arange(parent_count + 1))
            # Delta from the previous sibling, or the full word id for a first child.
            deltas = np.minimum(np.diff(nodes, prepend=0), nodes & WORD_MASK)
            node_values = np.where(
                ngrams[depth + 1 :, run_starts].any(axis=0), 0, values[run_starts]
            )
            words = EliasFano.encode(sizes_to_offsets(deltas))
            levels.append(
                pack_arrays(
                    EliasFano.encode(pointers), words, PackedInts.encode(node_values)
                )
            )
            parents[active_indices], parent_count = sizes_to_run_ids(
                np.diff(offsets)
            ), len(nodes)
        return pack_arrays(*levels)

    @staticmethod
    def save(encoded: np.ndarray, uri: str) -> None:
        """Write the file atomically, so that task retries are safe."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(pa.py_buffer(encoded))
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "NgramTrie":
        """Memory-map a local file, or read it into memory from any other filesystem."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            return cls(np.frombuffer(source.read_buffer(), np.uint64))

    def path_sums(self, ngrams: np.ndarray) -> np.ndarray:
        """For each n-gram, sum the values of its prefixes that exist in the trie."""
        order = stable_argsort(*ngrams[:2])
        sums = np.zeros(len(order), np.int64)
        rows = np.arange(len(order))
        nodes = np.zeros(len(order), np.int64)
        for ids, (pointers, words, values) in zip(ngrams, self._levels):
            prefixes = (nodes << WORD_BITS) | ids[order[rows]]
            offsets = run_offsets(prefixes)
            run_starts, sizes = offsets[:-1], np.diff(offsets)
            children, found = _find_children(
                pointers, words, nodes[run_starts], prefixes[run_starts]
            )
            children = children[found]
            rows = rows[np.repeat(found, sizes)]
            sizes = sizes[found]
            nodes = np.repeat(children, sizes)
            sums[rows] += np.repeat(values[children], sizes)
        result = np.empty_like(sums)
        result[order] = sums
        return result


def _find_children(
    pointers: EliasFano, words: EliasFano, parents: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each prefix's last word among its parent's children, relative to that context's base."""
    offsets = run_offsets(parents)
    contexts = parents[offsets[:-1]]
    sizes = np.diff(offsets)
    base = words[pointers[contexts]]
    stop = pointers[contexts + 1]
    word_ids = prefixes & WORD_MASK
    position, is_match = words.successor(np.repeat(base, sizes) + word_ids)
    return position - 1, is_match & (word_ids > 0) & (
        position <= np.repeat(stop, sizes)
    )
