"""Flat byte-level and word-level views of a block of texts, with a common interface for substring search.

Text t spans the units from ``bounds[t]`` to ``bounds[t + 1]``. Ranges given by ``starts`` and ``ends`` are half-open.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from spokeflow.llm.words import (
    sliding_uint64_view,
    mix_hash64,
    text_bytes,
    tokenize_whitespace,
)


class ByteUnits:
    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)

    def run_hashes(self, length: int, padding: int) -> np.ndarray:
        """Hash every n-gram of ``length`` units, with ``padding`` zero units appended after the last text."""
        data = np.append(self.data, np.zeros(padding, np.uint8))
        hashes, base_length = (
            (mix_hash64(sliding_uint64_view(data)), 8)
            if length >= 8
            else (mix_hash64(data.astype(np.uint64)), 1)
        )
        return _extend_hashes(hashes, base_length, length)

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _digests(self.data, starts, ends)

    def byte_ranges(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's offset within its text and its length, both in bytes."""
        return starts - self.bounds[text_indices], ends - starts

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the units as integers starting at 2."""
        codes = 1 + np.cumsum(np.bincount(self.data) > 0)
        return codes.astype(np.min_scalar_type(codes[-1])).take(self.data)


class WordUnits:
    """Word-level units, compared byte for byte and ignoring the ASCII whitespace between them."""

    def __init__(self, texts: pa.Array):
        self.words = tokenize_whitespace(texts)
        self.strings, self.bounds = self.words.strings(), self.words.bounds

    def run_hashes(self, length: int, padding: int) -> np.ndarray:
        hashes = self.words.hashes()
        # Rehash long words in full: Words.hashes() skips the middle, often the only difference between two URLs.
        long_indices = np.flatnonzero(self.words.ends - self.words.starts > 16)
        hashes[long_indices] = np.fromiter(
            map(xxh64_intdigest, self.strings.take(long_indices).to_pylist()), np.uint64
        )
        return _extend_hashes(
            np.append(hashes, np.zeros(padding, np.uint64)), 1, length
        )

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        empty = pa.scalar(b"", self.strings.type)
        space = pa.scalar(b" ", self.strings.type)
        single_spaced, offsets = text_bytes(
            pc.binary_join_element_wise(self.strings, empty, space)
        )
        return _digests(single_spaced, offsets[starts], offsets[ends])

    def byte_ranges(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_starts = self.words.starts[starts]
        byte_ends = self.words.ends[ends - 1]
        # Account for the space that the tokenizer prepends to each text.
        return (
            byte_starts - self.words.offsets[text_indices] - 1,
            byte_ends - byte_starts,
        )

    def symbols(self) -> np.ndarray:
        encoded = pc.dictionary_encode(self.strings)
        # Permute the codes: first-seen order creates long ascending runs, which induced sorting handles sequentially.
        codes = 2 + np.random.default_rng(0).permutation(len(encoded.dictionary))
        return codes.astype(np.min_scalar_type(codes.max())).take(
            encoded.indices.to_numpy()
        )


Units = type[ByteUnits] | type[WordUnits]


def _extend_hashes(
    hashes: np.ndarray, current_length: int, target_length: int
) -> np.ndarray:
    """Extend n-gram hashes from ``current_length`` to ``target_length`` units by repeatedly combining pairs."""
    while step := min(current_length, target_length - current_length):
        hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        current_length += step
    return hashes


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    digests = [
        hashlib.sha256(view[start:end]).digest()[:16]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.array(digests, pa.binary())
