"""Vectorized word tokenization for a block of texts, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts.

    Word w is ``data[starts[w]:ends[w]]``. Text t begins at byte ``offsets[t]`` and at word ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def strings(self) -> pa.LargeBinaryArray:
        edges = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def hashes(self) -> np.ndarray:
        """Return a well-mixed 64-bit hash of each word's length and its first and last eight bytes."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        long_indices = np.flatnonzero(lengths > 8)
        hashes[long_indices] = (
            mix_hash64(hashes[long_indices] + lengths[long_indices].astype(np.uint64))
            ^ uint64_view[self.ends[long_indices] - 8]
        )
        return mix_hash64(hashes)

    def run_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words ending at each word. N-grams are shorter at the start of a text."""
        ngram_hashes = word_hashes = self.hashes()
        text_starts = self.bounds[:-1][self.counts() > 0]
        for _ in range(length - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[text_starts] = 0
            ngram_hashes = mix_hash64(prefix_hashes) + word_hashes
        return ngram_hashes


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return tokenize_whitespace(pc.ascii_lower(texts))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case."""
    data, offsets = _padded_bytes(texts)
    return _split_by_mask(data, offsets, (data != _SPACE) & (data - np.uint8(0x09) > 4))


def tokenize_alphanumeric(texts: pa.Array, joiners: bytes = b"") -> Words:
    """Split valid UTF-8 into lowercase alphanumeric tokens. A single byte from ``joiners`` does not split a token."""
    data, offsets = _padded_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # These lead bytes start the Latin-1 symbols (two bytes) and general punctuation and symbols (three bytes).
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    for joiner in joiners:
        positions = np.flatnonzero(data == joiner)
        is_word_byte[positions] = (
            is_word_byte[positions - 1] & is_word_byte[positions + 1]
        )
    return _split_by_mask(data, offsets, is_word_byte)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the eight bytes starting at ``data[i]``, read as a little-endian uint64."""
    return np.ndarray(
        max(0, len(data) + 1 - 8 // data.itemsize), "<u8", data, strides=data.strides
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to uint64 values. The high bits are the best mixed."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def _padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``text_bytes`` with spaces around every text, so that no word spans two texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = text_bytes(pc.binary_join_element_wise(empty, texts, space))
    return np.concatenate([data, np.full(8, _SPACE, np.uint8)]), offsets


def _split_by_mask(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
