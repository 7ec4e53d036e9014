"""Latent semantic analysis of a corpus: a randomised SVD of the TF-IDF matrix A of all its passages.

A is never materialised. The first pass counts terms. In the second, each task multiplies a random matrix by AᵀA for
its partition, and the sum of these sketches yields the leading singular vectors (Halko, Martinsson and Tropp 2011, in
the single-pass form of Tropp et al. 2017). Feature hashing fixes the number of terms, which bounds all array sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.llm.blocks import ranges, sum_over_tasks, iter_text_blocks
from spokeflow.llm.words import Words, tokenize_alphanumeric

PASSAGE_WORDS = 32
RANK = 120

_TERM_BITS = 14
_OVERSAMPLING = 8
_COMMON_SHARE = 1 / 16
_TERMS = 2**_TERM_BITS
# Zero-weight padding term for short passages.
_NO_TERM = _TERMS
_ROW_BATCH_SIZE = 512


class Passages(NamedTuple):
    """Per-passage arrays: source text index, word offset within the block, length, and term IDs or embedding."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. A term's vector is its row of the right singular vectors, rescaled so its norm is its IDF.

    Without rescaling, rare words would have negligible weight, although they best distinguish passages. The top few
    components are dropped because they capture language or style and make all passages that share it look similar.
    """

    singular_values: np.ndarray
    term_vectors: np.ndarray

    def embed(self, words: Words, hashes: np.ndarray) -> Passages:
        """Embed passages as unit vectors, with 50% overlap so that any half-passage span fits within one passage."""
        halves = split_passages(words, hashes, PASSAGE_WORDS // 2)
        vectors = _sum_rows(self.term_vectors, halves.rows)
        has_next = np.diff(halves.owners, append=-1) == 0
        left = np.flatnonzero(has_next | (np.diff(halves.owners, prepend=-1) != 0))
        right = left + has_next[left]
        sums = _sum_rows(vectors, np.column_stack([left, right]))
        lengths = halves.starts[right] + halves.lengths[right] - halves.starts[left]
        return Passages(
            halves.owners[left], halves.starts[left], lengths, _normalize_rows(sums)
        )


def fit_latent_space(texts: DataFrame, rank: int = RANK) -> LatentSpace:
    """Fit an LSA model on all passages of the non-null ``text`` column. A small corpus may yield fewer dimensions."""
    *frequencies, passage_count = sum_over_tasks(
        texts.select("text"), _term_frequencies, (_TERMS + 1,)
    )
    idf = np.append(np.log1p(passage_count / (1 + np.array(frequencies))), 0).astype(
        np.float32
    )
    width = rank + _OVERSAMPLING
    sketch = sum_over_tasks(
        texts.select("text"),
        partial(_gram_sketch, idf=idf, width=width),
        (_TERMS + 1, width),
    )

    # With Y = AᵀAΩ, AᵀA is close to Y (ΩᵀY)⁻¹ Yᵀ, so A has the singular values and vectors of Y (ΩᵀY)^(-1/2).
    eigvals, eigvecs = np.linalg.eigh(_random_matrix(width).T @ sketch)
    significant = eigvals > 1e-5 * eigvals[-1]
    components, singular_values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])), False
    )
    n_dropped = int(_COMMON_SHARE * len(singular_values))
    term_vectors = (
        _normalize_rows(components[:, n_dropped:rank].astype(np.float32)) * idf[:, None]
    )
    return LatentSpace(singular_values[:rank], term_vectors)


def split_passages(
    words: Words, hashes: np.ndarray, width: int = PASSAGE_WORDS
) -> Passages:
    """Split each text into consecutive passages of ``width`` words, stored as sorted rows of term IDs.

    Term frequency is capped at two so that a repeated word cannot dominate its passage.
    """
    counts = -(-words.counts() // width)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = words.bounds[text_indices] + width * ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(width, words.bounds[text_indices + 1] - starts)
    terms = np.full((len(text_indices), width), _NO_TERM, np.int32)
    terms[np.arange(width) < lengths[:, None]] = hashes >> np.uint64(64 - _TERM_BITS)
    terms.sort(axis=1)
    terms[:, 2:][terms[:, 2:] == terms[:, :-2]] = _NO_TERM
    return Passages(text_indices, starts, lengths, terms)


def _sorted_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's sorted passage terms and a mask of each term's first occurrence in its passage."""
    for block in iter_text_blocks(batches):
        words = tokenize_alphanumeric(block["text"])
        terms = split_passages(words, words.hashes()).rows
        yield terms, np.diff(terms, axis=1, prepend=np.int32(-1)) != 0


def _term_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the passages that contain each term. The last element is the total passage count."""
    totals = np.zeros(_TERMS + 1)
    for terms, is_first in _sorted_passages(batches):
        totals += np.append(
            np.bincount(terms[is_first], minlength=_TERMS)[:_TERMS], len(terms)
        )
    return totals


def _gram_sketch(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, width: int
) -> np.ndarray:
    """Compute AᵀAΩ for one partition, where each row of A is a passage's L2-normalised TF-IDF vector."""
    projection = idf[:, None] * _random_matrix(width)
    sketch = np.zeros((_TERMS + 1, width), np.float32)
    for terms, is_first in _sorted_passages(batches):
        # A second occurrence raises a term's squared count from 1 to 4, so it contributes 3.
        squared_norms = (
            np.where(is_first, np.float32(1), np.float32(3)) * (idf**2).take(terms)
        ).sum(1, keepdims=True)
        _add_by_term(sketch, terms, _sum_rows(projection, terms) / squared_norms)
    return idf[:, None] * sketch


def _add_by_term(totals: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Add each passage's vector to the total of each of its terms, batching terms with the same frequency."""
    passages = (
        np.argsort(terms.astype(np.uint16), axis=None, kind="stable") // terms.shape[1]
    )
    term_counts = np.bincount(terms.ravel(), minlength=_TERMS)[:_TERMS]
    offsets = np.cumsum(term_counts) - term_counts
    for count in np.unique(term_counts[term_counts > 0]):
        term_ids = np.flatnonzero(term_counts == count)
        totals[term_ids] += _sum_rows(
            vectors, passages[offsets[term_ids, None] + np.arange(count)]
        )


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(1)`` in batches small enough to stay in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for column in range(0, indices.shape[1], _ROW_BATCH_SIZE):
        batch = indices[:, column : column + _ROW_BATCH_SIZE]
        ones = np.ones(batch.shape[1], table.dtype)
        step = _ROW_BATCH_SIZE // batch.shape[1]
        for row in range(0, len(indices), step):
            sums[row : row + step] += ones @ table.take(batch[row : row + step], 0)
    return sums


def _random_matrix(width: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((_TERMS + 1, width), np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors *= (
        1
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-20))[:, None]
    )
    return vectors
