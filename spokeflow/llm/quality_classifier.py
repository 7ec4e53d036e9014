"""Quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Low-rank feature interactions capture context-dependent signals, such as a high symbol ratio being bad in prose but
not in code. Training is distributed, the model size is fixed, and scoring is a column expression with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, pmod, xxhash64

from spokeflow.llm.blocks import (
    lengths_to_offsets,
    map_blocks,
    ranges,
    run_starts,
    text_slices,
)
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.factorization_machine import (
    SPARSE_ROW,
    FactorizationMachine,
    SparseRows,
)
from spokeflow.llm.training import (
    MAX_EXAMPLES,
    Adam,
    train_with_parameter_averaging,
    labelled_examples,
    sigmoid,
)
from spokeflow.llm.words import Words, tokenize_lowercase, text_bytes
from spokeflow.plans.lineage import materialize, release

RANK = 8

# Feature layout: word hash buckets, then the interpolation knots of each statistic, then metadata hash buckets.
_WORD_BITS = 15
_STATISTICS = 11
_KNOTS = 9
_METADATA_BUCKETS = 2**10
_FIRST_KNOT = 2**_WORD_BITS
_FIRST_METADATA = _FIRST_KNOT + _STATISTICS * _KNOTS
_FEATURES = _FIRST_METADATA + _METADATA_BUCKETS

_LEARNING_RATES = (0.03, 0.02, 0.01)
_LOCAL_EPOCHS = 3
_WEIGHT_DECAY = 1e-4
_MIN_BATCH_ROWS, _MAX_STEPS_PER_EPOCH = 16, 48


@dataclass(frozen=True)
class QualityModel:
    parameters: np.ndarray
    metadata: Sequence[Column | str]

    def score(self) -> Column:
        """Return the probability that a row is high quality, given its ``text`` and the metadata used in training."""
        model = FactorizationMachine(self.parameters, _FEATURES)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            log_odds = [
                model.log_odds(_extract_features(texts[chunk], metadata[chunk]))
                for chunk in text_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate(log_odds).astype(np.float64)))

        return arrow_udf(score_batch, "double")(
            text_or_empty(), _metadata_buckets(self.metadata)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = RANK,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train on up to ``max_examples`` documents labelled by the ``quality`` column of ``labels``.

    ``metadata`` lists categorical columns or expressions of ``docs``; null is its own category. With no labels, the
    model scores every row about 0.5.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    examples = labelled_examples(texts, labels, "quality", max_examples)
    examples = materialize(
        map_blocks(examples, _encode_examples, f"row {SPARSE_ROW}, label int")
    )
    parameters = FactorizationMachine.initial_parameters(_FEATURES, rank)
    for rate in _LEARNING_RATES:
        parameters = train_with_parameter_averaging(
            examples, parameters, partial(_train_partition, rate=rate)
        )
    release(examples)
    return QualityModel(parameters, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's quality ``score``. Null and empty texts are scored on their metadata and all-zero statistics.

    Duplicates get equal scores. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", model.score().alias("score"))


def _train_partition(
    parameters: np.ndarray, batches: Iterator[pa.RecordBatch], rate: float
) -> int:
    model = FactorizationMachine(parameters, _FEATURES)
    optimizer = Adam(parameters, rate)
    rng, example_count = np.random.default_rng(0), 0
    for batch in batches:
        rows = SparseRows.from_arrow(batch["row"])
        labels = batch["label"].to_numpy()
        steps = int(np.clip(len(batch) // _MIN_BATCH_ROWS, 1, _MAX_STEPS_PER_EPOCH))
        for _ in range(_LOCAL_EPOCHS):
            for minibatch in np.array_split(rng.permutation(len(batch)), steps):
                optimizer.step(
                    model.gradient(rows.take(minibatch), labels[minibatch])
                    + _WEIGHT_DECAY * parameters
                )
        example_count += len(batch)
    return example_count


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    """Return bucket 0 (the bias term, present in every row) followed by one hash bucket per metadata value."""
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(
        lit(0).cast("long"),
        *(1 + pmod(value, lit(_METADATA_BUCKETS - 1)) for value in hashes),
    )


def _encode_examples(examples: pa.RecordBatch) -> pa.RecordBatch:
    rows = _extract_features(examples["text"], examples["metadata"])
    return pa.record_batch({"row": rows.to_arrow(), "label": examples["label"]})


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse features, weighting word buckets by sqrt(term frequency) and interpolating statistics between knots."""
    words = tokenize_lowercase(texts)
    text_indices, buckets, term_counts = _count_hash_buckets(
        words, words.hashes(), _WORD_BITS
    )
    term_freqs = term_counts / words.counts()[text_indices]

    knot_positions = np.clip(
        _compute_text_statistics(texts, words, text_indices, term_freqs), 0, 1 - 1e-9
    ) * (_KNOTS - 1)
    knots = _FIRST_KNOT + _KNOTS * np.arange(_STATISTICS) + knot_positions.astype(int)
    categories = _FIRST_METADATA + metadata.flatten().to_numpy().reshape(len(texts), -1)
    fixed_features = np.hstack([knots, knots + 1, categories])
    fixed_values = np.hstack(
        [1 - knot_positions % 1, knot_positions % 1, np.ones(categories.shape)]
    )

    bucket_counts = np.bincount(text_indices, minlength=len(texts))
    fixed_width = fixed_features.shape[1]
    offsets = lengths_to_offsets(fixed_width + bucket_counts)
    features = np.empty(offsets[-1], np.intp)
    values = np.empty(offsets[-1], np.float32)
    fixed_indices = offsets[:-1, None] + np.arange(fixed_width)
    hashed_indices = ranges(offsets[:-1] + fixed_width, bucket_counts)
    features[fixed_indices], values[fixed_indices] = fixed_features, fixed_values
    features[hashed_indices], values[hashed_indices] = buckets, 0.25 * np.sqrt(
        term_freqs
    )
    return SparseRows(offsets, features, values)


def _compute_text_statistics(
    texts: pa.Array, words: Words, text_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute structural statistics per text, mostly in [0, 1]. Root transforms spread out small ratios."""
    data, offsets = text_bytes(texts)
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts(), 1)

    def count_chars(*char_ranges: str) -> np.ndarray:
        masks = (
            data - np.uint8(ord(bounds[0])) <= ord(bounds[-1]) - ord(bounds[0])
            for bounds in char_ranges
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.logical_or.reduce(list(masks))), offsets)
        )

    distinct_trigrams = np.bincount(
        _count_hash_buckets(words, words.run_hashes(3), 40)[0], minlength=len(texts)
    )
    return np.column_stack(
        [
            np.log2(word_counts) / 12,
            byte_counts / word_counts / 16,
            np.sqrt(count_chars("AZ") / byte_counts),
            np.sqrt(count_chars("09") / byte_counts),
            np.sqrt(count_chars("#&", "*+", "<>", "[`", "{~") / word_counts),
            np.sqrt(count_chars(".", "?") / word_counts),
            np.sqrt(count_chars("!") / word_counts),
            np.sqrt(count_chars("\n") / word_counts),
            np.bincount(text_indices, minlength=len(texts)) / word_counts,
            np.bincount(text_indices, term_freqs**2, len(texts)) ** 0.25,
            np.sqrt((words.counts() - distinct_trigrams) / word_counts),
        ]
    )


def _count_hash_buckets(
    words: Words, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket each text's word hashes by their top ``bits`` bits and return (text index, bucket, count) arrays."""
    keys = np.sort(
        words.owners() << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
    )
    starts = run_starts(keys)
    return (
        keys[starts] >> bits,
        keys[starts] & (2**bits - 1),
        np.diff(starts, append=len(keys)),
    )
