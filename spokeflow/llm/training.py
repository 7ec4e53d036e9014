"""Shared training utilities: labelled example sampling and distributed gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from spokeflow.llm.blocks import map_text_column, sum_over_tasks
from spokeflow.llm.columns import row_key
from spokeflow.llm.words import mix_hash64, tokenize_lowercase
from spokeflow.plans.lineage import materialize

MAX_EXAMPLES = 100_000

_SIGNATURES, _OWN_SIGNATURES = 5, 4


def labelled_examples(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the labelled rows of ``texts`` with a 0/1 ``label`` column, excluding exact and near duplicates.

    At most ``max_examples`` labels are used, sampled by a hash of the id, which bounds both broadcasts. Null ids and
    null labels are ignored, and conflicting labels resolve to the maximum. Duplicates are dropped because they are not
    independent samples: a text labelled a hundred times would make each of its rare words look predictive of its class.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    sample = _sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), max_examples
    )
    signatures = map_text_column(col("text"), _minhash_signatures, "array<bigint>")
    examples = texts.join(broadcast(sample), "doc_id").withColumns(
        {"key": row_key(), "signatures": signatures}
    )
    examples = materialize(examples)

    buckets = examples.select("key", "label", posexplode("signatures")).groupBy(
        "label", "pos", "col"
    )
    canonical_keys = (
        buckets.agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
        .filter(col("count") >= _OWN_SIGNATURES)
    )
    canonical_keys = materialize(canonical_keys.select("key").hint("rebalance"))
    return examples.join(broadcast(canonical_keys), "key", "semi").select(
        *texts.columns, "label"
    )


def train_with_parameter_averaging(
    df: DataFrame,
    parameters: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Run one epoch of local gradient descent with parameter averaging (Zinkevich et al. 2010).

    Each task gets a copy of the flat ``parameters``. ``train_fn`` updates it in place on the task's rows and returns
    the number of examples processed, which is the copy's weight in the average.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_parameters = parameters.copy()
        weight = train_fn(local_parameters, batches)
        return np.append(local_parameters.astype(np.float64), 1.0) * weight

    total = sum_over_tasks(df, train_partition, (len(parameters) + 1,))
    return (
        (total[:-1] / total[-1]).astype(parameters.dtype) if total[-1] else parameters
    )


class Adam:
    """Adam optimizer, which scales each parameter's step by its recent gradients (Kingma and Ba 2015)."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon keeps the moments of zero-gradient parameters from decaying into slow subnormal floats.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self._parameters -= rate * self._mean / (np.sqrt(self._square) + 1e-4)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest id hashes, pre-filtering to shrink the final single-task sort."""
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / float(2**53)
    return (
        df.filter(normalized_hash * df.count() < 2 * limit + 100)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash values over each text's word trigrams. Near duplicates share most of them."""
    words = tokenize_lowercase(texts)
    trigram_hashes = words.run_hashes(3)
    has_words = words.counts() > 0
    signatures = np.zeros((len(texts), _SIGNATURES), np.uint64)
    for column in signatures.T:
        trigram_hashes = mix_hash64(trigram_hashes)
        column[has_words] = np.minimum.reduceat(
            trigram_hashes, words.bounds[:-1][has_words]
        )
    return pa.ListArray.from_arrays(
        _SIGNATURES * np.arange(len(texts) + 1), signatures.view(np.int64).ravel()
    )
