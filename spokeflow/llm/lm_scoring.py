"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are a text's lowercased words plus an end-of-text token. The most frequent words have dedicated network symbols.
Other words are predicted in two steps: the network predicts the spelling group, keyed by the word's first and last
byte, and the word's training count gives its probability within that group. Every corpus word therefore has its own
probability, and unseen words share the mass reserved by smoothing. The full counts stay in a Spark table; only a
bounded set of the most frequent words is sent to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from spokeflow.llm.blocks import (
    map_blocks,
    map_text_column,
    iter_text_blocks,
    text_slices,
)
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.gru import END, SYMBOLS, GRUNetwork
from spokeflow.llm.training import Adam, train_with_parameter_averaging
from spokeflow.llm.words import Words, tokenize_lowercase, text_bytes
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize

WIDTH = 24
HEAD_WORDS = 2**18

_SMOOTHING = 0.5
_WORD_SYMBOLS, _MAX_HEAD_WORD_BYTES = 767, 64
_SPELLINGS, _END_SPELLING = 2**16, -1
# (hash buckets, learning rate) per stage, with texts hashed into 8 buckets. Task models are averaged after each stage.
_TRAINING_STAGES = (((0,), 0.02), ((1, 2, 3), 0.01), ((4, 5, 6, 7), 0.004))
_WINDOW_STEPS = 16
_MAX_LANES = 256
_MIN_UPDATES = 64
# Text block sizes. Encoding needs about 20x the block size in memory, while the network runs best on large batches.
_ENCODE_BYTES = 2**22
_COUNT_BYTES = 2**24
_SCORE_BYTES = 2**25
_PARTIAL_SCORES = (
    "n_tokens long, n_known long, count_score double, model_score double, "
    "rare array<struct<word: binary, uses: bigint>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The subset of the word counts that is sent to tasks.

    ``words`` is ordered by descending count, and its first ``own_symbols`` entries map to symbols 1 and up.
    ``symbol_mass`` is the smoothed count of all tokens mapped to a symbol, with one unseen word per spelling group.
    """

    words: pa.Array
    counts: np.ndarray
    own_symbols: int
    spelling_symbols: np.ndarray
    symbol_mass: np.ndarray
    text_count: int

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (``len(self.words)`` if out of vocabulary) and its symbol."""
        word_ids = (
            pc.index_in(words.strings(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        groups = self.spelling_symbols[
            _spelling_keys(words.data, words.starts, words.ends)
        ]
        return word_ids, np.where(
            word_ids < self.own_symbols, word_ids + 1, groups
        ).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` lists every training token's ``word`` and ``count``; the end token is empty."""

    network: GRUNetwork
    vocabulary: Vocabulary
    counts: DataFrame
    token_count: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame, width: int = WIDTH, head_words: int = HEAD_WORDS
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a network with ``width`` hidden units for one epoch.

    ``head_words`` limits the word counts sent to tasks and does not affect results. Rows are not deduplicated.
    The network depends slightly on the input partitioning; the counts do not.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    counts = map_blocks(
        texts.select("text"),
        _token_counts,
        "word binary, spelling int, count long",
        _COUNT_BYTES,
    )
    counts = materialize(
        counts.groupBy("word", "spelling").agg(F.sum("count").alias("count"))
    )
    group_stats = np.array(
        counts.groupBy("spelling").agg(F.sum("count"), count("*")).collect(), int
    ).reshape(-1, 3)
    vocabulary = _build_vocabulary(
        _most_frequent_words(counts, max(head_words, _WORD_SYMBOLS)), group_stats
    )

    parameters = GRUNetwork.untrained(vocabulary.symbol_mass, width).parameters
    word_ids = np.arange(vocabulary.own_symbols)
    encoder = replace(
        vocabulary,
        words=vocabulary.words.take(word_ids),
        counts=vocabulary.counts[word_ids],
    )
    for buckets, rate in _TRAINING_STAGES:
        stage_texts = texts.filter(
            pmod(xxhash64("doc_id", "text"), lit(8)).isin(*buckets)
        ).select("text")
        parameters = train_with_parameter_averaging(
            stage_texts,
            parameters,
            partial(_train_partition, encoder=encoder, width=width, rate=rate),
        )
    return LanguageModel(
        GRUNetwork(parameters, width),
        vocabulary,
        counts,
        *group_stats[:, 1:].sum(0).tolist(),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's log10 probability under the model (``score``) and a unigram baseline (``unigram_score``).

    The baseline uses add-0.5 smoothing and reserves mass for one unseen word. ``n_known`` of the ``n_tokens`` occur in
    the training data. A null or empty text is a single end token. A model trained on no data still gives finite
    scores. Long texts are not truncated, other columns are ignored, and an empty input returns no rows.
    """
    score_fn = partial(
        _partial_scores, network=model.network, vocabulary=model.vocabulary
    )
    scored = docs.select(
        "doc_id",
        map_text_column(text_or_empty(), score_fn, _PARTIAL_SCORES, _SCORE_BYTES).alias(
            "partial"
        ),
    )
    # Materialise so that the generated IDs are a stable join key, unique even for duplicate rows.
    scored = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "partial.*")
    )

    rare = lookup_join(
        scored.select("row", inline("rare")),
        model.counts.select("word", "count"),
        ["word"],
        "inner",
    )
    corrections = rare.groupBy("row").agg(
        F.sum("uses").alias("rare_known"),
        F.sum(col("uses") * log10(col("count") / _SMOOTHING + 1)).alias("rare_score"),
    )
    total_mass = model.token_count + _SMOOTHING * (model.distinct_tokens + 1)
    rare_score = coalesce("rare_score", lit(0.0))
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (
            col("count_score") + rare_score - col("n_tokens") * math.log10(total_mass)
        ).alias("unigram_score"),
        (col("model_score") + rare_score).alias("score"),
    )


def _token_counts(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = block["text"]
    tokens = pa.chunked_array(
        [
            tokenize_lowercase(texts[rows]).strings().cast(pa.binary())
            for rows in text_slices(texts)
        ]
    )
    words, counts = pc.value_counts(tokens).flatten()
    data, offsets = text_bytes(words)
    return pa.record_batch(
        {
            "word": pa.concat_arrays([words, pa.array([b""])]),
            "spelling": np.append(
                _spelling_keys(data, offsets[:-1], offsets[1:]), _END_SPELLING
            ).astype(np.int32),
            "count": np.append(counts.to_numpy(), len(texts)),
        }
    )


def _spelling_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return data[starts].astype(np.intp) << 8 | data[ends - 1]


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by count, using a coarse histogram to prune infrequent words before sorting."""
    words = counts.filter(length("word").between(1, _MAX_HEAD_WORD_BYTES)).select(
        "word", "count"
    )
    bucket = floor(8 * log2("count"))
    min_bucket = 0
    running_total = 0
    for min_bucket, size in sorted(
        words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) >= limit:
            break
    return (
        words.filter(bucket >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _build_vocabulary(top_words: pa.Table, group_stats: np.ndarray) -> Vocabulary:
    """Assign symbols to the top words, then to the largest spelling groups. Remaining groups share the last symbol."""
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    counts = top_words["count"].to_numpy()
    n_word_symbols = min(len(words), _WORD_SYMBOLS)
    is_end = group_stats[:, 0] == _END_SPELLING
    text_count = int(group_stats[is_end, 1].sum())
    group_keys, token_counts, distinct_counts = group_stats[~is_end].T
    group_mass = np.zeros(_SPELLINGS)
    group_mass[group_keys] = token_counts + _SMOOTHING * distinct_counts
    data, offsets = text_bytes(words[:n_word_symbols])
    np.subtract.at(
        group_mass,
        _spelling_keys(data, offsets[:-1], offsets[1:]),
        counts[:n_word_symbols] + _SMOOTHING,
    )

    top_groups = np.argsort(-group_mass, kind="stable")[
        : min(np.count_nonzero(group_mass), SYMBOLS - n_word_symbols - 2)
    ]
    last_symbol = n_word_symbols + 1 + len(top_groups)
    spelling_symbols = np.full(_SPELLINGS, last_symbol, np.int16)
    spelling_symbols[top_groups] = np.arange(n_word_symbols + 1, last_symbol)
    mass = np.bincount(spelling_symbols, group_mass, SYMBOLS)
    mass[END], mass[1 : n_word_symbols + 1] = text_count, counts[:n_word_symbols]
    mass[: last_symbol + 1] += _SMOOTHING
    return Vocabulary(words, counts, n_word_symbols, spelling_symbols, mass, text_count)


def _train_partition(
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    encoder: Vocabulary,
    width: int,
    rate: float,
) -> int:
    """Train on one partition with truncated backpropagation through time and return the token count.

    Each block's tokens are split into parallel sequences whose hidden states carry over between windows.
    """
    network = GRUNetwork(parameters, width)
    optimizer = Adam(parameters, rate)
    n_tokens = 0
    for block in iter_text_blocks(batches, _ENCODE_BYTES):
        words = tokenize_lowercase(block["text"])
        symbols = np.insert(encoder.encode(words)[1], words.bounds[1:], END)
        batch_size = int(
            np.clip(len(symbols) // (_WINDOW_STEPS * _MIN_UPDATES), 1, _MAX_LANES)
        )
        shape = (batch_size, math.ceil(len(symbols) / batch_size))
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = network.empty_state(batch_size)
        for start in range(0, len(inputs), _WINDOW_STEPS):
            window = slice(start, start + _WINDOW_STEPS)
            gradient, state = network.gradient(inputs[window], targets[window], state)
            optimizer.step(gradient)
        n_tokens += len(symbols)
    return n_tokens


def _partial_scores(
    texts: pa.Array, network: GRUNetwork, vocabulary: Vocabulary
) -> pa.Array:
    """Score texts, treating out-of-vocabulary words as unseen and listing them in ``rare`` for later correction."""
    streams, tables = zip(
        *(
            _encode_with_count_scores(texts[rows], vocabulary)
            for rows in text_slices(texts, _ENCODE_BYTES)
        )
    )
    table = pa.concat_tables(tables)
    model_score = table["model_score"].to_numpy() + network.log_likelihoods(
        np.concatenate(streams)
    ) / math.log(10)
    return (
        table.set_column(3, "model_score", [model_score])
        .to_struct_array()
        .combine_chunks()
    )


def _encode_with_count_scores(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.Table]:
    """Encode texts as a symbol stream and compute the count-based components of their scores."""
    words = tokenize_lowercase(texts)
    (word_ids, symbols), text_indices = vocabulary.encode(words), words.owners()
    log_counts = np.log10(np.append(vocabulary.counts, 0) + _SMOOTHING)[word_ids]
    conditional_log_probs = (
        log_counts - np.log10(np.maximum(vocabulary.symbol_mass, _SMOOTHING))[symbols]
    )

    oov = np.flatnonzero(word_ids == len(vocabulary.words))
    encoded = (
        replace(words, starts=words.starts[oov], ends=words.ends[oov])
        .strings()
        .dictionary_encode()
    )
    pairs, pair_counts = np.unique(
        text_indices[oov] << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rare_words = encoded.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.binary())
    rare = pa.StructArray.from_arrays([rare_words, pair_counts], ["word", "uses"])
    columns = {
        "n_tokens": words.counts() + 1,
        "n_known": words.counts()
        - np.bincount(text_indices[oov], minlength=len(texts))
        + (vocabulary.text_count > 0),
        "count_score": np.bincount(text_indices, log_counts, len(texts))
        + math.log10(vocabulary.text_count + _SMOOTHING),
        "model_score": np.bincount(
            text_indices, conditional_log_probs, len(texts)
        ).astype(float),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), rare
        ),
    }
    return np.insert(symbols, words.bounds[1:], END), pa.table(columns)
