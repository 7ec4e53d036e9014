"""Mix sources to target weights by upsampling and downsampling their documents. Built-in Spark functions only.

Word counts are summed per source and the word budget is allocated by weight. A source's sampling rate is its target
divided by its size. Each document is emitted floor(rate) times, plus once more if its hash, scaled to [0, 1), is
below the fractional part of the rate. Grouping by source only computes sums, so skew is not a concern: one huge
source costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokeflow.llm.columns import WORD, count_matches, text_or_empty, unique_column_name
from spokeflow.plans.lineage import materialize, materialize_and_measure
from spokeflow.plans.running import RunningSum, with_running_columns

MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class MixingConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The mix targets ``budget`` times the corpus word count. Each source
    is capped at ``max_repeats`` times its own word count, and any shortfall is redistributed to the others by weight.

    Sampling variance from a few long documents can push a small source far from its target, so sampling is tried with
    ``seed_trials`` seeds and each source uses the one with the smallest error. With 1, all draws are independent.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    seed_trials: int = 16

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_repeats, self.seed_trials - 1) < 0
        ):
            raise ValueError(
                "A recipe needs weights and a seed trial, and none of its numbers may be negative"
            )


def mixing_plan(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Return each row's ``size`` in words, its source's size, ``target`` and ``rate``, and its number of ``copies``.

    Null text has size 0, and a null source is treated as its own source. A source with no words has rate 0. Sampling
    hashes the id (even if null) and the text, so only duplicate rows share a draw, regardless of order or partitioning.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, config)
    docs_with_rates = _with_rates(
        doc_sizes, col("lot"), _seeded_rates(doc_sizes, config), "rates"
    ).select("*", "rates.*")
    copies = _sample_copy_count(col("rate"), col("lot"), col("trial")).alias("copies")
    return docs_with_rates.select(
        "doc_id", "source", "size", "source_size", "target", "rate", copies
    )


def mix_documents(docs: DataFrame, config: MixingConfig = MixingConfig()) -> DataFrame:
    """Replicate rows according to ``mixing_plan``, numbering them from 1 in ``copy`` (overwritten if present)."""
    rates_col = unique_column_name(docs, "rates")
    docs_with_rates = _with_rates(
        docs,
        _sampling_hash(config),
        _seeded_rates(_compute_doc_sizes(docs, config), config),
        rates_col,
    )
    copies = _sample_copy_count(
        col(rates_col)["rate"], _sampling_hash(config), col(rates_col)["trial"]
    )
    return docs_with_rates.withColumn(
        "copy", explode(when(copies > 0, sequence(lit(1), copies)))
    ).drop(rates_col)


def source_rates(doc_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Aggregate ``source``, ``size`` rows into one rate per source. There may be millions of sources, e.g. hosts."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals, total_words = materialize_and_measure(totals, F.sum("source_size"))
    sources = materialize(_with_weights(totals, config.weights))
    max_words = col("source_size") * float(config.max_repeats)
    target = least(
        max_words,
        col("weight")
        * _solve_words_per_weight(
            sources, max_words, config.budget * (total_words or 0)
        ),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _seeded_rates(doc_sizes: DataFrame, config: MixingConfig) -> DataFrame:
    """Return ``source_rates`` plus the ``trial`` whose sampled word count is closest to each source's target."""
    trial = explode(sequence(lit(1), lit(config.seed_trials))).alias("trial")
    sampled_words = F.sum(
        col("size") * _sample_copy_count(col("rate"), col("lot"), col("trial"))
    )
    rates = source_rates(doc_sizes, config)
    return (
        _with_rates(doc_sizes, col("lot"), rates, "rates")
        .select("source", "size", "lot", "rates.*", trial)
        .groupBy(*rates.columns, "trial")
        .agg(F.abs(sampled_words - col("target")).alias("miss"))
        .groupBy(*rates.columns)
        .agg(min_by("trial", struct("miss", "trial")).alias("trial"))
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    sources = sources.withColumn("unnamed", isnull("source"))
    ranked = with_running_columns(
        sources, [], ["unnamed", "source"], place=RunningSum("1")
    )
    return ranked.withColumn(
        "weight", lit([float(w) for w in weights])[(col("place") - 1) % len(weights)]
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Use water-filling to find the words per unit weight that meet the budget, capping sources at ``max_words``."""
    level = 0.0
    while True:
        is_capped = max_words <= col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0.0)) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _with_rates(
    df: DataFrame, sampling_hash: Column, rates: DataFrame, name: str
) -> DataFrame:
    """Join each row's rates as a struct. If they are too large to broadcast, use a salted join to handle skew."""
    rates, estimated_bytes = materialize_and_measure(
        rates, F.sum(64 + octet_length(text_or_empty("source")))
    )
    source_col = unique_column_name(df, "rated_source")
    salt_col = unique_column_name(df, "salt")
    rates = rates.select(
        col("source").alias(source_col), struct(*rates.columns[1:]).alias(name)
    )
    join_condition = col("source").cast("string").eqNullSafe(col(source_col))
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(rates), join_condition).drop(source_col)
    num_salts = 64
    salted_rates = rates.withColumn(
        salt_col, explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return df.join(
        salted_rates,
        join_condition & (pmod(sampling_hash, lit(num_salts)) == col(salt_col)),
    ).drop(source_col, salt_col)


def _compute_doc_sizes(docs: DataFrame, config: MixingConfig) -> DataFrame:
    columns = {
        "source": col("source").cast("string"),
        "size": count_matches(text_or_empty(), WORD),
    }
    return materialize(
        docs.select(
            "doc_id",
            *(value.alias(name) for name, value in columns.items()),
            _sampling_hash(config),
        )
    )


def _sampling_hash(config: MixingConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("lot")


def _sample_copy_count(rate: Column, sampling_hash: Column, trial: Column) -> Column:
    uniform_draw = shiftrightunsigned(xxhash64(sampling_hash, trial), 11) / float(2**53)
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
