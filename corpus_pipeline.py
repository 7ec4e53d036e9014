"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the directory of Parquet tables. Its result is
materialized as Parquet in shared storage, so losing an executor recomputes at most part of one stage.
Every stage processes long texts without truncation, preserves extra columns, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm import decontamination, mixing, pii, simhash, toxicity
from spokeflow.llm.tables import read_table
from spokeflow.plans.lineage import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``data_dir`` and drop documents scored as toxic.

    Null and empty texts score the same as text with no abusive terms. Duplicate rows are kept or dropped together.
    """
    model = toxicity.train_toxicity_model(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the lowest id in each group of near-duplicates.

    Null texts and texts with no words form one group. Duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, even if their id is null.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for modified texts. No rows are dropped.

    Null and empty texts are unchanged. Duplicate rows are all redacted, even if their id is null.
    """
    return pii.redact_personal_data(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample to the target source weights, numbering each document's copies in ``copy``.

    Null counts as a separate source, and null and empty texts have size zero. Each duplicate row gets its own copies.
    """
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. See each stage's operator for null and duplicate handling."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, data_dir))
        release(docs)
        docs = stage_output
    return docs
