"""Jobs that run the corpus operators on a directory of Parquet tables. Most return one row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from spokeflow.llm import (
    chat,
    decontamination,
    lm_scoring,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.identifiers import FORMATS
from spokeflow.llm.tables import read_table


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 150% of the corpus word count, with source weights cycling 5, 2, 1 and at most two epochs."""
    plan = mixing.mixing_plan(read_table(spark, data_dir, "documents"))
    sampled_size = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-format counts and a SHA-256 digest of the known-format spans."""
    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS),
        sha2(serialize_spans(filter_spans(*FORMATS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match for each."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark).withColumn(
        "closest", get("leaks", 0)
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        "closest.*",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their training spans, dropping any that is a prefix of a longer conversation."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document based on quality rule votes, with rule accuracies estimated without labels."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a GRU language model and a unigram baseline, both trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by transitively linking SimHash fingerprints within Hamming distance 3."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(
        toxicity.score_toxicity(docs, model), held_out, toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on two thirds of the labels.

    The metadata features are the text's size bucket and whether it has a licence or copyright notice. Language and
    source are excluded to avoid penalising an entire language or source.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    text = text_or_empty()
    metadata = [
        floor(log2(octet_length(text) + 1)),
        text.contains("icense") | text.contains("ights reserved"),
    ]
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.train_quality_model(docs, labels, metadata)
    return _predictions(quality_classifier.score_quality(docs, model), held_out, 0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once, and report what is removed and kept per document.

    Also count repeated passages of over 50 words, including those under 400 bytes, which are not removed.
    """
    docs = read_table(spark, data_dir, "documents")
    deduplicated = substring_dedup.remove_duplicate_substrings(
        docs, passage_words=substring_dedup.PASSAGE_WORDS
    )
    passage_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, p: acc + p["end"] - p["start"]
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_repeated_passages"),
        passage_words.alias("n_repeated_words"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Rows with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
