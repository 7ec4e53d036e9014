"""Detect personal data (PII) by format, then by surrounding context.

Email addresses, IP addresses, card numbers and phone numbers are matched by format and used as bootstrapping seeds
(Agichtein and Gravano 2000). Their context words become patterns. A pattern is trusted if most of the distinct
identifiers it matches are known PII, and its remaining matches are then labelled as PII too, which in turn supports
more patterns. The pattern-instance graph stays in a DataFrame throughout, and duplicate texts add no edges.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from spokeflow.llm import identifiers
from spokeflow.llm.blocks import map_text_column
from spokeflow.llm.columns import row_key, text_or_empty, unique_column_name
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

logger = logging.getLogger(__name__)

DISCOVERED_KIND = "identifier"

_MENTIONS = "array<struct<kind: string, start: int, end: int, instance: string, patterns: array<string>>>"
_MENTION = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern: ``min_support`` known instances and a confidence of ``min_confidence``.

    Discovered instances get ``decay`` times the pattern's confidence, so confidence drops with distance from the seeds.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    decay: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each row's PII ``spans`` as ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    Spans are ordered by kind (email, ip, card, phone, then the discovered "identifier"), then by start. Spans of
    different formats may overlap; discovered spans never do. Null and empty texts have no spans, and duplicate
    rows get identical spans. ``seeds`` can supply additional known identifiers in an ``instance`` column.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_spans(docs, seeds, config).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as [EMAIL]. Rows without PII are returned unchanged.

    If ``length_column`` exists in ``docs``, it is updated with the new length of each redacted text.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    pii_spans = (
        _with_spans(docs, seeds, config)
        .filter("size(spans) > 0")
        .select("key", "spans")
        .distinct()
    )
    docs_with_spans = docs.join(
        pii_spans.toDF(key_col, spans_col), row_key() == col(key_col), "left"
    )
    redacted = arrow_udf(_redact_texts, "string")(
        when(isnotnull(spans_col), _valid_text()), spans_col
    )
    docs_with_spans = docs_with_spans.withColumn("text", coalesce(redacted, "text"))
    if length_column in docs.columns:
        length = when(isnotnull(spans_col), F.length("text")).otherwise(
            col(length_column)
        )
        docs_with_spans = docs_with_spans.withColumn(length_column, length)
    return docs_with_spans.drop(key_col, spans_col)


def bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Expand ``seeds`` over distinct ``pattern``, ``instance`` edges until trusted patterns find no new instances.

    Returns every known ``instance`` with its ``confidence`` and the ``generation`` that found it (0 for seeds).
    """
    known = materialize(
        seeds.distinct().withColumns({"confidence": lit(1.0), "generation": lit(0)})
    )
    generation, new_count = 0, True
    while new_count:
        generation += 1
        graph = lookup_join(edges, known, ["instance"])
        # Smooth the denominator by 1 to avoid overconfidence in rarely seen patterns.
        patterns = graph.groupBy("pattern").agg(
            count("confidence").alias("support"),
            F.round(F.sum("confidence") / (count("*") + 1), 9).alias("trust"),
        )
        trusted_patterns = patterns.filter(
            f"support >= {config.min_support} AND trust >= {config.min_confidence}"
        )
        trusted_matches = lookup_join(
            graph.filter("confidence IS NULL"), trusted_patterns, ["pattern"], "inner"
        )
        new_instances = trusted_matches.groupBy("instance").agg(
            F.max("trust") * config.decay, lit(generation)
        )
        expanded, new_count = materialize_and_measure(
            known.union(new_instances), count_if(col("generation") == generation)
        )
        logger.info("Generation %d discovered %d identifiers", generation, new_count)
        release(known)
        known = expanded
    return known


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    mentions = map_text_column(_valid_text(), _extract_mentions, _MENTIONS).alias(
        "mentions"
    )
    scanned = materialize(docs.select("doc_id", row_key().alias("key"), mentions))
    mentions = scanned.select("key", inline("mentions"))
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    )
    format_matches = mentions.filter("kind IS NOT NULL").select("instance")
    seeds = (
        format_matches
        if seeds is None
        else format_matches.union(seeds.select(lower("instance")).dropna())
    )
    known = bootstrap_instances(edges, seeds, config)
    release(edges)

    discovered = lookup_join(
        mentions.filter("kind IS NULL"), known, ["instance"], "inner"
    ).groupBy("key")
    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    discovered = discovered.agg(sort_array(collect_set(span)).alias("discovered"))
    format_spans = expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL), m -> struct(m.kind, m.start, m.end))"
    )
    spans = concat(format_spans, coalesce("discovered", array()))
    return scanned.join(discovered, "key", "left").select(
        "doc_id", "key", spans.alias("spans")
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _extract_mentions(texts: pa.Array) -> pa.Array:
    return pa.array(
        [identifiers.mentions(text) for text in texts.to_pylist()], pa.list_(_MENTION)
    )


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            identifiers.redact_spans(text, text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.string(),
    )
