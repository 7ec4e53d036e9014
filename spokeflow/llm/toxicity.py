"""Toxicity scoring based on fuzzy matches of abusive terms and their context.

Each word is matched with a Levenshtein automaton over the lexicon's trie. The context window around each hit
distinguishes quoted and reported speech from targeted abuse. A logistic regression, fitted on labelled examples, maps
a text's hits to a probability. Scoring is a column expression, so it needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from spokeflow.llm.abuse_lexicon import Lexicon, learn_lexicon, tokenize_obfuscated
from spokeflow.llm.blocks import map_blocks, map_text_column
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.training import MAX_EXAMPLES, labelled_examples, sigmoid

THRESHOLD = 0.3

_CONTEXT_BYTES, _BURST_WORDS = 160, 50
# English context cues within three words of a term in the same sentence, and their score multipliers.
_NEARBY_BEFORE = r"\b(?:{})\b(?:[^\w.!?\n]+\w+){{0,3}}[^\w.!?\n]+$"
_REPORTING = "said|says|wrote|writes|called|calling|quoted?|word|term|slur|insult"
_SECOND_PERSON = "you|your|yourself|u|ur"
_NEGATED = re.compile(_NEARBY_BEFORE.format(_REPORTING))
_DENIED = re.compile(_NEARBY_BEFORE.format("not|never|nobody"))
_TARGETED_BEFORE = re.compile(_NEARBY_BEFORE.format(_SECOND_PERSON))
_TARGETED_AFTER = re.compile(
    rf"(?:[^\w.!?\n]+\w+){{0,2}}[^\w.!?\n]+(?:{_SECOND_PERSON})\b"
)
_QUOTE_OPENS = re.compile(r'(?:[“„«]|(?<![\w.,!?])"(?!\s))[^"“”„«»\n]*$')
_QUOTE_CLOSES = re.compile(r'[^"“”„«»\n]*["“”»]')
_QUOTED_LINE = re.compile(r"\n ?> [^\n]*$")
_QUOTED_FACTOR = 0.15
_REPORTED_FACTOR = 0.4
_DENIED_FACTOR = 0.5
_AIMED_FACTOR = 1.5

# Prior coefficients for the logistic regression, and the strength of the L2 regularization towards them.
_PRIOR_CURVE = np.array([-4.0, 1.5, 1.5, 1.5])
_PRIOR_STRENGTH = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: np.ndarray

    def assess(self, text_col: str = "text") -> Column:
        """Return a struct of the ``score`` (0 to 1) and the lexicon hit count. Both depend only on the text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, hit_counts = _extract_features(texts, self.lexicon)
            return pa.StructArray.from_arrays(
                [sigmoid((features * self.curve).sum(1)), hit_counts],
                ["score", "n_hits"],
            )

        return map_text_column(
            make_valid_utf8(text_or_empty(text_col)),
            score_batch,
            "score double, n_hits long",
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents, labelled by the ``toxic`` column of ``labels``.

    ``seed_terms`` count as abusive regardless of the labels. Without labels or seed terms, every text gets the same
    low score.
    """
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    examples = labelled_examples(texts, labels, "toxic", max_examples)
    lexicon = learn_lexicon(examples, seed_terms)

    def extract_leave_one_out_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, _ = _extract_features(
            batch["text"], lexicon, batch["label"].to_numpy()
        )
        return pa.record_batch(
            [*features.round(2).T, batch["label"]],
            ["one", "total", "burst", "density", "label"],
        )

    schema = "one double, total double, burst double, density double, label int"
    samples = map_blocks(
        examples.select("text", "label"), extract_leave_one_out_features, schema
    )
    samples = np.array(
        sorted(samples.groupBy(*samples.columns).count().collect())
    ).reshape(-1, 6)
    return ToxicityModel(
        lexicon, _fit_logistic_regression(samples[:, :4], samples[:, 4], samples[:, 5])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``score`` and ``n_hits``. Null and empty texts score the same as any text without hits.

    Duplicate rows get the same score. Long texts are not truncated, other columns are ignored, and an empty input
    returns no rows.
    """
    return docs.select("doc_id", model.assess().alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``."""
    return docs.filter(model.assess()["score"] < threshold)


def context_factor(before: str, after: str) -> float:
    """Return a term's weight in its lowercased context: lower if quoted, reported or negated, higher if targeted."""
    factor = _REPORTED_FACTOR if _NEGATED.search(before) else 1.0
    if (
        _QUOTE_CLOSES.match(after)
        and _QUOTE_OPENS.search(before)
        or _QUOTED_LINE.search("\n" + before)
    ):
        return factor * _QUOTED_FACTOR
    if _DENIED.search(before):
        return factor * _DENIED_FACTOR
    return factor * (
        _AIMED_FACTOR
        if _TARGETED_BEFORE.search(before) or _TARGETED_AFTER.match(after)
        else 1.0
    )


def _extract_features(
    texts: pa.Array, lexicon: Lexicon, held_out_labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's features and hit count.

    The features are an intercept and three log-scaled sums of hit scores: in total, in the highest-scoring window
    (burst) and per 100 words.
    """
    words = tokenize_obfuscated(texts)
    hits, probabilities = lexicon.hits(words, held_out_labels)
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    starts = words.starts[hits]
    ends = words.ends[hits]
    context_starts = np.maximum(starts - _CONTEXT_BYTES, words.offsets[text_indices])
    context_ends = np.minimum(ends + _CONTEXT_BYTES, words.offsets[text_indices + 1])
    data = words.data.tobytes()
    scores = probabilities * [
        context_factor(
            data[left:start].decode(errors="ignore"),
            data[end:right].decode(errors="ignore"),
        )
        for left, start, end, right in np.column_stack(
            [context_starts, starts, ends, context_ends]
        ).tolist()
    ]

    # Fixed-point sums (thousandths) are exact, so a text's score does not depend on other texts in the block.
    prefix_sums = np.append(0, np.cumsum(np.rint(1000 * scores)))
    burst_ends = np.searchsorted(
        hits, np.minimum(hits + _BURST_WORDS, words.bounds[text_indices + 1])
    )
    burst = np.zeros(len(texts))
    np.maximum.at(
        burst, text_indices, (prefix_sums[burst_ends] - prefix_sums[:-1]) / 1000
    )
    hit_bounds = np.searchsorted(hits, words.bounds)
    total = np.diff(prefix_sums[hit_bounds]) / 1000
    density = 100 * total / (words.counts() + _BURST_WORDS)
    return np.column_stack(
        [np.ones(len(texts)), *np.log1p([total, burst, density])]
    ), np.diff(hit_bounds)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, halving any step that would not reduce the loss."""

    def loss(coefs: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
        return counts @ log_losses + _PRIOR_STRENGTH / 2 * np.sum(
            (coefs - _PRIOR_CURVE) ** 2
        )

    coefs = _PRIOR_CURVE
    while True:
        predicted = sigmoid(features @ coefs)
        gradient = features.T @ (counts * (predicted - labels)) + _PRIOR_STRENGTH * (
            coefs - _PRIOR_CURVE
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) >= loss(coefs):
            if np.abs(step := step / 2).max() < 1e-6:
                return coefs
        coefs = coefs - step
