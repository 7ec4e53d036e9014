"""Learn a lexicon of abusive terms and an allowlist of benign fuzzy matches from labelled documents in any language."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, length

from spokeflow.llm.blocks import map_blocks, map_text_column, run_starts
from spokeflow.llm.levenshtein import NO_TERM, LexiconAutomaton
from spokeflow.llm.training import sigmoid
from spokeflow.llm.words import Words, tokenize_alphanumeric
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

MAX_TERMS = 2000
MAX_BENIGN_SPELLINGS = 100_000

# Priors: the expected number of abusive words, and the expected toxic fraction of the documents containing them.
_EXPECTED_TERMS, _TERM_PRECISION = 100, 0.9
_MIN_LOG_ODDS, _SEED_LOG_ODDS = -2.0, 8.0
_MAX_TERM_LETTERS = 40
# Characters that replace letters in obfuscated spellings.
_OBFUSCATION_CHARS = b"*@$!"


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log-odds of being abusive and a per-term confidence weight for fuzzy matches.

    ``evidence`` holds the log-likelihood ratios that one clean and one toxic document add to each of their words.
    """

    terms: list[str]
    log_odds: np.ndarray
    evidence: np.ndarray
    misspelling_trust: np.ndarray
    innocent: pa.Array
    automaton: LexiconAutomaton

    def hits(
        self, words: Words, labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words that match a term and the probability that each is abusive.

        When scoring training documents, pass their ``labels`` to subtract each one's own contribution (leave-one-out).
        """
        encoded = words.strings().dictionary_encode()
        terms, edits = self.automaton.match(encoded.dictionary)
        fuzzy = np.flatnonzero(edits)
        terms[
            fuzzy[
                pc.is_in(encoded.dictionary.take(fuzzy), self.innocent).to_numpy(
                    zero_copy_only=False
                )
            ]
        ] = NO_TERM
        word_ids = encoded.indices.to_numpy()
        matches = np.flatnonzero((terms != NO_TERM).take(word_ids))
        terms = terms[word_ids[matches]]
        is_exact = edits[word_ids[matches]] == 0
        log_odds = self.log_odds[terms]
        if labels is not None:
            log_odds = (
                log_odds
                - is_exact
                * self.evidence[
                    labels[np.searchsorted(words.bounds, matches, "right") - 1]
                ]
            )
        return matches, sigmoid(log_odds) * np.where(
            is_exact, 1.0, self.misspelling_trust[terms]
        )


def tokenize_obfuscated(texts: pa.Array) -> Words:
    return tokenize_alphanumeric(texts, _OBFUSCATION_CHARS)


def learn_lexicon(
    examples: DataFrame, seed_terms: Sequence[str] = (), max_terms: int = MAX_TERMS
) -> Lexicon:
    """Build a lexicon from ``seed_terms`` and up to ``max_terms`` words that predict a ``label`` of 1."""
    counts = map_blocks(
        examples.select("text", "label"),
        _document_counts,
        "word string, clean long, toxic long",
    )
    counts = counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic_rate = expr("coalesce((sum(toxic) + 1) / (sum(clean + toxic) + 2), 0.5)")
    counts, (vocab_size, toxic_rate) = materialize_and_measure(
        counts, array(count("*"), toxic_rate)
    )

    precision = toxic_rate + _TERM_PRECISION * (1 - toxic_rate)
    evidence = np.log([(1 - precision) / (1 - toxic_rate), precision / toxic_rate])
    prior = math.log(min(0.01, _EXPECTED_TERMS / max(vocab_size, 1)))
    log_odds = (
        prior + col("clean") * float(evidence[0]) + col("toxic") * float(evidence[1])
    )
    # Include words that miss the threshold by one clean example; otherwise leave-one-out scoring would be biased.
    candidates = counts.filter(log_odds - float(evidence[0]) >= _MIN_LOG_ODDS)
    scores = _select_top_terms(candidates, log_odds, max_terms) | {
        term.lower(): _SEED_LOG_ODDS for term in seed_terms
    }
    terms = sorted(scores, key=lambda term: (-scores[term], term))
    automaton = LexiconAutomaton(
        terms, [_max_edit_distance(term, scores[term]) for term in terms], swaps=True
    )
    confidence, allowlist = _evaluate_fuzzy_matches(
        counts, automaton, len(terms), toxic_rate
    )
    release(counts)
    return Lexicon(
        terms,
        np.array([scores[term] for term in terms]),
        evidence,
        confidence,
        allowlist,
        automaton,
    )


def _max_edit_distance(term: str, log_odds: float) -> int:
    """Require an exact match for short or low-confidence terms, where one edit gives too many false positives."""
    return 0 if len(term) < 4 or log_odds < 1 else 1


def _select_top_terms(
    counts: DataFrame, log_odds: Column, max_terms: int
) -> dict[str, float]:
    candidates = counts.filter(
        (col("toxic") > 1) & (length("word") <= _MAX_TERM_LETTERS)
    )
    return dict(
        candidates.orderBy(log_odds.desc(), "word")
        .select("word", log_odds)
        .limit(max_terms)
        .collect()
    )


def _evaluate_fuzzy_matches(
    counts: DataFrame, automaton: LexiconAutomaton, term_count: int, toxic_rate: float
) -> tuple[np.ndarray, pa.Array]:
    """Return per-term confidence weights and an allowlist, based on the training words one edit away from a term.

    Matches that recur in clean documents are allowlisted as legitimate words, such as "crown" for "clown". Matches
    seen only once are a proxy for unseen spellings: their toxic rate sets the confidence in a term's fuzzy matches.
    """

    def fuzzy_match(words: pa.Array) -> pa.Array:
        terms, edits = automaton.match(words)
        return pa.array(terms, mask=edits == 0)

    matches = counts.withColumn(
        "term", map_text_column(col("word"), fuzzy_match, "bigint")
    ).filter("term IS NOT NULL")
    matches = materialize(matches)
    benign = matches.filter(
        f"clean > 1 AND toxic < {(1 + toxic_rate) / 2} * (clean + toxic)"
    )
    allowlist = (
        benign.orderBy(desc("clean"), "word")
        .limit(MAX_BENIGN_SPELLINGS)
        .toArrow()["word"]
    )
    excess = F.sum(col("toxic") - toxic_rate) / (1 - toxic_rate)
    singletons = (
        matches.filter("clean + toxic = 1")
        .groupBy("term")
        .agg((excess + _TERM_PRECISION) / (count("*") + 1))
    )
    confidence = np.full(term_count, _TERM_PRECISION)
    for term, value in singletons.collect():
        confidence[term] = max(value, 0.0)
    release(matches)
    return confidence, allowlist.combine_chunks().cast(pa.large_binary())


def _document_counts(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Count the clean and toxic documents containing each word in a block."""
    words = tokenize_obfuscated(examples["text"])
    encoded = words.strings().dictionary_encode()
    doc_word_keys = np.sort(words.owners() << 32 | encoded.indices.to_numpy())
    doc_word_keys = doc_word_keys[run_starts(doc_word_keys)]
    bins = (
        2 * (doc_word_keys & 0xFFFFFFFF)
        + examples["label"].to_numpy()[doc_word_keys >> 32]
    )
    clean, toxic = (
        np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
    )
    return pa.record_batch(
        {"word": encoded.dictionary.cast(pa.string()), "clean": clean, "toxic": toxic}
    )
