"""Quality filtering by weak supervision. Built-in Spark functions only.

Each rule votes for a text, against it, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy from rule agreement across the corpus. Texts are filtered on their posterior probability of being
high quality, so one unreliable rule cannot reject a text on its own (Dawid and Skene 1979; Ratner et al. 2016).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from spokeflow.llm.columns import WORD, count_matches, let, text_or_empty
from spokeflow.plans.lineage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Smoothing prior: each rule starts with this pseudo-count of votes at this accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
# Clamp accuracies so that no rule is worse than chance or too confident to be outvoted.
_ACCURACY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class Rule:
    """A labelling function of SQL predicates over ``text_statistics``: votes -1 if ``bad``, else 1 if ``good``, else 0."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", bad=f"n_words < {MIN_WORDS}"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "signs",
        bad="n_signs > 0.1 * word_chars",
        good="n_signs BETWEEN 0.005 * word_chars AND 0.07 * word_chars",
    ),
    Rule("digits", bad="n_digits > 0.3 * word_chars"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule(
        "punctuation",
        bad="n_signs - n_prose_marks > 0.2 * n_words",
        good="n_prose_marks > 0.8 * n_signs",
    ),
    Rule("sentences", bad="50 * n_stops < n_words OR n_stops > 0.5 * n_words"),
    Rule("line_ends", bad="n_closed_lines < 0.7 * n_lines"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 0.8 * pow(n_words, 0.85)"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for high-quality texts and the estimated accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is high quality, given its votes."""
        weights = lit([_logit(accuracy) for accuracy in self.accuracies])
        weighted_votes = zip_with(votes, weights, lambda vote, weight: vote * weight)
        return 1 / (
            1
            + exp(
                -aggregate(
                    weighted_votes, lit(_logit(self.good_share)), lambda acc, x: acc + x
                )
            )
        )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's statistics, ``votes``, ``quality_probability`` and ``kept`` flag.

    Texts that are too short or too repetitive, including null and empty texts, are flagged ``base_failed`` and
    rejected regardless of the votes. ``min_probability`` is inclusive. Duplicate rows all count towards the fit.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    votes = array(*(rule.vote() for rule in rules))
    docs_with_votes = materialize(text_statistics(docs)).withColumn("votes", votes)
    probability = fit_label_model(docs_with_votes, len(rules)).probability(col("votes"))
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return docs_with_votes.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (probability >= min_probability),
            "quality_probability": probability,
        }
    )


def fit_label_model(
    docs_with_votes: DataFrame, rule_count: int, tolerance: float = 1e-3
) -> LabelModel:
    """Run expectation-maximisation on the ``votes`` column until every estimate changes by less than ``tolerance``.

    The model cannot distinguish texts with identical votes, so each iteration reads only a count per vote pattern.
    """
    pattern_counts = materialize(
        docs_with_votes.groupBy("votes").count().hint("rebalance")
    )
    doc_count = col("count")
    vote = col("vote")
    posterior = col("good")
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * rule_count)
    while True:
        # Append a dummy rule that always votes 1, so that its accuracy estimates the class prior.
        rule_votes = posexplode(array_append("votes", 1)).alias("rule", "vote")
        expected = pattern_counts.select(
            doc_count, model.probability(col("votes")).alias("good"), rule_votes
        ).filter(vote != 0)
        correct_votes = F.sum(
            doc_count * when(vote > 0, posterior).otherwise(1 - posterior)
        )
        accuracy = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            F.sum(doc_count) + _PRIOR_VOTES
        )
        accuracy_by_rule = dict(expected.groupBy("rule").agg(accuracy).collect())
        *accuracies, good_share = (
            accuracy_by_rule.get(rule, _PRIOR_ACCURACY)
            for rule in range(rule_count + 1)
        )
        accuracies = [
            min(max(value, _ACCURACY_RANGE[0]), _ACCURACY_RANGE[1])
            for value in accuracies
        ]
        max_delta = max(
            abs(a - b)
            for a, b in zip(
                (good_share, *accuracies), (model.good_share, *model.accuracies)
            )
        )
        model = LabelModel(good_share, tuple(accuracies))
        if max_delta < tolerance:
            return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts available to rules, without a shuffle.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_repeat_words`` counts the words covered by an 8-gram that occurs more than once in the text.
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Strip whitespace and lowercase or uncased letters. Little remains of prose, so repeated scans are cheap.
        regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}]+", "").alias(
            "marks"
        ),
    )
    words = col("words")
    lines = col("lines")
    marks = col("marks")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(marks, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            _word_ngrams(words, REPEAT_WINDOW), _count_words_in_repeats
        ),
        "n_distinct_words": size(array_distinct(words)),
        "n_lines": size(lines),
        "n_closed_lines": size(
            F.filter(lines, lambda line: substring(line, -3, 3).rlike("[.!?…。]"))
        ),
        "n_capitals": length(regexp_replace(marks, r"\P{Lu}+", "")),
        "n_digits": length(regexp_replace(marks, r"\P{N}+", "")),
        "n_signs": length(regexp_replace(marks, r"[\p{L}\p{N}]+", "")),
        "n_prose_marks": count_matches(
            marks, r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}。，、]|(?<!!)!(?!!)"""
        ),
        "n_stops": count_matches(marks, "[.!?。]"),
        "n_exclamations": count_matches(marks, "!"),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _word_ngrams(words: Column, width: int) -> Column:
    """Build word n-gram strings by recursively concatenating half-width n-grams. ``width`` must be a power of two."""
    if width == 1:
        return words

    def concat_halves(halves: Column) -> Column:
        count = greatest(size(halves) - width // 2, lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, width // 2 + 1, count)
        return zip_with(left, right, lambda a, b: concat(a, lit(" "), b))

    return let(_word_ngrams(words, width // 2), concat_halves)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words covered by duplicate n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        next_starts = F.slice(starts, 2, size(starts))
        new_word_counts = zip_with(
            starts, next_starts, lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    repeated_word_count = let(
        let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return when(
        size(array_distinct(windows)) < size(windows), repeated_word_count
    ).otherwise(0)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
