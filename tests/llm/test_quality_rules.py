import random
from collections import Counter

import pytest

from spokeflow.llm import jobs
from spokeflow.llm.quality_rules import (
    fit_label_model,
    evaluate_quality,
    text_statistics,
)
from spokeflow.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose, split_words
from tests.support.sessions import get_executed_plan

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_base_metrics_match_reference(spark):
    rng = random.Random(2)
    noise = [
        "".join(rng.choices(["a ", "a ", "ab\t", "b", "\n", "\r\n", "|"], k=n * 5))
        for n in range(60)
    ]
    boundary_cases = [
        "a " * 8,
        "a " * 9,
        "a b c d e f g h x a b c d e f g h",
        "ab c d e f g h i a bc d e f g h i",
    ]
    texts = [*EDGE_CASE_TEXTS, *noise, *boundary_cases, prose(1, 90_000)]
    for doc_id, row in by_id(evaluate_quality(documents(spark, texts))).items():
        assert [row[name] for name in BASE_COLUMNS] == expected_base_metrics(
            texts[doc_id]
        )
        assert not (row.base_failed and row.kept)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(3)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)

    def sample_votes(true_label):
        return [
            rng.choices([true_label, -true_label, 0], [accuracy, 1 - accuracy, 0.4])[0]
            for accuracy in accuracies
        ]

    rows = [(sample_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    model = fit_label_model(
        spark.createDataFrame(rows, "votes array<int>"), len(accuracies)
    )
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.025
    )


def test_tolerates_single_rule_failure_but_rejects_low_quality_text(spark):
    # Generate synthetic low-quality text by corrupting prose.
    corrupted = [
        " ".join(w.upper() + suffix for w in prose(n).split())
        for n in range(10)
        for suffix in ("!!", "###", " |")
    ]
    unpunctuated_lines = prose("wrapped").replace(".\n", "\n")
    results = by_id(
        evaluate_quality(
            documents(
                spark, [unpunctuated_lines, *corrupted, *map(prose, range(100, 200))]
            )
        )
    )
    assert -1 in results[0].votes
    assert [doc_id for doc_id, row in sorted(results.items()) if not row.kept] == list(
        range(1, 31)
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        text_statistics(read_table(spark, sample_dir, "documents"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_job_is_accurate_on_unseen_labels(spark, sample_dir):
    docs, labels = (
        by_id(read_table(spark, sample_dir, name)) for name in ("documents", "labels")
    )
    results = by_id(jobs.quality_verdicts(spark, sample_dir))
    assert all(
        [results[i][name] for name in BASE_COLUMNS] == expected_base_metrics(doc.text)
        for i, doc in docs.items()
    )
    correct = [
        results[i].kept == label.quality
        for i, label in labels.items()
        if not results[i].base_failed
    ]
    assert sum(correct) >= 0.97 * len(correct)
