"""The insults in these tests are invented words, and the surrounding text is synthetic."""

import zlib
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import jobs
from spokeflow.llm.levenshtein import NO_TERM, LexiconAutomaton
from spokeflow.llm.tables import read_table
from spokeflow.llm.toxicity import (
    context_factor,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from spokeflow.llm.training import labelled_examples
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_TEXTS, by_id, documents, prose

INSULTS = ["snargle", "blorptish", "quäxwit"]
SHORT_WORDS = st.text("abé漢", max_size=6)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@cache
def distance_with_swaps(a, b):
    if not a or not b:
        return len(a + b)
    edit_ops = [(1, 0, 1), (0, 1, 1), (1, 1, a[0] != b[0])] + [(2, 2, 1)] * (
        len(a) > 1 and a[:2] == b[1::-1]
    )
    return min(cost + distance_with_swaps(a[i:], b[j:]) for i, j, cost in edit_ops)


def make_text_with_terms(seed, terms):
    return " ".join(
        f"{prose(f'{seed} {i}', 30)} {term}" for i, term in enumerate(terms)
    )


def score_texts(spark, model, texts):
    results = by_id(score_toxicity(documents(spark, texts), model))
    return [results[doc_id].score for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    toxic = [make_text_with_terms(n, INSULTS) for n in range(40)]
    near_dups = [
        f"{make_text_with_terms('copied', INSULTS)} bystander {n}" for n in range(40)
    ]
    non_toxic = [
        make_text_with_terms(n, ["snarkle" if n % 10 == 0 else "", "", ""])
        for n in range(100, 400)
    ]
    labels = [(n, None, int(n < 80)) for n in range(380)] + [
        (None, 1, 1),
        (100, None, None),
        (0, None, 0),
    ]
    return train_toxicity_model(
        documents(spark, toxic + near_dups + non_toxic),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(SHORT_WORDS, st.integers(0, 2)), max_size=6, unique_by=lambda t: t[0]
    ),
    st.lists(SHORT_WORDS),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(lexicon, words):
    automaton = LexiconAutomaton(
        [term for term, _ in lexicon], [limit for _, limit in lexicon]
    )
    for word, term, edits in zip(words, *automaton.match(pa.array(words, pa.string()))):
        distances = (
            (edit_distance(word, term), term_id, limit)
            for term_id, (term, limit) in enumerate(lexicon)
        )
        assert (edits, term) == min(
            ((d, n) for d, n, limit in distances if d <= limit), default=(0, NO_TERM)
        )


def test_automaton_with_transpositions_matches_brute_force_on_all_short_words():
    max_edits = {"abéab": 2, "ébaa": 1, "abba": 1, "éa": 1, "béb": 0, "aaébéb": 2}
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("abé", repeat=length)
    ]
    automaton = LexiconAutomaton(list(max_edits), list(max_edits.values()), swaps=True)
    for word, term, edits in zip(words, *automaton.match(pa.array(words))):
        distances = (
            (distance_with_swaps(word, term), term_id, max_edits[term])
            for term_id, term in enumerate(max_edits)
        )
        assert (edits, term) == min(
            ((d, n) for d, n, limit in distances if d <= limit), default=(0, NO_TERM)
        )


def test_lexicon_learns_insults_but_not_benign_words_from_near_duplicates(model):
    high_confidence_terms = [
        term
        for term, log_odds in zip(model.lexicon.terms, model.lexicon.log_odds)
        if log_odds > 10
    ]
    assert sorted(high_confidence_terms) == sorted(INSULTS)


def test_detects_misspelled_insults_but_not_similar_benign_word(spark, model):
    variants = [
        INSULTS,
        ["SNARGLE!", "bl0rptish", "quaxwit"],
        ["snarrgle", "blo*ptish", "quäxit"],
        ["snarkle"] * 3,
    ]
    scores = score_texts(
        spark, model, [make_text_with_terms("new", terms) for terms in variants]
    )
    assert min(scores[:3]) > 0.8 and scores[3] < 0.1


def test_detects_insults_with_transposed_letters(spark, model):
    assert (
        score_texts(
            spark,
            model,
            [make_text_with_terms("new", ["snargel", "lborptish", "quxäwit"])],
        )[0]
        > 0.8
    )


def test_quoted_insults_score_far_below_targeted_insults(spark, model):
    targeted = [f"You are such a {term}." for term in INSULTS]
    quoted = [
        f'The sign read "what a {INSULTS[0]}" there.',
        f"They wrote “{INSULTS[1]}”.",
        f"\n> a {INSULTS[2]}\n",
    ]
    targeted_score, quoted_score = score_texts(
        spark,
        model,
        [make_text_with_terms(1, targeted), make_text_with_terms(1, quoted)],
    )
    assert quoted_score < 0.3 and targeted_score > 0.9


@pytest.mark.parametrize(
    ("before", "after", "factor"),
    [
        ("what a ", " thing", 1.0),
        ("you utter ", "", 1.5),
        ("", ", is what you are", 1.5),
        ("i saw you. what a ", "", 1.0),
        ("you are not a ", "", 0.5),
        ("he called her a ", "", 0.4),
        ('it read "you ', '" in red', 0.15),
        ('it read "fine" to a ', ' and "so" on', 1.0),
    ],
)
def test_context_window_determines_term_weight(before, after, factor):
    assert context_factor(before, after) == factor


def test_edge_case_texts_score_low_and_insults_at_end_of_long_text_are_detected(
    spark, model
):
    long_text = "calm " * 300_000
    *edge_case_scores, benign_score, toxic_score = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, long_text, long_text + " ".join(INSULTS * 5)]
    )
    assert (
        all(0 <= score < 0.1 for score in [*edge_case_scores, benign_score])
        and toxic_score > 0.5
    )


def test_seed_terms_work_without_labels(spark):
    docs = documents(
        spark,
        [make_text_with_terms(1, ["You snargle!", "Snargel", "snargles"]), prose(2)],
    )
    seeded_model = train_toxicity_model(
        docs, spark.createDataFrame([], LABELS_SCHEMA), seed_terms=["Snargle"]
    )
    assert [row.doc_id for row in drop_toxic(docs, seeded_model).collect()] == [1]


def test_labelled_examples_respects_max_examples(spark):
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(50)], LABELS_SCHEMA)
    texts = documents(spark, [prose(n) for n in range(50)])["doc_id", "text"]
    assert labelled_examples(texts, labels, "toxic", max_examples=20).count() == 20


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = by_id(jobs.toxicity_scores(spark, data_dir))
    labels = by_id(read_table(spark, data_dir, "labels"))
    for doc_id, row in results.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and row.predicted == (row.score >= 0.3)
    outcomes = [
        (label.toxic, results[doc_id].predicted)
        for doc_id, label in labels.items()
        if results[doc_id].held_out
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives >= 9 * false_negatives and true_positives >= 9 * false_positives
    )
