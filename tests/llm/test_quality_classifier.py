import zlib
from itertools import combinations

import numpy as np
import pytest

from spokeflow.llm import jobs
from spokeflow.llm.factorization_machine import FactorizationMachine, SparseRows
from spokeflow.llm.quality_classifier import score_quality, train_quality_model
from spokeflow.llm.tables import read_table
from tests.llm.corpus import LABELS_SCHEMA, EDGE_CASE_TEXTS, by_id, documents, prose

ROWS = SparseRows(
    np.array([0, 1, 4, 8]), np.array([2, 0, 3, 5, 1, 2, 3, 4]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(0).normal(size=4 * 6)


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    model = FactorizationMachine(PARAMETERS, 6)
    expected = []
    for start, end in zip(ROWS.bounds, ROWS.bounds[1:]):
        entries = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        interactions = (
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        expected.append(
            sum(model.weights[i] * x for i, x in entries) + sum(interactions)
        )
    assert model.log_odds(ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def loss(parameters):
        return np.logaddexp(
            0, (1 - 2 * labels) * FactorizationMachine(parameters, 6).log_odds(ROWS)
        ).mean()

    expected = [
        (loss(PARAMETERS + step) - loss(PARAMETERS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(PARAMETERS))
    ]
    assert FactorizationMachine(PARAMETERS, 6).gradient(ROWS, labels) == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_nonlinear_feature_interaction(spark):
    """Uppercase text is labelled high quality in one source and low quality in the other."""
    ids = range(1200)
    texts = [prose(n, 60).upper() if n % 2 else prose(n, 60) for n in ids]
    docs = documents(
        spark,
        texts,
        sources=["telegrams" if n % 4 > 1 else None for n in ids],
        partitions=2,
    )
    true_labels = {n: int(n % 2 == (n % 4 > 1)) for n in ids}
    labels = spark.createDataFrame(
        [(n, true_labels[n], None) for n in range(1000)], LABELS_SCHEMA
    )
    scores = score_quality(
        docs.filter("doc_id >= 1000"),
        train_quality_model(docs, labels, metadata=["source"]),
    )
    assert (
        sum((row.score >= 0.5) == true_labels[row.doc_id] for row in scores.collect())
        >= 195
    )


def test_scores_are_near_half_without_usable_labels(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, prose(1)])
    model = train_quality_model(
        docs, spark.createDataFrame([(0, None, 1), (None, 1, 1)], LABELS_SCHEMA)
    )
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [0.5] * 8, abs=0.02
    )


def test_job_is_accurate_on_held_out_labels_and_scores_duplicates_equally(
    spark, sample_dir
):
    docs, labels = (
        by_id(read_table(spark, sample_dir, name)) for name in ("documents", "labels")
    )
    results = by_id(jobs.quality_scores(spark, sample_dir))
    score_by_text = {}
    for doc_id, row in results.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        ) and row.predicted == (row.score >= 0.5)
        assert score_by_text.setdefault(docs[doc_id].text, row.score) == pytest.approx(
            row.score
        )
    correct = [
        results[i].predicted == label.quality
        for i, label in labels.items()
        if results[i].held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)
