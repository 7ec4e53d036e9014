import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import gru, jobs
from spokeflow.llm.gru import CLASS_SIZE, END, SYMBOLS, GRUNetwork
from spokeflow.llm.lm_scoring import score_documents, train_language_model
from spokeflow.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    lower_ascii,
    prose,
    split_words,
)


@pytest.fixture
def network():
    num_parameters = len(GRUNetwork.untrained(np.ones(SYMBOLS), 4).parameters)
    return GRUNetwork(np.random.default_rng(1).normal(0, 0.5, num_parameters), 4)


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def expected_unigram_result(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokenize(text)
    )
    return (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        pytest.approx(score, rel=1e-9),
    )


def reference_forward_pass(network, symbols):
    """Compute the log-likelihood with the standard GRU equations, carrying one hidden state through the sequence."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.width)
    log_likelihood = 0.0
    for prev_symbol, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(
            network.from_input @ network.embedding[prev_symbol]
            + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_index, member_index = divmod(symbol, CLASS_SIZE)
        log_likelihood += log_softmax(network.to_class @ [*state, 1])[class_index]
        log_likelihood += log_softmax(network.to_member[class_index] @ [*state, 1])[
            member_index
        ]
    return log_likelihood


@pytest.mark.parametrize("window", [7, 4096])
def test_windowed_log_likelihood_matches_full_forward_pass(
    network, monkeypatch, window
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", window)
    sequences = [
        [*np.random.default_rng(length).integers(1, SYMBOLS, length), END]
        for length in (5, 0, 90, 5, 31)
    ]
    scores = network.log_likelihoods(np.concatenate(sequences))
    assert scores == pytest.approx(
        [reference_forward_pass(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_finite_differences(network):
    batch = np.array([[5, 700, END, 33, 5, END], [1023, 40, 41, 40, 2, END]])
    gradient, _ = network.gradient(
        np.roll(batch, 1, axis=1).T, batch.T, network.empty_state(2)
    )

    def loss(parameters):
        return (
            -GRUNetwork(parameters, 4).log_likelihoods(batch.ravel()).sum() / batch.size
        )

    for direction in np.random.default_rng(2).normal(0, 1e-6, (8, len(gradient))):
        loss_delta = loss(network.parameters + direction) - loss(
            network.parameters - direction
        )
        assert loss_delta / 2 == pytest.approx(gradient @ direction, rel=1e-5)


def test_counts_are_exact_and_scores_are_independent_of_head_size(spark):
    texts = [
        *(prose(n, 400) for n in range(60)),
        *EDGE_CASE_TEXTS,
        prose(0, 400),
        prose(99, 20_000) + " Unseen",
    ]
    docs_df = documents(spark, texts)
    counts = Counter(token for text in texts[:-1] for token in tokenize(text))
    train_df = docs_df.filter(f"doc_id < {len(texts) - 1}")
    small, large = (
        by_id(score_documents(docs_df, train_language_model(train_df, 8, head_size)))
        for head_size in (0, 10**6)
    )
    for doc_id, text in enumerate(texts):
        assert small[doc_id][1:4] == large[doc_id][1:3] + (
            pytest.approx(large[doc_id][3]),
        )
        assert small[doc_id][1:4] == expected_unigram_result(text, counts)
        assert (
            small[doc_id].score == pytest.approx(large[doc_id].score, rel=1e-5)
            and small[doc_id].score < 0
        )


def test_single_word_text_probabilities_sum_to_less_than_one(spark):
    texts = [prose(n, 1) for n in range(6000)]
    model = train_language_model(documents(spark, texts), width=8)
    scores = score_documents(
        documents(spark, sorted({text.lower() for text in texts})), model
    ).collect()
    assert len(scores) > 1000 and 0.7 < sum(10**row.score for row in scores) < 1


def test_model_learns_long_range_dependencies(spark):
    def generate_text(seed, match_pairs):
        rng = random.Random(seed)
        pairs = [(rng.randrange(4), rng.randrange(4)) for _ in range(40)]
        return " ".join(
            f"open{a} and so on close{a if match_pairs else b}" for a, b in pairs
        )

    model = train_language_model(
        documents(spark, [generate_text(n, True) for n in range(400)], partitions=2)
    )
    scores = by_id(
        score_documents(
            documents(spark, [generate_text(-1, True), generate_text(-1, False)]), model
        )
    )
    assert (
        scores[0].score > scores[1].score + 20
        and scores[0].score > 0.3 * scores[0].unigram_score
    )


def test_model_trained_on_empty_corpus_returns_finite_score(spark):
    model = train_language_model(documents(spark, []))
    [row] = score_documents(documents(spark, ["two words"]), model).collect()
    assert row[1:4] == (3, 0, pytest.approx(0)) and math.isfinite(row.score)


def test_job_outperforms_exact_unigram_baseline_on_held_out_texts(spark, sample_dir):
    docs = by_id(read_table(spark, sample_dir, "documents"))
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in docs.keys() - held_out_ids
        for token in tokenize(docs[doc_id].text)
    )
    scores = by_id(jobs.language_model_scores(spark, sample_dir))
    for doc_id, doc in docs.items():
        row = scores[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_result(
            doc.text, counts
        )
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
    assert sum(scores[i].score for i in held_out_ids) > 0.95 * sum(
        scores[i].base_score for i in held_out_ids
    )
