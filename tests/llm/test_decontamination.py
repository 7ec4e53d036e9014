import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import decontamination, jobs
from spokeflow.llm.decontamination import (
    common_subsequence_length,
    drop_contaminated,
    flag_contamination,
)
from spokeflow.llm.latent_space import split_passages, fit_latent_space
from spokeflow.llm.tables import read_table
from spokeflow.llm.words import tokenize_alphanumeric
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, prose, words

BENCHMARK_ITEMS = [words(f"item {n}", 15 + 3 * n) for n in range(20)]


def benchmark(spark, rows=None):
    rows = rows or [(n, " ".join(item), None) for n, item in enumerate(BENCHMARK_ITEMS)]
    return spark.createDataFrame(rows, "item_id bigint, text string, answer string")


def make_contaminated_text(seed, item):
    return f"{prose(f'before {seed}', 20 + seed)} {' '.join(item)} {prose(f'after {seed}', 50)}"


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=90), st.lists(st.integers(0, 4), max_size=40)
)
def test_bit_parallel_lcs_matches_dynamic_programming(item, region):
    row = [0] * (len(region) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, region_word in enumerate(region):
            row.append(
                prev_row[i] + 1
                if item_word == region_word
                else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(item, region) == row[-1]


def test_distributed_sketch_matches_exact_singular_values(spark):
    texts = [prose(n % 20, 100) for n in range(50)]
    block = tokenize_alphanumeric(pa.array(texts))
    counts = np.array(
        [
            np.bincount(row, minlength=2**14 + 1)[:-1]
            for row in split_passages(block, block.hashes()).rows
        ]
    )
    tfidf = counts * np.log1p(len(counts) / (1 + (counts > 0).sum(0)))
    expected = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    assert fit_latent_space(documents(spark, texts)).singular_values == pytest.approx(
        expected[:80], rel=1e-3
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BENCHMARK_BLOCK_BYTES, 2500])
def test_flags_copies_and_paraphrases_but_not_clean_texts(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    verbatim = [
        make_contaminated_text(n, item) for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    reformatted = [
        make_contaminated_text(n, [f"“{word.upper()}”," for word in item])
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    paraphrased = [
        make_contaminated_text(
            n, ["new" if i % 5 == 2 else w for i, w in enumerate(item)]
        )
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    shuffled = [
        make_contaminated_text(n, random.Random(n).sample(item, len(item)))
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    clean = [*shuffled, *(prose(n, 300) for n in range(200)), *EDGE_CASE_TEXTS]
    flags = by_id(
        flag_contamination(
            documents(spark, verbatim + reformatted + paraphrased + clean),
            benchmark(spark),
        )
    )
    assert [[leak.item_id for leak in flags[n].leaks] for n in range(60)] == [
        [n % 20] for n in range(60)
    ]
    assert {flags[n].leaks[0].overlap for n in range(40)} == {1.0}
    assert [n for n, row in sorted(flags.items()) if row.contaminated] == list(
        range(60)
    )


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = BENCHMARK_ITEMS[5]
    paraphrase = [
        f"new{i}" if i % 5 in (1, 3) else word for i, word in enumerate(question)
    ]
    texts = [
        make_contaminated_text(1, [*paraphrase, "Forty-two."]),
        make_contaminated_text(1, paraphrase),
        *(prose(n, 200) for n in range(60)),
    ]
    items = [(7, " ".join(question), "forty two")] * 2 + [
        (None, None, None),
        (8, "?!", ""),
    ]
    flags = by_id(flag_contamination(documents(spark, texts), benchmark(spark, items)))
    assert [
        (leak.item_id, leak.overlap, leak.answer_found) for leak in flags[0].leaks
    ] == [(7, 0.6, True)]
    assert [n for n, row in flags.items() if row.contaminated] == [0]


def test_flags_excerpt_of_long_item_but_not_shared_phrase(spark):
    story = words("story", 600)
    excerpts = [
        make_contaminated_text(n, story[27 * n : 27 * n + 40]) for n in range(20)
    ]
    phrases = [
        make_contaminated_text(n, story[27 * n : 27 * n + 10]) for n in range(20)
    ]
    docs_df = documents(
        spark, [*excerpts, *phrases, *(prose(n, 300) for n in range(100))]
    )
    flags = by_id(
        flag_contamination(docs_df, benchmark(spark, [(1, " ".join(story), None)]))
    )
    assert [n for n, row in sorted(flags.items()) if row.contaminated] == list(
        range(20)
    )
    assert all(flags[n].leaks[0].overlap < 0.2 for n in range(20))


def test_detects_item_at_end_of_long_text_and_handles_empty_benchmark(spark):
    docs_df = documents(
        spark, [f"{prose(1, 400_000)} {' '.join(BENCHMARK_ITEMS[0])}", prose(2)]
    )
    assert [
        row.doc_id
        for row in drop_contaminated(docs_df, benchmark(spark))
        .select("doc_id")
        .collect()
    ] == [1]
    assert (
        drop_contaminated(
            docs_df.filter("doc_id = 1"), benchmark(spark).limit(0)
        ).count()
        == 1
    )


def test_long_repetitive_item_avoids_all_pairs_passage_comparison(spark):
    phrase = "round and round it goes "
    docs_df = documents(spark, [phrase * 2000, phrase * 600, *map(prose, range(20))])
    flags_df = flag_contamination(docs_df, benchmark(spark, [(1, phrase * 2000, None)]))
    assert [row.doc_id for row in flags_df.filter("contaminated").collect()] == [0]


def test_job_matches_brute_force_ngram_search(spark, sample_dir):
    def tokenize(texts):
        block = tokenize_alphanumeric(pa.array(texts))
        tokens = block.strings().to_pylist()
        return [tokens[start:end] for start, end in zip(block.bounds, block.bounds[1:])]

    def get_4grams(tokens):
        return set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    docs, items = (
        read_table(spark, sample_dir, name).toArrow()
        for name in ("documents", "benchmark")
    )
    items = [get_4grams(item) for item in tokenize(items["text"].to_pylist())]
    overlaps = [
        max(len(item & doc) / len(item) for item in items)
        for doc in map(get_4grams, tokenize(docs["text"].to_pylist()))
    ]
    expected = {
        doc_id: overlap > 0.5
        for doc_id, overlap in zip(docs["doc_id"].to_pylist(), overlaps)
    }
    flags_df = jobs.benchmark_contamination(spark, sample_dir)
    assert (
        any(expected.values())
        and dict(flags_df["doc_id", "contaminated"].collect()) == expected
    )
