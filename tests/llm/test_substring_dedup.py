import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import jobs, substring_dedup
from spokeflow.llm.induced_sorting import permuted_common_prefixes, suffix_array
from spokeflow.llm.substring_dedup import remove_duplicate_substrings
from spokeflow.llm.tables import read_table
from spokeflow.llm.text_units import WordUnits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    split_words,
    words,
)
from tests.support.sessions import settings as session_settings


def reference_substring_dedup(texts, width):
    """Yield the byte length, removed byte ranges and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(text[i : i + width]) for i in range(len(text) - width + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for text_hashes in window_hashes for window_hash in text_hashes
    )
    for text, text_hashes in zip(texts, window_hashes):
        removed = np.zeros(len(text), bool)
        for i in (
            i
            for i, window_hash in enumerate(text_hashes)
            if hash_counts[window_hash] > 1
        ):
            removed[i : i + width] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield len(text), list(zip(bounds[::2], bounds[1::2])), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def find_repeated_word_ranges(texts, width):
    """Yield the word ranges covered by repeated n-grams of ``width`` words for each text."""
    texts = [tuple(split_words(text)) for text in texts]
    ngram_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for text in texts:
        repeated = np.zeros(len(text), bool)
        for i in (
            i
            for i in range(len(text) - width + 1)
            if ngram_counts[text[i : i + width]] > 1
        ):
            repeated[i : i + width] = True
        bounds = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).tolist()
        yield list(zip(bounds[::2], bounds[1::2]))


def assert_passages_match_reference(spark, texts, width):
    results = by_id(
        remove_duplicate_substrings(documents(spark, texts), passage_words=width)
    )
    assert [results[doc_id].passages for doc_id in range(len(texts))] == list(
        find_repeated_word_ranges(texts, width)
    )
    assert [results[doc_id][1:-1] for doc_id in range(len(texts))] == list(
        reference_substring_dedup(texts, 400)
    )


def assert_dedup_matches_reference(spark, texts, width):
    results = by_id(remove_duplicate_substrings(documents(spark, texts), width))
    assert [results[doc_id][1:] for doc_id in range(len(texts))] == list(
        reference_substring_dedup(texts, width)
    )


def assert_valid_suffix_and_lcp_arrays(symbols, dtype):
    text = [*symbols, 0]
    suffix_order = suffix_array(np.array(text, dtype))
    assert suffix_order.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, lcp = permuted_common_prefixes(np.array(text, dtype), suffix_order)
    for prev_pos, pos in zip(suffix_order, suffix_order[1:]):
        assert (predecessors[pos], lcp[pos]) == (
            prev_pos,
            len(os.path.commonprefix([text[prev_pos:], text[pos:]])),
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 5),
    st.sampled_from([np.uint8, np.uint16, np.uint32]),
)
def test_induced_sorting_matches_naive_suffix_sort(symbols, repeats, dtype):
    assert_valid_suffix_and_lcp_arrays(symbols * repeats, dtype)


def test_suffix_array_handles_deep_recursion_long_runs_and_large_alphabets():
    previous, fibonacci = [1], [1, 2]
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_valid_suffix_and_lcp_arrays(fibonacci, np.uint8)
    assert_valid_suffix_and_lcp_arrays([7] * 700 + [255] * 600, np.uint8)
    assert_valid_suffix_and_lcp_arrays(
        random.Random(0).choices(range(1, 999), k=1200) * 2, np.uint16
    )


def test_dedup_boundary_cases_at_default_width(spark):
    def random_text(seed, length):
        return "".join(random.Random(seed).choices("abcdefghij", k=length))

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{random_text(1, 400)}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{random_text(2, 399)}{delimiter}" for delimiter in "XY"),
        f"{random_text(3, 450)}-{random_text(4, 50)}+{random_text(3, 450)}",
        *(random_text(5, 500), random_text(5, 500)[:250], random_text(5, 500)[250:]),
        *(
            random_text(6, 400) + random_text(7, 400),
            random_text(6, 400),
            random_text(7, 400),
        ),
        *(f"{random_text(8, 500)}{suffix}" for suffix in "éè"),
        *("y" * 400, "z" * 401, "abc" * 134, "abcd" * 101),
        *[prose(9, 200)] * 30,
        prose(10, 60_000) + prose(9, 200),
    ]
    assert_dedup_matches_reference(spark, texts, 400)


@pytest.mark.parametrize("width", [1, 13, 40])
def test_finds_all_duplicates_with_small_shards_and_batches(spark, monkeypatch, width):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    rng = random.Random(width)
    phrases = ["".join(rng.choices("ab é", k=rng.randrange(1, 30))) for _ in range(25)]
    texts = ["".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(70)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_dedup_matches_reference(spark, [*texts, "q"], width)


def test_skew_from_common_boilerplate_is_split_by_longer_seeds(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "MAX_PIECES_PER_SEED", 3)
    passages = [prose("long", 90), prose("short", 45)]
    assert_dedup_matches_reference(
        spark,
        [f"{prose(n, 70)} {passages[n % 2]} {prose(-n, 70)}" for n in range(1, 80)],
        400,
    )


def test_job_matches_sliding_window_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    texts = [doc.text for doc in docs]
    passage_counts = [
        (len(spans), sum(end - start for start, end in spans))
        for spans in find_repeated_word_ranges(texts, 51)
    ]
    expected = [
        (
            doc.doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            *counts,
        )
        for doc, (size, spans, remaining), counts in zip(
            docs, reference_substring_dedup(texts, 400), passage_counts
        )
    ]
    assert sorted(jobs.repeated_passages(spark, data_dir).collect()) == sorted(expected)


def test_job_reports_passage_over_50_words_below_removal_threshold(spark, tmp_path):
    over, under = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 51), ("b", 50)]
    )
    texts = [
        f"{prose(n)} <{n} {passage} {n}> {prose(n + 10)}"
        for n, passage in enumerate([over, over, under, under, ""])
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = sorted(jobs.repeated_passages(spark, str(tmp_path)).collect())
    assert [(row.n_repeated_passages, row.n_repeated_words) for row in results] == [
        (1, 51)
    ] * 2 + [(0, 0)] * 3
    assert [row.kept_sha256 for row in results] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]


def test_word_passage_boundary_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(separator + separator.join(words(1, 51)) for separator in (" ", "\r\n\t")),
        *(prose(2, 60), prose(2, 60).upper()),
        f"{prose(3, 51)} - {prose(3, 51)}",
        *(
            " ".join(words(4, 60)[part])
            for part in (slice(60), slice(30), slice(30, 60))
        ),
        *(f"{prose(5, 51)} {prose(6, 51)}", prose(5, 51), prose(6, 51)),
        *(
            f"{prose(7, 30)} {middle} {prose(8, 30)}"
            for middle in ("a", "a\x00", "ab c", "a bc")
        ),
        *("y " * 51, "z " * 52, "a b c " * 17, "d e f " * 18),
        *[prose(9, 200)] * 30,
        f"{prose(10, 30_000)} {prose(9, 200)}",
    ]
    assert_passages_match_reference(spark, texts, 51)


@pytest.mark.parametrize("width", [1, 51])
def test_finds_all_word_passages_with_skewed_seeds_and_small_shards(
    spark, as_if_large, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "MAX_PIECES_PER_SEED", 3)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
    passages = [prose("long", 55), prose("short", 45)]
    assert_passages_match_reference(
        spark,
        [f"{prose(n, 40)} {passages[n % 2]} {prose(n + 99, 40)}" for n in range(40)],
        width,
    )


def test_long_words_differing_in_the_middle_have_distinct_seed_hashes():
    # These URLs are synthetic test data.
    texts = pa.array(
        [f"https://example.org/{n:03}/index.html" for n in range(200)], pa.binary()
    )
    assert len(set(WordUnits(texts).run_hashes(1, padding=0))) == 200


def test_skips_suffix_sort_for_groups_with_only_duplicated_segments(monkeypatch):
    input_sizes = []
    monkeypatch.setattr(
        substring_dedup,
        "suffix_array",
        lambda symbols: input_sizes.append(len(symbols)) or suffix_array(symbols),
    )
    texts = [b"p q r s", b"w x y z", b"v x y z"]
    segments = pa.table(
        {"digest": [b"1", b"2", b"3"], "copies": [2, 2, 1], "text": texts}
    )
    results = substring_dedup._search_shards(
        segments, np.array([0, 1, 3]), WordUnits, width=3, shard_bytes=100
    )
    assert sorted(zip(*results.to_pydict().values())) == [
        (b"1", 0, 4),
        (b"2", 0, 4),
        (b"3", 1, 4),
    ]
    assert input_sizes == [11]
