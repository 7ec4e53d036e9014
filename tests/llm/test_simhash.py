import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spokeflow.llm import jobs, simhash
from spokeflow.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from spokeflow.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    lower_ascii,
    prose,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def flip_random_bits(rng, value, count, bit_width=64):
    for bit in rng.sample(range(bit_width), count):
        value ^= 1 << bit
    return (value + 2**63) % 2**64 - 2**63


def assert_connects_like_all_pairs(spark, fingerprints, max_distance):
    fingerprints = sorted(set(fingerprints))
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), max_distance
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )
    return len(edges), len(close_pairs)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_near_duplicate_components_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [flip_random_bits(rng, rng.getrandbits(64), 0) for _ in range(600)]
    neighbours = [
        flip_random_bits(rng, centre, rng.randint(1, 5)) for centre in centres
    ]
    assert_connects_like_all_pairs(
        spark, [0, -1, 7, *centres, *neighbours], max_distance
    )


def test_splitting_skewed_bucket_preserves_components_without_emitting_all_pairs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(simhash, "CELL_SIZE", 150)
    rng = random.Random(0)
    sparse = [12345 << 32 | rng.getrandbits(22) for _ in range(700)]
    dense = [777 << 32 | low_bits for low_bits in range(512)]
    n_edges, n_close_pairs = assert_connects_like_all_pairs(spark, sparse + dense, 3)
    assert n_edges < n_close_pairs / 2


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A\tB \n C ",
        "a b c d",
        "É b c",
        "é b c",
        prose(1, 300_000),
    ]
    groups = by_id(near_duplicate_groups(documents(spark, texts)))
    assert [groups[i].fingerprint % 2**64 for i in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )
    assert [groups[i].component_id for i in range(len(texts))] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        10,
        11,
        12,
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    original = prose(1, 3000)
    near_dup = original + " more"
    assert 0 <= distance(plain_fingerprint(original), plain_fingerprint(near_dup)) <= 3
    rows = [
        (5, original),
        (3, near_dup),
        (3, near_dup),
        (None, original),
        (None, prose(2)),
        (None, prose(2)),
        (3, prose(4)),
    ]
    docs = documents(
        spark, [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    deduped = drop_near_duplicates(docs)["doc_id", "text"].collect()
    assert sorted(map(tuple, deduped), key=repr) == sorted(
        [rows[1], rows[4], rows[6]], key=repr
    )


def test_job_matches_all_pairs_comparison(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: plain_fingerprint(doc.text) for doc in docs}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in find_connected_components(fingerprints, close_pairs).items()
    ]
    assert sorted(jobs.simhash_groups(spark, sample_dir).collect()) == sorted(expected)
