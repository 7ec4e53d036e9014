"""Near-duplicate detection with SimHash, using anchor points to generate candidate pairs.

The anchors are the codewords of a covering code (Afrati et al. 2014). Each fingerprint has a home anchor within the
covering radius and is replicated to every anchor within that radius plus the Hamming distance threshold, so it is
compared with each near-duplicate fingerprint at that fingerprint's home anchor.

A code over all 64 bits would need about 10,000 replicas for a threshold of 3. However, fingerprints that close differ
by at most one bit in one of their halves. Each half is therefore covered separately by the perfect Hamming code of
length 31 and radius 1, which gives 2 x 67 million anchors and 31 replicas on average, with no false negatives.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from spokeflow.llm.blocks import (
    lengths_to_offsets,
    map_groups,
    map_text_column,
    ranges,
    slices_by_size,
)
from spokeflow.llm.columns import row_key, text_or_empty, unique_column_name
from spokeflow.llm.words import tokenize_lowercase
from spokeflow.network.components import connected_components, merge_roots
from spokeflow.plans.joins import broadcast_if_small, lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Hot anchors are split into grid cells of about this many home fingerprints by this many probe fingerprints.
CELL_SIZE = 1024

_SEED = 42
_CODE_LENGTH = 31
_HOT_HALF_THRESHOLD = 8
_PAIR_BATCH_SIZE = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the lowest id in its near-duplicate connected component.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Groups with only null ids get null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate group, breaking ties by text hash."""
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("key = keeper.key")
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(canonical_keys, key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its lowercased word shingles."""
    return map_text_column(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``src``, ``dst`` edges over distinct fingerprints with the same connectivity as all near-duplicate pairs."""
    halves = array(
        *(
            shiftrightunsigned("fingerprint", shift).bitwiseAND(2**_CODE_LENGTH - 1)
            for shift in (0, 32)
        )
    )
    halves = fingerprints.select(
        "fingerprint", posexplode(halves).alias("side", "half")
    )
    anchors = posexplode(
        _anchors_near(col("side"), col("half"), max_distance // 2)
    ).alias("rank", "anchor")

    # Each anchor is near a fixed number of half values, so only high-frequency halves can cause skew.
    hot_halves = (
        halves.groupBy("side", "half")
        .count()
        .filter(col("count") > _HOT_HALF_THRESHOLD)
        .select("count", anchors)
    )
    grids = hot_halves.groupBy("anchor").agg(
        ceil(F.sum(when(col("rank") == 0, col("count"))) / CELL_SIZE).alias("height"),
        ceil(F.sum("count") / CELL_SIZE).alias("width"),
    )
    grids, grid_count = materialize_and_measure(grids.filter("width > 1"), count("*"))
    replicas = lookup_join(
        halves.select("fingerprint", anchors),
        broadcast_if_small(grids, grid_count),
        ["anchor"],
    )
    compare = partial(_spanning_forest_edges, max_distance=max_distance)
    return map_groups(
        _assign_grid_cells(replicas),
        ["anchor", "cell"],
        compare,
        "src bigint, dst bigint",
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Add each group's canonical row as ``keeper``. Exact duplicates share a fingerprint; only distinct ones are compared."""
    fingerprints = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", row_key().alias("key"), fingerprints)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
    )

    components = connected_components(
        materialize(
            find_near_duplicate_edges(distinct_fingerprints, max_distance).distinct()
        )
    )
    members = distinct_fingerprints.join(components, col("fingerprint") == col("node"))
    canonical_by_component = members.groupBy("component_id").agg(
        F.min("keeper").alias("best")
    )
    canonical_by_node = lookup_join(
        components, canonical_by_component, ["component_id"]
    ).selectExpr("node AS fingerprint", "best")
    canonical_rows = distinct_fingerprints.join(
        canonical_by_node, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(best, keeper) AS keeper")
    return lookup_join(fingerprints, canonical_rows, ["fingerprint"])


def _anchors_near(side: Column, half: Column, threshold: int) -> Column:
    """Return the codewords within 1 + ``threshold`` bits of ``half``, nearest first, tagged with ``side``.

    Flipping a set of bits yields a codeword if and only if the flip mask has the same syndrome as ``half``.
    """
    flip_masks = [[] for _ in range(_CODE_LENGTH + 1)]
    for distance in range(threshold + 2):
        for bits in combinations(range(_CODE_LENGTH), distance):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check & 1)
        for check in range(5)
    ]
    syndrome = sum(
        bit_count(half.bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(parity_masks)
    )
    masks_by_syndrome = from_json(lit(str(flip_masks)), "array<array<bigint>>")
    return transform(
        masks_by_syndrome[syndrome],
        lambda flip_mask: 2 * half.bitwiseXOR(flip_mask) + side,
    )


def _assign_grid_cells(replicas: DataFrame) -> DataFrame:
    """Replicate probes down a column of their anchor's grid and home fingerprints along a row, so each pair shares one cell."""
    height, width = (coalesce(name, lit(1)) for name in ("height", "width"))
    row, column = (pmod(xxhash64("fingerprint"), extent) for extent in (height, width))
    probe_cells = sequence(column, column + (height - 1) * width, width)
    home_cells = when(col("rank") == 0, sequence(row * width, (row + 1) * width - 1))
    assignments = replicas.select(
        "anchor",
        "fingerprint",
        posexplode(array(probe_cells, home_cells)).alias("resident", "cells"),
    )
    return assignments.select(
        "anchor",
        explode("cells").alias("cell"),
        col("resident").cast("boolean"),
        "fingerprint",
    )


def _spanning_forest_edges(
    cells: pa.Table, bounds: np.ndarray, max_distance: int
) -> pa.Table:
    """Compare each cell's home (``resident``) and probe fingerprints, and return a spanning forest of the matches."""
    fingerprints = cells["fingerprint"].to_numpy()
    is_home = cells["resident"].to_numpy()
    home_rows = np.flatnonzero(is_home)
    probe_rows = np.flatnonzero(~is_home)
    cell_indices = np.searchsorted(bounds, home_rows, "right") - 1
    probe_bounds = np.searchsorted(probe_rows, bounds)
    probe_starts = probe_bounds[cell_indices]
    probe_counts = np.diff(probe_bounds)[cell_indices]
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for batch in slices_by_size(probe_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(home_rows[batch], probe_counts[batch])
        right = probe_rows[ranges(probe_starts[batch], probe_counts[batch])]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = merge_roots(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"src": nodes[non_roots], "dst": nodes[roots[non_roots]]})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = tokenize_lowercase(texts)
    word_counts = words.counts()
    # Normalise to exactly one space after each word, so that every shingle is a contiguous byte slice.
    keep_mask = (words.data != 0x20) & (words.data - np.uint8(0x09) > 4)
    keep_mask[words.ends], words.data[words.ends] = True, 0x20
    buffer = words.data[keep_mask].tobytes()
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = ranges(words.bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    digest = xxhash.xxh64_intdigest
    spans = zip(
        word_offsets[shingle_starts].tolist(), (word_offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array([digest(buffer[start:end], _SEED) for start, end in spans], "<u8")

    # Build a per-text histogram for each byte of the hashes, then convert it to set-bit counts for its eight bits.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ bit_table for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )
