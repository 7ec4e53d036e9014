"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of ``min_bytes`` bytes, and its seed is its minimizer: the n-gram with the lowest hash. Equal
windows have equal seeds, so sharding by seed co-locates them regardless of corpus size.

1. Texts are split into chunks of consecutive windows that share a seed. Only chunk metadata leaves the task.
2. Chunks whose seed occurs only once are dropped, and identical chunks are collapsed into one with a copy count.
3. The remaining chunks are fetched and packed into shards. In a shard's suffix array, a window is a duplicate if its
   suffix has a longest common prefix (LCP) of at least ``min_bytes`` with an adjacent suffix.
4. A skewed seed with too many distinct chunks, as in boilerplate, is not assigned to a single shard. Its chunks are
   treated as texts and processed recursively with longer seeds, until a seed spans a whole window.

The same algorithm finds duplicate word sequences when the units are words instead of bytes.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    length,
    lit,
    size,
    struct,
    substring,
    zip_with,
)

from spokeflow.llm.blocks import (
    lengths_to_offsets,
    map_groups,
    map_text_column,
    ranges,
    run_starts,
    slices_by_size,
)
from spokeflow.llm.columns import let, row_key, text_or_empty
from spokeflow.llm.induced_sorting import permuted_common_prefixes, suffix_array
from spokeflow.llm.text_units import ByteUnits, Units, WordUnits
from spokeflow.plans.joins import lookup_join
from spokeflow.plans.lineage import materialize, materialize_and_measure, release

MIN_BYTES = 400
PASSAGE_WORDS = 51
SHARD_BYTES = 2**20
MAX_PIECES_PER_SEED = 512

_FIRST_SEED_UNITS = 64
_CHUNKING_BLOCK_BYTES = 2**17
_CHUNKS_SCHEMA = "array<struct<start: int, offset: int, length: int, seed: bigint, uses: int, digest: binary>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, passage_words: int | None = None
) -> DataFrame:
    """Return each row's remaining UTF-8 bytes (``kept``), maximal ``removed`` byte ranges and original ``n_bytes``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts at any other position in the
    input, including overlapping positions in the same text. All occurrences are removed, so duplicate rows end up
    empty. Substrings never span two texts, and nothing is removed from null, empty or short texts. The result is
    binary because a range may split a character. Long texts are not truncated, other columns are ignored, and an
    empty input returns no rows.

    A passage of many words can still be shorter than ``min_bytes``. If ``passage_words`` is set, a second search adds
    ``passages``: the maximal zero-based ranges of input words covered by a duplicated sequence of that many words.
    Matching is case-sensitive and ignores the whitespace between words. Passages are only reported, not removed.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )

    def with_duplicate_ranges(
        df: DataFrame, output_col: str, units: Units, width: int
    ) -> DataFrame:
        seeds_per_window = width + 1 - min(_FIRST_SEED_UNITS, max(1, width // 4))
        duplicates = _find_duplicate_ranges(
            texts.withColumn("copies", lit(1)), units, width, seeds_per_window
        )
        return (
            df.join(duplicates, "key", "left")
            .withColumn(output_col, coalesce("ranges", array()))
            .drop("ranges")
        )

    annotated = with_duplicate_ranges(texts, "removed", ByteUnits, min_bytes)
    kept_bytes = _remove_spans(col("text"), col("removed"))
    columns = [
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    ]
    if passage_words is None:
        return annotated.select(*columns)
    return with_duplicate_ranges(
        annotated, "passages", WordUnits, passage_words
    ).select(*columns, "passages")


def _find_duplicate_ranges(
    texts: DataFrame, units: Units, width: int, seeds_per_window: int
) -> DataFrame:
    """Return the maximal unit ``ranges`` of each text with duplicates, given ``key``, ``text`` and ``copies``."""
    chunk_fn = partial(
        _split_into_chunks, units=units, width=width, seeds_per_window=seeds_per_window
    )
    chunks = materialize(
        texts.select(
            "key",
            "copies",
            inline(
                map_text_column(
                    col("text"), chunk_fn, _CHUNKS_SCHEMA, _CHUNKING_BLOCK_BYTES
                )
            ),
        )
    )
    seed_counts = chunks.groupBy("seed").agg(
        F.sum(col("uses") * col("copies")).alias("uses")
    )
    candidates = materialize(
        lookup_join(
            chunks, seed_counts.filter("uses > 1").select("seed"), ["seed"], "inner"
        )
    )
    release(chunks)

    unique_chunks = _distinct_chunks(
        texts, candidates, MAX_PIECES_PER_SEED if seeds_per_window > 1 else math.inf
    )
    unique_chunks, skewed_count = materialize_and_measure(
        unique_chunks, count_if("crowded")
    )
    search_fn = partial(
        _search_shards, units=units, width=width, shard_bytes=SHARD_BYTES
    )
    matches = map_groups(
        unique_chunks.filter("NOT crowded"),
        ["seed"],
        search_fn,
        "digest binary, first int, after int",
    )
    if skewed_count:
        skewed_chunks = unique_chunks.filter("crowded").withColumnRenamed(
            "digest", "key"
        )
        skewed_matches = _find_duplicate_ranges(
            skewed_chunks, units, width, max(1, seeds_per_window // 16)
        )
        matches = matches.union(skewed_matches.select("key", inline("ranges")))
    matches_by_key = lookup_join(candidates, matches, ["digest"], "inner").groupBy(
        "key"
    )
    spans = expr(
        "sort_array(collect_set(struct(start + first AS start, start + after AS end)))"
    )
    duplicates = materialize(
        matches_by_key.agg(let(spans, _merge_spans).alias("ranges"))
    )
    release(candidates, unique_chunks)
    return duplicates


def _distinct_chunks(
    texts: DataFrame, candidates: DataFrame, max_per_seed: float
) -> DataFrame:
    """Deduplicate the candidate chunks and fetch each one's bytes from a text that contains it."""
    unique_chunks = candidates.groupBy("seed", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("key", "offset", "length")).alias("place"),
    )
    skewed_seeds = (
        unique_chunks.groupBy("seed").count().filter(col("count") > max_per_seed)
    )
    chunk_ref = struct(
        "seed",
        "digest",
        "copies",
        isnotnull("count").alias("crowded"),
        "place.offset",
        "place.length",
    )
    refs_by_key = (
        lookup_join(unique_chunks, skewed_seeds, ["seed"])
        .groupBy("place.key")
        .agg(collect_list(chunk_ref).alias("orders"))
    )
    fetched = texts.join(refs_by_key, "key").select("text", inline("orders"))
    return fetched.selectExpr(
        "seed",
        "digest",
        "copies",
        "crowded",
        "substring(text, `offset` + 1, length) AS text",
    )


def _split_into_chunks(
    texts: pa.Array, units: Units, width: int, seeds_per_window: int
) -> pa.Array:
    """Split each text into chunks of under ``2 * seeds_per_window`` windows. ``uses`` counts their seed positions."""
    block = units(texts)
    offsets = block.bounds
    hashes = block.run_hashes(width + 1 - seeds_per_window, padding=width)
    # Pack the position into the low bits to break ties in favour of the leftmost seed.
    ranks = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_ranks = _sliding_minimum(ranks, seeds_per_window)

    # Find segments of consecutive windows that lie within one text and share a seed position.
    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    edges = np.unique(
        np.concatenate([run_starts(min_ranks[: offsets[-1]]), offsets, window_ends])
    )
    text_indices = np.searchsorted(offsets, edges[:-1], "right") - 1
    in_bounds = edges[:-1] < window_ends[text_indices]
    starts = edges[:-1][in_bounds]
    ends = edges[1:][in_bounds]
    text_indices = text_indices[in_bounds]
    seeds = hashes[min_ranks[starts].astype(np.uint32)]

    # Merge consecutive segments with the same seed, which are common in periodic text.
    runs = run_starts(text_indices, seeds)
    offset_in_run = starts - np.repeat(starts[runs], np.diff(runs, append=len(starts)))
    first_segments = run_starts(text_indices, seeds, offset_in_run // seeds_per_window)
    seed_counts = np.diff(first_segments, append=len(starts))
    starts = starts[first_segments]
    ends = ends[first_segments + seed_counts - 1] + width - 1
    text_indices = text_indices[first_segments]

    byte_offsets, byte_lengths = block.byte_ranges(text_indices, starts, ends)
    columns = {
        "start": pa.array(starts - offsets[text_indices], pa.int32()),
        "offset": pa.array(byte_offsets, pa.int32()),
        "length": pa.array(byte_lengths, pa.int32()),
        "seed": pa.array(seeds[first_segments].view(np.int64)),
        "uses": pa.array(seed_counts, pa.int32()),
        "digest": block.digests(starts, ends),
    }
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(columns.values(), list(columns))
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _search_shards(
    pieces: pa.Table, bounds: np.ndarray, units: Units, width: int, shard_bytes: int
) -> pa.Table:
    """Pack chunks into shards and find the duplicate ranges in each.

    A chunk with multiple copies is a duplicate in full, so it is suffix-sorted only if a single-copy chunk shares
    its seed.
    """
    group_sizes = np.diff(bounds)
    needs_search = np.minimum.reduceat(pieces["copies"].to_numpy(), bounds[:-1]) == 1
    full_duplicates, pieces = (
        pieces.filter(np.repeat(mask, group_sizes))
        for mask in (~needs_search, needs_search)
    )
    bounds = lengths_to_offsets(group_sizes[needs_search])
    seed_bytes = np.add.reduceat(
        pc.binary_length(pieces["text"]).to_numpy(), bounds[:-1]
    )
    shards = (
        pieces[bounds[seeds.start] : bounds[seeds.stop]]
        for seeds in slices_by_size(seed_bytes, shard_bytes)
    )
    return pa.concat_tables(
        [
            _full_chunk_ranges(full_duplicates, units),
            *(_search_shard(shard, units, width) for shard in shards),
        ]
    )


def _full_chunk_ranges(pieces: pa.Table, units: Units) -> pa.Table:
    lengths = np.diff(units(pieces["text"].combine_chunks()).bounds).astype(np.int32)
    return pa.table(
        {"digest": pieces["digest"], "first": np.zeros_like(lengths), "after": lengths}
    )


def _search_shard(pieces: pa.Table, units: Units, width: int) -> pa.Table:
    """Return the unit ranges ``[first, after)`` covered by runs of duplicate windows in each chunk."""
    block = units(pieces["text"].combine_chunks())
    offsets = block.bounds
    # Sentinel 1 terminates each chunk and sentinel 0 terminates the shard.
    symbols = np.insert(block.symbols(), offsets[1:], 1)
    symbols = np.append(symbols, symbols.dtype.type(0))
    previous_suffix, lcp = permuted_common_prefixes(symbols, suffix_array(symbols))
    is_duplicate = lcp >= width
    is_duplicate[previous_suffix[is_duplicate]] = True

    chunk_starts = offsets[:-1] + np.arange(len(pieces))
    window_counts = np.diff(offsets) - width + 1
    windows = ranges(chunk_starts, window_counts)
    windows = windows[
        is_duplicate[windows]
        | np.repeat(pieces["copies"].to_numpy() > 1, window_counts)
    ]
    runs = run_starts(windows - np.arange(len(windows)))
    chunk_indices = np.searchsorted(chunk_starts, windows[runs], "right") - 1
    starts = windows[runs] - chunk_starts[chunk_indices]
    ends = starts + np.diff(runs, append=len(windows)) + width - 1
    return pa.table(
        {
            "digest": pieces["digest"].take(chunk_indices),
            "first": np.int32(starts),
            "after": np.int32(ends),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. They cover distinct windows, so their ends are also sorted."""
    starts = F.filter(
        spans["start"], lambda start, i: (i == 0) | (start > get(spans, i - 1)["end"])
    )
    ends = F.filter(
        spans["end"],
        lambda end, i: (i == size(spans) - 1) | (end < get(spans, i + 1)["start"]),
    )
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data``. Spark only joins arrays of strings; casting to string and back is lossless."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")
