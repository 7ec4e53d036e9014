"""Finding benchmark items in a corpus, word for word or reworded.

Passages of the documents and of the benchmark are compared by cosine in the corpus's latent semantic space. A close
pair is only a candidate. It is confirmed if the longest common subsequence of the item and the words around the
passage covers most of the item, or half of it while the item's answer is there too, or includes a long excerpt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spokeflow.llm.blocks import map_text_column, run_starts
from spokeflow.llm.columns import row_key, text_or_empty, unique_column_name
from spokeflow.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from spokeflow.llm.words import Words, tokenize_alphanumeric
from spokeflow.plans.lineage import materialize

# The benchmark is searched for in blocks of about this size, with one pass over the corpus for each.
BENCHMARK_BLOCK_BYTES = 4 * 2**20

_TILE_SIZE = 1024
_CLOSING_WORDS = 4
_LEAKS = "array<struct<item_id: bigint, cosine: double, overlap: double, answer_found: boolean>>"
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """``cosine`` holds for a full passage of an item; a shorter one, being a smaller part of any match, needs less.

    ``excerpt_words`` consecutive words of an item confirm a candidate, however small a share of the item they are.
    """

    cosine: float = 0.45
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    excerpt_words: int = 24


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """For each row, whether it is ``contaminated``, and its ``leaks``, the one with the greatest ``overlap`` first.

    ``benchmark`` has an integer ``item_id``, a ``text`` and perhaps an ``answer``; where there is none, the last four
    words of the text serve. Case and punctuation are ignored. Items and documents without a word match nothing,
    repeated items are reported once, and repeated documents all get the same result.
    Long texts are searched whole, other columns are ignored, and an empty table gives no rows.
    """
    leak = struct("overlap", "item_id", "cosine", "answer_found")
    found = _find_leaks(docs, benchmark, thresholds).groupBy("key")
    found = found.agg(sort_array(collect_set(leak), asc=False).alias("leaks"))
    flagged = docs.select("doc_id", row_key().alias("key")).join(found, "key", "left")
    leaks = coalesce("leaks", array()).alias("leaks")
    return flagged.select("doc_id", isnotnull("leaks").alias("contaminated"), leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """The rows that ``flag_contamination`` finds clean."""
    key = unique_column_name(docs, "key")
    return docs.join(
        _find_leaks(docs, benchmark, thresholds).select("key").toDF(key),
        row_key() == col(key),
        "anti",
    )


def common_subsequence_length(item: list[int], region: list[int]) -> int:
    """The length of the longest common subsequence, with a bit for each word of the item (Hyyrö 2004)."""
    places = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    unmatched = everything = (1 << len(item)) - 1
    for word_places in filter(None, map(places.get, region)):
        matches = unmatched & word_places
        unmatched = (unmatched + matches | unmatched - matches) & everything
    return len(item) - unmatched.bit_count()


def shares_excerpt(item: list[int], region: list[int], length: int) -> bool:
    """Whether both have the same ``length`` words in a row, over half of them different: a refrain proves nothing."""

    def runs(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(islice(words, start, None) for start in range(length)))

    in_item = set(map(hash, runs(item)))
    return any(
        hash(run) in in_item and 2 * len(set(run)) > length for run in runs(region)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    texts = docs.select(
        row_key().alias("key"), make_valid_utf8(text_or_empty()).alias("text")
    )
    space = fit_latent_space(texts)
    searches = (
        _BenchmarkBlock(items, space, thresholds).leaks_in
        for items in _iter_benchmark_blocks(benchmark)
    )
    found = [
        materialize(
            texts.select("key", inline(map_text_column(col("text"), s, _LEAKS)))
        )
        for s in searches
    ]
    return reduce(DataFrame.union, found)


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(answer).alias("answer"),
    )
    size = items.agg(F.sum(octet_length("text") + octet_length("answer") + 64)).first()[
        0
    ]
    block_count = math.ceil((size or 1) / BENCHMARK_BLOCK_BYTES)
    for block in range(block_count):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == block
        ).distinct().toArrow()


class _BenchmarkBlock:
    """Some benchmark items, ready to be searched for inside a task."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, thresholds: ContaminationThresholds
    ):
        self._space = space
        self._thresholds = thresholds
        self._ids = items["item_id"].to_pylist()
        words, answers = (
            tokenize_alphanumeric(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._words = words.hashes()
        self._bounds = words.bounds
        self._answer_words = answers.hashes()
        self._answer_bounds = answers.bounds
        self._queries = space.embed(words, self._words)
        self._min_cosines = (
            thresholds.cosine * np.sqrt(self._queries.lengths / PASSAGE_WORDS)
        ).astype(np.float32)

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        """For each text, the best confirmed match of each item."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        best = [{} for _ in range(len(texts))]
        for owner, item, start, end, cosine in self._candidates(
            words, self._space.embed(words, hashes)
        ):
            if verdict := self._verified(item, hashes[start:end]):
                best[owner][item] = max(
                    best[owner].get(item, ()), (*verdict, round(cosine, 3))
                )
        leaks = [
            [
                (self._ids[item], cosine, overlap, answered)
                for item, (overlap, answered, cosine) in found.items()
            ]
            for found in best
        ]
        return pa.array(leaks, pa.list_(_LEAK))

    def _candidates(
        self, words: Words, passages: Passages
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Each text and item with a close pair, the words among which the whole item would lie, and the best cosine.

        Pairs that put an item in nearly the same place are one candidate, so a long item is not checked per passage.
        """
        lengths, closest = np.diff(self._bounds), {}
        steps = PASSAGE_WORDS // 4 + lengths // 4
        for passage, query, cosines in self._close_pairs(passages.rows):
            owners, items = passages.owners[passage], self._queries.owners[query]
            into_text = passages.starts[passage] - words.bounds[owners]
            places = (
                into_text - self._queries.starts[query] + self._bounds[items]
            ) // steps[items]
            order = np.lexsort([-cosines, places, items, owners])
            best = order[run_starts(owners[order], items[order], places[order])]
            for *candidate, cosine in zip(
                *(column[best].tolist() for column in (owners, items, places, cosines))
            ):
                closest[*candidate] = max(cosine, closest.get(tuple(candidate), cosine))
        for (owner, item, place), cosine in closest.items():
            first, last = words.bounds[owner : owner + 2]
            start = first + (place - 1) * steps[item] - PASSAGE_WORDS // 2
            end = start + lengths[item] + 3 * steps[item] + PASSAGE_WORDS
            yield owner, item, max(start, first), min(end, last), cosine

    def _close_pairs(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for query in range(0, len(self._min_cosines), _TILE_SIZE):
            queries = self._queries.rows[query : query + _TILE_SIZE]
            needed = self._min_cosines[query : query + _TILE_SIZE]
            for passage in range(0, len(vectors), _TILE_SIZE):
                cosines = vectors[passage : passage + _TILE_SIZE] @ queries.T
                rows, columns = np.divmod(
                    np.flatnonzero(cosines >= needed), len(queries)
                )
                yield passage + rows, query + columns, cosines[rows, columns]

    def _verified(self, item: int, region: np.ndarray) -> tuple[float, bool] | None:
        """The share of the item that the region has in order and whether it has the answer, if that is enough."""
        wanted = self._words[self._bounds[item] : self._bounds[item + 1]]
        needed = self._thresholds
        both = wanted.tolist(), region.tolist()
        common = common_subsequence_length(*both)
        overlap = common / len(wanted)
        certain = overlap >= needed.overlap or (
            common >= needed.excerpt_words
            and shares_excerpt(*both, needed.excerpt_words)
        )
        if not certain and overlap < needed.overlap_with_answer:
            return None
        answer = self._answer_words[
            self._answer_bounds[item] : self._answer_bounds[item + 1]
        ]
        answered = (
            answer if len(answer) else wanted[-_CLOSING_WORDS:]
        ).tobytes() in region.tobytes()
        return (overlap, answered) if certain or answered else None
