from collections import Counter
from fractions import Fraction

import pytest

from spokeflow.llm import jobs, mixing
from spokeflow.llm.mixing import MixingConfig, mix_documents, mixing_plan
from spokeflow.llm.tables import read_table
from tests.llm.corpus import by_id, documents, split_words
from tests.support.sessions import get_executed_plan


def reference_mixing_targets(sizes):
    """Compute per-source targets in exact arithmetic by iteratively redistributing capped sources' excess budget."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def test_job_meets_reference_targets(spark, sample_dir):
    docs = by_id(read_table(spark, sample_dir, "documents"))
    plan = by_id(jobs.source_mixing(spark, sample_dir))
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for doc_id, doc in docs.items():
        row = plan[doc_id]
        assert row.size == len(split_words(doc.text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[doc.source] += row.size
        sampled_sizes[doc.source] += row.taken
        variance[doc.source] += row.size**2 * (row.rate % 1) * (1 - row.rate % 1)
    targets = reference_mixing_targets(sizes)
    for row in plan.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= 0.5 * variance[row.source] ** 0.5
        )


@pytest.mark.parametrize("broadcast_limit", [mixing.MAX_BROADCAST_BYTES, -1])
def test_sorts_sources_by_code_point_nulls_last_and_skips_empty_sources(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_limit)
    sizes = {None: 40, "é": 7, "a": 300, "Z": 0, "": 11, "😀": 90, "Ａ": 25}
    docs_df = documents(
        spark, ["w " * size or None for size in sizes.values()], sources=list(sizes)
    )
    plan = {row.source: row for row in mixing_plan(docs_df).collect()}
    assert {source: row.target for source, row in plan.items()} == pytest.approx(
        reference_mixing_targets(sizes)
    )
    assert (plan["Z"].rate, plan["Z"].copies) == (0, 0)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        ["a b"] * 3000,
        sources=["big"] * 2000 + ["small"] * 900 + ["unwanted"] * 100,
    )
    config = MixingConfig({"big": 1, "small": 3}, budget=1.0, max_repeats=4)
    mixed_df = mix_documents(docs_df.repartition(5), config)
    rows = mixed_df.collect()
    plan_df = mixing_plan(docs_df, config).filter("copies > 0")
    assert Counter(row.doc_id for row in rows) == dict(
        plan_df["doc_id", "copies"].collect()
    )
    assert Counter(row.source for row in rows) == pytest.approx(
        {"big": 750, "small": 2250}, abs=70
    )
    assert {row["copy"] for row in rows if row.source == "small"} == {1, 2, 3}
    assert "Python" not in get_executed_plan(
        mixed_df
    ) and "Arrow" not in get_executed_plan(mixed_df)


@pytest.mark.parametrize("broadcast_limit", [mixing.MAX_BROADCAST_BYTES, -1])
def test_distinct_texts_with_duplicate_or_null_ids_meet_targets(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", broadcast_limit)
    docs_df = documents(
        spark,
        [f"text {n}" for n in range(2000)],
        ids=[7, None] * 1000,
        sources=["a", "b"] * 1000,
    )
    mixed_df = mix_documents(docs_df, MixingConfig({"a": 1, "b": 1}))
    assert Counter(row.source for row in mixed_df.collect()) == pytest.approx(
        {"a": 1500, "b": 1500}, abs=20
    )


def test_excess_budget_caps_every_source_at_max_repeats(spark):
    plan_df = mixing_plan(
        documents(spark, ["a", "b c"], sources=["x", "y"]), MixingConfig(budget=9)
    )
    assert sorted(plan_df["target", "copies"].collect()) == [(2.0, 2), (4.0, 2)]


@pytest.mark.parametrize(
    "settings", [{"weights": ()}, {"weights": {"a": -1}}, {"budget": -1}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixingConfig(**settings)
