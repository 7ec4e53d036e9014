"""Test that every document operator handles nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, unhex

from spokeflow.llm import (
    decontamination,
    lm_scoring,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
)
from tests.llm.corpus import prose
from tests.support.sessions import run_checks_concurrently

OPERATORS = {
    "mixing": lambda docs, labels, items: mixing.mixing_plan(docs),
    "pii": lambda docs, labels, items: pii.find_personal_data(docs),
    "decontamination": lambda docs, labels, items: decontamination.flag_contamination(
        docs, items
    ),
    "quality_rules": lambda docs, labels, items: quality_rules.evaluate_quality(docs),
    "lm_scoring": lambda docs, labels, items: lm_scoring.score_documents(
        docs, lm_scoring.train_language_model(docs)
    ),
    "simhash": lambda docs, labels, items: simhash.near_duplicate_groups(docs),
    "toxicity": lambda docs, labels, items: toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ),
    "quality_classifier": lambda docs, labels, items: quality_classifier.score_quality(
        docs, quality_classifier.train_quality_model(docs, labels, ["n_chars"])
    ),
    "substring_dedup": lambda docs, labels, items: substring_dedup.remove_duplicate_substrings(
        docs
    ),
}


def check_edge_case_and_empty_tables(name, docs_df, labels_df, benchmark_df):
    result_df = OPERATORS[name](docs_df, labels_df, benchmark_df)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs_df.select("doc_id").collect()
    )
    first, second = (row for row in rows if row.doc_id == 20)
    assert [
        pytest.approx(value) if isinstance(value, float) else value for value in first
    ] == list(second)

    empty_df = OPERATORS[name](
        docs_df.filter("doc_id = -1"), labels_df.filter("doc_id = -1"), benchmark_df
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.fixture(scope="module")
def outcomes(request, odd_tables):
    return run_checks_concurrently(
        request, lambda name: check_edge_case_and_empty_tables(name, *odd_tables)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_same_result_for_duplicates(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", ["pii", "decontamination", "toxicity", "lm_scoring"])
def test_handles_invalid_utf8(spark, odd_tables, name):
    # Synthetic text ending in invalid UTF-8 bytes.
    text = concat(lit(prose(1)), unhex(lit("20FFC320E2")).cast("string"))
    docs_df = spark.range(1).select(col("id").alias("doc_id"), text.alias("text"))
    assert len(OPERATORS[name](docs_df, *odd_tables[1:]).collect()) == 1
