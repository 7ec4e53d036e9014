from collections import Counter

import pytest

import corpus_pipeline
from spokeflow.llm.identifiers import find_formatted_spans
from spokeflow.llm.simhash import near_duplicate_groups
from spokeflow.llm.tables import read_table
from spokeflow.plans.lineage import materialize
from tests.llm.corpus import CLASHING_COLUMNS, by_id, split_words
from tests.support.sessions import run_checks_concurrently

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, decontaminated, redacted = map(by_id, stage_dfs[:-1])

    labels = read_table(spark, sample_dir, "labels").collect()
    outcomes = Counter((label.toxic, label.doc_id in non_toxic) for label in labels)
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )

    assert (
        deduped.keys()
        == {row.component_id for row in near_duplicate_groups(stage_dfs[1]).collect()}
        != non_toxic.keys()
    )

    items = [
        " ".join(split_words(item.text))
        for item in read_table(spark, sample_dir, "benchmark").collect()
    ]
    leaked_ids = {
        i
        for i, doc in deduped.items()
        if any(item in " ".join(split_words(doc.text)) for item in items)
    }
    assert (
        leaked_ids
        and not leaked_ids & decontaminated.keys()
        and len(deduped) - len(decontaminated) < 1.3 * len(leaked_ids)
    )
    assert all(doc == raw[doc_id] for doc_id, doc in decontaminated.items())

    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    assert not any(
        any(find_formatted_spans(doc.text)) or doc.n_chars != len(doc.text)
        for doc in redacted.values()
    )

    mixture = stage_dfs[-1].collect()
    assert all(
        row[:-1] == redacted[row.doc_id] and row["copy"] in (1, 2) for row in mixture
    )
    word_counts = {
        doc_id: len(split_words(doc.text)) for doc_id, doc in redacted.items()
    }
    assert sum(word_counts[row.doc_id] for row in mixture) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.05
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(mixture)


def check_edge_case_and_empty_tables(name, spark, odd_dir, docs):
    result_df = STAGES[name](spark, docs, odd_dir)
    rows = result_df.collect()
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert {row[column] for row in rows for column in CLASHING_COLUMNS} == {"extra"}
    dropped_ids = {
        "simhash_near_dedup": [1, 2, 20, None],
        "benchmark_decontamination": [9],
    }.get(name, [])
    assert Counter(row.doc_id for row in docs.collect()) - Counter(
        row.doc_id for row in rows
    ) == Counter(dropped_ids)

    empty_df = STAGES[name](spark, docs.filter("doc_id = -1"), odd_dir)
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.fixture(scope="module")
def stage_outcomes(request, spark, odd_dir, odd_tables):
    return run_checks_concurrently(
        request,
        lambda name: check_edge_case_and_empty_tables(
            name, spark, odd_dir, odd_tables[0]
        ),
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    stage_outcomes, name
):
    stage_outcomes[name].result()
