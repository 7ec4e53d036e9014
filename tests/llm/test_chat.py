"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from spokeflow.llm.__main__ import main
from spokeflow.llm.chat import ChatTemplate, maximal_conversations, render_conversations
from spokeflow.llm.tables import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * turn_index, ("user", "assistant")[turn_index % 2], text)
        for conv_id, texts in conversations.items()
        for turn_index, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def find_maximal_conversations(conversations):
    """Return the IDs of maximal conversations by brute-force pairwise comparison."""
    return {
        conv_id
        for conv_id, turns in conversations.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in conversations.items()
        )
    }


def test_removes_prefix_and_duplicate_conversations(spark, as_if_large):
    rng = random.Random(1)
    conversations = {
        n: ["hello", *rng.choices("abc", k=rng.randrange(6))] for n in range(150)
    }
    conversations |= {
        900: ["long"] * 400,
        901: ["long"] * 401,
        902: ["long"] * 200 + ["other"],
    }
    maximal_rows = maximal_conversations(
        create_turns_df(spark, conversations)
    ).collect()
    assert {row.conv_id for row in maximal_rows} == find_maximal_conversations(
        conversations
    )
    for row in maximal_rows:
        assert row.n_turns == len(conversations[row.conv_id])
        assert row.n_copies == list(conversations.values()).count(
            conversations[row.conv_id]
        )


def test_parts_cover_conversation_and_loss_spans_cover_assistant_turns(spark):
    turns_df = create_turns_df(spark, {1: ["é?", "😀!", "and?", "so.", "bye"]})
    parts = sorted(
        render_conversations(
            turns_df, ChatTemplate("<", ">", "\n"), part_turns=4
        ).collect()
    )
    assert [(row.part, row.n_turns, row.text) for row in parts] == [
        (0, 4, "<user>é?\n<assistant>😀!\n<user>and?\n<assistant>so.\n"),
        (1, 1, "<user>bye\n"),
    ]
    assert [
        [row.text[start:end] for start, end in row.loss_spans] for row in parts
    ] == [["😀!\n", "so.\n"], []]


def test_renders_edge_case_rows_and_empty_input(spark):
    rows = [
        *[(1, 0, "user", "hi")] * 3,
        (1, None, None, None),
        (2, 5, "a", "bc"),
        (3, 5, "ab", "c"),
        (None, 0, "user", "lost"),
        *[
            (4, 0, "user", "x"),
            (4, 0, "user", "y"),
            (5, 7, "user", "y"),
            (5, 7, "user", "x"),
        ],
        (6, 0, "user", "z" * 2_000_000),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS digest", "3 AS part"
    )
    rendered_df = render_conversations(turns_df, ChatTemplate("", ":", ";"))
    texts = {row.conv_id: (row.text, row.n_copies) for row in rendered_df.collect()}
    assert texts.pop(4) in (("user:x;user:y;", 2), ("user:y;user:x;", 2))
    assert texts == {
        1: (":;user:hi;", 1),
        2: ("a:bc;", 1),
        3: ("ab:c;", 1),
        6: (f"user:{'z' * 2_000_000};", 1),
    }
    empty_df = render_conversations(turns_df.limit(0))
    assert empty_df.collect() == [] and empty_df.columns == rendered_df.columns


def test_job_renders_maximal_conversations_as_chatml(spark, sample_dir, output):
    conversations = defaultdict(list)
    for row in sorted(read_table(spark, sample_dir, "conversations").collect()):
        conversations[row.conv_id].append(
            f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n"
        )
    expected = {
        conv_id: "".join(conversations[conv_id])
        for conv_id in find_maximal_conversations(conversations)
    }
    main(["chat_formatting", "--data", sample_dir, "--save", output.path])
    assert (
        dict(spark.read.parquet(output.path)["conv_id", "text"].collect()) == expected
    )
