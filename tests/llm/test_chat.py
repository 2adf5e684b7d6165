"""Test prefix-target expansion against a pure-Python reference. All chat turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from statecourse.llm.chat import (
    escape,
    build_prefix_examples,
    compute_round_trip_digests,
    unescape,
)
from statecourse.llm.corpus import SCHEMAS
from tests.builders import table, collect_sorted_tuples
from tests.llm.builders import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = SCHEMAS["conversations"]
INJECTION_FRAGMENTS = [
    "<",
    "/",
    "\\",
    "turn",
    ">",
    "\n",
    "<turn>",
    "</turn>\n",
    "<turn:text>",
    "### Assistant:",
    "😀",
    "$1",
]


def generate_injection_text(rng):
    return "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(8)))


def make_edge_case_conversations():
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(30)]),
            rng.choice([*roles, generate_injection_text(rng)]),
            generate_injection_text(rng),
        )
        for conv_id, n_turns in [(None, 3), (1, 1), (2, 4), (3, 5), (4, 8), (5, 41)]
        for _ in range(n_turns)
    ]
    rows += [(6, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, *rows[:9], (7, 0, "user", "unanswered")]


def reference_conversations(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    return {
        conv_id: [
            (row[2] or "", row[3] or "") for row in sorted_rows if row[0] == conv_id
        ]
        for conv_id in {row[0] for row in rows}
    }


def reference_escape(text):
    return re.sub(r"<(\\*/?turn)", r"<\\\1", text)


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [
        (1, 3, "assistant", "Bye"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "a </turn> b"),
        (1, 2, "user", "Ok"),
    ]
    first, second = (
        build_prefix_examples(table(spark, rows, TURN_SCHEMA))
        .orderBy("example")
        .collect()
    )
    assert (
        first.text
        == "<turn>user<turn:text>Hi</turn>\n<turn>assistant<turn:text>a <\\/turn> b</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn>user<turn:text>Ok</turn>\n<turn>assistant<turn:text>Bye</turn>\n"
    )
    loss_spans = [
        (row.example, row.text[row.loss_start :][: row.loss_chars], row.complete)
        for row in (first, second)
    ]
    assert loss_spans == [(1, "a <\\/turn> b", False), (3, "Bye", True)]


def test_escape_is_reversible_and_leaves_no_turn_markers(spark):
    rng = random.Random(1)
    texts_df = table(
        spark,
        [
            (generate_injection_text(rng) + generate_injection_text(rng),)
            for _ in range(3000)
        ],
        "text string",
    )
    rows = texts_df.select(
        "text", escape(col("text")), unescape(escape(col("text")))
    ).collect()
    assert all(
        text == unescaped and not re.search("</?turn", escaped)
        for text, escaped, unescaped in rows
    )


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_edge_case_conversations_match_reference_and_round_trip(spark, turns_per_part):
    rows = make_edge_case_conversations()
    turns_df = with_conflicting_columns(
        table(spark, rows, TURN_SCHEMA), "part", "turns", "example", "place", "index"
    )
    examples_df = build_prefix_examples(turns_df, turns_per_part)
    actual = {}
    for row in sorted(examples_df.collect(), key=lambda row: row.part):
        assert row.text.count("<turn>") <= turns_per_part
        text, loss_text = actual.get((row.conv_id, row.example), ("", ""))
        actual[row.conv_id, row.example] = (
            text + row.text,
            loss_text + row.text[row.loss_start :][: row.loss_chars],
        )

    expected, expected_digests = {}, set()
    for conv_id, turns in reference_conversations(rows).items():
        formatted_turns = [
            f"<turn>{reference_escape(role)}<turn:text>{reference_escape(text)}</turn>\n"
            for role, text in turns
        ]
        end_indices = [
            index
            for index, (role, _) in enumerate(turns)
            if role == "assistant" or index == len(turns) - 1
        ]
        for end in end_indices:
            expected[conv_id, end] = "".join(
                formatted_turns[: end + 1]
            ), reference_escape(turns[end][1]) * (turns[end][0] == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        expected_digests.add(
            (
                conv_id,
                len(turns),
                hashes[0],
                len(replies),
                hashes[1],
                sum(len(expected[conv_id, e][0]) for e in end_indices),
            )
        )
    assert actual == expected
    assert (
        set(collect_sorted_tuples(compute_round_trip_digests(examples_df)))
        == expected_digests
    )


def test_short_conversations_round_trip_with_one_shuffle(spark, capsys):
    compute_round_trip_digests(
        build_prefix_examples(table(spark, make_edge_case_conversations(), TURN_SCHEMA))
    ).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_digests_are_unchanged_after_repartition_and_parquet_write(spark, tmp_path):
    examples_df = build_prefix_examples(
        table(spark, make_edge_case_conversations(), TURN_SCHEMA), 4
    )
    examples_df.repartition(5).write.parquet(str(tmp_path / "examples"))
    reloaded_df = spark.read.parquet(str(tmp_path / "examples"))
    assert collect_sorted_tuples(
        compute_round_trip_digests(reloaded_df)
    ) == collect_sorted_tuples(compute_round_trip_digests(examples_df))


def test_context_parts_of_long_conversation_are_not_shuffled_to_one_task(
    spark, monkeypatch
):
    rows = [
        (None, turn, "assistant" if turn % 2 else "user", "hi") for turn in range(200)
    ]
    examples_df = build_prefix_examples(table(spark, rows, TURN_SCHEMA), 4)
    input_row_counts = []
    original_map_in_arrow = type(examples_df).mapInArrow

    def spy_map_in_arrow(parts_df, *args):
        input_row_counts.append(parts_df.count())
        return original_map_in_arrow(parts_df, *args)

    monkeypatch.setattr(type(examples_df), "mapInArrow", spy_map_in_arrow)
    actual = collect_sorted_tuples(
        compute_round_trip_digests(examples_df).select(
            "n_turns", "loss_chars", "formatted_chars"
        )
    )
    turn_pair_text = (
        "<turn>user<turn:text>hi</turn>\n<turn>assistant<turn:text>hi</turn>\n"
    )
    assert actual == [(200, 200, len(turn_pair_text) * sum(range(101)))]
    # At most one row per reply, plus one per part of the complete example.
    assert 0 < sum(input_row_counts) <= 100 + 50


def test_empty_input_produces_no_examples(spark):
    assert (
        compute_round_trip_digests(
            build_prefix_examples(table(spark, [], TURN_SCHEMA))
        ).count()
        == 0
    )
