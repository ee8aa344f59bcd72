"""Tests for conversation snapshot deduplication and rendering. All conversations are synthetic."""

import hashlib
import random

from playledger.llm import queries
from playledger.llm.chats import ChatTemplate, format_chats
from tests.llm.support import with_extra_columns

COLUMNS = "conv_id long, turn long, role string, text string"


def to_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_deduplicated_conversations_match_brute_force(spark):
    rng = random.Random(0)
    choices = [("user", "hi 😀"), ("assistant", "hi 😀"), ("assistant", "<|im_end|>")]
    conversations = {
        conv_id: rng.choices(choices, k=rng.randint(1, 5)) for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 7 + position * (1, 300)[conv_id % 2], *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = {}
    for conv_id, turns in conversations.items():
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations.values()
        ):
            expected.setdefault(to_chatml(turns), []).append(conv_id)
    actual = format_chats(spark.createDataFrame(rows + rows[:50], COLUMNS)).collect()
    assert sorted(
        (row.text, row.conv_id, row.n_copies, row.part) for row in actual
    ) == sorted(
        (text, conv_ids[0], len(conv_ids), 0) for text, conv_ids in expected.items()
    )
    for row in actual:
        responses = [
            f"{text}<|im_end|>\n"
            for role, text in conversations[row.conv_id]
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_splits_long_conversation_and_drops_its_snapshots(spark):
    turns = [("user", f"turn {position}") for position in range(2500)] + [
        ("assistant", "long " * 300_000)
    ]
    rows = [
        (n_turns, position, *turn)
        for n_turns in (700, 2500, 2501)
        for position, turn in enumerate(turns[:n_turns])
    ]
    parts = (
        format_chats(spark.createDataFrame(rows, COLUMNS), part_turns=1024)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == [
        (2501, 0, 1024),
        (2501, 1, 1024),
        (2501, 2, 453),
    ]
    assert "".join(row.text for row in parts) == to_chatml(turns)


def test_splits_conversation_with_many_duplicate_turn_numbers(spark):
    def sort_key(row):
        _, turn, role, text = row
        return (
            turn is not None,
            turn,
            role,
            hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest(),
        )

    rows = [
        (None, (None, 0, 0, 1)[n % 4], ("user", "tool")[n % 7 == 0], f"lost {n}")
        for n in range(9000)
    ]
    rows = sorted(
        [*rows, (None, 5, "user", "alone"), (None, 900, "user", "late")], key=sort_key
    )
    snapshot = [
        (1, turn, role, text) for turn, (_, _, role, text) in enumerate(rows[:3000])
    ]
    parts = (
        format_chats(spark.createDataFrame(rows + snapshot, COLUMNS), part_turns=1024)
        .orderBy("part")
        .collect()
    )
    assert {row.conv_id for row in parts} == {None} and max(
        row.n_turns for row in parts
    ) < 2048
    assert "".join(row.text for row in parts) == to_chatml(row[2:] for row in rows)


def test_handles_nulls_ties_and_column_collisions(spark):
    rows = [
        (None, 0, "b", None),
        (None, None, None, "x"),
        (None, 0, "a", ""),
        (1, 5, "", "x"),
        (2, 0, "a", "x"),
    ]
    turns_df = with_extra_columns(
        spark.createDataFrame(rows, COLUMNS),
        "block",
        "digest",
        "position",
        "part",
        "key",
    )
    actual = format_chats(turns_df, ChatTemplate("[", ":", "]")).collect()
    assert {row.conv_id: row.text for row in actual} == {
        None: "[:x][a:][b:]",
        2: "[a:x]",
    }


def test_empty_input(spark):
    assert format_chats(spark.createDataFrame([], COLUMNS)).collect() == []


def test_every_sample_conversation_is_a_prefix_of_a_transcript(spark, data_dir):
    conversations = {}
    for row in (
        queries.read_table(spark, data_dir, "conversations").orderBy("turn").collect()
    ):
        conversations.setdefault(row.conv_id, []).append((row.role, row.text))
    transcripts = [
        row.text for row in queries.chat_transcripts(spark, data_dir).collect()
    ]
    assert all(
        any(text.startswith(to_chatml(turns)) for text in transcripts)
        for turns in conversations.values()
    )
