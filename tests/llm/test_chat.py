import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm import samples
from tests.support import assert_same_rows, collect_rows
from tripcast.llm.chat import ChatTemplate, audit_examples, expand_conversations
from tripcast.sources.tables import create_local_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

# All turns in this file are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "<\\/s> 🙂 <s>"),
    (1, 1, "assistant", "<\\/s> 🙂 <s>"),
    (1, 1, None, "tied"),
    (1, None, "assistant", None),
    (1, -5, "odd<|says|>\nrole", ""),
    (2, 0, "user", "never answered"),
    (3, 7, "assistant", "long " * 100_000),
    (None, 0, "user", "no id"),
    (None, 9, "assistant", "still a conversation"),
    *[(4, turn, ["user", "assistant"][turn % 2], f"text {turn}") for turn in range(21)],
    *[(5, 0, "assistant", f"{i}") for i in range(9)],
]


def group_conversations(rows):
    def sort_key(row):
        return str(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        yield conv_id, [(role or "", text or "") for _, _, role, text in turns]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_yields_example_with_prior_turns(spark):
    messages = [
        ("user", "a"),
        ("assistant", "bb"),
        ("user", "c"),
        ("assistant", "d"),
        ("user", "e"),
    ]
    turns_df = create_local_table(
        spark, [(1, i, *message) for i, message in enumerate(messages)], TURN_SCHEMA
    )
    first = "<s>user<|says|>a</s><s>assistant<|says|>bb</s>"
    second = first + "<s>user<|says|>c</s><s>assistant<|says|>d</s>"
    assert sorted(collect_rows(expand_conversations(turns_df))) == [
        (1, 0, 0, first, 40, 42, False),
        (1, 1, 0, second, 86, 87, False),
        (1, 2, 0, second + "<s>user<|says|>e</s>", None, None, True),
    ]


def test_concatenated_parts_match_unsplit_examples(spark, as_if_large):
    def assemble_examples(part_size):
        parts_df = expand_conversations(
            create_local_table(spark, EDGE_CASE_TURNS, TURN_SCHEMA),
            turns_per_part=part_size,
        )
        parts_by_example = {}
        for row in sorted(parts_df.collect(), key=lambda row: row.part):
            assert row.text.count("</s>") <= part_size
            parts_by_example.setdefault((row.conv_id, row.example), []).append(row.text)
            assert len(parts_by_example[row.conv_id, row.example]) == row.part + 1
        return {example: "".join(texts) for example, texts in parts_by_example.items()}

    assert assemble_examples(3) == assemble_examples(1000)


def test_edge_case_conversations_round_trip(spark):
    turns_df = samples.with_conflicting_columns(
        create_local_table(spark, EDGE_CASE_TURNS, TURN_SCHEMA)
    )
    audit_df = audit_examples(expand_conversations(turns_df, turns_per_part=4))
    expected = []
    for conv_id, messages in group_conversations(EDGE_CASE_TURNS):
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_same_rows(collect_rows(audit_df.drop("formatted_chars")), expected)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [*template.controls, "<", "[", "\\", "/s>", "s>", "INST]", "$1", "\n"]
    rows = [("".join(rng.choices(fragments, k=i % 8)),) for i in range(3000)]
    escaped_col = template.escape(F.col("text"))
    df = create_local_table(spark, rows, "text string")
    for text, escaped, restored in collect_rows(
        df.select("text", escaped_col, template.unescape(escaped_col))
    ):
        assert restored == text and not any(
            control in escaped for control in template.controls
        )


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(
        expand_conversations(create_local_table(spark, [], TURN_SCHEMA))
    ).isEmpty()


def test_rejects_unescapable_template():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<")
