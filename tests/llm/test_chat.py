"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from tests.llm.corpus import collect_records, create_df, with_conflicting_columns
from tillwise.llm import chat, jobs
from tillwise.llm.chat import RepairCosts, ChatTemplate, format_conversations

ROLES_BY_CODE = {"s": "system", "u": "user", "a": "assistant", "?": "narrator"}
PLAIN_TEMPLATE = ChatTemplate(
    opening="[{role}:", closing="]", separator="+", escapes=(("[", "("), ("]", ")"))
)


def create_turns_df(spark, rows):
    return create_df(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def make_turn_rows(patterns) -> list[tuple]:
    return [
        (n, turn, ROLES_BY_CODE[role], f"t{turn}")
        for n, roles in enumerate(patterns)
        for turn, role in enumerate(roles)
    ]


def brute_force_min_cost(roles: tuple[str, ...], costs: RepairCosts) -> int:
    """Return the minimum cost over all role assignments, including the merges and insertions that make each valid."""
    totals = []
    for assignment in map(
        "".join, product(*["sua" if role == "s" else "ua" for role in roles])
    ):
        if "s" not in (dialogue := assignment.lstrip("s")):
            total = sum(
                costs.guess if old == "?" else costs.relabel * (old != new)
                for old, new in zip(roles, assignment)
            )
            total += costs.merge * max(0, assignment.count("s") - 1)
            total += min(costs.merge, costs.insert) * (
                len(dialogue) - len(list(groupby(dialogue)))
            )
            totals.append(
                total
                + costs.insert
                * ((not dialogue.startswith("u")) + (not dialogue.endswith("a")))
            )
    return min(totals)


def assert_valid_and_complete(text: str, num_turns: int) -> None:
    assert re.fullmatch(
        r"(\[system:[^][]*\])?(\[user:[^][]*\]\[assistant:[^][]*\])+", text
    )
    assert re.findall(r"t\d+", text) == [f"t{turn}" for turn in range(num_turns)]


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, relabel=4, insert=2, guess=4)]
)
def test_repair_is_valid_and_minimum_cost_for_all_short_patterns(spark, costs):
    patterns = [
        roles for length in range(1, 6) for roles in product("sua?", repeat=length)
    ]
    result = format_conversations(
        create_turns_df(spark, make_turn_rows(patterns)), costs, PLAIN_TEMPLATE
    ).collect()
    assert len(result) == len(patterns)
    for row in result:
        roles, num_unknown = patterns[row.conv_id], patterns[row.conv_id].count("?")
        label_cost = costs.guess * num_unknown + costs.relabel * (
            row.n_relabelled - num_unknown
        )
        assert (
            row.cost
            == brute_force_min_cost(roles, costs)
            == label_cost + costs.merge * row.n_merged + costs.insert * row.n_inserted
        )
        assert row.n_messages == row.text.count("[")
        assert_valid_and_complete(row.text, len(roles))


def test_splitting_long_conversations_preserves_repair_cost(spark, monkeypatch):
    patterns = [
        random.Random(length).choices("suuuaaa?", k=length)
        for length in (3, 4, 5, 16, 17, 70)
    ]
    turns_df = create_turns_df(spark, make_turn_rows(patterns) * 2)
    unsplit_costs = {
        row.conv_id: row.cost
        for row in format_conversations(turns_df, template=PLAIN_TEMPLATE).collect()
    }
    monkeypatch.setattr(chat, "PART_TURNS", 6)
    parts = (
        format_conversations(turns_df, template=PLAIN_TEMPLATE)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert max(row.n_turns for row in parts) == 6
    for conv_id, roles in enumerate(patterns):
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert sum(row.cost for row in conv_parts) == unsplit_costs[conv_id]
        assert_valid_and_complete("".join(row.text for row in conv_parts), len(roles))


def test_assistant_spans_exclude_inserted_turns_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, " Human", "hé<|im_end|>"),
        (1, 1, "GPT", "one"),
        (1, 2, "assistant", "two"),
        (1, 3, "user", "bye"),
    ]
    (row,) = format_conversations(
        create_turns_df(spark, rows), RepairCosts(relabel=9)
    ).collect()
    assert row.text == (
        "<|im_start|>user\nhé< |im_end|><|im_end|>\n<|im_start|>assistant\none\n\ntwo<|im_end|>\n"
        "<|im_start|>user\nbye<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.assistant_spans] == [
        "one\n\ntwo<|im_end|>\n"
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (None, 0, "user", "q"),
        (None, 1, None, None),
        (1, None, "assistant", "late"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, "user", "a"),
        (2, 0, "assistant", "z" * 2_000_000),
        (2, 0, "user", ""),
    ]
    result = collect_records(
        format_conversations(
            with_conflicting_columns(create_turns_df(spark, rows), "part", "cost"),
            template=PLAIN_TEMPLATE,
        )
    )
    assert {row["conv_id"]: row["text"] for row in result} == {
        None: "[user:q][assistant:]",
        1: "[user:a+b][assistant:late]",
        2: f"[user:][assistant:{'z' * 2_000_000}]",
    }
    assert collect_records(format_conversations(create_turns_df(spark, []))) == []


def test_job_renders_every_turn(spark, small_dir):
    rendered = {
        row.conv_id: row.text
        for row in jobs.formatted_chats(spark, small_dir).collect()
    }
    for turn in jobs.read_corpus(spark, small_dir, "conversations").collect():
        assert (
            f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>" in rendered[turn.conv_id]
        )
