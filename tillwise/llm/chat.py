"""Render conversations for training after applying the minimum-cost repair that makes their role sequence valid.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending
with the assistant. Each logged turn is a transition in that state machine: it can open a message, merge into the
open one, be relabelled, or follow an inserted empty message. The Viterbi algorithm finds the minimum-cost path.

The cost matrices of consecutive turns compose by min-plus multiplication, so a very long conversation can be
repaired in parts on different executors while still getting the globally optimal repair.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwise.llm.frames import constant, sanitize_text
from tillwise.operators.joins import lookup
from tillwise.operators.ordering import with_group_position
from tillwise.scratch import materialize

# A state is the role of the open message. Index 0 is both the start state and the unknown role.
ROLES = ("", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
_VALID_TRANSITIONS = {
    (START, SYSTEM),
    (START, USER),
    (SYSTEM, USER),
    (USER, ASSISTANT),
    (ASSISTANT, USER),
}
# Roles of the empty messages needed to end a conversation, indexed by state.
_CLOSING_ROLES = ((USER, ASSISTANT), (USER, ASSISTANT), (ASSISTANT,), ())
# Role names commonly used in chat logs.
ROLE_ALIASES = {
    **dict.fromkeys(["system", "developer"], SYSTEM),
    **dict.fromkeys(["user", "human", "prompter"], USER),
    **dict.fromkeys(["assistant", "bot", "gpt", "model"], ASSISTANT),
}
# Maximum turns per row, which bounds the work a task does in one step.
PART_TURNS = 512

_RENDERED_SCHEMA = (
    "text string, assistant_spans array<struct<start: bigint, end: bigint>>, n_turns int, n_messages int, "
    "n_merged int, n_relabelled int, n_inserted int, cost bigint"
)


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair. ``guess`` is the cost of inferring an unknown role; no turn is relabelled as system."""

    merge: int = 2
    relabel: int = 3
    insert: int = 4
    guess: int = 1

    def steps(self) -> np.ndarray:
        """Return the transition costs, indexed by logged role, source state and target state."""
        costs = np.full((len(ROLES),) * 3, np.inf)
        for logged_role, state, role in np.ndindex(costs.shape):
            if role > SYSTEM or logged_role == role == SYSTEM >= state:
                label_cost = (
                    0
                    if logged_role == role
                    else self.relabel if logged_role else self.guess
                )
                transition_cost = (
                    0
                    if (state, role) in _VALID_TRANSITIONS
                    else self.merge if self.merges(state, role) else self.insert
                )
                costs[logged_role, state, role] = label_cost + transition_cost
        return costs

    def merges(self, state: int, role: int) -> bool:
        """Return whether a turn with this role is merged into the open message."""
        return state == role and (role == SYSTEM or self.merge <= self.insert)

    def closing(self, last: int | None) -> np.ndarray:
        """Return each state's terminal cost for a part that must end in ``last``, or for the conversation if None."""
        if last is None:
            return np.array(
                [self.insert * len(closing_roles) for closing_roles in _CLOSING_ROLES]
            )
        return np.where(np.arange(len(ROLES)) == last, 0, np.inf)


@dataclass(frozen=True)
class ChatTemplate:
    """The message format, ChatML by default. ``escapes`` prevent a turn's text from injecting special tokens."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"
    escapes: tuple[tuple[str, str], ...] = (("<|im_", "< |im_"),)


def format_conversations(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Repair and render turns (``conv_id``, ``turn``, ``role``, ``text``) as one row per conversation and ``part``.

    A part holds up to ``PART_TURNS`` turns; concatenating the parts' ``text`` in order gives the conversation.
    ``assistant_spans`` are the character ranges of the part to train on: the assistant's logged text and its closing
    marker, excluding inserted messages. The output also includes the count of each repair and their total ``cost``.

    Turns are ordered by turn number (nulls last), role and text, and deduplicated on those three fields. Null text
    is treated as empty, text is never truncated, a null role is unknown, and null IDs form one conversation. Ties
    between equal-cost repairs go to the earlier role in ``ROLES``. Other columns are ignored, and empty input
    produces empty output.
    """
    role_name = F.lower(F.btrim(sanitize_text("role"), F.lit(" \t\r\n")))
    role = F.zeroifnull(
        F.try_element_at(constant(ROLE_ALIASES, "map<string, int>"), role_name)
    ).alias("role")
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        role,
        sanitize_text("text").alias("text"),
    )
    normalized_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("logged")
    )
    turn_counts_df = normalized_df.groupBy("conversation").count()
    long_conversations_df = materialize(
        turn_counts_df.where(F.col("count") > PART_TURNS).select("conversation")
    )

    collect_turns = F.expr("sort_array(collect_set(logged)) AS turns")
    parts_df = (
        lookup(normalized_df, long_conversations_df, ["conversation"], "left_anti")
        .groupBy("conversation")
        .agg(collect_turns)
    )
    parts_df = parts_df.selectExpr(
        "*", "0L AS part", f"{START} AS entry", "CAST(NULL AS int) AS exit"
    )
    if not long_conversations_df.isEmpty():
        long_turns_df = lookup(
            normalized_df, long_conversations_df, ["conversation"], "left_semi"
        ).distinct()
        indexed_df = with_group_position(long_turns_df, ["conversation"], ["logged"])
        long_parts_df = materialize(
            indexed_df.groupBy(
                "conversation", F.expr(f"position div {PART_TURNS} AS part")
            ).agg(collect_turns)
        )
        transition_costs = costs.steps()
        matrix = _apply_row_udf(
            lambda roles: _min_plus_product(transition_costs[roles]),
            "array<double>",
            "turns.role",
        ).alias("matrix")
        boundary_states_df = _resolve_boundary_states(
            long_parts_df.select("conversation", "part", matrix), costs
        )
        parts_df = parts_df.unionByName(
            lookup(long_parts_df, boundary_states_df, ["conversation", "part"])
        )

    rendered = _apply_row_udf(
        _Renderer(costs, template),
        _RENDERED_SCHEMA,
        "turns.role",
        "turns.text",
        "entry",
        "exit",
    )
    return parts_df.select(
        "conversation.conv_id", "part", rendered.alias("done")
    ).select("conv_id", "part", "done.*")


def viterbi_path(
    cost_matrices: np.ndarray, entry: int, closing: np.ndarray
) -> tuple[list[int], int]:
    """Return the minimum-cost state sequence, starting with ``entry`` and adding one state per matrix, and its cost."""
    costs_to_go = [closing]
    for matrix in cost_matrices[::-1]:
        costs_to_go.append((matrix + costs_to_go[-1]).min(axis=1))
    states = [entry]
    cost = int(costs_to_go.pop()[entry])
    for matrix in cost_matrices:
        states.append(int((matrix[states[-1]] + costs_to_go.pop()).argmin()))
    return states, cost


def _min_plus_product(cost_matrices: np.ndarray) -> list[float]:
    """Return the minimum cost through all matrices for each pair of states, flattened in row-major order."""
    return (
        reduce(
            lambda left, right: (left[:, :, None] + right).min(axis=1), cost_matrices
        )
        .ravel()
        .tolist()
    )


def _resolve_boundary_states(parts_df: DataFrame, costs: RepairCosts) -> DataFrame:
    """Find the ``entry`` and ``exit`` state of each part on its conversation's minimum-cost path.

    The last part has a null ``exit``. Cost matrices are multiplied in groups, recursively, until a single
    group spans each conversation.
    """
    shape = (-1, len(ROLES), len(ROLES))

    def decode_boundaries(matrices: list, entry: int, last: int | None) -> list[tuple]:
        states, _ = viterbi_path(
            np.reshape(matrices, shape), entry, costs.closing(last)
        )
        return list(zip(states, [*states[1:-1], last]))

    members_df = parts_df.selectExpr(
        "conversation",
        f"part div {PART_TURNS} AS part",
        "struct(part, matrix) AS member",
    )
    collect_matrices = F.expr("sort_array(collect_list(member)).matrix AS matrices")
    groups_df = materialize(
        members_df.groupBy("conversation", "part").agg(collect_matrices)
    )
    if groups_df.where("part > 0").isEmpty():
        groups_df = groups_df.selectExpr(
            "*", f"{START} AS entry", "CAST(NULL AS int) AS exit"
        )
    else:
        matrix = _apply_row_udf(
            lambda matrices: _min_plus_product(np.reshape(matrices, shape)),
            "array<double>",
            "matrices",
        )
        group_states_df = _resolve_boundary_states(
            groups_df.select("conversation", "part", matrix.alias("matrix")), costs
        )
        groups_df = lookup(groups_df, group_states_df, ["conversation", "part"])
    boundaries = _apply_row_udf(
        decode_boundaries,
        "array<struct<entry: int, exit: int>>",
        "matrices",
        "entry",
        "exit",
    )
    exploded_df = groups_df.select(
        "conversation", "part", F.posexplode(boundaries).alias("place", "states")
    )
    return materialize(
        exploded_df.selectExpr(
            "conversation", f"part * {PART_TURNS} + place AS part", "states.*"
        )
    )


def _apply_row_udf(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``func`` row by row as an Arrow UDF, converting only a small chunk to Python objects at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    chunk_size = 256

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [array.slice(offset, chunk_size).to_pylist() for array in arrays]
            for offset in range(0, len(arrays[0]), chunk_size)
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, *chunk)), arrow_type) for chunk in chunks]
        )

    return F.arrow_udf(apply, return_type)(*columns)


class _Renderer:
    """Repairs and renders one part. A message is closed only when the next one starts, so it can span parts."""

    def __init__(self, costs: RepairCosts, template: ChatTemplate):
        self.costs = costs
        self.steps = costs.steps()
        self.template = template

    def __call__(
        self,
        logged_roles: Sequence[int],
        texts: Sequence[str],
        entry: int,
        last: int | None,
    ) -> tuple:
        template = self.template
        states, cost = viterbi_path(
            self.steps[logged_roles], entry, self.costs.closing(last)
        )
        fragments, inserted_roles, n_merged = [], [], 0
        for state, role, text in zip(states, states[1:], texts):
            if self.costs.merges(state, role):
                fragments.append((template.separator, role))
                n_merged += 1
            else:
                filler_roles = (
                    []
                    if (state, role) in _VALID_TRANSITIONS
                    else [USER + ASSISTANT - role]
                )
                fragments += [
                    *self._close(state, filler_roles),
                    (template.opening.format(role=ROLES[role]), None),
                ]
                inserted_roles += filler_roles
            fragments.append(
                (
                    reduce(
                        lambda acc, escape: acc.replace(*escape), template.escapes, text
                    ),
                    role,
                )
            )
        if last is None:
            fragments += self._close(states[-1], _CLOSING_ROLES[states[-1]])
            inserted_roles += _CLOSING_ROLES[states[-1]]
        n_relabelled = sum(
            before != after for before, after in zip(logged_roles, states[1:])
        )
        counts = (
            len(logged_roles),
            len(logged_roles) - n_merged + len(inserted_roles),
            n_merged,
            n_relabelled,
            len(inserted_roles),
        )
        return (
            "".join(text for text, _ in fragments),
            _assistant_spans(fragments),
            *counts,
            cost,
        )

    def _close(
        self, state: int, filler_roles: Sequence[int]
    ) -> list[tuple[str, int | None]]:
        """Return ``(text, role)`` fragments for the open message's closing marker and any inserted empty messages."""
        empty_messages = [
            (
                self.template.opening.format(role=ROLES[role]) + self.template.closing,
                None,
            )
            for role in filler_roles
        ]
        return (
            empty_messages
            if state == START
            else [(self.template.closing, state), *empty_messages]
        )


def _assistant_spans(fragments: list[tuple[str, int | None]]) -> list[tuple[int, int]]:
    spans, end = [], 0
    for text, role in fragments:
        start, end = end, end + len(text)
        if role == ASSISTANT and text:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    return spans
