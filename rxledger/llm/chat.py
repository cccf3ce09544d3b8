"""Format conversations as training text with a loss mask, using built-in functions only.

A template defines a finite-state machine over roles and the delimiters around each turn. The state
machine runs in two stages so that very long conversations do not cause skew: each section of turns
is first reduced to a map from entry state to exit state, and those maps are then composed to find
the entry state of each section.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    map_from_arrays,
    nullifzero,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rxledger.llm.offsets import with_offsets
from rxledger.scratch import materialize

REJECTED = "rejected"
_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Allowed role transitions, turn delimiters and loss mask settings for a chat format.

    ``transitions`` are ``(state, role, next state)``. Any other transition leads to the absorbing
    ``REJECTED`` state. A turn is rendered as ``opening``, role, ``separator``, text, ``closing``.
    The loss covers only the text of ``trained_roles``, plus their closing delimiter if
    ``train_on_closing`` is set. Turns from the first rejected one onward are excluded unless
    ``train_when_rejected`` is set. The three delimiters and the ``reserved`` strings are control
    strings, which are escaped so that no role or text can inject them.
    """

    transitions: tuple[tuple[str, str, str], ...] = (
        ("start", "system", "briefed"),
        ("start", "user", "asked"),
        ("briefed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
    )
    initial: str = "start"
    accepting: tuple[str, ...] = ("answered",)
    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    train_when_rejected: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            overlap = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlap or (i != j and left in right):
                raise ValueError(f"the control strings {left!r} and {right!r} overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def states(self) -> list[str]:
        return sorted(
            {self.initial, REJECTED, *(dst for _, _, dst in self.transitions)}
        )

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        cases = (
            when((state == src) & (role == r), dst) for src, r, dst in self.transitions
        )
        return coalesce(*cases, lit(REJECTED))

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        control_starts = "|".join(
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return regexp_replace(text, rf"\\|{control_starts}", r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``ChatTemplate.escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = 128,
) -> DataFrame:
    """Return the ``conv_id``, ``position``, resulting ``state`` and ``segments`` of each turn.

    A segment is an escaped ``text`` with its ``loss`` flag. Turns are ordered by ``turn``, nulls
    last, with ties broken by ``role`` and ``text``. A duplicate row counts as another turn, which
    the state machine will usually reject. A null text or role is treated as an empty string. Rows
    with a null ``conv_id`` are dropped, and other columns are not read.
    """
    rows_df = turns_df.filter(col("conv_id").isNotNull()).selectExpr(
        "conv_id",
        "isnull(turn) AS unnumbered",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    rows_df = _assign_sections(rows_df, turns_per_section)
    sections_df = _group_by_section(rows_df, "role", "text").join(
        _compute_entry_states(_group_by_section(rows_df, "role"), template),
        ["conv_id", "section"],
    )
    turn_states = aggregate(
        "turns.role",
        array("entry").cast("array<string>"),
        lambda states, role: array_append(
            states, template.step(element_at(states, -1), role)
        ),
        lambda states: F.slice(states, 2, size(states)),
    )
    exploded_df = sections_df.withColumn("states", turn_states).select(
        "conv_id",
        "earlier",
        posexplode(arrays_zip("turns", "states")).alias("index", "at"),
    )
    role = col("at.turns.role")
    text = col("at.turns.text")
    state = col("at.states")
    return exploded_df.select(
        "conv_id",
        (col("earlier") + col("index")).alias("position"),
        state.alias("state"),
        _build_segments(template, state, role, text).alias("segments"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into one training example per conversation.

    Returns the ``segments`` and their concatenated ``text``. ``rejected_at`` is the position of the
    first invalid transition, or null; ``complete`` is true if the final state is accepting. Each
    example must fit in a single row, so use ``format_turns`` for larger conversations.
    """
    sorted_turns = sort_array(collect_list(struct("position", "state", "segments")))
    convs_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    segments = flatten("turns.segments")
    states = col("turns.state")
    return convs_df.select(
        "conv_id",
        segments.alias("segments"),
        array_join(segments["text"], "").alias("text"),
        (nullifzero(array_position(states, REJECTED)) - 1).alias("rejected_at"),
        element_at(states, -1).isin(*template.accepting).alias("complete"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    opening, separator, closing = map(re.escape, template.controls[:3])
    bodies = regexp_extract_all(formatted, lit(f"(?s){opening}(.*?){closing}"))
    return transform(
        transform(bodies, lambda body: split(body, separator, 2)),
        lambda parts: struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        ),
    )


def extract_loss_text(segments: Column) -> Column:
    """Concatenate and unescape the text of the segments included in the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _assign_sections(df: DataFrame, turns_per_section: int) -> DataFrame:
    """Split long conversations into sections by rank, regardless of how turns are numbered."""
    long_df = df.groupBy("conv_id").count().filter(col("count") > turns_per_section)
    long_df = materialize(long_df.select("conv_id"), "long-conversations")
    ranked_df = with_offsets(
        df.join(long_df, "conv_id", "left_semi"), df.columns, rank=lit(1)
    )
    short_df = df.join(long_df, "conv_id", "left_anti").withColumn("section", lit(0))
    return short_df.union(
        ranked_df.select(*df.columns, expr(f"rank DIV {turns_per_section}"))
    )


def _group_by_section(df: DataFrame, *fields: str) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct("unnumbered", "turn", *fields)))
    return df.groupBy("conv_id", "section").agg(sorted_turns.alias("turns"))


def _compute_entry_states(sections_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each section's ``entry`` state and the number of preceding turns (``earlier``)."""
    states = lit(template.states)
    exit_states = transform(
        states, lambda state: aggregate("turns.role", state, template.step)
    )
    summary = struct(
        "section",
        map_from_arrays(states, exit_states).alias("exits"),
        size("turns").alias("turns"),
    )
    summaries = array_sort(
        collect_list(summary),
        lambda a, b: when(a["section"] < b["section"], -1).otherwise(1),
    )

    def make_entry(state: Column, turn_offset: Column) -> Column:
        return struct(state, turn_offset).cast("struct<entry string, earlier long>")

    def append_next_entry(entries: Column, summary: Column) -> Column:
        last = element_at(entries, -1)
        next_entry = make_entry(
            summary["exits"][last["entry"]], last["earlier"] + summary["turns"]
        )
        return array_append(entries, next_entry)

    initial = array(make_entry(lit(template.initial), lit(0)))
    entries_df = (
        sections_df.groupBy("conv_id")
        .agg(summaries.alias("effects"))
        .select(
            "conv_id",
            "effects.section",
            aggregate("effects", initial, append_next_entry).alias("entries"),
        )
    )
    exploded_df = entries_df.select("conv_id", inline(arrays_zip("section", "entries")))
    return exploded_df.select("conv_id", "section", "entries.*")


def _build_segments(
    template: ChatTemplate, state: Column, role: Column, text: Column
) -> Column:
    in_loss = role.isin(*template.trained_roles)
    in_loss &= (state != REJECTED) | lit(template.train_when_rejected)
    header = concat(
        lit(template.opening), template.escape(role), lit(template.separator)
    )
    parts = [
        (header, lit(False)),
        (template.escape(text), in_loss),
        (lit(template.closing), in_loss & lit(template.train_on_closing)),
    ]
    return array(
        *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
    )
