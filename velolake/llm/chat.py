"""From the event log of a chat product to training text with a loss mask. Built-in functions only.

An event has a `conv_id`, its `seq` in that conversation's log, the `message_id` that it concerns, a `kind`, and
perhaps a `role` and a `text`:

    message      starts a message with this text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the answer so far and starts again with this text
    delete       removes the message, unless a later edit or regeneration brings it back

Events without a `message_id` are complete messages, so a plain table of turns is a log as well.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from velolake.llm.ranks import with_ranks
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize

_RESET_EVENT_KINDS = "('message', 'edit', 'regenerate', 'delete')"
_EVENT_ORDER = ("unplaced", "seq", "continues", "kind", "role", "text")
_TURN_ORDER = ("seq IS NULL", "seq", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a format. `other` has those before, after and behind the name of any other role.

    No control string may contain a backslash, or have the first character of any of them further inside.
    """

    begin: str = "<s>"
    roles: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        reserved = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved & set(control[1:])
            for control in self.controls
        ):
            raise ValueError("these control strings cannot be escaped unambiguously")

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *(mark for marks in self.roles.values() for mark in marks),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        r"""Break up control strings by a backslash, `</s>` to `<\/s>`, and give those already broken up one more."""
        return regexp_replace(text, self._breaks(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, f"(?={self._breaks(r'\\')})(?s:(.)).", "$1")

    def marks(self, role: Column) -> tuple[Column, Column]:
        """What stands before and behind the text of a turn."""
        before = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        behind = lit(self.other[2])
        for name, (opening, closing) in self.roles.items():
            before = when(role == name, opening).otherwise(before)
            behind = when(role == name, closing).otherwise(behind)
        return before, behind

    def turns(self, formatted: Column) -> Column:
        """Read formatted text back into an array of `role` and `text`."""
        openings = [*(opening for opening, _ in self.roles.values()), self.other[0]]

        def parsed(turn: Column) -> Column:
            fields = split(turn, _alternation_pattern(self.controls))
            role = self.unescape(fields[1])
            for name, (opening, _) in self.roles.items():
                role = when(turn.startswith(opening), name).otherwise(role)
            return struct(
                role.alias("role"), self.unescape(element_at(fields, -2)).alias("text")
            )

        pieces = split(formatted, f"(?={_alternation_pattern(openings)})")
        return transform(
            F.filter(pieces, lambda piece: ~piece.isin("", self.begin)), parsed
        )

    def learned_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped."""
        spans = transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )
        return array_join(spans, "")

    def _breaks(self, backslash: str) -> str:
        """Matches the first character of a control string whose rest follows after `backslash` and any more of them."""
        return "|".join(
            rf"{re.escape(mark[0])}(?={backslash}\\*{re.escape(mark[1:])})"
            for mark in self.controls
        )


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 2048
) -> DataFrame:
    """Fold and render a log: `conv_id`, `part`, `is_whole`, `n_turns`, `formatted` and `loss_spans`.

    Every `part_turns` final messages of a conversation make a part, numbered from 0, and the parts' texts add up
    to the whole. That depends neither on the spacing of `seq` nor on the number of events behind the messages.
    Each loss span has the `start`, from 0, and `length` in code points of one text of the learned role.

    Events apply in the order of `seq`, nulls last; ties apply restarts before deltas, and then go by their content.
    An event delivered twice counts once, but events without `message_id` are all kept. A null kind is `message`,
    and an unknown one changes no text. A message has the `seq` of its first event and its first role that is not
    null; tied messages go by role and text. Null texts and roles are empty, and texts may have any length. Events
    with a null `conv_id` form one conversation. One whose messages are all deleted gives no row, as does an empty log.
    """
    events = events.withColumn("kind", coalesce("kind", lit("message"))).selectExpr(
        "conv_id",
        "message_id",
        "seq IS NULL AS unplaced",
        "bigint(seq)",
        f"kind NOT IN {_RESET_EVENT_KINDS} AS continues",
        "kind",
        "role",
        f"if(kind IN {_RESET_EVENT_KINDS} OR kind = 'delta', coalesce(text, ''), '') AS text",
        "xxhash64(conv_id) AS conv_hash",
    )
    # A short log is a single part, and is shuffled once. A long one is spread over many tasks, to the same effect.
    long = materialize(
        events.groupBy("conv_hash")
        .count()
        .filter(f"count > {part_turns}")
        .drop("count")
    )
    any_long = not long.isEmpty()
    usual = lookup(events, long, ["conv_hash"], "left_anti") if any_long else events
    whole = _final_messages(usual.repartition("conv_id").selectExpr("*", "0L AS rank"))
    formatted = _render(
        whole.selectExpr("*", "0L AS part", "true AS is_whole"), template
    )
    if not any_long:
        return formatted
    return formatted.union(
        _render(
            _fold_long_conversations(
                lookup(events, long, ["conv_hash"], "left_semi"), part_turns
            ),
            template,
        )
    )


def _fold_long_conversations(events: DataFrame, part_turns: int) -> DataFrame:
    """The messages of long logs. Stretches of events are folded first, so that no task gets all deltas of a message."""
    distinct = (
        events.filter("message_id IS NOT NULL")
        .distinct()
        .union(events.filter("message_id IS NULL"))
    )
    ranked = with_ranks(materialize(distinct), "conv_id", _EVENT_ORDER)
    messages = materialize(
        _final_messages(_fold_events(ranked, f"rank div {part_turns}"))
    )
    turns = with_ranks(messages, "conv_id", _TURN_ORDER).selectExpr(
        "*", "struct(conv_id) AS conversation"
    )
    sizes = summarize(
        messages,
        ["struct(conv_id) AS conversation"],
        f"count(*) <= {part_turns} AS is_whole",
    )
    return lookup(turns, sizes, ["conversation"]).selectExpr(
        "*", f"rank div {part_turns} AS part"
    )


def _final_messages(events: DataFrame) -> DataFrame:
    final = _fold_events(events).filter("kind <> 'delete'")
    return final.selectExpr("conv_id", "seq", "coalesce(role, '') AS role", "text")


def _fold_events(events: DataFrame, *keys: str) -> DataFrame:
    """Replace a message's events, within each value of `keys`, by one event with the same effect.

    Events go by `rank` first. It must agree with their order, and keeps that of the replacements where `seq` ties.
    """
    # Messages without id are only grouped with others of their rank and `seq`, and are taken apart again.
    groups = [
        "conv_id",
        "message_id",
        *keys,
        *(f"if(message_id IS NULL, {name}, NULL)" for name in ("rank", "seq")),
    ]
    logs = summarize(
        events,
        groups,
        f"sort_array(collect_list(struct(rank, {', '.join(_EVENT_ORDER)}))) AS log",
    )
    logs = logs.selectExpr(
        "conv_id",
        "message_id",
        "explode(if(message_id IS NULL, transform(log, event -> array(event)),"
        " array(filter(log, (event, at) -> at = 0 OR event <> log[at - 1])))) AS log",
    )
    last_restart = (
        "array_max(transform(log, (event, at) -> if(event.continues, 0, at)))"
    )
    return logs.selectExpr(
        "*", f"slice(log, {last_restart} + 1, size(log)) AS live"
    ).selectExpr(
        "conv_id",
        "message_id",
        *(f"log[0].{name} AS {name}" for name in ("rank", "unplaced", "seq")),
        "live[0].continues AS continues",
        "if(live[0].continues, 'delta', live[0].kind) AS kind",
        "get(array_compact(log.role), 0) AS role",
        "array_join(live.text, '') AS text",
    )


def _render(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    before, behind = template.marks(col("role"))
    turns = messages.withColumns(
        {"before": before, "body": template.escape(col("text")), "behind": behind}
    )
    turn = concat("before", "body", "behind")
    begin = when(col("part") == 0, template.begin).otherwise("")
    order = Window.partitionBy("conv_id", "part").orderBy(*map(expr, _TURN_ORDER))
    end = length(begin) + F.sum(length(turn)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = end - length(turn)
    span = struct(
        (col("start") + length("before")).alias("start"),
        length("body").cast("long").alias("length"),
    )
    parts = turns.withColumn("start", start).groupBy("conv_id", "part", "is_whole")
    return parts.agg(
        count("*").alias("n_turns"),
        concat(begin, concat_ordered(turn, col("start"))).alias("formatted"),
        sort_array(
            collect_list(when(col("role") == template.learned_role, span))
        ).alias("loss_spans"),
    )


def concat_ordered(text: Column, place: Column) -> Column:
    """An aggregate: the texts of a group end to end, by their place."""
    return array_join(
        sort_array(collect_list(struct(place, text.alias("text"))))["text"], ""
    )


def _alternation_pattern(strings: list[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
