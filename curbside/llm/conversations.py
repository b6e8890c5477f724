"""Repair of the turn structure of conversations, in two ordered passes.

Messages are dealt out by conversation and sorted by turn.  A pass from the
last message to the first carries the least cost of mending what follows, for
each place in the pattern of roles, and leaves one byte with every message: the
best edit from each place.  A pass from the first message to the last then
follows these bytes.  Either pass holds four numbers for a conversation, not
its messages, and a conversation of any length sorts and spills on Spark's side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
#: Places in the pattern of roles: at the start, after the system message, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place after a role, by its initial; places that a role cannot follow are left out.
STEPS = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: The place after a message whose role is chosen to fit, and that role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Edits in the order in which equal costs prefer them.
EDITS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 60
#: What mending costs when no message follows: a conversation may end at its start or after the assistant.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)


@lru_cache(10_000)
def edit_choices(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Least costs before a message, given those after it, and the first edit from each place (two bits each).

    Only the differences between the four costs matter, so the least is taken off.
    """
    lost = TRUNCATED_COST if fault == "truncated" else 0
    stays = fault not in ("blank", "duplicate")
    fits = STEPS.get(initial, {})
    options = []
    for place in range(4):
        keep = after[fits[place]] + lost if stays and place in fits else NEVER
        rerole = after[NEXT[place]] + lost + REROLE_COST if stays else NEVER
        options.append([after[place] + DELETE_COST, NEVER, keep, rerole])
    # An added message leads to another place before the same message; two in a row reach every place.
    for _ in range(3):
        for place in range(4):
            options[place][1] = min(options[NEXT[place]]) + INSERT_COST
    best = [min(o) for o in options]
    edits = sum(o.index(b) << 2 * place for place, (o, b) in enumerate(zip(options, best)))
    return tuple(b - min(best) for b in best), edits


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the last message to the first: add the best edits from each place."""
    current, after = None, AT_END
    started = False
    for batch in batches:
        choices = []
        for conversation, role, fault in zip(batch["conversation"], batch["role"], batch["fault"]):
            if not started or conversation != current:
                current, after, started = conversation, AT_END, True
            after, edits = edit_choices(after, role[:1], fault)
            choices.append(edits)
        yield batch.assign(choices=choices)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From the first message to the last: take the edits that the choices name."""
    names = ["conv_id", "turn", "edit", "role", "text", "old_role", "fault", "cost"]
    current, place, started = None, START, False

    def added(rows: list[tuple]) -> None:
        nonlocal place
        place = NEXT[place]
        rows.append((current, None, "I", ROLES[place], "", None, None, INSERT_COST))

    def ended(rows: list[tuple]) -> None:
        while AT_END[place]:
            added(rows)

    for batch in batches:
        rows: list[tuple] = []
        for conversation, turn, role, text, fault, choices in batch.itertuples(index=False, name=None):
            if not started or conversation != current:
                ended(rows)
                current, place, started = conversation, START, True
            while (edit := EDITS[choices >> 2 * place & 3]) == "I":
                added(rows)
            cost, now = TRUNCATED_COST if fault == "truncated" else 0, role
            if edit == "D":
                cost = DELETE_COST
            elif edit == "K":
                place = STEPS[role[0]][place]
            else:
                place = NEXT[place]
                cost, now = cost + REROLE_COST, ROLES[place]
            rows.append((conversation, turn, edit, now, text, role, fault, cost))
        yield pd.DataFrame(rows, columns=names)
    rows = []
    ended(rows)
    yield pd.DataFrame(rows, columns=names)


def _faults(messages: DataFrame) -> DataFrame:
    """Messages with their first fault, found where they lie after one shuffle by conversation."""
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    end = F.substring(F.rtrim(F.translate("text", BLANKS, " " * len(BLANKS))), -1, 1)
    fault = (
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    )
    return messages.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Mend conversations (``conv_id``, ``turn``, ``role``, ``text``) at the least cost.

    Afterwards roles are those of an optional system message and one or more
    pairs of user and assistant, or nothing is left.  Keeping a message costs
    0, giving it the role of user or assistant 1, deleting it 2, adding an
    empty message 5, and leaving a truncated one 5 more.  Blank messages and
    repeats of an earlier role and text must go.  Of equally cheap repairs, the
    one whose edits come first in the alphabet is taken.

    Returns one row per edit: ``conv_id``, ``turn`` (NULL for an added message),
    ``edit`` (keep, rerole, delete or insert, by its initial ``K``, ``R``, ``D`` or ``I``), ``role``
    and ``text`` as they are now, ``old_role``, ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or NULL) and ``cost``.  Rows of a conversation
    stand together in one partition, in order.

    A NULL turn comes first; messages of one turn are taken by role and text.
    A NULL role or text counts as empty, and a NULL ``conv_id`` is a conversation
    too.  Only a role's first letter matters.  Other columns are ignored, and an
    empty table gives no rows.
    """
    kinds = {c: messages.schema[c].dataType for c in ("conv_id", "turn")}
    # Keys travel as text, in which pandas keeps NULL and large numbers apart.
    given = messages.select(
        F.col("conv_id").alias("conversation"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.col("turn"), F.col("role"), F.col("text"), F.col("copy")]
    backwards = _faults(given).sortWithinPartitions("conversation", *[c.desc_nulls_last() for c in order])
    columns = [F.col(c).cast("string").alias(c) for c in ("conversation", "turn")]
    chosen = backwards.select(*columns, "role", "text", "fault", "copy").mapInPandas(
        _choose, "conversation string, turn string, role string, text string, fault string, copy int, choices int"
    )
    typed = chosen.withColumns({"conversation": F.col("conversation").cast(kinds["conv_id"]), "turn": F.col("turn").cast(kinds["turn"])})
    forwards = typed.sortWithinPartitions("conversation", *[c.asc_nulls_first() for c in order])
    edits = forwards.select(*columns, "role", "text", "fault", "choices").mapInPandas(
        _follow, "conv_id string, turn string, edit string, role string, text string, old_role string, fault string, cost long"
    )
    return edits.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_conversations``, as that function leaves them.

    ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbouring roles
    that may not follow each other) count faults, ``cost`` sums the edits and
    ``audit`` strings them together.  ``repaired_sha256`` is that of the repaired
    conversation, a line ``role:text`` per message.
    """
    kind = edits.schema["conv_id"].dataType
    text = edits.select(F.col("conv_id").cast("string").alias("conv_id"), *[c for c in edits.columns if c != "conv_id"])
    result = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    rows = text.withColumn("turn", F.col("turn").cast("string")).mapInPandas(_summarize, result)
    return rows.withColumn("conv_id", F.col("conv_id").cast(kind))


class _Summary:
    """What is known of one conversation while its edits pass by."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns: tuple[int, int, int] | None = None
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, turn: str | None, edit: str, role: str, text: str, old_role: str | None, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        if edit == "I":
            return
        if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = old_role[:1]
        if turn is not None:
            first, last, different = self.turns or (int(turn), int(turn), 1)
            self.turns = first, int(turn), different + (int(turn) != last)

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    summary: _Summary | None = None
    for batch in batches:
        rows = []
        for conversation, *edit in batch.itertuples(index=False, name=None):
            if summary is None or conversation != summary.conversation:
                if summary:
                    rows.append(summary.row())
                summary = _Summary(conversation)
            summary.add(*edit)
        yield pd.DataFrame(rows, columns=names)
    if summary:
        yield pd.DataFrame([summary.row()], columns=names)
