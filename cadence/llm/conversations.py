"""Repair of damaged conversations by the cheapest edits that give them a regular order of roles.

A regular conversation is empty, or has turns of user and assistant in alternation, the user first and the
assistant last, with at most one system message before them. Allowed edits and their costs:

* K keeps a message, at no cost (KEPT_TRUNCATED for one that breaks off);
* R gives it the role of user or assistant, at 1 (and the same surcharge);
* D deletes it, at 2, the only edit for blank and repeated messages;
* I inserts an empty message of user or assistant, at 5.

Iterative-deepening A* searches the edits in alphabetical order under a rising bound on their cost. So the
first way it finds is the cheapest, and among equally cheap ones the alphabetically first. States that failed
with some budget left are remembered and not searched again with less.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\f\r"
#: Messages searched together. Longer conversations are joined from such blocks.
BLOCK = 32

DELETE, INSERT, RENAME, KEPT_TRUNCATED = 2, 5, 1, 5

#: What was said last: nothing yet, or the initial of a role. Each allows certain roles next.
START = ""
FOLLOWING = {START: "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = (START, "a")
ROLES = {"u": "user", "a": "assistant"}


class Message(NamedTuple):
    """A message as it came: `fault` is blank, duplicate, truncated or null."""

    conv_id: object
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One step of a repair: the edit's letter and cost, and the message's turn, role and text after it."""

    edit: str
    cost: int
    turn: int | None
    role: str
    text: str


def new_role(last: str) -> str:
    """Initial of the role that an inserted or renamed message takes."""
    return "a" if last == "u" else "u"


@lru_cache(maxsize=100_000)
def cheapest_edits(messages: tuple[str, ...], last: str, goals: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from one state over all messages to one of the goals.

    A message is given as its role's initial and its fault's initial, if any. None if no edits lead there.
    """
    failed: dict[tuple[int, str], int] = {}

    def search(at: int, last: str, budget: int) -> str | None:
        if budget < 0 or failed.get((at, last), -1) >= budget:
            return None
        if at == len(messages) and last in goals:
            return ""
        for edit, onward, state, cost in steps(at, last):
            rest = search(onward, state, budget - cost - least[onward] + least[at])
            if rest is not None:
                return edit + rest
        failed[at, last] = budget
        return None

    def steps(at: int, last: str) -> Iterator[tuple[str, int, str, int]]:
        role, fault = (messages[at][:1], messages[at][1:]) if at < len(messages) else ("", "")
        surcharge = KEPT_TRUNCATED if fault == "t" else 0
        usable = at < len(messages) and fault not in ("b", "d")
        if at < len(messages):
            yield "D", at + 1, last, DELETE
        yield "I", at, new_role(last), INSERT
        if usable and role in FOLLOWING[last]:
            yield "K", at + 1, role, surcharge
        if usable:
            yield "R", at + 1, new_role(last), RENAME + surcharge

    # The least that the messages from each place on cost by themselves, whatever their order.
    least = [0]
    for message in reversed(messages):
        least.append(least[-1] + (DELETE if message[1:] else RENAME if message[0] not in "sua" else 0))
    least.reverse()
    # Deleting everything and inserting up to three messages reaches every goal that can be reached at all,
    # but for keeping a system message.
    for bound in range(least[0], DELETE * len(messages) + 3 * INSERT + 1):
        edits = search(0, last, bound - least[0])
        if edits is not None:
            return bound, edits
    return None


def _signature(message: Message) -> str:
    initial = message.role[:1]
    return (initial if initial in ("s", "u", "a") else "?") + (message.fault or "")[:1]


def repair(messages: Iterable[Message], block: int = BLOCK) -> Iterator[Edit]:
    """The cheapest edits of one conversation, whose messages come in order.

    Conversations of any length are read as a stream. After each block the best edits up to every possible
    last role are kept; what these have in common is settled and leaves memory.
    """
    blocks = batched(messages, block)
    current = next(blocks, ())
    paths = {START: (0, "")}
    waiting: list[Message] = []
    last = START
    while current:
        following = next(blocks, ())
        waiting += current
        signs = tuple(map(_signature, current))
        goals = [(state,) for state in FOLLOWING] if following else [COMPLETE]
        reached: dict[str, tuple[int, str]] = {}
        for state, (cost, edits) in paths.items():
            for goal in goals:
                more = cheapest_edits(signs, state, goal)
                if more:
                    path = (cost + more[0], edits + more[1])
                    reached[goal[0]] = min(reached.get(goal[0], path), path)
        settled = os.path.commonprefix([edits for _, edits in reached.values()])
        paths = {state: (cost, edits[len(settled) :]) for state, (cost, edits) in reached.items()}
        used = 0
        for edit in settled:
            message = None if edit == "I" else waiting[used]
            used += edit != "I"
            if edit == "D":
                yield Edit(edit, DELETE, message.turn, message.role, message.text)
                continue
            last = message.role[:1] if edit == "K" else new_role(last)
            if edit == "I":
                yield Edit(edit, INSERT, None, ROLES[last], "")
                continue
            cost = KEPT_TRUNCATED * (message.fault == "truncated") + RENAME * (edit == "R")
            yield Edit(edit, cost, message.turn, message.role if edit == "K" else ROLES[last], message.text)
        del waiting[:used]
        current = following


def in_order(rows: DataFrame) -> DataFrame:
    """Messages with their fault, each conversation in one partition and in order.

    Messages are ordered by turn, null turns first, and those of one turn by role and text. A message's
    fault is the first of: blank, duplicate (role and text as before in the conversation), truncated (no
    full stop, question or exclamation mark at its end). Null roles and texts count as one blank.
    """
    ended = F.rtrim(F.col("text"), F.lit(SPACES))
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(ended == "", "blank")
        .when(F.row_number().over(repeats) > 1, "duplicate")
        .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return (
        rows.select(
            "conv_id",
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit(" ")).alias("role"),
            F.coalesce("text", F.lit(" ")).alias("text"),
        )
        .repartition("conv_id")
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.asc_nulls_first("fault"))
    )


def _each_conversation(
    rows: DataFrame, results: Callable[[Iterator[Message]], Iterator[dict]], columns: dict[str, str]
) -> DataFrame:
    """Applies `results` to the messages of each conversation; its rows get the conversation's id."""
    kinds = {"long": pa.int64(), "string": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *((name, kinds[kind]) for name, kind in columns.items())])
        messages = (Message(**row) for batch in chain([first], batches) for row in batch.to_pylist())
        found = (
            {"conv_id": conv_id, **result}
            for conv_id, said in groupby(messages, key=itemgetter(0))
            for result in results(said)
        )
        for some in batched(found, 1000):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    schema = T.StructType([rows.schema["conv_id"]])
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return in_order(rows).mapInArrow(run, schema)


def repaired_messages(rows: DataFrame) -> DataFrame:
    """The repaired conversations, message by message: conv_id, position (from 0), turn, role, text, edit.

    Input columns are conv_id, turn, role and text; others are ignored. `edit` is K, R or I. Inserted
    messages have no turn. A null conv_id is an id like others. A conversation that is deleted altogether,
    and an empty table, give no rows.
    """

    def messages(conversation: Iterator[Message]) -> Iterator[dict]:
        kept = (edit for edit in repair(conversation) if edit.edit != "D")
        for position, edit in enumerate(kept):
            yield {"position": position, "turn": edit.turn, "role": edit.role, "text": edit.text, "edit": edit.edit}

    columns = {"position": "long", "turn": "long", "role": "string", "text": "string", "edit": "string"}
    return _each_conversation(rows, messages, columns)


class Report:
    """What is wrong with one conversation, and what its repair does, gathered while it passes by."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turns: tuple[int, int, int] | None = None
        self.digest = hashlib.sha256()

    def watch(self, conversation: Iterator[Message]) -> Iterator[Message]:
        before = None
        for message in conversation:
            role = message.role[:1]
            if message.fault:
                self.counts[message.fault] += 1
            self.counts["illegal"] += before is not None and before + role not in ("su", "ua", "au")
            before = role
            if message.turn is not None:
                # Turns come in order, so each further one is larger than the last.
                first, latest, distinct = self.turns or (message.turn, None, 0)
                self.turns = (first, message.turn, distinct + (message.turn != latest))
            yield message

    def of(self, conversation: Iterator[Message]) -> dict:
        letters = []
        separator = b""
        for edit in repair(self.watch(conversation)):
            letters.append(edit.edit)
            self.counts["cost"] += edit.cost
            if edit.edit != "D":
                self.digest.update(separator + f"{edit.role}:{edit.text}".encode())
                separator = b"\n"
        first, latest, distinct = self.turns or (0, 0, 1)
        gaps = latest - first + 1 - distinct
        return {"gaps": gaps, **self.counts, "audit": "".join(letters), "repaired_sha256": self.digest.hexdigest()}


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair with its cost.

    * gaps: turns missing between the first and the last; blank, duplicate, truncated: messages with that
      fault; illegal: neighbouring messages whose roles do not follow each other;
    * cost and audit: the repair's cost and its edits' letters in order;
    * repaired_sha256: of the repaired messages as `role:text`, joined by line feeds.

    Columns and odd rows are treated as in `repaired_messages`; an empty table gives no rows. One task reads
    a conversation, since the digest of a text cannot be joined from parts; it holds a block at a time.
    """
    counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "long")
    columns = {**counts, "audit": "string", "repaired_sha256": "string"}
    return _each_conversation(rows, lambda conversation: iter([Report().of(conversation)]), columns)
