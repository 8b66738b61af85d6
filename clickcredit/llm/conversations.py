"""Repair of damaged chat conversations by the cheapest edits.

A conversation should have an optional system turn, then user and assistant turns in alternation, ending
with the assistant. Each turn is kept, given the other role, or deleted, and empty turns are inserted; the
cheapest such edits are found by dynamic programming over the role that was last written.

Turns are dealt out by conversation and sorted by turn number. A task reads them as a stream and holds
only the state of the conversation at hand: for each last role, the cost, a running digest of the text so
far and its rank among the ties. How each state was reached goes into four bytes a turn, which are handed
on as rows of bounded size. A second stream reads these from the end to tell the edits. So a conversation
of any length takes the same memory, but for the one letter a turn that its result holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")
#: Turns whose backpointers travel in one row.
SEGMENT_TURNS = 1 << 20
RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3

#: What was written last: nothing, or a turn of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after a turn whose role can be chosen, and that role.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
#: Edits of a turn, perhaps with an insertion before it, in the order that settles ties.
EDITS = ("D", "IK", "IR", "K", "R")
#: Insertions that complete a conversation.
ENDS = ("", "II", "I", "")

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, repaired_sha256 string"


def moves(initial: str, must_go: bool) -> list[tuple[int, int, int, int]]:
    """State before, edit, state after and cost of everything that can be done with a turn."""
    out = [(state, 0, state, DELETE) for state in range(4)]
    for state in range(4) if not must_go else ():
        for inserted in (0, 1):
            at = CHOSEN[state] if inserted else state
            if (at, initial) in KEPT:
                out.append((state, 1 if inserted else 3, KEPT[at, initial], INSERT * inserted))
            out.append((state, 2 if inserted else 4, CHOSEN[at], INSERT * inserted + RENAME))
    return out


MOVES = {(initial, must_go): moves(initial, must_go) for initial in ("s", "u", "a", "") for must_go in (False, True)}


def written(state: int, role: str, text: str) -> bytes:
    """A turn as it follows a state in the repaired text."""
    return f"{chr(10) if state != NOTHING else ''}{role}:{text}".encode("utf-8", "surrogatepass")


class Conversation:
    """The running state of one conversation."""

    def __init__(self, conv: object):
        self.conv, self.segment, self.pointers = conv, 0, bytearray()
        self.cost, self.rank, self.digest = [0, None, None, None], [0, 0, 0, 0], [hashlib.sha256(), None, None, None]
        self.faults, self.illegal, self.last = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
        self.low = self.high = None
        self.n_turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            self.n_turns += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        if self.last is not None:
            self.illegal += self.last + role[:1] not in ("su", "ua", "au")
        self.last = role[:1]
        if fault:
            self.faults[fault] += 1
        extra, best = CUT_SHORT if fault == "truncated" else 0, [None] * 4
        # One number orders by cost, then by the edits so far, then by the edit of this turn.
        for state, edit, after, cost in MOVES[role[:1] if role[:1] in ("s", "u", "a") else "", fault in ("blank", "duplicate")]:
            if self.cost[state] is not None:
                key = ((self.cost[state] + cost + (extra if edit else 0)) * 4 + self.rank[state]) * 32 + edit * 4 + state
                if best[after] is None or key < best[after]:
                    best[after] = key
        digests = [None if key is None else self.digest_after(key % 4, key // 4 % 8, role, text) for key in best]
        order = sorted(key % 128 for key in best if key is not None)
        self.cost, self.digest = [None if key is None else key // 128 for key in best], digests
        self.rank = [0 if key is None else order.index(key % 128) for key in best]
        self.pointers += bytes(0 if key is None else 1 + key % 32 for key in best)

    def digest_after(self, state: int, edit: int, role: str, text: str):
        if edit == 0:
            return self.digest[state]
        digest = self.digest[state].copy()
        if EDITS[edit][0] == "I":
            digest.update(written(state, ROLES[CHOSEN[state]], ""))
            state = CHOSEN[state]
        digest.update(written(state, role if EDITS[edit][-1] == "K" else ROLES[CHOSEN[state]], text))
        return digest

    def hand_on(self, end: bool) -> tuple:
        """The backpointers since the last call; at the end also the state to go back from and the report."""
        row = [self.conv, self.segment, bytes(self.pointers)]
        self.segment, self.pointers = self.segment + 1, bytearray()
        if not end:
            return (*row, *[None] * 8)
        cost, _, state = min((c + INSERT * len(ENDS[s]), self.rank[s], s) for s, c in enumerate(self.cost) if c is not None)
        digest, at = self.digest[state].copy(), state
        for _ in ENDS[state]:
            digest.update(written(at, ROLES[CHOSEN[at]], ""))
            at = CHOSEN[at]
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.n_turns
        return (*row, state, gaps, *self.faults.values(), self.illegal, cost, digest.hexdigest())


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def cheapest_edits(batches: Iterator[pa.RecordBatch], segment_turns: int) -> Iterator[pa.RecordBatch]:
    """Backpointers and reports of sorted turns, conversation by conversation."""
    now, schema = None, None
    for batch in batches:
        schema = schema or pa.schema([("conv", batch.schema.field("conv").type), ("segment", pa.int64()), ("pointers", pa.binary()), ("state", pa.int64()),
                                      *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("repaired_sha256", pa.string())])
        out = []
        for conv, is_turn, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv", "is_turn", "turn", "role", "text", "fault"))):
            if now is None or conv != now.conv:
                if now:
                    out.append(now.hand_on(end=True))
                now = Conversation(conv)
            if is_turn:
                now.add(turn, role, text, fault)
                if len(now.pointers) >= 4 * segment_turns:
                    out.append(now.hand_on(end=False))
        yield table(out, schema)
    if now:
        yield table([now.hand_on(end=True)], schema)


def edits_told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its backpointers, the last segment first."""
    report, audit, state, schema = None, [], 0, None

    def told() -> pa.RecordBatch:
        values = {**report, "audit": "".join(reversed(audit))}
        return table([tuple(values[f.name] for f in schema)], schema)

    for batch in batches:
        names = [f for f in batch.schema if f.name not in ("segment", "pointers", "state")]
        schema = schema or pa.schema([*names, pa.field("audit", pa.string())])
        for row in batch.to_pylist():
            if row["state"] is not None:
                if report:
                    yield told()
                report, audit, state = row, [ENDS[row["state"]]], row["state"]
            letters = []
            for at in range(len(row["pointers"]) - 4, -1, -4):
                pointer = row["pointers"][at + state] - 1
                letters.append(EDITS[pointer // 4])
                state = pointer % 4
            audit.append("".join(reversed(letters)))
    if report:
        yield told()


def ordered_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with one name each; a null role or text is a space."""
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    return turns.select(F.col(f"`{conv}`").alias("conv"), F.lit(True).alias("is_turn"), F.col(f"`{turn}`").cast("long").alias("turn"), value(role).alias("role"), value(text).alias("text"))


ORDER = ["is_turn", "turn", "role", "text"]


def first_fault() -> Column:
    """What is wrong with a turn: blank, a duplicate of an earlier one, or cut short."""
    ended = F.rtrim("text", F.lit(SPACES))
    # Conversations already lie together, so this only sorts within a task.
    copies = Window.partitionBy("conv", "is_turn", "role", "text").orderBy("turn")
    return F.when(ended == "", "blank").when(F.row_number().over(copies) > 1, "duplicate").when(~F.right(ended, F.lit(1)).isin(*ENDINGS), "truncated")


def repair_plan(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest edits that repair it.

    Turns are taken by number, null ones first, ties by role and text. Each turn's first fault counts:
    `blank`, `duplicate` (its role and text came earlier) or `truncated` (no full stop, question or
    exclamation mark at the end). `gaps` are missing turn numbers, `illegal` neighbours whose roles do not
    follow each other. `audit` names the edits: Keep, Rerole, Delete, Insert; of equally cheap ones, the
    first in ASCII order. Blank turns and duplicates are always deleted. `repaired_sha256` is the digest of
    the repaired turns as lines of role and text, which `repaired_turns` returns. Only the first letter of
    a role counts. Conversations that `conversations` names and that have no turn are reported as empty.
    Null ids are one conversation. Other columns are ignored.
    """
    rows = ordered_turns(turns, conv, turn, role, text)
    if conversations is not None:
        no = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.union(conversations.select(F.col(f"`{conv}`").alias("conv")).distinct().select("conv", F.lit(False), *no))
    rows = rows.repartition("conv").withColumn("fault", first_fault()).sortWithinPartitions("conv", *ORDER)
    kind = T.StructType([T.StructField("conv", rows.schema["conv"].dataType)])
    report = T.StructType.fromDDL(REPORT)
    pointers = rows.mapInArrow(lambda b: cheapest_edits(b, segment_turns), T.StructType([*kind, *T.StructType.fromDDL("segment long, pointers binary, state long"), *report]))
    plan = pointers.repartition("conv").sortWithinPartitions("conv", F.desc("segment")).mapInArrow(edits_told, T.StructType([*kind, *report, T.StructField("audit", T.StringType())]))
    return plan.select(F.col("conv").alias(conv), *[f.name for f in report if f.name != "repaired_sha256"], "audit", "repaired_sha256")


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from each conversation's audit and then its turns."""
    audit, at, state, place = "", 0, NOTHING, 0
    for batch in batches:
        out = []
        schema = pa.schema([batch.schema.field("conv"), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

        def write(conv: object, role: str, text: str, edit: str) -> None:
            nonlocal state, place
            state = SYSTEM if state == NOTHING and role[:1] == "s" else CHOSEN[state]
            out.append((conv, place, role, text, edit))
            place += 1

        for row in batch.to_pylist():
            if not row["is_turn"]:
                audit, at, state, place = row["text"], 0, NOTHING, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    write(row["conv"], row["role"] if edit == "K" else ROLES[CHOSEN[state]], row["text"], edit)
            while audit[at : at + 1] == "I":
                write(row["conv"], ROLES[CHOSEN[state]], "", "I")
                at += 1
        yield table(out, schema)


def repaired_turns(turns: DataFrame, plan: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns after the edits of `repair_plan`: id, `place` from 0, role, text and the `edit` that made each."""
    audits = plan.select(F.col(f"`{conv}`").alias("conv"), F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("string"), F.col("audit"))
    rows = ordered_turns(turns, conv, turn, role, text).union(audits).repartition("conv").sortWithinPartitions("conv", *ORDER)
    kind = T.StructType([T.StructField("conv", rows.schema["conv"].dataType), *T.StructType.fromDDL("place long, role string, text string, edit string")])
    return rows.mapInArrow(edited, kind).select(F.col("conv").alias(conv), "place", F.col("role").alias(role), F.col("text").alias(text), "edit")
