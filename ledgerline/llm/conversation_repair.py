"""Repair conversations whose turns are missing, repeated, blank, cut off or said by the wrong side.

A sound conversation is an optional system turn and then user and assistant in turn,
or nothing. The cheapest edits that lead there are found by divide and conquer: costs computed
forward from the start and backward from the end meet in the middle, for each of the four states
in which a conversation can be. The best meeting state splits the task in two, and so
on down to single turns. So only two cost vectors are held at a time, not a table of all turns.

Texts take no part in that. A task that plans edits holds a byte and a digest for each turn of
one conversation, and one that applies them a single batch of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices
from ledgerline.session import shared_folder

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a turn that stays although its text is cut off.
TRUNCATED_COST = 5
# What was said last: nothing, then by role initial. A conversation may end at its start or after an assistant.
START, ENDS = 0, (0, 3)
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
SPEAKERS = {"u": "user", "a": "assistant"}
SOUND, TRUNCATED, REMOVED = range(3)
INITIALS = "sua?"

Way = tuple[int, str]


def speaker(state: int) -> str:
    """The initial of whoever but the system may speak now."""
    return "a" if state == 2 else "u"


def insertions(state: int) -> Iterator[tuple[int, int, str]]:
    """The states that none, one or two inserted turns lead to, with their costs and edits."""
    for n in range(3):
        yield state, n * COSTS[INSERT], INSERT * n
        state = AFTER[state, speaker(state)]


def ways(initial: str, fault: int) -> dict[tuple[int, int], Way]:
    """For each pair of states before and after a turn, the cheapest edits (of equal ones the first in ASCII order)."""
    out: dict[tuple[int, int], Way] = {}
    for before in range(4):
        for state, cost, edits in insertions(before):
            steps = [(state, COSTS[DELETE], DELETE)]
            if fault != REMOVED:
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                steps.append((AFTER[state, speaker(state)], COSTS[REROLE] + extra, REROLE))
                if (state, initial) in AFTER:
                    steps.append((AFTER[state, initial], COSTS[KEEP] + extra, KEEP))
            for after, more, edit in steps:
                way = (cost + more, edits + edit)
                out[before, after] = min(out.get((before, after), way), way)
    return out


#: A turn's code is four times its fault plus the place of its role in ``INITIALS``.
WAYS = [ways(initial, fault) for fault in (SOUND, TRUNCATED, REMOVED) for initial in INITIALS]
FORWARD = [[(before, after, *way) for (before, after), way in w.items()] for w in WAYS]


def forward(codes: bytes, start: int) -> dict[int, tuple[int, int]]:
    """The cost of reaching each state after these turns, and the place of its edits in ASCII order.

    Edits that lead to different states differ within both, as each ends with its last
    turn's edit. So their order is that of the states before, and then of the last edits.
    """
    reached = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for before, after, cost, edits in FORWARD[code]:
            if before in reached:
                so_far, place = reached[before]
                way = (so_far + cost, place, edits)
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(best, key=lambda s: best[s][1:])
        reached = {s: (best[s][0], place) for place, s in enumerate(order)}
    return reached


def backward(codes: bytes, end: int) -> dict[int, int]:
    """The cost of getting from each state through these turns to ``end``."""
    ahead = {end: 0}
    for code in reversed(codes):
        costs: dict[int, int] = {}
        for before, after, cost, _ in FORWARD[code]:
            if after in ahead:
                costs[before] = min(costs.get(before, 1 << 60), cost + ahead[after])
        ahead = costs
    return ahead


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits; of several, the first in ASCII order."""
    reached = forward(codes, START)
    cost, _, tail, end = min(
        (so_far + more, place, edits, state)
        for state, (so_far, place) in reached.items()
        for last, more, edits in insertions(state)
        if last in ENDS
    )
    parts = []
    waiting = [(0, len(codes), START, end)]
    while waiting:
        first, last, start, end = waiting.pop()
        if last - first > 1:
            middle = (first + last) // 2
            ahead = backward(codes[middle:last], end)
            there = forward(codes[first:middle], start)
            crossing = min((there[s][0] + ahead[s], there[s][1], s) for s in there if s in ahead)[2]
            # The half taken next lies on top.
            waiting += [(middle, last, crossing, end), (first, middle, start, crossing)]
        elif last > first:
            parts.append(WAYS[codes[first]][start, end][1])
    return cost, "".join(parts) + tail


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its ``digest``; null roles and texts count as empty."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return turns.withColumn("digest", F.md5(F.concat_ws("\n", F.length("role"), "role", "text")))


# Nulls come first, as Spark sorts.
ORDER = ["conv_id", "turn", "role", "digest"]
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Conversation:
    """What a plan needs to know of one conversation's turns, taken one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.codes, self.seen = conv_id, bytearray(), set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = None
        self.numbers, self.illegal, self.last = 0, 0, ""

    def add(self, turn: int | None, initial: str, blank: bool, truncated: bool, digest: bytes) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.numbers = turn, self.numbers + 1
        self.illegal += bool(self.codes) and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        fault = "blank" if blank else "duplicate" if digest in self.seen else "truncated" if truncated else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        kind = {None: SOUND, "truncated": TRUNCATED}.get(fault, REMOVED)
        self.codes.append(4 * kind + (INITIALS.index(initial) if initial in ("s", "u", "a") else 3))

    def plan(self) -> tuple:
        """A row of ``PLAN``."""
        cost, audit = cheapest_edits(bytes(self.codes))
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.numbers
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation that has turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns are taken by number, those without one first; turns with equal numbers by role and then in a fixed
    order. Rows without a ``conv_id`` form one conversation. A turn's first fault counts: blank text, a
    duplicate of an earlier role and text, or truncated, which is text whose last character but for white space
    doesn't end a sentence. ``gaps`` counts turn numbers missing between the first and last, and ``illegal`` neighbours
    whose roles can't follow each other. ``audit`` has a letter for each edit in order: keep, rerole, delete or insert.
    """
    stripped = F.rtrim("text", F.lit(BLANKS))
    turns = ordered_turns(conversations).select(
        "conv_id",
        "turn",
        "role",
        "digest",
        F.substring("role", 1, 1).alias("initial"),
        (stripped == "").alias("blank"),
        (~F.substring(stripped, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
        now = None
        for batch in batches:
            done = []
            columns = (batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "blank", "truncated", "digest"))
            for conv_id, turn, initial, blank, truncated, digest in zip(*columns):
                if now is None or conv_id != now.conv_id:
                    done += [now.plan()] if now else []
                    now = Conversation(conv_id)
                now.add(turn, initial, blank, truncated, bytes.fromhex(digest))
            yield to_batch(done, schema)
        if now:
            yield to_batch([now.plan()], schema)

    return turns.repartition("conv_id").sortWithinPartitions(*ORDER).drop("role").mapInArrow(plan, PLAN)


class Repair:
    """The repaired turns of one conversation, as its given turns pass by."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.edits, self.state, self.position = conv_id, iter(audit), START, 0

    def say(self, role: str, text: str) -> tuple[int | None, int, str, str]:
        self.state = AFTER[self.state, role[0]]
        self.position += 1
        return self.conv_id, self.position - 1, role, text

    def take(self, role: str | None = None, text: str = "") -> Iterator[tuple]:
        """Turns inserted before a given turn, and this turn unless it is deleted; without one, those inserted at the end."""
        for edit in self.edits:
            if edit == INSERT:
                yield self.say(SPEAKERS[speaker(self.state)], "")
                continue
            if edit != DELETE:
                yield self.say(role if edit == KEEP else SPEAKERS[speaker(self.state)], text)
            return


REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0 on, ``role`` and ``text``, in order within each conversation.

    Each conversation's plan is sent ahead of its turns, so texts are read once and none is held.
    """
    turns = ordered_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    ahead = plans.select("conv_id", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "digest")), "audit")
    plan_first = F.col("audit").isNotNull().desc()
    rows = turns.unionByName(ahead).repartition("conv_id").sortWithinPartitions(ORDER[0], plan_first, *ORDER[1:])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = Repair(None, "")
        for batch in text_slices(batches):
            out = []
            for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    out += repair.take(role, text)
                else:
                    out += repair.take()
                    repair = Repair(conv_id, audit)
            yield to_batch(out, REPAIRED)
        yield to_batch(list(repair.take()), REPAIRED)

    return rows.select("conv_id", "role", "text", "audit").mapInArrow(write, "conv_id long, position long, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, a digest of the turns as lines of role and text, from :func:`apply_repairs`."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, conv_id = None, None
        for batch in batches:
            done = []
            for row_id, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    done += [(conv_id, now.hexdigest())] if now else []
                    now, conv_id = hashlib.sha256(), row_id
                else:
                    now.update(b"\n")
                now.update(f"{role}:{text}".encode())
            yield to_batch(done, schema)
        if now:
            yield to_batch([(conv_id, now.hexdigest())], schema)

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """For each distinct id in ``conv_ids`` the columns of :func:`plan_repairs` and a digest of the repaired turns.

    A conversation without turns, or with none left, has an empty digest, and one without turns no faults.
    """
    shared_folder(conversations.sparkSession)
    plans = plan_repairs(conversations).checkpoint()
    digests = repaired_digests(apply_repairs(conversations, plans))
    out = conv_ids.select("conv_id").distinct()
    for part in (plans, digests):
        part = part.withColumnRenamed("conv_id", "__id")
        out = out.join(part, out["conv_id"].eqNullSafe(part["__id"]), "left").drop("__id")
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return out.fillna(nothing, list(nothing))
