r"""Format conversations for training, with turns that several of them begin with written once.

Conversations that share their first turns form a tree. It is written depth-first
into packs of text. Beside each turn stand the position at which it begins
within its conversation and the intervals of the pack that it attends to: the
turns above it, and nothing of other branches. A tree larger than a pack goes on
in the next one, which repeats the turns above once, so that each pack stands alone.

A turn reads ``### role: text</turn>`` and ends its line. In roles and texts, a
backslash stands before each ``###``, ``</turn>`` and backslash, and before a colon in roles.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a pack; only a longer conversation makes a longer one.
PACK_CHARS = 1 << 17
LEARNT_ROLE = "assistant"
CONTROL, ROLE_CONTROL = re.compile(r"\\|###|</turn>"), re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
PLAIN = r"(?:[^\\#<:]|\\(?:\\|###|</turn>|:)|#(?!##)|<(?!/turn>){})*"
TURN = re.compile(f"### ({PLAIN.format('')}): ({PLAIN.format('|:')})</turn>\n")

INTERVALS = "array<struct<start:int,end:int>>"
SEGMENT = f"struct<start:int,end:int,position:int,above:int,loss_start:int,loss_end:int,attends:{INTERVALS}>"
PACK_SCHEMA = f"pack string, text string, segments array<{SEGMENT}>, leaves array<struct<leaf:string,segment:int>>"
ARROW_PACK = pa.schema(
    [
        ("pack", pa.string()),
        ("text", pa.string()),
        (
            "segments",
            pa.list_(
                pa.struct(
                    [(c, pa.int32()) for c in ("start", "end", "position", "above", "loss_start", "loss_end")]
                    + [("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
                )
            ),
        ),
        ("leaves", pa.list_(pa.struct([("leaf", pa.string()), ("segment", pa.int32())]))),
    ]
)


def escape(text: str, control: re.Pattern = CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


@dataclass
class Pack:
    """A pack as it grows; ``open`` holds the turns of the last conversation with their segments' numbers."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    segments: list[dict] = field(default_factory=list)
    leaves: list[dict] = field(default_factory=list)
    open: list[tuple[tuple[str, str], int]] = field(default_factory=list)

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with this one."""
        return next((i for i, (turn, (old, _)) in enumerate(zip(turns, self.open)) if turn != old), min(len(turns), len(self.open)))

    def add(self, leaf: str, turns: list[tuple[str, str]]) -> None:
        del self.open[self.shared(turns) :]
        for role, text in turns[len(self.open) :]:
            head, body = f"### {escape(role, ROLE_CONTROL)}: ", escape(text)
            above = self.open[-1][1] if self.open else -1
            attends, position = [], 0
            if above >= 0:
                parent = self.segments[above]
                position = parent["position"] + parent["end"] - parent["start"]
                attends = [*parent["attends"]]
                if attends and attends[-1]["end"] == parent["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": parent["end"]}
                else:
                    attends.append({"start": parent["start"], "end": parent["end"]})
            start = self.size + len(head)
            loss = (start, start + len(body)) if role == LEARNT_ROLE else (0, 0)
            self.parts += [head, body, "</turn>\n"]
            end = start + len(body) + len("</turn>\n")
            self.segments.append(
                {"start": self.size, "end": end, "position": position, "above": above, "loss_start": loss[0], "loss_end": loss[1], "attends": attends}
            )
            self.open.append(((role, text), len(self.segments) - 1))
            self.size = end
        self.leaves.append({"leaf": leaf, "segment": self.open[-1][1]})

    def row(self) -> dict:
        return {"pack": self.leaves[0]["leaf"], "text": "".join(self.parts), "segments": self.segments, "leaves": self.leaves}


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``leaf`` (names the whole content), ``path`` (a number for each first turns) and ``turns``.

    Turns are ordered by number, then role and text; null roles and texts count as
    empty. Rows that repeat a turn number all count. Other columns are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, paths = [], []
            for turns in batch["turns"].to_pylist():
                digest, path = hashlib.sha256(), []
                for t in turns:
                    for part in (t["role"].encode(), t["text"].encode()):
                        digest.update(len(part).to_bytes(8, "big") + part)
                    path.append(int.from_bytes(digest.digest()[:8], "big", signed=True))
                leaves.append(digest.hexdigest()[:32])
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(leaves, pa.string()), pa.array(paths, pa.list_(pa.int64())), batch["turns"]], ["conv_id", "leaf", "path", "turns"]
            )

    turns = whole.schema["turns"].dataType.simpleString()
    return whole.mapInArrow(name, f"conv_id long, leaf string, path array<long>, turns {turns}")


def pack_conversations(paths: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Packs of formatted text, with ``segments`` (turns) and ``leaves`` (where each conversation ends).

    Equal conversations are written once. Sorting by path puts those with the same
    first turns side by side, whichever task they go to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = Pack()
        for batch in batches:
            for leaf, turns in zip(batch["leaf"].to_pylist(), batch["turns"].to_pylist()):
                own = [(t["role"], t["text"]) for t in turns]
                new = sum(len(role) + len(text) for role, text in own[pack.shared(own) :])
                if pack.leaves and pack.size + new > pack_chars:
                    yield pa.RecordBatch.from_pylist([pack.row()], ARROW_PACK)
                    pack = Pack()
                pack.add(leaf, own)
        if pack.leaves:
            yield pa.RecordBatch.from_pylist([pack.row()], ARROW_PACK)

    distinct = paths.groupBy("leaf").agg(F.first(F.struct("path", "turns")).alias("one")).select("leaf", "one.path", "one.turns")
    ordered = distinct.repartitionByRange("path", "leaf").sortWithinPartitions("path", "leaf")
    return ordered.select("leaf", "turns").mapInArrow(write, PACK_SCHEMA)


def read_packs(packs: DataFrame) -> DataFrame:
    """What each leaf's conversation says, read from its pack: counts and digests of its turns and learnt texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pack in batch.to_pylist():
                text, segments = pack["text"], pack["segments"]
                for leaf in pack["leaves"]:
                    last = segments[leaf["segment"]]
                    formatted = "".join(text[x["start"] : x["end"]] for x in [*last["attends"], last])
                    turns = read_turns(formatted)
                    learnt, i = [], leaf["segment"]
                    while i >= 0:
                        learnt.append(unescape(text[segments[i]["loss_start"] : segments[i]["loss_end"]]))
                        i = segments[i]["above"]
                    loss = "".join(reversed(learnt))
                    told = "".join(f"{role}\n{said}\n" for role, said in turns)
                    rows.append((leaf["leaf"], len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return packs.mapInArrow(read, "leaf string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_digests(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Format all conversations and read each back: ``conv_id`` with the columns of :func:`read_packs`."""
    paths = conversation_paths(conversations)
    return paths.select("conv_id", "leaf").join(read_packs(pack_conversations(paths, pack_chars)), "leaf").drop("leaf")
