"""Find credentials: by known patterns, and by formats learnt from what these patterns find.

The patterns label credentials by kind. For each kind the values found in the corpus form a
prefix tree, whose states are merged where their ways to go on don't differ more than chance
allows. What is left is a small probabilistic automaton that describes the format. Other
long strings are labelled ordinary and give an automaton too. Every string that could be a credential
is then scored by how much likelier a credential's format makes it than an ordinary one's.
So a key without its usual label is found as well, and a card or page number isn't.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices

ASSIGN, ACCESS, HEX, LEARNT, ORDINARY = "assign", "access", "hex", "learnt", "ordinary"
# Kind: pattern, the group that holds the value, and the value's smallest length.
PATTERNS = {
    ASSIGN: (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ACCESS: (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    HEX: (re.compile("[0-9a-f]{24,}"), 0, 24),
}
#: Strings that could be a credential: long, and with a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Distinct values of each kind to learn from, chosen by their hash.
MAX_LABELLED = 2_000
#: How much likelier than an ordinary string, as a natural logarithm, a credential must be.
MARGIN = math.log(1e6)


@dataclass
class State:
    """How often strings came through, ended here, and went on by each symbol."""

    seen: int = 0
    ended: int = 0
    next: dict[str, State] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=lambda: defaultdict(int))


def prefix_tree(strings: Iterable[str]) -> State:
    root = State()
    for string in strings:
        state = root
        state.seen += 1
        for c in string:
            state.counts[c] += 1
            state = state.next.setdefault(c, State())
            state.seen += 1
        state.ended += 1
    return root


def differ(a: int, of_a: int, b: int, of_b: int, alpha: float) -> bool:
    """Whether two shares are further apart than chance allows (Hoeffding's bound)."""
    return abs(a / of_a - b / of_b) > math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(of_a) + 1 / math.sqrt(of_b))


def compatible(a: State, b: State, alpha: float) -> bool:
    """Whether strings go on alike from two states, and from all that follow them."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if differ(a.ended, a.seen, b.ended, b.seen, alpha):
            return False
        for c in {*a.counts, *b.counts}:
            if differ(a.counts.get(c, 0), a.seen, b.counts.get(c, 0), b.seen, alpha):
                return False
            if c in a.next and c in b.next:
                waiting.append((a.next[c], b.next[c]))
    return True


def fold(into: State, tree: State) -> None:
    """Add a tree's counts to a state and those that follow it."""
    waiting = [(into, tree)]
    while waiting:
        into, tree = waiting.pop()
        into.seen += tree.seen
        into.ended += tree.ended
        for c, n in tree.counts.items():
            into.counts[c] += n
            if c in into.next:
                waiting.append((into.next[c], tree.next[c]))
            else:
                into.next[c] = tree.next[c]


def infer_automaton(strings: Iterable[str], alpha: float = 0.01) -> list[State]:
    """Merge the states of the strings' prefix tree that are compatible; the first state is the start.

    States are settled from the root outward, those seen most first. A state that is
    compatible with a settled one becomes part of it, else it is settled itself.
    """
    settled = [prefix_tree(strings)]
    known = {id(settled[0])}
    while True:
        edges = [(s.next[c].seen, i, c) for i, s in enumerate(settled) for c in s.next if id(s.next[c]) not in known]
        if not edges:
            return settled
        _, i, c = max(edges, key=lambda e: (e[0], -e[1], e[2]))
        state = settled[i].next[c]
        for other in settled:
            if compatible(other, state, alpha):
                settled[i].next[c] = other
                fold(other, state)
                break
        else:
            settled.append(state)
            known.add(id(state))


class Format:
    """Log-likelihoods of strings under an automaton; unseen ways to go on keep a small chance.

    A string fits if its log-likelihood a symbol is at most a tenth below what all but a share ``odd`` of the
    learnt strings reach.
    """

    def __init__(self, strings: list[str], unseen: float = 0.5, odd: float = 0.05):
        states = infer_automaton(strings)
        number = {id(s): i for i, s in enumerate(states)}
        self.steps: list[dict[str, tuple[float, int]]] = []
        self.ends, self.other = [], []
        for i, s in enumerate(states):
            total = math.log(s.seen + unseen * (len(SYMBOLS) + 1))
            self.steps.append({c: (math.log(n + unseen) - total, number[id(s.next[c])]) for c, n in s.counts.items()})
            self.ends.append(math.log(s.ended + unseen) - total)
            self.other.append((math.log(unseen) - total, i))
        means = sorted(self.score(x) / (len(x) + 1) for x in strings)
        self.least = 1.1 * means[int(odd * len(means))] if means else -math.inf

    def score(self, string: str) -> float:
        state, out = 0, 0.0
        for c in string:
            chance, state = self.steps[state].get(c, self.other[state])
            out += chance
        return out + self.ends[state]


class Formats:
    """The learnt formats of credentials and of ordinary strings."""

    def __init__(self, labelled: dict[str, list[str]]):
        learnt = {kind: Format(sorted(values)) for kind, values in labelled.items() if values}
        # Without ordinary strings to compare with, all symbols are taken as equally ordinary.
        self.ordinary = learnt.pop(ORDINARY, None) or Format([])
        self.secret = list(learnt.values())

    def odds(self, string: str) -> float:
        """The logarithm of how much likelier the string is as a credential; minus infinity if it fits no format."""
        scores = ((f.score(string), f.least) for f in self.secret)
        fitting = [score for score, least in scores if score >= least * (len(string) + 1)]
        return max(fitting) - self.ordinary.score(string) if fitting else -math.inf


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each match of the patterns, by start and then by kind as listed."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def candidates(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Strings that could be a credential and that no pattern has found, not even in part."""
    reached, i = 0, 0
    for m in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < m.end():
            reached = max(reached, known[i][1])
            i += 1
        if reached <= m.start():
            yield m


def learn_formats(documents: DataFrame, max_labelled: int = MAX_LABELLED) -> Formats:
    """Learn formats from at most ``max_labelled`` distinct values of each kind, found over all documents."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = set()
            for text in batch["text"].to_pylist():
                known = pattern_spans(text or "")
                found.update((kind, value) for _, _, kind, value in known)
                found.update((ORDINARY, m[0]) for m in candidates(text or "", known))
            kinds, values = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], ["kind", "value"])

    # Each part of the hashes gives its share, so that no task sorts all values of a kind.
    parts = 16
    values = documents.select("text").mapInArrow(label, "kind string, value string").distinct()
    by_hash = Window.partitionBy("kind", F.pmod(F.xxhash64("value"), F.lit(parts))).orderBy(F.xxhash64("value", F.lit(1)), "value")
    chosen = values.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= max(1, max_labelled // parts))
    labelled = defaultdict(list)
    for row in chosen.collect():
        labelled[row["kind"]].append(row["value"])
    return Formats(labelled)


def find_secrets(documents: DataFrame, formats: Formats, margin: float = MARGIN) -> DataFrame:
    """``doc_id`` and ``secrets`` of each document: ``kind``, ``start``, ``end`` (code points, end excluded) and ``odds``.

    Those of the patterns always count; their values' odds are told for judging the formats. Others are of the kind ``learnt``
    and have odds of at least ``margin``. A null or empty text has none. Repeated rows each give a row, and other columns
    are left out.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("odds", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch["text"].to_pylist():
                known = pattern_spans(text or "")
                spans = [{"kind": kind, "start": start, "end": end, "odds": formats.odds(value)} for start, end, kind, value in known]
                for m in candidates(text or "", known):
                    if (odds := formats.odds(m[0])) >= margin:
                        spans.append({"kind": LEARNT, "start": m.start(), "end": m.end(), "odds": odds})
                # Sorting keeps the order of kinds that start together.
                rows.append(sorted(spans, key=lambda s: s["start"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, secrets array<struct<kind:string,start:long,end:long,odds:double>>")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the patterns' spans, and all spans as text (``kind:start:end``, joined by commas)."""

    def of_kind(kind: str):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def told(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(told(F.filter("secrets", lambda s: s["kind"] != LEARNT)), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"),
    )
