"""Conversation repair against trying every way to edit."""

from __future__ import annotations

import heapq
import random
import re

from ledgerline.llm import conversation_repair as R

SOUND = re.compile("(s?(ua)+)?")


def tried(codes: bytes) -> tuple[int, str]:
    """The cheapest edits, found by trying all in order of cost and then of letters."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, i, said = heapq.heappop(waiting)
        if i == len(codes) and SOUND.fullmatch(said):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", said):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 5, audit + "I", i, said + role))
        if i < len(codes):
            fault, role = divmod(codes[i], 4)
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, said))
            if fault != R.REMOVED:
                more = 5 * (fault == R.TRUNCATED)
                heapq.heappush(waiting, (cost + more, audit + "K", i + 1, said + R.INITIALS[role]))
                for other in "ua":
                    heapq.heappush(waiting, (cost + more + 1, audit + "R", i + 1, said + other))


def test_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(400):
        codes = bytes(draw.choices(range(12), [6, 9, 9, 2, 1, 3, 3, 1, 1, 1, 1, 1], k=draw.randint(0, 7)))
        assert R.cheapest_edits(codes) == tried(codes), list(codes)


def test_a_long_conversation_splits_alike_everywhere():
    # One sound stretch over and over, with a turn missing now and then.
    codes = bytes(([1, 2] * 50 + [1]) * 30)
    cost, audit = R.cheapest_edits(codes)
    assert cost == 60 and len(audit.replace("I", "")) == len(codes)


def told(df, *columns):
    return {r.conv_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_faults_and_repaired_turns(spark):
    # Made-up turns, each conversation with other faults.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 5, "system", "Be kind."), (2, 7, "user", "Hi."), (2, 7, "user", "Hi."), (2, 9, "assistant", "So"), (2, None, None, None),
        (3, 1, "assistant", "Yes!  \n"), (3, 2, "assistant", "No?"),
        (4, 1, "tool", " \t"), (None, 1, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, digest int").repartition(4)
    plans = R.plan_repairs(turns)
    got = told(plans, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK") and got[None] == (0, 0, 0, 0, 0, 2, "RR")
    assert got[2] == (2, 1, 1, 1, 2, 8, "DRRDD") and got[3] == (0, 0, 0, 0, 1, 1, "RK") and got[4][-1] == "D"
    repaired = sorted((r.conv_id, r.position, r.role, r.text) for r in R.apply_repairs(turns, plans).collect() if r.conv_id)
    assert repaired[2:] == [(2, 0, "user", "Be kind."), (2, 1, "assistant", "Hi."), (3, 0, "user", "Yes!  \n"), (3, 1, "assistant", "No?")]
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    report = told(R.repair_report(turns, ids), "cost", "audit", "repaired_sha256")
    assert len(report) == 6 and report[9] == (0, "", report[4][2]) and report[1][2] != report[4][2]
    assert R.repair_report(turns.limit(0), ids.limit(0)).isEmpty()
