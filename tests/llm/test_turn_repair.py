"""Repair of conversations against a search over all edits.  All turns are made up for these tests."""

import heapq
import random
from hashlib import sha256

import pytest

from termtally.llm.frames import settle
from termtally.llm.turn_repair import conversation_digests, repair

LEADS_ON = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Cost, letters and result of the best edits, by trying edits in order of cost and letters."""
    faults = []
    for i, (role, text) in enumerate(turns):
        blank = not text.strip(" \t\n\v\f\r")
        faults.append("gone" if blank or (role, text) in turns[:i] else "late" if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else "")
    waiting, done = [(0, "", 0, 0, ())], set()
    while waiting:
        cost, letters, i, state, kept = heapq.heappop(waiting)
        if i == len(turns) and state in (0, 3):
            return cost, letters, kept
        if (i, state) in done:
            continue
        done.add((i, state))
        ways = [(2, "I", i, r, "") for r in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(waiting, (cost + 3, letters + "D", i + 1, state, kept))
            if faults[i] != "gone":
                late = faults[i] == "late"
                ways += [(late, "K", i + 1, role, text)] + [(2 + late, "R", i + 1, r, text) for r in ("user", "assistant")]
        for extra, letter, place, role, text in ways:
            if (state, role[:1]) in LEADS_ON:
                heapq.heappush(waiting, (cost + extra, letters + letter, place, LEADS_ON[state, role[:1]], kept + ((role, text),)))


@pytest.mark.parametrize("most", [2, 65_536])
def test_repair_equals_search_over_all_edits(spark, most):
    dice, talks = random.Random(6), {}
    for i in range(120):
        turns = [(dice.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), dice.choice(["", " \t", "no end", *(f"Text {n}." for n in range(9))]))
                 for _ in range(dice.choice([1, 3, 8, 40]))]
        talks[i] = turns
    talks[500] = [("user", "")] * 30 + [("user", "Same.")] * 30
    rows = [(i, 2 * n, role, text) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    report, repaired = repair(settle(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), most=most)
    found, digests = {r["conv_id"]: r for r in report.collect()}, {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert found.keys() == talks.keys()
    for i, turns in talks.items():
        cost, letters, kept = cheapest(turns)
        assert (found[i]["cost"], found[i]["audit"], found[i]["gaps"]) == (cost, letters, len(turns) - 1)
        assert found[i]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert found[i]["blank"] == sum(not text.strip() for _, text in turns)
        assert found[i]["duplicate"] == sum(bool(t[1].strip()) and t in turns[:n] for n, t in enumerate(turns))
        assert digests.get(i) == (sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest() if kept else None)


def test_nulls_ties_and_long_turns(spark):
    rows = [(None, None, None, None), (None, 1, "user", "x" * 3_000_000 + "."), (1, None, "user", "Late."), (1, 0, "assistant", "Yes."),
            (1, 0, "assistant", "Yes."), (2, None, None, "Hm.")]
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "conv_id long, turn int, role string, text string, key string, chunk int")
    report, repaired = repair(settle(df))
    found = {r["conv_id"]: (r["audit"], r["cost"], r["gaps"], r["duplicate"]) for r in report.collect()}
    assert found == {None: ("DKI", 5, 0, 0), 1: ("KKD", 3, 0, 1), 2: ("D", 3, 0, 0)}
    assert repaired.count() == 4
    report, repaired = repair(df.where("false"))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
