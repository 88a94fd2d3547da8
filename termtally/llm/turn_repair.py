"""Cheapest repair of conversations whose turns are blank, repeated, cut off or in the wrong order.

A repaired conversation is empty or has an optional system turn and then pairs of a
user's and an assistant's turn.  The cheapest edits follow from the least cost of
mending what comes after each turn, for each state that a conversation can be in (a
Viterbi search).  Long conversations are cut into chunks that are searched side by
side: each starts from speculative costs at its end, and is searched again from those
that the next chunk found, until no chunk's costs differ by more than a constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, settle

#: Distinct turns in a chunk at most.
CHUNK = 65_536
#: White space; a turn of nothing else is blank.
SPACE = " \t\n\v\f\r"
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

# States: nothing yet, after the system's turn, after a user's, after an assistant's.  A turn of each role leads on from
# some of them.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The one role that may be put in at each state, as the state that it leads to.
ADDED = (2, 2, 3, 2)
#: Costs at the end of a conversation: only nothing and an assistant's turn may be last.
AT_END = (0, 2 * INSERT, INSERT, 0)
FINE, LATE, GONE = "fine", "cut off", "must go"


def with_inserts(costs: list[int]) -> list[int]:
    """The costs where turns may first be put in."""
    for _ in ADDED:
        costs = [min(c, INSERT + costs[ADDED[q]]) for q, c in enumerate(costs)]
    return costs


@lru_cache(maxsize=100_000)
def options(role: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int, int], ...]]:
    """What a turn costs from each state, less a constant, and the least cheapest edits (letters, new state, cost).

    ``after`` holds the costs of all that follows the turn.
    """
    ways: list[list[tuple[int, str, int]]] = [[(DELETE, "D", q)] for q in range(4)]
    if fault != GONE:
        extra = CUT_OFF if fault == LATE else 0
        for q in range(4):
            if q in NEXT.get(role, {}):
                ways[q].append((extra, "K", NEXT[role][q]))
            ways[q].append((RENAME + extra, "R", ADDED[q]))
    costs = with_inserts([min(c + after[to] for c, _, to in way) for way in ways])

    def cheapest(q: int) -> tuple[str, int, int]:
        best = {edit: (to, c) for c, edit, to in ways[q] if c + after[to] == costs[q]}
        if "D" not in best and INSERT + costs[ADDED[q]] == costs[q]:
            edits, to, cost = cheapest(ADDED[q])
            return "I" + edits, to, INSERT + cost
        edit = min(best)
        return edit, *best[edit]

    return tuple(c - min(costs) for c in costs), tuple(map(cheapest, range(4)))


def search(turns: list[tuple[str, str, int]], at_end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs after each turn, and before the first one as the last entry, less a constant each."""
    found = [at_end]
    for role, fault, _ in reversed(turns):
        found.append(options(role, fault, found[-1])[0])
    return found


def trace(turns: list[tuple[str, str, int]], costs: list[tuple[int, ...]], state: int) -> tuple[list[str], int, int]:
    """Each turn's edits (with copies that go), the last state and the cost, by the costs that ``search`` found."""
    edits, total = [], 0
    for (role, fault, copies), after in zip(turns, reversed(costs[:-1])):
        edit, state, cost = options(role, fault, after)[1][state]
        edits.append(edit + "D" * copies)
        total += cost + DELETE * copies
    return edits, state, total


def search_again(turns: list[tuple[str, str, int]], at_end: tuple[int, ...], old_end: tuple[int, ...], old_start: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before the first turn for new costs at the end; the old ones, as soon as both differ by a constant."""
    for role, fault, _ in reversed(turns):
        if at_end == old_end:
            return old_start
        at_end, old_end = options(role, fault, at_end)[0], options(role, fault, old_end)[0]
    return at_end


def content_key(role: Column, text: Column) -> Column:
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))


def distinct_turns(turns: DataFrame) -> DataFrame:
    """(conversation, turn, key, role, fault, first, copies) for each different content of a turn number.

    ``first`` says whether no earlier turn of the conversation has this content.
    That comes from a grouping, not a join, so content that very many turns share
    meets in no task.
    """
    words, start = F.trim("text", F.lit(SPACE)), F.substring("role", 1, 1)
    fault = F.when(words == "", GONE).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), LATE).otherwise(FINE)
    each = turns.groupBy("conversation", "turn", content_key(F.col("role"), F.col("text")).alias("key"),
                         start.alias("role"), fault.alias("fault")).agg(F.count("*").alias("copies"))
    firsts = each.groupBy("conversation", "key", "role", "fault").agg(F.min("turn").alias("least"), F.max(F.col("turn").isNull()).alias("unknown"))
    firsts = firsts.select("conversation", F.expr("if(unknown, null, least)").alias("turn"), "key", "role", "fault",
                           F.lit(0).cast("long").alias("copies"), F.lit(True).alias("first"))
    marked = each.withColumn("first", F.lit(False)).unionByName(firsts)
    return marked.groupBy("conversation", "turn", "key", "role", "fault").agg(F.max("first").alias("first"), F.sum("copies").alias("copies"))


def chunks(turns: DataFrame, most: int) -> DataFrame:
    """Conversations in order, cut where a task ends or after ``most`` distinct turns, with what is wrong in each chunk."""
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("key")]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("task", F.spark_partition_id())

    def chunk(held: list[tuple], number: int) -> dict:
        conversation, numbers, keys, roles, faults, firsts, copies, tasks = zip(*held)
        gone = [f if first else GONE for f, first in zip(faults, firsts)]
        known = [n for n in numbers if n is not None]
        return {"conversation": conversation[0], "chunk": (tasks[0] << 32) + number, "keys": keys, "roles": roles, "faults": gone,
                "copies": [n - 1 for n in copies], "distinct": len(set(known)), "least": min(known, default=None),
                "most": max(known, default=None), "truncated": gone.count(LATE),
                "illegal": sum(copies) - len(copies) + sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                "blank": sum(n for n, f in zip(copies, faults) if f == GONE),
                "duplicate": sum(n - first for n, f, first in zip(copies, faults, firsts) if f != GONE)}

    def work(batches: Iterator[pa.RecordBatch]):
        held, done, number = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != held[0][0] or len(held) == most):
                    done.append(chunk(held, number := number + 1))
                    held = []
                held.append(row)
            if done:
                yield {name: [row[name] for row in done] for name in done[0]}
                done = []
        if held:
            yield {name: [value] for name, value in chunk(held, number + 1).items()}

    kind = dict(turns.dtypes)["conversation"]
    return map_batches(ordered.select("conversation", "turn", "key", "role", "fault", "first", "copies", "task"), f"""conversation {kind}, chunk long,
        keys array<binary>, roles array<string>, faults array<string>, copies array<long>, distinct long, least long, most long,
        truncated long, illegal long, blank long, duplicate long""", work)


def turns_of(batch: pa.RecordBatch) -> Iterator[list[tuple[str, str, int]]]:
    for columns in zip(*(batch[c].to_pylist() for c in ("roles", "faults", "copies"))):
        yield list(zip(*columns))


def end_costs(parts: DataFrame) -> DataFrame:
    """(chunk, at_end, before, alone): the right costs at each chunk's end, less a constant, and before its first turn."""
    line = Window.partitionBy("conversation").orderBy("chunk")
    follows = F.lead("chunk").over(line)
    ends = F.array(*map(F.lit, AT_END))
    plan = parts.select("conversation", "chunk").withColumn("last", follows.isNull()).withColumn("alone", follows.isNull() & F.lag("chunk").over(line).isNull())
    plan = plan.select("chunk", F.when(F.col("last"), ends).otherwise(F.array_repeat(F.lit(0), 4)).alias("at_end"), "alone")

    def first_pass(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [search(turns, tuple(end))[-1] for turns, end in zip(turns_of(batch), batch["at_end"].to_pylist())]
            yield {c: batch[c] for c in ("conversation", "chunk", "at_end", "alone")} | {"before": found}

    def next_pass(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            known = [map(tuple, batch[c].to_pylist()) for c in ("next", "at_end", "before")]
            found = [search_again(*row) for row in zip(turns_of(batch), *known)]
            yield {c: batch[c] for c in ("conversation", "chunk", "alone")} | {"at_end": batch["next"], "before": found}

    schema = f"conversation {dict(parts.dtypes)['conversation']}, chunk long, at_end array<int>, alone boolean, before array<int>"
    found = settle(map_batches(parts.join(plan, "chunk").select("conversation", "chunk", "roles", "faults", "copies", "at_end", "alone"), schema, first_pass))
    while True:
        due = found.where(~F.col("alone")).withColumn("next", F.coalesce(F.lead("before").over(line), ends)).where("next <> at_end")
        due = settle(due.drop("conversation"))
        if due.isEmpty():
            return found.drop("conversation")
        again = map_batches(parts.select("conversation", "chunk", "roles", "faults", "copies").join(due, "chunk"), schema, next_pass)
        found = settle(found.join(due.select("chunk"), "chunk", "left_anti").unionByName(again))


def cheapest_edits(parts: DataFrame) -> DataFrame:
    """(conversation, chunk, audit, cost, kept) for each chunk; kept has the turns that stay or are put in.

    A kept turn is (place, key, role): key finds its content and is null for one that
    was put in, role is null where it stays as it was.
    """
    costs = end_costs(parts)

    def exits(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = [search(turns, tuple(end)) for turns, end in zip(turns_of(batch), batch["at_end"].to_pylist())]
            yield {c: batch[c] for c in ("conversation", "chunk")} | {
                "exits": [[trace(turns, c, q)[1] for q in range(4)] for turns, c in zip(turns_of(batch), found)]}

    def enter(group: pd.DataFrame) -> pd.DataFrame:
        states = [0]
        group = group.sort_values("chunk")
        for found in group["exits"]:
            states.append(int(found[states[-1]]))
        return pd.DataFrame({"chunk": group["chunk"], "state": states[:-1]})

    work = parts.select("conversation", "chunk", "keys", "roles", "faults", "copies").join(costs.drop("before"), "chunk")
    kind = dict(parts.dtypes)["conversation"]
    several = map_batches(work.where("not alone").drop("keys"), f"conversation {kind}, chunk long, exits array<int>", exits)
    states = several.groupBy("conversation").applyInPandas(enter, "chunk long, state int")  # a short row for each chunk

    def edit(keys: list[bytes], turns: list[tuple[str, str, int]], at_end: tuple[int, ...], state: int, last: bool) -> tuple[str, int, list[dict]]:
        first = state
        edits, state, cost = trace(turns, search(turns, at_end), state)
        if last:
            edits.append("I" * (AT_END[state] // INSERT))
            cost += AT_END[state]
        kept, state = [], first
        for key, letters, (role, _, _) in zip([*keys, None], edits, [*turns, ("", "", 0)]):
            for letter in letters:
                if letter != "D":
                    state = NEXT[role][state] if letter == "K" else ADDED[state]
                    kept.append({"place": len(kept), "key": None if letter == "I" else key, "role": None if letter == "K" else ("user", "assistant")[state - 2]})
        return "".join(edits), cost, kept

    def edited(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ends = map(tuple, batch["at_end"].to_pylist())
            rows = [edit(*row) for row in zip(batch["keys"].to_pylist(), turns_of(batch), ends, batch["state"].to_pylist(), batch["last"].to_pylist())]
            yield {c: batch[c] for c in ("conversation", "chunk")} | dict(zip(("audit", "cost", "kept"), map(list, zip(*rows))))

    last = F.lead("chunk").over(Window.partitionBy("conversation").orderBy("chunk")).isNull()
    ends = parts.select("conversation", "chunk").select("chunk", last.alias("last"))
    placed = work.join(states, "chunk", "left").join(ends, "chunk").withColumn("state", F.coalesce("state", F.lit(0)))
    return settle(map_batches(placed, f"""conversation {kind}, chunk long, audit string, cost long,
        kept array<struct<place:int,key:binary,role:string>>""", edited))


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           most: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and its cheapest edits, and apply these.

    Turns go by number, null first; those of equal number go by a digest of role and
    text.  A role counts by its first letter.  Null roles and texts count as empty.
    Keeping a turn costs 0, making it the user's or the assistant's 2, deleting it 3,
    and putting in an empty turn 2.  Blank turns and those whose role and text came
    before must go; one that doesn't end a sentence costs 1 if it stays.  Of equally
    cheap edits, those whose letters (D, I, K, R) come first in the alphabet are taken.

    Returns a row for each conversation (its id, gaps, blank, duplicate, truncated,
    illegal, cost, audit) and the repaired turns (its id, chunk, place, role, text),
    ordered by chunk and place.  Without turns both are empty.
    """
    whole = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), whole(role).alias("role"), whole(text).alias("text"))
    parts = settle(chunks(distinct_turns(turns), most))
    edits = cheapest_edits(parts)

    line = Window.partitionBy("conversation").orderBy("chunk")
    pair = F.concat(F.lag(F.element_at("roles", -1)).over(line), F.col("roles")[0])
    shared = F.coalesce((F.lag("most").over(line) == F.col("least")).cast("int"), F.lit(0))
    faults = parts.select("conversation", "least", "most", (F.col("distinct") - shared).alias("distinct"), "blank", "duplicate", "truncated",
                          (F.col("illegal") + F.coalesce((~pair.isin("su", "ua", "au")).cast("int"), F.lit(0))).alias("illegal"))
    faults = faults.groupBy("conversation").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("distinct"), F.lit(0)).alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")))
    audits = edits.groupBy("conversation").agg(F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("chunk", "audit"))).alias("parts"))
    audits = audits.select(F.col("conversation").alias("_same"), "cost", F.array_join("parts.audit", "").alias("audit"))
    report = faults.join(audits, F.col("conversation").eqNullSafe(F.col("_same"))).select(
        F.col("conversation").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    kept = edits.select("conversation", "chunk", F.explode("kept").alias("kept")).select("conversation", "chunk", "kept.*")
    contents = turns.select(content_key(F.col("role"), F.col("text")).alias("key"), F.col("role").alias("own"), "text").dropDuplicates(["key"])
    said = kept.join(contents, "key").withColumn("role", F.coalesce("role", "own")).select("conversation", "chunk", "place", "role", "text")
    added = kept.where("key is null").select("conversation", "chunk", "place", "role", F.lit("").alias("text"))
    return report, said.unionByName(added).withColumnRenamed("conversation", conversation)


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(conversation, sha256) of each one's lines ``role:text``, joined by line feeds, from turns that ``repair`` returned.

    One digest needs its lines one after another, so they pass through one task; it never holds them.
    """
    lines = turns.select(F.col(conversation).alias("conversation"), "chunk", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "chunk", "place").select("conversation", "line")

    def work(batches: Iterator[pa.RecordBatch]):
        now, digest = None, None
        for batch in batches:
            done = []
            for name, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
                if digest and name == now:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = name, sha256()
                digest.update(line)
            if done:
                yield dict(zip(("conversation", "sha256"), map(list, zip(*done))))
        if digest:
            yield {"conversation": [now], "sha256": [digest.hexdigest()]}

    return map_batches(ordered, f"conversation {dict(lines.dtypes)['conversation']}, sha256 string", work).withColumnRenamed("conversation", conversation)
