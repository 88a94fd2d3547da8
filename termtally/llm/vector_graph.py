"""Near-duplicate vectors by search in a flat neighbour graph.

Vectors go to the shards of their nearest few cluster centres, so shards overlap.
In each shard every vector gets edges to near vectors, pruned so that they lead in
different directions, and the union of a vector's edges from all its shards makes
one graph.  A search walks greedily from a shard's medoid to the query and then
widens as long as vectors are near enough.  Every link is verified by its cosine,
and a brute-force audit of some queries decides whether shards overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.components import connected
from termtally.llm.frames import map_batches, settle, with_row_id

MIN_COSINE = 0.9
#: Vectors per centre; centres at most, and vectors that these are fitted on at most.
PER_CENTRE, MAX_CENTRES, MAX_SAMPLE = 1_000, 16_384, 65_536
OVERLAP = 3
#: Above this many vectors, a shard's pairs of parts are searched separately.
MAX_SHARD = 6_000
AUDITED, MIN_RECALL = 512, 0.99


def unit(packed) -> np.ndarray:
    """Packed vectors of double precision as rows of length one."""
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(df: DataFrame, vector: str, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns, ``_row`` and ``vector`` (packed doubles); null for vectors without a direction."""
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = [x if x is not None and None not in x and np.isfinite(x).all() and np.any(x) else None
                    for x in batch["_vector"].to_pylist()]
            yield {c: batch[c] for c in (*keep, "_row")} | {
                "vector": [None if x is None else np.array(x, "<f8").tobytes() for x in rows]}

    source = with_row_id(df.select(*keep, F.col(vector).cast("array<double>").alias("_vector")), "_row")
    kept = [f"`{c}` {t}" for c, t in source.dtypes if c in keep]
    return map_batches(source, ", ".join([*kept, "_row long, vector binary"]), work)


def centres(nodes: DataFrame, n: int) -> np.ndarray:
    """Cluster centres of a bounded sample (k-means on the sphere)."""
    sample = unit([bytes(r[0]) for r in nodes.orderBy(F.xxhash64("node")).select("vector").limit(MAX_SAMPLE).collect()])
    found = sample[:max(1, min(MAX_CENTRES, len(sample), -(-n // PER_CENTRE)))].copy()
    for _ in range(8):
        nearest = np.concatenate([(part @ found.T).argmax(1) for part in np.array_split(sample, len(sample) // 1024 + 1)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), found)
    return found


def place(nodes: DataFrame, found: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` with shards (the nearest centres, ascending), once for each of them as ``shard``."""
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            near = np.sort(np.argsort(-(unit(batch["vector"].to_pylist()) @ found.T), axis=1, kind="stable")[:, :overlap], axis=1)
            yield {c: batch[c] for c in ("node", "vector", "copies")} | {"shards": near.tolist()}

    placed = map_batches(nodes.select("node", "vector", "copies"), "node long, vector binary, copies long, shards array<int>", work)
    return placed.withColumn("shard", F.explode("shards"))


def split_large(placed: DataFrame) -> DataFrame:
    """Deal each shard into parts of bounded size and name the pair of parts (low, high) a row takes part in.

    A shard of one part has the pair (0, 0).  Of more, each two parts meet once.
    """
    sizes = placed.groupBy("shard").count()
    parts = F.ceil(F.col("count") * 2 / MAX_SHARD).cast("int")
    sizes = settle(sizes.select("shard", F.when(F.col("count") <= MAX_SHARD, 1).otherwise(parts).alias("parts")))
    dealt = placed.join(F.broadcast(sizes), "shard").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (dealt.withColumn("other", other).withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other")).drop("other"))


def pruned_edges(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each row to its nearest others, less those that are nearer to another one chosen before them.

    All rows are candidates, so edges also lead out of tight groups, and from every
    row some edge leads nearer to any other.
    """
    n, froms, tos = len(rows), [], []
    single = rows.astype(np.float32)
    cosines = single @ single.T
    np.fill_diagonal(cosines, -2)
    for first in range(0, n, 256):
        own = cosines[first:first + 256]
        left, line = np.where(own > -2, own, -3), np.arange(len(own))
        while len(line):
            pick = left.argmax(1)
            there = left[np.arange(len(line)), pick] > -3
            line, left, pick = line[there], left[there], pick[there]
            froms.append(line + first)
            tos.append(pick)
            left[cosines[pick] > own[line]] = -3
            left[np.arange(len(line)), pick] = -3
    return (np.concatenate(froms), np.concatenate(tos)) if froms else (np.zeros(0, int), np.zeros(0, int))


class Graph:
    """A shard's vectors with their edges."""

    def __init__(self, rows: np.ndarray, froms: np.ndarray, tos: np.ndarray):
        self.rows = rows
        order = np.argsort(froms, kind="stable")
        self.tos, self.starts = tos[order], np.searchsorted(froms[order], np.arange(len(rows) + 1))
        self.medoid = int((rows @ rows.mean(0)).argmax())

    def step(self, queries: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All edges from ``at``, each with its query."""
        many = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(many)
        edge = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - many, many) + np.repeat(self.starts[at], many)
        return np.repeat(queries, many), self.tos[edge]

    def search(self, queries: np.ndarray, least: float, wide: float, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``queries`` (rows of length one) and a vector with at least that cosine.

        The search widens from where the walk from the medoid ends, and from
        ``own``, the query's place in the graph, which that walk can miss, through
        vectors with a cosine of at least ``wide``.
        """
        line, at = np.arange(len(queries)), np.full(len(queries), self.medoid)
        cosine, moving = queries @ self.rows[self.medoid], line
        while len(moving):
            who, to = self.step(moving, at[moving])
            near = np.einsum("ij,ij->i", queries[who], self.rows[to])
            order = np.lexsort((near, who))
            last = order[np.append(np.diff(who[order]) > 0, True)[:len(order)]] if len(order) else order
            better = last[near[last] > cosine[who[last]]]
            moving = who[better]
            at[moving], cosine[moving] = to[better], near[better]
        seen, hit = np.zeros((len(queries), len(self.rows)), bool), np.zeros((len(queries), len(self.rows)), bool)
        seen[line, at], hit[line, at] = True, cosine >= least
        seen[line, own] = hit[line, own] = True
        who, to = np.append(line, line), np.append(at, own)
        while len(who):
            who, to = self.step(who, to)
            new = np.unique((who * len(self.rows) + to)[~seen[who, to]])
            who, to = np.divmod(new, len(self.rows))
            seen[who, to] = True
            near = np.concatenate([np.einsum("ij,ij->i", queries[a], self.rows[b]) for a, b in
                                   zip(np.array_split(who, len(who) // 50_000 + 1), np.array_split(to, len(who) // 50_000 + 1))])
            hit[who, to] = near >= least
            who, to = who[near >= wide], to[near >= wide]
        return np.nonzero(hit)


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest member of each one's group, at first itself) after joining the groups of a and b."""
    while (labels[a] != labels[b]).any():
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def reach(least: float) -> float:
    """The cosine at twice the distance of vectors with cosine ``least``.

    The edges of ``pruned_edges`` lead to each vector within that distance by steps
    that come nearer to it, all of them within twice the distance.
    """
    return 4 * least - 3


def find_links(nodes: DataFrame, found: np.ndarray, overlap: int, least: float, wide: float) -> DataFrame:
    """(node, links, root): links counts other nodes by their copies, root is a node that it is connected with.

    A node has a row for each shard in which it has links; a pair is counted in
    the first shard that both are in.
    """
    parts = settle(split_large(place(nodes, found, overlap)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        froms, tos = pruned_edges(unit(group["vector"]))
        ids = group["node"].to_numpy()
        return pd.DataFrame({"node": ids[np.append(froms, tos)], "to": ids[np.append(tos, froms)]})

    edges = parts.groupBy("shard", "low", "high").applyInPandas(build, "node long, to long")
    union = edges.groupBy("node").agg(F.collect_set("to").alias("edges"))
    graph = parts.join(settle(union), "node", "left")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        rows, ids, copies = unit(group["vector"]), group["node"].to_numpy(), group["copies"].to_numpy()
        part, shards, shard = group["part"].to_numpy(), np.stack(group["shards"]), group["shard"][0]
        lists = [np.zeros(0, np.int64) if x is None else np.asarray(x, np.int64) for x in group["edges"]]
        froms, tos = np.repeat(np.arange(len(ids)), [len(x) for x in lists]), np.concatenate(lists)
        place = np.minimum(np.searchsorted(ids, tos), len(ids) - 1)
        inside = ids[place] == tos  # edges that other shards added may lead out of this one
        graph, labels, links = Graph(rows, froms[inside], place[inside]), np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for first in range(0, len(ids), 256):
            some = np.arange(first, min(first + 256, len(ids)))
            a, b = graph.search(rows[some], least, wide, some)
            a = a + first
            own = (a != b) & ((part[a] != part[b]) | (group["low"][0] == group["high"][0]))
            a, b = a[own], b[own]
            labels = merge(labels, a, b)
            common = (shards[a][:, :, None] == shards[b][:, None, :]) & (shards[a][:, :, None] < shard)
            counted = ~common.any((1, 2))
            links += np.bincount(a[counted], copies[b[counted]], len(ids)).astype(np.int64)
        some = (links > 0) | (labels != np.arange(len(ids)))
        return pd.DataFrame({"node": ids[some], "links": links[some], "root": ids[labels[some]]})

    return settle(graph.groupBy("shard", "low", "high").applyInPandas(search, "node long, links long, root long"))


def recall(nodes: DataFrame, links: DataFrame, least: float, queries: int = AUDITED) -> float:
    """Share of the links of some nodes, found by comparing them with all nodes, that ``links`` has too."""
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(7))).limit(queries).select("node", "vector").toArrow().to_pandas()
    ids, rows = chosen["node"].tolist(), unit(list(map(bytes, chosen["vector"])))

    def work(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(len(ids))
        for batch in batches:
            near = rows @ unit(batch["vector"].to_pylist()).T >= least
            near &= np.array(ids)[:, None] != np.array(batch["node"])[None, :]
            total += near @ np.array(batch["copies"])
        yield {"node": ids, "true": total}

    true = map_batches(nodes.select("node", "vector", "copies"), "node long, true double", work).groupBy("node").agg(F.sum("true").alias("true"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    both = true.join(counts, "node", "left").agg(F.sum("true"), F.sum("links")).first()
    return (both[1] or 0) / both[0] if both[0] else 1.0


def near_duplicate_vectors(df: DataFrame, vector: str = "embedding", id_column: str = "vec_id",
                           least: float = MIN_COSINE) -> DataFrame:
    """One row per input row: id, n_links, component_id, kept.

    Vectors link if their cosine is at least ``least``.  n_links counts the other
    vectors linked with this one, component_id is the smallest id reachable by
    links, and kept marks the rows with that id.  Equal vectors are searched
    once.  Vectors that are null, zero, or hold nulls or values that aren't
    finite link with nothing.  All vectors need the same length.
    """
    rows = settle(usable(df, vector, (id_column,)))
    nodes = (rows.where("vector is not null").groupBy("vector")
             .agg(F.min("_row").alias("node"), F.min(id_column).alias("first_id"), F.count("*").alias("copies")))
    nodes = settle(nodes)
    alone = rows.where("vector is null").select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"))
    if n := nodes.count():
        found, overlap, wide = centres(nodes, n), OVERLAP, reach(least)
        while recall(nodes, links := find_links(nodes, found, min(overlap, len(found)), least, wide), least) < MIN_RECALL and wide > -2:
            if overlap >= len(found):
                wide = -2  # each search then meets all vectors
            overlap *= 2
        roots = connected(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        placed = settle(nodes.join(counts, "node", "left").join(roots, "node", "left").select(
            "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
        first = settle(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
        placed = settle(placed.join(first, "root").select("vector", "n_links", "component_id"))
        alone = alone.union(rows.join(placed, "vector").select(id_column, "n_links", "component_id"))
    return alone.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
