"""Clusters of vectors by an exact progressive search for the nearest centroid.

Vectors become integers, and an integer Walsh-Hadamard transform turns vectors and
centroids into coefficients from coarse to fine.  Their squared differences add up
to 64 times the squared distance, so a centroid whose partial sum is already larger
than a distance that another one reaches can't be the nearest.  Nothing is rounded:
the result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, settle

SIZE = 64
#: Coefficients after which centroids are eliminated.
BANDS = (8, 16, 32, SIZE)
#: Components must be smaller than this, so that squares of coefficients add up within 64 bits.
MAX_COMPONENT = 32_768


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The integer Walsh-Hadamard transform of each row, in the order of the butterfly."""
    for step in 2 ** np.arange(SIZE.bit_length() - 1):
        pairs = rows.reshape(len(rows), SIZE // (2 * step), 2, step)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2)
    return rows.reshape(-1, SIZE)


#: Coefficients from coarse to fine: by the sign changes of the pattern that each stands for.
COARSE_FIRST = np.argsort(np.abs(np.diff(hadamard(np.eye(SIZE, dtype=np.int64)), axis=0)).sum(0), kind="stable")


def coefficients(rows: np.ndarray) -> np.ndarray:
    return hadamard(rows)[:, COARSE_FIRST]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and its squared distance; both given as coefficients."""
    coarse = ((vectors[:, None, :BANDS[0]] - centroids[None, :, :BANDS[0]]) ** 2).sum(2)
    reached = ((vectors - centroids[coarse.argmin(1)]) ** 2).sum(1)
    who, which = np.nonzero(coarse <= reached[:, None])
    total = coarse[who, which]
    for first, last in zip(BANDS, BANDS[1:]):
        total = total + ((vectors[who, first:last] - centroids[which, first:last]) ** 2).sum(1)
        stay = total <= reached[who]
        who, which, total = who[stay], which[stay], total[stay]
    order = np.lexsort((which, total, who))
    best = order[np.unique(who[order], return_index=True)[1]]
    return which[best], total[best] // SIZE


def integers(vectors: pa.Array) -> np.ndarray:
    return np.floor(SIZE * vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)).astype(np.int64)


def moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each became the rounded-down mean of the vectors nearest to it; one without any stays."""
    near = coefficients(centroids)

    def work(batches: Iterator[pa.RecordBatch]):
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = integers(batch["_vector"])
            cluster, _ = nearest(coefficients(rows), near)
            np.add.at(sums, cluster, rows)
            sizes += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield {"cluster": cluster, "place": place, "total": sums.ravel(), "size": np.repeat(sizes, SIZE)}

    sums = map_batches(kept.select("_vector"), "cluster int, place int, total long, size long", work)
    means = centroids.copy()
    for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        if row["size"]:
            means[row["cluster"], row["place"]] = row["total"] // row["size"]
    return means


def cluster_vectors(df: DataFrame, vector: str = "embedding", id_column: str = "vec_id", clusters: int = 16, rounds: int = 3,
                    seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Put each vector into the cluster of its nearest centroid.

    Only vectors of exactly 64 components take part, none of them null, not finite,
    or 32,768 or more in size.  Each component x counts as floor(64 * x).  The first
    centroids are the vectors whose ids have the smallest digests with ``seed``;
    equal ids, as in repeated rows, are told apart by their vectors, and null ids
    come last.  ``df`` is read once for each round and twice more.

    Returns the rows (id, cluster, distance), where distance is squared, and the
    clusters (cluster, centroid, cluster_inertia, inertia) that have members, at
    most ``clusters`` rows.  Without vectors both are empty.
    """
    value = F.col(vector).cast("array<double>")
    fits = (F.size(value) == SIZE) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < MAX_COMPONENT))
    kept = df.where(fits).select(id_column, value.alias("_vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "_vector").limit(clusters).select("_vector").toArrow()
    centroids = integers(first["_vector"].combine_chunks())
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(kept, centroids)
    near = coefficients(centroids)

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            cluster, distance = nearest(coefficients(integers(batch["_vector"])), near)
            yield {id_column: batch[id_column], "cluster": cluster, "distance": distance}

    placed = settle(map_batches(kept, f"`{id_column}` {dict(kept.dtypes)[id_column]}, cluster int, distance long", work))
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    found = [(int(i), [int(x) for x in row]) for i, row in enumerate(centroids)]
    named = df.sparkSession.createDataFrame(found, "cluster int, centroid array<long>")
    totals = spread.join(F.broadcast(named), "cluster").withColumn("inertia", placed.agg(F.sum("distance")).scalar())
    return placed, totals.select("cluster", "centroid", "cluster_inertia", "inertia")
