"""Near-duplicate texts by SimHash fingerprints.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole principle: if the bits are dealt into groups and each group gets a
threshold such that the thresholds plus one sum to the allowed distance plus
one, two near fingerprints are within the threshold in at least one group.
Bits that tend to agree go to the same group, and the thresholds are those for
which the fewest candidates and probes are expected.  Every candidate is
verified on all 64 bits, so the result is exact whatever the estimates say.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.components import connected
from termtally.llm.frames import map_batches, settle, utf8

BITS = 64
MAX_DISTANCE = 3
SHINGLE_WORDS = 3
#: Work of writing and shuffling one probe, in comparisons of two fingerprints.
PROBE_COST = 60.0


def fingerprint(data: bytes, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half of its shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle is one shingle; one without words has
    the fingerprint 0.
    """
    found = data.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = sum(np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for part in np.array_split(hashes, len(hashes) // 4096 + 1))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``bits``, each whole text's fingerprint as a signed 64-bit integer."""
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            prints = np.array([fingerprint(data, words) for data in batch["_text"].to_pylist()], np.uint64)
            yield {c: batch[c] for c in keep} | {"bits": prints.view(np.int64)}

    kept = df.select(*keep, utf8(text).alias("_text"))
    return map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), "bits long"]), work)


def agreement(prints: DataFrame) -> np.ndarray:
    """How often each two bits are both set, over all fingerprints (64 x 64), and their number as the last entry."""
    def work(batches: Iterator[pa.RecordBatch]):
        total = np.zeros(BITS * BITS + 1)
        for batch in batches:
            bits = np.unpackbits(np.array(batch["bits"], np.int64).astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            bits = bits.astype(np.float32)
            total += np.append((bits.T @ bits).ravel(), len(bits))
        yield {"at": np.arange(len(total)), "n": total}

    rows = map_batches(prints, "at int, n double", work).groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return rows.sort_values("at")["n"].to_numpy() if len(rows) else np.zeros(BITS * BITS + 1)


def group_bits(both: np.ndarray, n: float, groups: int) -> list[list[int]]:
    """Deal the bits into equal groups (0 is the highest bit), each around a bit and those most correlated with it."""
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = list(range(BITS)), []
    for k in range(groups, 0, -1):
        first = max(left, key=lambda i: related[i, left].sum())
        dealt.append(sorted(sorted(left, key=lambda i: (i != first, -related[first, i], i))[:round(len(left) / k)]))
        left = [i for i in left if i not in dealt[-1]]
    return dealt


def allocate(share: np.ndarray, n: float, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds and their expected cost; -1 leaves a group out.

    Dynamic programming over groups and the budget that is left.  Expected
    candidates are the pairs that differ in few enough bits of the group, given
    how often each bit is set.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in groups:
        differ = np.zeros(distance + 2)
        differ[0] = 1
        for p in 2 * share[bits] * (1 - share[bits]):
            differ[1:] = differ[1:] * (1 - p) + differ[:-1] * p
            differ[0] *= 1 - p
        costs, probes = [0.0], 0
        for t in range(distance + 1):
            probes += len(list(combinations(bits, t)))
            costs.append(PROBE_COST * n * (probes + 1) + n * n / 2 * differ[:t + 1].sum())
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for spent in range(distance + 2 - used):
                new = (cost + costs[spent], [*chosen, spent - 1])
                following[used + spent] = min(following.get(used + spent, new), new)
        best = following
    return best[distance + 1]


def plan(prints: DataFrame, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, over the number of groups that costs least."""
    *both, n = agreement(prints)
    both, n = np.reshape(both, (BITS, BITS)), max(n, 1.0)
    choices = []
    for k in range(1, distance + 2):
        groups = group_bits(both, n, k)
        cost, thresholds = allocate(np.diag(both) / n, n, groups, distance)
        choices.append((cost, [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]))
    return min(choices)[1]


def near_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): all pairs of different values of ``bits``, a < b, that differ in at most ``distance`` bits.

    ``prints`` must hold each value once.  A fingerprint has a bounded number of
    others this near, so the pairs grow with the fingerprints, however many
    texts share one.
    """
    def mask(bits: Iterable[int]) -> int:
        unsigned = sum(1 << BITS - 1 - i for i in bits)
        return unsigned - (1 << BITS) if unsigned >> BITS - 1 else unsigned

    def probed(k: int, bits: list[int], threshold: int) -> Column:
        own = F.col("bits").bitwiseAND(F.lit(mask(bits)).cast("long"))
        flips = [mask(some) for r in range(threshold + 1) for some in combinations(bits, r)]
        return F.transform(F.array(*(F.lit(x).cast("long") for x in flips)),
                           lambda flip: F.struct(F.lit(k).alias("k"), own.bitwiseXOR(flip).alias("key")))

    groups = plan(prints, distance)
    kept = prints.select(F.col("bits").alias("b"), F.explode(F.concat(
        *(probed(k, bits, 0) for k, (bits, _) in enumerate(groups)))).alias("y"))
    probes = prints.select(F.col("bits").alias("a"), F.explode(F.concat(
        *(probed(k, bits, t) for k, (bits, t) in enumerate(groups)))).alias("x"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    same_part = (F.col("x.k") == F.col("y.k")) & (F.col("x.key") == F.col("y.key"))
    return probes.join(kept, same_part & near).select("a", "b")


def all_but_first(found: DataFrame, row: str, id_column: str = "doc_id") -> DataFrame:
    """The rows of a result of ``near_duplicates`` that go if one text of each component stays.

    The one with the component's id stays; if rows repeat that id, the one with
    the smallest value of ``row``.
    """
    named = F.col(id_column).eqNullSafe(F.col("component_id"))
    stays = settle(found.where(named).groupBy("component_id").agg(F.min(row).alias(row)))
    return found.join(stays.select(row), row, "left_anti")


def near_duplicates(df: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``keep`` columns, fingerprint (16 hexadecimal digits), component_id.

    component_id is the smallest id among the texts reachable by links of at most
    ``distance`` differing bits, the text itself included; null ids count only
    if a component has no other.  Null and empty texts have the fingerprint 0
    and are linked like any other.
    """
    prints = settle(fingerprints(df, text, (id_column, *keep), words))
    nodes = settle(prints.groupBy("bits").agg(F.min(id_column).alias("first_id")))
    roots = connected(near_pairs(nodes.select("bits"), distance))
    placed = nodes.join(roots, nodes.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    placed = settle(placed)
    first = settle(placed.groupBy("root").agg(F.min("first_id").alias("component_id")))
    component = settle(placed.join(first, "root").select("bits", "component_id"))
    return prints.join(component, "bits").select(
        id_column, *keep, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
