"""Exact duplicates by recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes has a certain pattern, so
equal passages give equal chunks wherever they stand.  Each distinct chunk gets
one identifier, and two texts are equal if their ordered lists of identifiers
are.  Only identifiers move between tasks, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, settle, utf8, with_row_id

#: Sizes in bytes: no cut before the smallest, then one about every MEAN bytes, and always at the largest.
SMALLEST, MEAN, LARGEST = 1 << 10, 1 << 12, 1 << 16
_GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)  # a random number for each byte


def chunks(data: bytes) -> list[bytes]:
    """The chunks of a text in order; an empty text is one empty chunk."""
    rolling = _GEAR[np.frombuffer(data, np.uint8)]
    for back in (1, 2, 4, 8, 16):  # doubles the bytes that a hash covers, up to 32
        rolling[back:] += rolling[:-back] << np.uint32(back)
    out, start = [], 0
    for cut in (*(np.flatnonzero(rolling < (1 << 32) // MEAN) + 1).tolist(), len(data)):
        while cut - start > LARGEST:
            out.append(data[start:start + LARGEST])
            start += LARGEST
        if cut - start >= SMALLEST or cut == len(data) and (cut > start or not out):
            out.append(data[start:cut])
            start = cut
    return out


def recipes(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``digest`` (SHA-256 of the normalised text) and ``recipe``.

    The recipe is the ordered list of the text's chunk identifiers.  A chunk is
    known by 64 bits of its SHA-256.  These are verified against 64 further bits
    over all chunks of the table: where different chunks share the first, each
    gets an identifier made of both.
    """
    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = [data.lower() for data in batch["_text"].to_pylist()]
            hashes = [np.frombuffer(b"".join(hashlib.sha256(c).digest()[:16] for c in chunks(t)), "<i8") for t in texts]
            yield {c: batch[c] for c in (*keep, "_row")} | {
                "digest": [hashlib.sha256(t).digest() for t in texts],
                "key": [h[::2] for h in hashes], "check": [h[1::2] for h in hashes]}

    source = with_row_id(df.select(*keep, utf8(text).alias("_text")), "_row")
    kept = [f"`{c}` {t}" for c, t in source.dtypes if c in keep]
    cut = settle(map_batches(source, ", ".join([*kept, "_row long, digest binary, key array<long>, check array<long>"]), work))
    parts = cut.select("_row", F.posexplode(F.arrays_zip("key", "check")).alias("at", "chunk")).select("_row", "at", "chunk.*")
    found = parts.groupBy("key").agg(F.min("check").alias("low"), F.max("check").alias("high"))
    verified = settle(found.select("key", (F.col("low") == F.col("high")).alias("alone")))
    identifier = F.when(F.col("alone"), F.col("key")).otherwise(F.xxhash64("key", "check"))
    lists = (parts.join(verified, "key").groupBy("_row")
             .agg(F.array_sort(F.collect_list(F.struct("at", identifier.alias("id")))).alias("ordered")))
    return cut.join(lists, "_row").select(*keep, "_row", "digest", F.col("ordered.id").alias("recipe"))


def exact_duplicates(df: DataFrame, text: str = "text", id_column: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: id, ``keep`` columns, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty.  Of each group the row with the largest id stays, and of rows that
    repeat this id just one; a null id stays only if there is no other.
    """
    rows = settle(recipes(df, text, (id_column, *keep)))
    groups = rows.groupBy("recipe").agg(F.max(F.struct(id_column, "_row")).alias("best"), F.count("*").alias("group_size"))
    groups = settle(groups.select("recipe", F.col(f"best.{id_column}").alias("keep_id"), F.col("best._row").alias("_keep_row"),
                                  "group_size"))
    return rows.join(groups, "recipe").select(
        id_column, *keep, "keep_id", "group_size", (F.col("_row") == F.col("_keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
