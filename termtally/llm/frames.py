"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from termtally.session import ensure_checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Cuts the lineage, so a lost executor never causes earlier steps to run
    again, and lets a later join shuffle (and split) this side by itself.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Bytes of rows that a join may broadcast.
BROADCAST_BYTES = 64 << 20


def row_bytes(schema: StructType) -> Column:
    """About how many bytes a row of ``schema`` takes: eight for each value and row, and the content of texts and arrays."""
    size = F.lit(8 + 8 * len(schema))
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            element = field.dataType.elementType
            size += F.coalesce(F.size(field.name), F.lit(0)) * (16 + 8 * len(element) if isinstance(element, StructType) else 8)
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size.cast("long")


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Settle ``df``, which has short rows, and have joins broadcast it if these take at most ``most`` bytes.

    Joining a few rows with texts this way moves no text.  A larger side is
    shuffled like any other.
    """
    df = settle(df)
    return F.broadcast(df) if (df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0) <= most else df


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Number rows by partition and position.

    The numbers are the same each time ``df`` is read as long as its partitions
    are, which holds for stored files and checkpoints but not after a shuffle.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def small_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes, so that what is made of them stays small."""
    for batch in batches:
        rows = max(1, batch.num_rows * limit // max(batch.nbytes, 1))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def release_memory() -> None:
    """Give memory that this process no longer uses back to the system, where its C library can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(df: DataFrame, schema: str,
                work: Callable[[Iterator[pa.RecordBatch]], Iterable[dict[str, Any]]], limit: int = 1 << 20) -> DataFrame:
    """Run a generator over the Arrow batches of each partition.

    ``work`` gets a partition's rows in non-empty batches of about ``limit`` bytes
    and yields dictionaries of equally long columns, as lists, numpy arrays or
    Arrow arrays.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(small_batches(batches, limit)):
            arrays = [c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)
            del columns, arrays
        release_memory()  # the worker process goes on with other tasks

    return df.mapInArrow(run, schema)
