"""Ordering operators: sorted and ranked term lists.

Order is always explicit: count descending, then term ascending by code
point (the binary string order), so ``ex1 < ex10 < ex2 < exa``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.session import ensure_checkpoint_dir

from termtally.functions.lists import ranked_list
from termtally.operators.joins import bounded_broadcast

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def by_count() -> list[Column]:
    """Sort keys: count descending, then term ascending."""
    return [F.col("cnt").desc(), F.col("term").asc()]


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """1-based row number inside each group, however large a group is.

    Rows are range-partitioned on group and order, so a dominant group spans
    several tasks.  Each of these numbers its own part of the group; only for
    groups that cross a boundary are the rows of earlier parts added.  There
    are fewer such parts than partitions, so their offsets are broadcast.
    ``order`` must leave no ties.  The partitioned rows are checkpointed, since
    range bounds are sampled anew on each reading.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*[F.col(c).asc() for c in group_cols], *order) \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy(*group_cols, "_part")
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.sum("_n").over(earlier)).where(F.col("_before").isNotNull()) \
        .select(*[F.col(c).alias(f"_{c}") for c in group_cols], F.col("_part").alias("_at"), "_before")
    same = F.col("_part") == F.col("_at")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    ranked = placed.withColumn(name, F.row_number().over(own.orderBy(*order))).join(F.broadcast(offsets), same, "left")
    total = (F.col(name) + F.coalesce("_before", F.lit(0))).cast("bigint")
    return ranked.select(*df.columns, total.alias(name))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      group_cols: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Exact 1-based row number over the whole frame (or per group) without one big task.

    The rows are range-partitioned on the sort keys and sorted inside each
    partition; each row's index inside its partition comes from
    ``monotonically_increasing_id``.  The tagged rows are checkpointed to the
    shared checkpoint folder, so the partition layout (whose range bounds are
    sampled) is fixed before it is read twice.  A small table of rows per
    (partition, group) gives each partition its offset.  That table has at
    most partitions x groups rows, so it is broadcast; use this only when the
    number of groups is bounded (the whole corpus, or a fixed request list).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    sorted_df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    with_id = sorted_df.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    with_id = with_id.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS)) \
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    stats = with_id.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("_local").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = with_id.join(bounded_broadcast(stats.select("_part", *group_cols, "_before", "_first")),
                          ["_part", *group_cols])
    ranked = joined.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_rid", "_part", "_local", "_before", "_first")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Each task keeps only its own best ``k`` rows before the final merge.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                 name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k (ties broken by ``order``).

    ``row_number() <= k`` lets Spark drop rows past the k-th in each task
    before the shuffle, so no group ships more than k rows per task.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k) \
        .withColumn(name, F.col(name).cast("int"))


def sort_terms(counts: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Each document's counts with ``term_pos``: position in ascending term order."""
    return rank_within(counts, [doc_col], [F.col("term").asc()], name="term_pos")


def rank_document_terms(counts: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Each document's counts with ``rank``: 1-based by count descending, then term."""
    return rank_within(counts, [doc_col], by_count(), name="rank")


def rank_corpus_terms(totals: DataFrame) -> DataFrame:
    """Corpus totals with ``rank`` over the whole corpus, computed without one big task."""
    return global_row_number(totals, by_count(), name="rank")


def ranked_term_lists(counts: DataFrame, by: Sequence[str] = ("doc",)) -> DataFrame:
    """(by..., terms): each group's (term, cnt) pairs in one list, most frequent first."""
    return counts.groupBy(*by).agg(ranked_list().alias("terms"))
