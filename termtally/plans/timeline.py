"""Time-based jobs: corpus snapshots, daily counts, trends, rank shifts and bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import utc_date
from termtally.operators import counts as cnt_ops
from termtally.operators import ranking
from termtally.operators.corpus import current_lines, distinct_lines, latest_versions, lines_as_of
from termtally.operators.tokens import filter_prefix, tokenize
from termtally.operators.vectors import count_vectors
from termtally.plans.common import current_corpus, lines
from termtally.session import work_dir


def corpus_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """(doc, version, vector): default-vocabulary vectors from the lines that had arrived before ``cutoff``.

    ``cutoff`` is a UTC timestamp; rows arriving at or after it change nothing.
    """
    before = lines_as_of(lines(spark, tables_dir), cutoff)
    docs = latest_versions(before)
    vectors = count_vectors(tokenize(current_lines(before), keep=("doc",), positions=False), docs.select("doc"))
    return vectors.join(docs, "doc").select("doc", "version", "vector")


def report_delta(spark: SparkSession, tables_dir: str, last: str = "2026-02-01 00:00:00",
                 this: str = "2026-03-01 00:00:00") -> DataFrame:
    """(doc, change, vector, old_vector): documents whose vectors are new or changed since the ``last`` run.

    Each run sees the lines that had arrived before it (UTC).  Putting these
    vectors over those of the last run gives all vectors of this one.  Only
    documents that got lines in between can differ, so only these are counted.
    """
    seen = lines_as_of(lines(spark, tables_dir), this)
    touched = seen.where(F.col("ingested_at") >= F.lit(f"{last}+00:00").cast("timestamp")).select("doc").distinct()
    seen = seen.join(touched, "doc", "left_semi")

    def vectors(rows: DataFrame) -> DataFrame:
        return count_vectors(tokenize(current_lines(rows), keep=("doc",), positions=False), rows.select("doc").distinct())

    old = vectors(lines_as_of(seen, last)).withColumnRenamed("vector", "old_vector")
    change = F.when(F.col("old_vector").isNull(), "added").otherwise("changed")
    return vectors(seen).join(old, "doc", "left").where(~F.col("vector").eqNullSafe(F.col("old_vector"))) \
        .select("doc", change.alias("change"), "vector", "old_vector")


def daily_term_counts(spark: SparkSession, tables_dir: str, path: str | None = None, days: Sequence[str] | None = None) -> DataFrame:
    """(day, term, cnt): term occurrences by UTC arrival day over distinct lines of every version.

    ``path`` (default: a new folder in the shared work folder) holds the table,
    of which the whole is returned.  With ``days`` (such as '2026-02-03') only
    these are counted again.
    """
    target = path or work_dir(spark, "daily-counts")
    dated = lines(spark, tables_dir).withColumn("day", utc_date("ingested_at"))
    if days is not None:
        dated = dated.where(F.col("day").cast("string").isin(list(days)))
    counts = cnt_ops.term_counts(tokenize(distinct_lines(dated), keep=("day",), positions=False), keys=("day",))
    write_daily_term_counts(counts, target)
    return spark.read.schema("term string, cnt bigint, day date").parquet(target).select("day", "term", "cnt")


def write_daily_term_counts(counts: DataFrame, path: str) -> None:
    """Write (day, term, cnt) as a day-partitioned Parquet table.

    Dynamic partition overwrite replaces exactly the days present in
    ``counts`` (filter it to recompute some days) and leaves the others.  New
    partitions are staged and moved into place when the job commits, so a
    stopped run leaves no partial or doubled day.
    """
    spread = F.pmod(F.xxhash64("term"), F.lit(8))  # a day's terms are written by up to eight tasks
    counts.repartition("day", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(path)


def daily_prefix_trends(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(day, term, cnt, n_docs): daily occurrences of each 'ex' term by UTC writing date."""
    corpus = current_corpus(spark, tables_dir).withColumn("day", utc_date("written_at"))
    matched = filter_prefix(tokenize(corpus, keep=("day", "doc"), positions=False), prefix)
    per_doc = cnt_ops.term_counts(matched, keys=("day", "doc"))
    return per_doc.groupBy("day", "term").agg(F.sum("cnt").cast("bigint").alias("cnt"),
                                              F.count(F.lit(1)).alias("n_docs"))


def rank_shift_between_months(spark: SparkSession, tables_dir: str, first: str = "2026-01",
                              second: str = "2026-02", k: int = 1000) -> DataFrame:
    """(term, rank_jan, rank_feb, cnt_jan, cnt_feb, shift): how the top-``k`` ranking moved between two months.

    Months are taken by UTC writing time.  Counts are full-month counts (0
    when absent); ranks exist only inside each month's top ``k``.
    """
    month = F.date_format(utc_date("written_at"), "yyyy-MM")
    corpus = current_corpus(spark, tables_dir).withColumn("_m", month).where(F.col("_m").isin(first, second))
    tokens = tokenize(corpus, keep=("_m",), positions=False)
    per_term = tokens.groupBy("term").agg(F.count(F.when(F.col("_m") == first, 1)).alias("cnt_jan"),
                                          F.count(F.when(F.col("_m") == second, 1)).alias("cnt_feb"))
    top_a = ranking.top_k(per_term.where("cnt_jan > 0").select("term", F.col("cnt_jan").alias("cnt")),
                          ranking.by_count(), k, name="rank_jan").select("term", "rank_jan")
    top_b = ranking.top_k(per_term.where("cnt_feb > 0").select("term", F.col("cnt_feb").alias("cnt")),
                          ranking.by_count(), k, name="rank_feb").select("term", "rank_feb")
    ranked = top_a.join(top_b, "term", "full").join(per_term, "term")
    return ranked.select("term", "rank_jan", "rank_feb", "cnt_jan", "cnt_feb",
                         (F.col("rank_jan") - F.col("rank_feb")).cast("int").alias("shift"))


def term_bursts(spark: SparkSession, tables_dir: str, min_count: int = 20, factor: float = 5.0) -> DataFrame:
    """(day, term, cnt, mean, ratio): days on which a term ran far above its usual daily rate.

    mean = the term's total occurrences / the number of days with any line;
    a burst has cnt >= ``min_count`` and cnt >= ``factor`` x mean.
    """
    corpus = current_corpus(spark, tables_dir).withColumn("day", utc_date("written_at"))
    n_days = corpus.select(F.count_distinct("day")).scalar()
    daily = cnt_ops.term_counts(tokenize(corpus, keep=("day",), positions=False), keys=("day",))
    totals = daily.groupBy("term").agg(F.sum("cnt").alias("_total"))
    mean = F.col("_total") / n_days
    scored = daily.where(F.col("cnt") >= min_count).join(totals, "term").withColumn("mean", mean.cast("double"))
    return scored.where(F.col("cnt") >= F.lit(factor) * F.col("mean")).select(
        "day", "term", "cnt", "mean", (F.col("cnt") / F.col("mean")).alias("ratio"))
