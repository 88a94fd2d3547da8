"""Delivery-quality jobs: cleaning the feed, reconciling it with the listing, versions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.text import token_count, utc_date
from termtally.operators import counts as cnt_ops
from termtally.operators.corpus import current_lines, distinct_lines, keep_empty_documents
from termtally.operators.tokens import tokenize
from termtally.plans.common import all_documents, current_corpus, lines, manifest
from termtally.session import work_dir
from termtally.sources.tables import TABLE_SCHEMAS

_MICROS_PER_DAY = 86_400_000_000


def ingest(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (clean, quarantine).

    ``clean`` holds one row per line of each document's current version whose
    text is readable, unchanged.  ``quarantine`` holds current-version lines
    with null text (doc, version, line_no, reason 'unreadable').  Lines of
    older versions are dropped.
    """
    current = current_lines(lines_df)
    clean = current.where(F.col("text").isNotNull()).select(
        "doc", "version", "line_no", "text", "source", "written_at", "ingested_at")
    quarantine = current.where(F.col("text").isNull()).select(
        "doc", "version", "line_no", F.lit("unreadable").alias("reason"))
    return clean, quarantine


def write_ingested(clean: DataFrame, quarantine: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write both outputs, replacing earlier runs, so a rerun after a stop never appends twice."""
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def ingest_corpus(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The clean current corpus: readable lines of each document's highest version.

    The table is read with its explicit schema and the stored schema is
    checked first, so a type change fails the job.  ``path`` (default: a new
    folder in the shared work folder) receives ``clean`` and ``quarantine``.
    """
    target = (path or work_dir(spark, "ingested")).rstrip("/")
    write_ingested(*ingest(lines(spark, tables_dir, strict=True)), f"{target}/clean", f"{target}/quarantine")
    return spark.read.schema(TABLE_SCHEMAS["doc_lines"]).parquet(f"{target}/clean")


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, listed_version, delivered_version, n_lines, listed_bytes, status) per document.

    status is the first that holds: 'unlisted' (not in the listing), 'empty'
    (no lines, listed size 0), 'missing' (no lines), 'stale' (delivered
    version older than listed), 'ahead' (newer), else 'ok'.
    """
    listing = manifest(spark, tables_dir).dropDuplicates(["doc", "version"])
    listed = listing.groupBy("doc").agg(F.max_by("n_bytes", "version").alias("listed_bytes"),
                                        F.max("version").alias("listed_version"))
    delivered = distinct_lines(lines(spark, tables_dir)).groupBy("doc", "version").agg(
        F.count(F.lit(1)).alias("n_lines"))
    latest = delivered.groupBy("doc").agg(F.max_by("n_lines", "version").alias("n_lines"),
                                          F.max("version").alias("delivered_version"))
    both = listed.join(latest, "doc", "full")
    status = (F.when(F.col("listed_version").isNull(), "unlisted")
              .when(F.col("delivered_version").isNull() & (F.col("listed_bytes") == 0), "empty")
              .when(F.col("delivered_version").isNull(), "missing")
              .when(F.col("delivered_version") < F.col("listed_version"), "stale")
              .when(F.col("delivered_version") > F.col("listed_version"), "ahead")
              .otherwise("ok"))
    return both.select("doc", "listed_version", "delivered_version",
                       F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "listed_bytes",
                       status.alias("status"))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, version, n_lines, n_rows, n_extra, n_dup_lines) for versions with re-delivered lines."""
    per_line = lines(spark, tables_dir).groupBy("doc", "version", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_version = per_line.groupBy("doc", "version").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_dup_lines"))
    return per_version.where(F.col("n_dup_lines") > 0).select(
        "doc", "version", "n_lines", "n_rows", (F.col("n_rows") - F.col("n_lines")).alias("n_extra"), "n_dup_lines")


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, source, n_lines, n_late, max_delay_s): lines arriving over a day after writing, by write day."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("written_at")
    distinct = distinct_lines(lines(spark, tables_dir)).select(utc_date("written_at").alias("day"), "source",
                                                               delay.alias("_delay"))
    out = distinct.groupBy("day", "source").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("_delay") > _MICROS_PER_DAY, 1)).alias("n_late"),
        F.max("_delay").alias("_max"))
    return out.select("day", "source", "n_lines", "n_late",
                      F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"))


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, version, n_lines, first_written, last_written, is_current, superseded_by) per delivered version."""
    per_version = distinct_lines(lines(spark, tables_dir)).groupBy("doc", "version").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"))
    w = Window.partitionBy("doc").orderBy("version")
    nxt = F.lead("version").over(w)
    return per_version.select("doc", "version", "n_lines", "first_written", "last_written",
                              nxt.isNull().alias("is_current"), nxt.alias("superseded_by"))


def version_term_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, version, term, old_cnt, new_cnt, delta): term count changes from each version's predecessor."""
    distinct = distinct_lines(lines(spark, tables_dir))
    counts = cnt_ops.term_counts(tokenize(distinct, keep=("doc", "version"), positions=False),
                                 keys=("doc", "version"))
    versions = distinct.select("doc", "version").distinct()
    pairs = versions.select("doc", "version",
                            F.lag("version").over(Window.partitionBy("doc").orderBy("version")).alias("prev"))
    pairs = pairs.where(F.col("prev").isNotNull())
    new = counts.join(pairs.select("doc", "version"), ["doc", "version"]).select(
        "doc", "version", "term", F.col("cnt").alias("new_cnt"))
    old = counts.withColumnRenamed("version", "prev").join(pairs, ["doc", "prev"]).select(
        "doc", "version", "term", F.col("cnt").alias("old_cnt"))
    both = new.join(old, ["doc", "version", "term"], "full")
    old_c, new_c = F.coalesce("old_cnt", F.lit(0)), F.coalesce("new_cnt", F.lit(0))
    return both.select("doc", "version", "term", old_c.cast("bigint").alias("old_cnt"),
                       new_c.cast("bigint").alias("new_cnt"), (new_c - old_c).cast("bigint").alias("delta")) \
        .where(F.col("delta") != 0)


def size_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, version, listed_bytes, delivered_bytes, n_lines) where the listed size is wrong.

    Delivered bytes are the UTF-8 bytes of the version's distinct lines plus
    one line break each.
    """
    listing = manifest(spark, tables_dir).where(F.col("n_bytes").isNotNull()) \
        .dropDuplicates(["doc", "version"]).select("doc", "version", F.col("n_bytes").alias("listed_bytes"))
    delivered = distinct_lines(lines(spark, tables_dir)).groupBy("doc", "version").agg(
        (F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count(F.lit(1))).cast("bigint")
        .alias("delivered_bytes"),
        F.count(F.lit(1)).alias("n_lines"))
    both = listing.join(delivered, ["doc", "version"], "left").select(
        "doc", "version", "listed_bytes", F.coalesce("delivered_bytes", F.lit(0)).cast("bigint").alias("delivered_bytes"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
    return both.where(F.col("listed_bytes") != F.col("delivered_bytes"))


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, reason, n_lines): documents without a single token, and why.

    reason: 'no_lines' (no current line), 'all_null' (every line unreadable)
    or 'no_tokens' (only separators).
    """
    per_doc = current_corpus(spark, tables_dir).groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("text").alias("_readable"),
        F.sum(token_count("text")).alias("_tokens"))
    every = keep_empty_documents(per_doc, all_documents(spark, tables_dir),
                                 {"n_lines": F.lit(0).cast("bigint")})
    empty = every.where(F.coalesce(F.col("_tokens"), F.lit(0)) == 0)
    reason = (F.when(F.col("n_lines") == 0, "no_lines").when(F.col("_readable") == 0, "all_null")
              .otherwise("no_tokens"))
    return empty.select("doc", reason.alias("reason"), "n_lines")


def source_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, source, n_lines, n_null_text, n_tokens, n_docs) per arrival day and feed source."""
    distinct = distinct_lines(lines(spark, tables_dir))
    return distinct.groupBy(utc_date("ingested_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("text").isNull(), 1)).alias("n_null_text"),
        F.sum(token_count("text")).cast("bigint").alias("n_tokens"), F.count_distinct("doc").alias("n_docs"))
