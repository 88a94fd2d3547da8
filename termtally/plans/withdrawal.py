"""Withdrawing a feed from everything that is kept of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.lists import format_vector_line
from termtally.operators.counts import document_frequency, term_counts
from termtally.operators.reports import prefix_distribution_from_counts
from termtally.operators.vectors import vectors_from_counts
from termtally.plans.common import all_documents, current_tokens
from termtally.session import work_dir
from termtally.sources.reports import write_bow_report, write_distribution_report
from termtally.sources.tables import read_parquet_if_there, read_table, table_path

KEPT_TABLES = ("doc_lines", "doc_manifest", "stored_counts", "doc_topics")
#: Folders that take turns in holding the kept data.
COPIES = ("kept-a", "kept-b")
SWITCHES = "number bigint, copy string"
CHANGES = "term string, cnt_before bigint, cnt_after bigint, n_docs_before bigint, n_docs_after bigint"


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table of a copy, replacing what a stopped run left of it, and read it back."""
    df.write.mode("overwrite").parquet(table_path(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))


def live_copy(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """How often the kept data at ``path`` has moved, and the folder that holds it now; None if there is none yet."""
    switches = read_parquet_if_there(spark, f"{path}/switches", SWITCHES)
    last = None if switches is None else switches.orderBy(F.desc("number")).first()
    return last and (last["number"], f"{path}/{last['copy']}")


def switch(spark: SparkSession, path: str, number: int) -> None:
    """Make the copy whose turn it is the live one.  It must be complete."""
    spark.createDataFrame([(number, COPIES[number % 2])], SWITCHES).coalesce(1).write.mode("append").parquet(f"{path}/switches")


def write_reports(spark: SparkSession, folder: str, counts: DataFrame) -> None:
    """Both reports on the tables in ``folder``, from their term counts."""
    documents = all_documents(spark, folder)
    vectors = vectors_from_counts(counts, documents).withColumn("line", format_vector_line("doc", "vector"))
    write_bow_report(vectors, f"{folder}/vectors", mode="overwrite")
    write_distribution_report(prefix_distribution_from_counts(counts, documents), f"{folder}/distribution", mode="overwrite")


def keep(spark: SparkSession, path: str, tables_dir: str) -> tuple[int, str]:
    """Make the first copy from delivered tables, with each document's term counts, term totals and both reports."""
    folder = f"{path}/{COPIES[0]}"
    for name in KEPT_TABLES:
        store(read_table(spark, tables_dir, name, spread=False), folder, name)
    counts = store(term_counts(current_tokens(spark, folder)), folder, "counts")
    store(document_frequency(counts), folder, "totals")
    write_reports(spark, folder, counts)
    switch(spark, path, 0)
    return 0, folder


def removed_rows(tables: dict[str, DataFrame], withdrawn: DataFrame) -> DataFrame:
    """(doc, a column for each table): how many rows of each withdrawn document the tables hold."""
    found = None
    for name, df in tables.items():
        rows = df.select("doc", *(F.lit(int(name == t)).alias(t) for t in tables))
        found = rows if found is None else found.unionByName(rows)
    return found.join(withdrawn, "doc", "left_semi").groupBy("doc").agg(*(F.sum(t).alias(t) for t in tables))


def withdraw_feed(spark: SparkSession, tables_dir: str, path: str | None = None, source: str = "legal_filings") -> DataFrame:
    """Remove every document that has a line from feed ``source``, and tell how this changes the corpus's term totals.

    ``path`` (default: a new folder in the shared work folder) holds what is
    kept: the delivered lines, file listing, stored counts and labels, each
    document's term counts, the term totals, both reports, and in ``removed`` how many rows of
    each withdrawn document left each table.  Without kept data there, the
    tables in ``tables_dir`` make it; later runs don't read them.

    What stays is written to a second copy, which replaces the first when it
    is complete; the first is then emptied.  A run that was stopped can be
    started again at any point.  Totals are corrected by the counts of the
    withdrawn documents, so no text is tokenised again.

    Returns (term, cnt_before, cnt_after, n_docs_before, n_docs_after) for
    each term of the withdrawn documents; no rows if there was nothing to withdraw.
    """
    target = (path or work_dir(spark, "kept")).rstrip("/")
    number, old = live_copy(spark, target) or keep(spark, target, tables_dir)
    new = f"{target}/{COPIES[(number + 1) % 2]}"
    tables = {name: read_table(spark, old, name, spread=False) for name in KEPT_TABLES}
    from_feed = tables["doc_lines"].where(F.col("source") == source)
    if from_feed.isEmpty():
        changes, emptied = spark.createDataFrame([], CHANGES), new
    else:
        changes, emptied = copy_without(spark, old, new, tables, from_feed.select("doc").distinct(), source), old
        switch(spark, target, number + 1)
    spark.createDataFrame([], SWITCHES).write.mode("overwrite").parquet(emptied)  # replaces the whole copy
    return changes


def copy_without(spark: SparkSession, old: str, new: str, tables: dict[str, DataFrame], docs: DataFrame, source: str) -> DataFrame:
    """Write the copy ``new`` from ``old`` without ``docs``; returns the changed term totals."""
    withdrawn = store(docs, new, "withdrawn")
    for name, df in tables.items():
        store(df.join(withdrawn, "doc", "left_anti").select(df.columns), new, name)
    removed = removed_rows(tables, withdrawn).select(F.lit(source).alias("source"), "doc", *tables)
    earlier = read_parquet_if_there(spark, table_path(old, "removed"))
    store(removed if earlier is None else earlier.unionByName(removed), new, "removed")

    counts, totals = (spark.read.parquet(table_path(old, name)) for name in ("counts", "totals"))
    gone = document_frequency(counts.join(withdrawn, "doc", "left_semi")).toDF("term", "docs_gone", "cnt_gone")
    changes = store(totals.join(gone, "term").select(
        "term", F.col("cnt").alias("cnt_before"), (F.col("cnt") - F.col("cnt_gone")).alias("cnt_after"),
        F.col("n_docs").alias("n_docs_before"), (F.col("n_docs") - F.col("docs_gone")).alias("n_docs_after")), new, "changes")
    after = totals.join(changes, "term", "left").select(
        "term", F.coalesce("n_docs_after", "n_docs").alias("n_docs"), F.coalesce("cnt_after", "cnt").alias("cnt"))
    store(after.where("cnt > 0"), new, "totals")
    write_reports(spark, new, store(counts.join(withdrawn, "doc", "left_anti").select(counts.columns), new, "counts"))
    return changes
