"""One restartable run from a delivery to its published reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.lists import format_vector_line
from termtally.functions.text import starts_with, token_array
from termtally.operators.corpus import LINE_KEY, in_blocks, newest_by_block
from termtally.operators.counts import term_counts
from termtally.operators.reports import prefix_distribution_from_counts
from termtally.operators.tokens import tokenize
from termtally.operators.vectors import vectors_from_counts
from termtally.plans.common import all_documents, lines
from termtally.session import work_dir
from termtally.sources.reports import write_bow_report, write_distribution_report
from termtally.sources.tables import TABLE_SCHEMAS, read_parquet_if_there
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_prefix, validate_vocabulary


def finished(spark: SparkSession, path: str, step: str, write: Callable[[str], None]) -> str:
    """The folder under ``path`` that holds a step's output; ``write`` fills it unless an earlier run did.

    Every attempt writes to a folder of its own, whose name is recorded when
    it is complete.  What a stopped attempt left is never read.
    """
    record = f"{path}/finished/{step}"
    known = read_parquet_if_there(spark, record, "folder string")
    row = known.first() if known is not None else None
    if row is None:
        folder = f"{step}-{uuid.uuid4().hex}"
        write(f"{path}/{folder}")
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(record)
        return f"{path}/{folder}"
    return f"{path}/{row['folder']}"


def classified_lines(delivered: DataFrame) -> DataFrame:
    """Each distinct line with ``n_rows``, how often it was delivered, and its ``class``.

    The class is 'superseded' if its document has a higher version, else
    'unreadable' if its text is null, else 'clean'.
    """
    rest = [c for c in delivered.columns if c not in LINE_KEY]
    placed = in_blocks(delivered).repartition("doc", "_block")
    distinct = placed.groupBy("doc", "_block", "version", "line_no").agg(F.first(F.struct(*rest)).alias("_line"), F.count(F.lit(1)).alias("n_rows"))
    kind = F.when(F.col("version") < F.col("_newest"), "superseded").when(F.col("_line.text").isNull(), "unreadable").otherwise("clean")
    return distinct.join(newest_by_block(delivered), ["doc", "_block"]).select(*LINE_KEY, "_line.*", "n_rows", kind.alias("class"))


def balance_sheet(classified: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY, prefix: str = "ex") -> DataFrame:
    """Per source, the delivered rows of each class and the tokens of clean lines; the classes add up to ``n_rows``."""
    words, prefix = list(validate_vocabulary(vocabulary)), validate_prefix(prefix)
    clean = F.col("class") == "clean"
    toks = classified.withColumn("_toks", F.when(clean, token_array("text")).otherwise(F.array().cast("array<string>")))

    def rows(kind: str):
        return F.count(F.when(F.col("class") == kind, 1)).alias(f"n_{kind}")

    def tokens(name: str, keep=None):
        found = F.col("_toks") if keep is None else F.filter("_toks", keep)
        return F.sum(F.size(found)).cast("bigint").alias(name)

    return toks.groupBy("source").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum(F.col("n_rows") - 1).cast("bigint").alias("n_copies"),
        rows("superseded"), rows("unreadable"), rows("clean"), tokens("n_tokens"),
        tokens("n_vocab_tokens", lambda t: t.isin(words)), tokens("n_ex_tokens", lambda t: starts_with(t, prefix)))


def nightly_corpus_run(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Clean a delivery, count it and publish both reports; returns a balance sheet of all delivered rows.

    ``path`` (default: a new folder in the shared work folder) belongs to one
    delivery and receives ``lines`` (by class: clean lines, unreadable ones
    set aside, superseded ones), ``counts``, ``vectors`` and ``distribution``,
    each with a suffix that ``finished`` records.  A run that was stopped goes on with the
    same ``path``: finished steps are kept, others start afresh, so nothing
    is lost or counted twice.  The text is read from the delivery once.
    """
    target = (path or work_dir(spark, "nightly")).rstrip("/")
    stored = finished(spark, target, "lines", lambda out: classified_lines(lines(spark, tables_dir, strict=True))
                      .write.partitionBy("class").parquet(out))
    classified = spark.read.schema(f"{TABLE_SCHEMAS['doc_lines']}, n_rows bigint, class string").parquet(stored)
    tokens = tokenize(classified.where("class = 'clean'"), keep=("doc",), positions=False)
    counts = spark.read.schema("doc string, term string, cnt bigint").parquet(
        finished(spark, target, "counts", lambda out: term_counts(tokens).write.parquet(out)))
    documents = all_documents(spark, tables_dir)
    finished(spark, target, "vectors", lambda out: write_bow_report(
        vectors_from_counts(counts, documents).withColumn("line", format_vector_line("doc", "vector")), out))
    finished(spark, target, "distribution", lambda out: write_distribution_report(
        prefix_distribution_from_counts(counts, documents), out))
    return balance_sheet(classified)
