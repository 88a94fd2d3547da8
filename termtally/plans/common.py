"""Shared first steps of the jobs: the current corpus, its tokens and documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.corpus import current_blocks, current_lines, document_keys, latest_versions
from termtally.functions.text import TOKEN_PATTERN
from termtally.operators.tokens import tokenize
from termtally.sources.tables import read_table, table_path


def lines(spark: SparkSession, tables_dir: str, strict: bool = False, spread: bool = True) -> DataFrame:
    """The delivered lines.

    ``spread=False`` suits reads that never touch the text (versions,
    document keys): they aggregate right after the scan, so spreading a small
    file first would only add a shuffle.
    """
    return read_table(spark, tables_dir, "doc_lines", strict=strict, spread=spread)


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, version): each document's highest delivered version."""
    return latest_versions(lines(spark, tables_dir, spread=False))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_manifest")


#: Bytes of stored text that one task cleans and splits into words.
TASK_BYTES = 8 << 20


def tasks_for_text(spark: SparkSession, tables_dir: str) -> int | None:
    """Into how many tasks to deal the delivered text; None if it is so small that Spark's own choice does.

    Spark goes by the compressed size of what it shuffles, and the words of a task
    take many times as much memory.  Only the sizes of the files are read.
    """
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(tables_dir, "doc_lines"))
    tasks = (stored.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def current_corpus(spark: SparkSession, tables_dir: str, blocks: bool = False) -> DataFrame:
    """Distinct lines of each document's highest version; with ``blocks``, as ``current_blocks`` gives them."""
    text = lines(spark, tables_dir, spread=False)  # spread by the one shuffle of its cleaning
    return (current_blocks if blocks else current_lines)(text, keys=text, parts=tasks_for_text(spark, tables_dir))


def current_tokens(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("doc",),
                   positions: bool = False) -> DataFrame:
    """Token occurrences of the current corpus."""
    return tokenize(current_corpus(spark, tables_dir), keep=keep, positions=positions)


def all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in the delivered lines or the file listing."""
    return document_keys(lines(spark, tables_dir, spread=False), manifest(spark, tables_dir))


def documents_with_tokens(spark: SparkSession, tables_dir: str) -> Column:
    """Number of documents whose current text holds at least one token, as a scalar subquery.

    A line holds a token exactly when it has an ASCII letter or digit, so the
    count needs neither tokenising nor dropping re-delivered copies: it reads
    (doc, version, text), keeps matching lines of current versions and counts
    their distinct documents.  The result is a lazy Column; nothing runs until
    the query using it does.
    """
    text = lines(spark, tables_dir, spread=False).select("doc", "version", "text")
    matching = text.where(F.col("text").rlike(TOKEN_PATTERN))
    current = matching.join(latest(spark, tables_dir), ["doc", "version"], "left_semi")
    return current.select(F.count_distinct("doc")).scalar()
