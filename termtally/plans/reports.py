"""Report jobs: vector and distribution reports over documents and sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.plans.common import all_documents, current_corpus, current_tokens
from termtally.operators import reports as ops
from termtally.operators.tokens import tokenize
from termtally.session import ensure_checkpoint_dir, work_dir
from termtally.sources.reports import write_bow_report, write_distribution_report
from termtally.vocabulary import DEFAULT_VOCABULARY


def bag_of_words(spark: SparkSession, tables_dir: str, vocabulary: Sequence[str] = DEFAULT_VOCABULARY) -> DataFrame:
    """(doc, vector, line): vocabulary vector of every document, with its report line.

    Documents come from the lines and the file listing, so a listed document
    without text still gets an all-zero vector.
    """
    return ops.bag_of_words(current_tokens(spark, tables_dir), all_documents(spark, tables_dir), vocabulary)


def prefix_distribution(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(is_total, doc, terms, line): ranked 'ex' terms per document plus the Total row."""
    return ops.prefix_distribution(current_tokens(spark, tables_dir), all_documents(spark, tables_dir),
                                   prefix)


def source_bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, vector): default-vocabulary vector per feed source (null source is its own row)."""
    corpus = current_corpus(spark, tables_dir)
    tokens = tokenize(corpus, keep=("source",), positions=False)
    groups = corpus.select("source").distinct()
    return ops.bag_of_words(tokens, groups, doc_col="source").select("source", "vector")


def source_prefix_distribution(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(is_total, source, terms, line): ranked 'ex' terms per feed source plus a Total row."""
    corpus = current_corpus(spark, tables_dir)
    tokens = tokenize(corpus, keep=("source",), positions=False)
    groups = corpus.select("source").distinct()
    return ops.prefix_distribution(tokens, groups, prefix, doc_col="source")


def combined_reports(spark: SparkSession, tables_dir: str, prefix: str = "ex", path: str | None = None,
                     mode: str = "errorifexists") -> DataFrame:
    """(doc, vector, ex_terms, n_tokens): both reports' inputs from one reading of the corpus.

    ``path`` (default: a new folder in the shared work folder) receives the
    reports themselves, ``vectors`` and ``distribution``.
    """
    target = (path or work_dir(spark, "reports")).rstrip("/")
    combined = ops.combined_counts(current_tokens(spark, tables_dir), all_documents(spark, tables_dir), prefix=prefix)
    return write_combined_reports(combined, f"{target}/vectors", f"{target}/distribution", mode=mode)


def write_combined_reports(combined: DataFrame, bow_path: str, distribution_path: str,
                           mode: str = "errorifexists", single_file: bool = False) -> DataFrame:
    """Write the vector report and the distribution report from one computed ``combined`` frame, and return it.

    The combined rows are checkpointed to the shared checkpoint folder first,
    so the text is read and counted once for both reports.
    """
    ensure_checkpoint_dir(combined.sparkSession)
    fixed = combined.checkpoint(eager=True)
    vectors, lists = ops.reports_from_combined(fixed)
    write_bow_report(vectors, bow_path, mode=mode, single_file=single_file)
    write_distribution_report(lists, distribution_path, mode=mode, single_file=single_file)
    return fixed
