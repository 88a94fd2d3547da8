"""Counting operators: per-document term counts, corpus totals and subtotals.

All counts are 64-bit.  Aggregations are partial on the map side, so each task
ships at most one row per key it saw, and a very large document is spread over
tasks by term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame, keys: Sequence[str] = ("doc",)) -> DataFrame:
    """(keys..., term, cnt): occurrences of each term per group (a document by default)."""
    return tokens.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("cnt"))


def corpus_totals(counts: DataFrame) -> DataFrame:
    """(term, cnt): per-group counts summed over the whole corpus."""
    return counts.groupBy("term").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def document_frequency(counts: DataFrame, doc_col: str = "doc") -> DataFrame:
    """(term, n_docs, cnt): documents containing each term and its total occurrences."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"),
                                      F.sum("cnt").cast("bigint").alias("cnt"))


def counts_with_total(tokens: DataFrame, doc_col: str = "doc") -> DataFrame:
    """(is_total, doc, term, cnt): per-document counts and corpus totals in one pass.

    One grouping-sets aggregate reads the tokens once; total rows have
    ``is_total`` true and a null ``doc``, so a document named 'Total' stays a
    document row.
    """
    grouped = tokens.select(doc_col, "term").groupingSets(
        [[F.col(doc_col), F.col("term")], [F.col("term")]], doc_col, "term")
    out = grouped.agg(F.count(F.lit(1)).alias("cnt"), F.grouping(doc_col).alias("_g"))
    return out.select((F.col("_g") == 1).alias("is_total"), F.col(doc_col), "term", "cnt")
