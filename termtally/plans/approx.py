"""Estimates: distinct terms, heavy hitters, frequent document frequencies and length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counts as cnt_ops
from termtally.operators.tokens import tokenize
from termtally.plans.common import current_corpus, current_tokens, documents_with_tokens


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """(is_total, source, est_terms): HyperLogLog++ estimates of distinct terms per source and overall.

    One grouping-sets aggregate gives the per-source rows and the total row;
    each task ships one small sketch per group.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    tokens = tokenize(current_corpus(spark, tables_dir), keep=("source",), positions=False)
    grouped = tokens.groupingSets([[F.col("source")], []], "source").agg(
        F.approx_count_distinct("term", rsd).alias("est_terms"), F.grouping("source").alias("_g"))
    return grouped.select((F.col("_g") == 1).alias("is_total"), "source", F.col("est_terms").cast("bigint"))


def approx_top_terms(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """(term, est_cnt): terms holding at least ``share`` of all token occurrences.

    Counts come from the distributed per-term aggregate, so they are exact
    (a valid estimate).
    """
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    n = totals.select(F.sum("cnt")).scalar()
    return totals.where(F.col("cnt") >= F.lit(share) * n).select("term", F.col("cnt").alias("est_cnt"))


def approx_document_frequency(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """(term, est_docs): document frequency of every term found in at least ``share`` of documents."""
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir))
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("est_docs"))
    n_docs = documents_with_tokens(spark, tables_dir)
    return df.where(F.col("est_docs") >= F.lit(share) * n_docs)


def approx_doc_length_quantiles(spark: SparkSession, tables_dir: str,
                                probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """(is_total, source, p, q): approximate percentiles of document length in tokens.

    Per source a document's length counts its tokens in that source's lines;
    the total row uses all its tokens.  ``percentile_approx`` returns an
    actual member length with rank error at most n / ``accuracy``.
    """
    tokens = tokenize(current_corpus(spark, tables_dir), keep=("source", "doc"), positions=False)
    per_source = tokens.groupBy("source", "doc").agg(F.count(F.lit(1)).alias("len"))
    per_doc = per_source.groupBy("doc").agg(F.sum("len").alias("len"))
    probs = F.array(*[F.lit(p) for p in probabilities])
    by_source = per_source.groupBy("source").agg(F.percentile_approx("len", probs, accuracy).alias("qs")) \
        .select(F.lit(False).alias("is_total"), "source", "qs")
    total = per_doc.agg(F.percentile_approx("len", probs, accuracy).alias("qs")) \
        .select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("source"), "qs")
    both = by_source.unionByName(total).where(F.col("qs").isNotNull())
    zipped = both.select("is_total", "source", F.posexplode("qs").alias("i", "q"))
    return zipped.select("is_total", "source", F.element_at(probs, F.col("i") + 1).cast("double").alias("p"),
                         F.col("q").cast("bigint").alias("q"))
