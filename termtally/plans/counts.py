"""Counting jobs: term counts, totals, rankings, vectors and posting lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counts as cnt_ops
from termtally.operators import ranking
from termtally.operators import vectors as vec_ops
from termtally.operators.tokens import filter_prefix, tokenize
from termtally.plans.common import all_documents, current_corpus, current_tokens


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, term, cnt): occurrences of every term in every document."""
    return cnt_ops.term_counts(current_tokens(spark, tables_dir))


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, cnt): occurrences of every term over the whole corpus.

    Summing tokens per term directly gives the same totals as summing
    per-document counts, with one shuffle instead of two.
    """
    return cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())


def prefix_counts(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(doc, term, cnt) for terms starting with ``prefix``."""
    return cnt_ops.term_counts(filter_prefix(current_tokens(spark, tables_dir), prefix))


def counts_with_total(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(is_total, doc, term, cnt): per-document 'ex' counts and corpus totals in one pass."""
    return cnt_ops.counts_with_total(filter_prefix(current_tokens(spark, tables_dir), prefix))


def sort_terms(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(doc, term, cnt, term_pos): each document's 'ex' counts in ascending term order."""
    return ranking.sort_terms(prefix_counts(spark, tables_dir, prefix))


def rank_document_terms(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(doc, term, cnt, rank): each document's 'ex' terms ranked by count, then term."""
    return ranking.rank_document_terms(prefix_counts(spark, tables_dir, prefix))


def rank_corpus_terms(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """(term, cnt, rank): 'ex' terms ranked over the whole corpus."""
    totals = cnt_ops.term_counts(filter_prefix(current_tokens(spark, tables_dir), prefix), keys=())
    return ranking.rank_corpus_terms(totals).select("term", "cnt", "rank")


def ranked_term_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, terms, n_terms): every document's distinct terms, most frequent first."""
    lists = ranking.ranked_term_lists(term_counts(spark, tables_dir))
    return lists.withColumn("n_terms", F.size("terms").cast("int"))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, n_docs, cnt): documents containing each term and its total occurrences."""
    return cnt_ops.document_frequency(term_counts(spark, tables_dir))


def source_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, term, cnt, n_docs): term occurrences per feed source (null source is a group)."""
    tokens = tokenize(current_corpus(spark, tables_dir), keep=("source", "doc"), positions=False)
    per_doc = cnt_ops.term_counts(tokens, keys=("source", "doc"))
    return per_doc.groupBy("source", "term").agg(F.sum("cnt").cast("bigint").alias("cnt"),
                                                 F.count(F.lit(1)).alias("n_docs"))


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, pos, term, cnt): 100 rows per document, 0 for absent vocabulary words."""
    vectors = vec_ops.count_vectors(current_tokens(spark, tables_dir), all_documents(spark, tables_dir))
    return vec_ops.zero_fill(vectors)


def sparse_count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, counts, n_nonzero): vocabulary words present in each document with their counts."""
    return vec_ops.sparse_count_vectors(current_tokens(spark, tables_dir), all_documents(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, df, postings): per term, the documents holding it with counts, in doc order.

    A posting list has one entry per document containing the term, so its
    size is bounded by the number of documents.
    """
    counts = term_counts(spark, tables_dir)
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct(F.col("doc").alias("doc"), F.col("cnt").alias("cnt"))))
        .alias("postings"))
