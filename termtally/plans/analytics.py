"""Corpus analytics: document profiles, frequencies, n-grams, weights and top lists."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import token_array
from termtally.operators import counts as cnt_ops
from termtally.operators import ranking
from termtally.operators.corpus import keep_empty_documents, left_join_null_safe
from termtally.operators.joins import bounded_broadcast
from termtally.operators.tokens import filter_vocabulary, vocabulary_slot
from termtally.plans.common import all_documents, current_corpus, current_tokens
from termtally.session import ensure_checkpoint_dir
from termtally.sources.tables import read_table
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_words


def doc_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, n_lines, n_null_lines, n_chars, n_tokens, n_terms, max_token_len) per document."""
    corpus = current_corpus(spark, tables_dir)
    per_line = corpus.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("n_null_lines"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("n_chars"))
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir))
    per_term = counts.groupBy("doc").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_terms"),
        F.max(F.length("term")).cast("int").alias("max_token_len"))
    stats = per_line.join(per_term, "doc", "left")
    zero = F.lit(0).cast("bigint")
    return keep_empty_documents(stats, all_documents(spark, tables_dir), {
        "n_lines": zero, "n_null_lines": zero, "n_chars": zero, "n_tokens": zero, "n_terms": zero,
        "max_token_len": F.lit(0)}).select(
        "doc", "n_lines", "n_null_lines", "n_chars", "n_tokens", "n_terms", "max_token_len")


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, n_tokens, n_vocab_tokens, n_vocab_words, coverage): share of vocabulary tokens."""
    tokens = current_tokens(spark, tables_dir).withColumn("_pos", vocabulary_slot("term"))
    per_doc = tokens.groupBy("doc").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.count("_pos").alias("n_vocab_tokens"),
        F.count_distinct("_pos").cast("int").alias("n_vocab_words"))
    out = keep_empty_documents(per_doc, all_documents(spark, tables_dir), {
        "n_tokens": F.lit(0).cast("bigint"), "n_vocab_tokens": F.lit(0).cast("bigint"),
        "n_vocab_words": F.lit(0)})
    coverage = F.when(F.col("n_tokens") > 0, F.col("n_vocab_tokens") / F.col("n_tokens"))
    return out.select("doc", "n_tokens", "n_vocab_tokens", "n_vocab_words", coverage.cast("double").alias("coverage"))


def term_search(spark: SparkSession, tables_dir: str, query: str = "have world") -> DataFrame:
    """(doc, hits, rank): documents holding every query word, by total query-word hits.

    The query is split on spaces and tokenised like the text; repeated words
    count once.
    """
    words = [t.lower() for part in query.split(" ") for t in re.findall("[A-Za-z0-9]+", part)]
    words = list(validate_words(words)) if words else []
    if not words:
        return spark.createDataFrame([], "doc string, hits bigint, rank bigint")
    hits = current_tokens(spark, tables_dir).where(F.col("term").isin(words)).groupBy("doc").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("term").alias("_n"))
    found = hits.where(F.col("_n") == len(words)).select("doc", "hits")
    return ranking.global_row_number(found, [F.col("hits").desc(), F.col("doc").asc()], name="rank")


def _line_bigrams(corpus: DataFrame, keep=("doc",)) -> DataFrame:
    toks = corpus.select(*keep, token_array("text").alias("t"))
    n = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("t", 1, n).alias("first"), F.slice("t", 2, n).alias("second"))
    return toks.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.first", "p.second")


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, first, second, cnt): adjacent token pairs within a line, per document."""
    pairs = _line_bigrams(current_corpus(spark, tables_dir))
    return pairs.groupBy("doc", "first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def bigram_collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """(first, second, cnt, pmi): pairs seen at least ``min_count`` times, by pointwise mutual information.

    pmi = ln(c(a,b) * N / (c1(a) * c2(b))) with N all pair occurrences,
    c1 the occurrences of a as first word and c2 of b as second word.
    """
    pairs = _line_bigrams(current_corpus(spark, tables_dir), keep=())
    pair_counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))
    firsts = pair_counts.groupBy("first").agg(F.sum("cnt").alias("c1"))
    seconds = pair_counts.groupBy("second").agg(F.sum("cnt").alias("c2"))
    total = pair_counts.select(F.sum("cnt")).scalar()
    frequent = pair_counts.where(F.col("cnt") >= min_count)
    scored = frequent.join(firsts, "first").join(seconds, "second")
    pmi = F.log(F.col("cnt").cast("double") * total / (F.col("c1").cast("double") * F.col("c2")))
    return scored.select("first", "second", F.col("cnt").cast("bigint").alias("cnt"), pmi.alias("pmi"))


def vocab_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pos_a, pos_b, term_a, term_b, n_docs): documents containing both of two vocabulary words.

    Each document becomes a set of at most 100 slots; every task adds up the
    word-by-word matrix of its documents (X^T X) with numpy and emits at most
    4,950 cells, which a final aggregate sums.  No pair rows are emitted per
    document.
    """
    size = len(DEFAULT_VOCABULARY)

    def partials(batches):
        # Defined here so Spark ships it by value: the Python workers need no
        # copy of this package on their import path.
        import numpy as np
        import pandas as pd

        total = np.zeros((size, size), dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.zeros((len(pdf), size), dtype=np.int64)
            for row, doc_slots in enumerate(pdf["slots"]):
                x[row, np.asarray(doc_slots, dtype=np.int64)] = 1
            total += x.T @ x
        a, b = np.triu_indices(size, k=1)
        keep = total[a, b] > 0
        yield pd.DataFrame({"pos_a": a[keep].astype("int32"), "pos_b": b[keep].astype("int32"),
                            "n_docs": total[a, b][keep].astype("int64")})

    slots = filter_vocabulary(current_tokens(spark, tables_dir)).groupBy("doc").agg(
        F.collect_set("pos").alias("slots"))
    partial = slots.select("slots").mapInPandas(partials, "pos_a int, pos_b int, n_docs bigint")
    summed = partial.groupBy("pos_a", "pos_b").agg(F.sum("n_docs").cast("bigint").alias("n_docs"))
    words = F.array(*[F.lit(w) for w in DEFAULT_VOCABULARY])
    return summed.select("pos_a", "pos_b", F.element_at(words, F.col("pos_a") + 1).alias("term_a"),
                         F.element_at(words, F.col("pos_b") + 1).alias("term_b"), "n_docs")


def hapax_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, doc, line_no): terms occurring exactly once in the corpus, with where they occur."""
    tokens = current_tokens(spark, tables_dir, keep=("doc", "line_no"))
    per_term = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("_n"),
                                          F.first("doc").alias("doc"), F.first("line_no").alias("line_no"))
    return per_term.where(F.col("_n") == 1).select("term", "doc", "line_no")


def term_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(length, n_tokens, n_terms): occurrences and distinct terms at each token length."""
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    return totals.groupBy(F.length("term").cast("int").alias("length")).agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"))


def prefix_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prefix, n_tokens, n_terms, top_term, top_cnt) for every two-character token prefix."""
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir).where(F.length("term") >= 2), keys=())
    best = F.min_by(F.struct("term", "cnt"), F.struct((-F.col("cnt")).alias("k"), F.col("term")))
    out = totals.groupBy(F.substring("term", 1, 2).alias("prefix")).agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms"), best.alias("_b"))
    return out.select("prefix", "n_tokens", "n_terms", F.col("_b.term").alias("top_term"),
                      F.col("_b.cnt").alias("top_cnt"))


def prefix_autocomplete(spark: SparkSession, tables_dir: str, k: int = 5, max_len: int = 3) -> DataFrame:
    """(prefix, rank, term, cnt): the ``k`` most frequent completions of every 1..3 character prefix."""
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    lengths = F.sequence(F.lit(1), F.least(F.length("term"), F.lit(max_len)))
    expanded = totals.select(F.explode(F.transform(lengths, lambda n: F.substring("term", 1, n))).alias("prefix"),
                             "term", "cnt")
    top = ranking.top_k_within(expanded, ["prefix"], ranking.by_count(), k)
    return top.select("prefix", "rank", "term", "cnt")


def top_corpus_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, term, cnt, n_docs): the ``k`` most frequent terms of the corpus."""
    freq = cnt_ops.document_frequency(cnt_ops.term_counts(current_tokens(spark, tables_dir)))
    return ranking.top_k(freq, ranking.by_count(), k).select("rank", "term", "cnt", "n_docs")


def top_terms_per_doc(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(doc, rank, term, cnt): each document's ``k`` most frequent terms."""
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir))
    return ranking.top_k_within(counts, ["doc"], ranking.by_count(), k).select("doc", "rank", "term", "cnt")


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, term, cnt, tf, idf, tfidf): tf = cnt / document tokens, idf = ln(N / n_docs).

    N is the number of documents with tokens; no smoothing, so a term in
    every document weighs 0.  The counts are stored in the checkpoint folder
    first, so the text is read and tokenised once for all that is made of them.
    """
    ensure_checkpoint_dir(spark)
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir)).checkpoint()
    doc_len = counts.groupBy("doc").agg(F.sum("cnt").alias("_len"))
    n_docs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    n_total = doc_len.select(F.count(F.lit(1))).scalar()
    weighted = counts.join(doc_len, "doc").join(n_docs, "term")
    tf = F.col("cnt") / F.col("_len")
    idf = F.log(n_total.cast("double") / F.col("_df"))
    return weighted.select("doc", "term", "cnt", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def keyword_extraction(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(doc, rank, term, tfidf): each document's ``k`` highest tf-idf terms.

    Terms shorter than 3 characters or made only of digits are not keywords.
    """
    weights = tf_idf(spark, tables_dir).where((F.length("term") >= 3) & ~F.col("term").rlike("^[0-9]+$"))
    top = ranking.top_k_within(weights, ["doc"], [F.col("tfidf").desc(), F.col("term").asc()], k)
    return top.select("doc", "rank", "term", "tfidf")


def content_top_terms(spark: SparkSession, tables_dir: str, stop_list_id: int = 1, k: int = 100) -> DataFrame:
    """(rank, term, cnt): most frequent terms once the words of one stored list are removed."""
    stop = read_table(spark, tables_dir, "vocab_lists").where(
        (F.col("list_id") == stop_list_id) & F.col("term").isNotNull()).select("term")
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    content = totals.join(bounded_broadcast(stop), "term", "left_anti")
    return ranking.top_k(content, ranking.by_count(), k).select("rank", "term", "cnt")


def corpus_vocabulary_top100(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(pos, term, cnt): a new vocabulary of the ``k`` most frequent alphabetic terms."""
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir).where(F.col("term").rlike("^[a-z]+$")), keys=())
    top = ranking.top_k(totals, ranking.by_count(), k)
    return top.select((F.col("rank") - 1).cast("int").alias("pos"), "term", "cnt")


def unused_vocabulary_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pos, term): default-vocabulary words that never occur, whose vector slots are always 0."""
    present = filter_vocabulary(current_tokens(spark, tables_dir)).select("pos").distinct()
    vocab = spark.range(len(DEFAULT_VOCABULARY)).select(F.col("id").cast("int").alias("pos"))
    words = F.array(*[F.lit(w) for w in DEFAULT_VOCABULARY])
    unused = vocab.join(present, "pos", "left_anti")
    return unused.select("pos", F.element_at(words, F.col("pos") + 1).alias("term"))


def zipf_fit(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """(n_terms, slope, intercept, r2): least squares of ln(cnt) on ln(rank) over the top ``k`` terms."""
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    top = ranking.top_k(totals, ranking.by_count(), k)
    x, y = F.log(F.col("rank").cast("double")), F.log(F.col("cnt").cast("double"))
    pts = top.select(x.alias("x"), y.alias("y"))
    return pts.agg(F.count(F.lit(1)).alias("n_terms"), F.regr_slope("y", "x").alias("slope"),
                   F.regr_intercept("y", "x").alias("intercept"), F.regr_r2("y", "x").alias("r2"))


def distinctive_source_terms(spark: SparkSession, tables_dir: str, least: float = 10.83) -> DataFrame:
    """(source, term, cnt, rest_cnt, score): terms that a feed source uses significantly more than all others together.

    The score is the log-likelihood ratio of the term's counts in the source
    and in the rest; 10.83 is reached by chance less than once in 1,000.
    Lines without a source form a source of their own.
    """
    ensure_checkpoint_dir(spark)
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir, keep=("source",)), keys=("source",)).checkpoint()
    sizes = counts.groupBy("source").agg(F.sum("cnt").alias("n1")).withColumn("n", counts.select(F.sum("cnt")).scalar())
    totals = cnt_ops.corpus_totals(counts).withColumnRenamed("cnt", "total")
    both = left_join_null_safe(counts.join(totals, "term"), sizes, "source")
    a, b, n1, n2 = F.col("cnt"), F.col("total") - F.col("cnt"), F.col("n1"), F.col("n") - F.col("n1")

    def part(count: Column, size: Column) -> Column:
        return F.when(count == 0, 0.0).otherwise(count * F.log(count / (size * F.col("total") / F.col("n"))))

    more = (b == 0) | (a.cast("double") / n1 > b.cast("double") / n2)
    return both.where(more).select("source", "term", "cnt", b.alias("rest_cnt"), (2 * (part(a, n1) + part(b, n2))).alias("score")) \
        .where(F.col("score") >= least)
