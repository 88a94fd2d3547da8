"""Topic-label jobs: current labels, annotator agreement, topic profiles and a topic classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counts as cnt_ops
from termtally.operators import ranking
from termtally.plans.common import current_tokens
from termtally.sources.tables import read_table


def clean_topic(col: str = "topic") -> F.Column:
    """A label's topic trimmed of spaces and lowercased (null stays null)."""
    return F.lower(F.trim(F.col(col)))


def current_labels(topics: DataFrame) -> DataFrame:
    """(doc, topic, n_labels, n_topics, conflict, labeled_at): one current label per document.

    The current label is the latest one (ties: the smaller cleaned topic);
    a null topic means unlabelled.  A document has few labels, so the
    per-document aggregate is small.
    """
    cleaned = topics.withColumn("_t", clean_topic())
    pick = F.min_by(F.struct(F.col("_t").alias("topic"), F.col("labeled_at")),
                    F.struct((-F.unix_micros("labeled_at")).alias("k"), F.col("_t").isNull().alias("n"),
                             F.col("_t").alias("t")))
    per_doc = cleaned.groupBy("doc").agg(F.count(F.lit(1)).alias("n_labels"),
                                         F.count_distinct("_t").alias("n_topics"), pick.alias("_c"))
    return per_doc.select("doc", F.col("_c.topic").alias("topic"), "n_labels", "n_topics",
                          (F.col("n_topics") > 1).alias("conflict"), F.col("_c.labeled_at").alias("labeled_at"))


def current_topic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, topic, n_labels, n_topics, conflict, labeled_at) for every labelled document."""
    return current_labels(read_table(spark, tables_dir, "doc_topics"))


def annotator_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(annotator, n_labels, n_shared, n_agree, agreement): how often annotators agree with others.

    A label is shared when another annotator also labelled the document, and
    agrees when another annotator gave the document the same cleaned topic.
    """
    labels = read_table(spark, tables_dir, "doc_topics").select("doc", "annotator", clean_topic().alias("topic")) \
        .where(F.col("topic").isNotNull() & F.col("annotator").isNotNull())
    per_doc = labels.groupBy("doc").agg(F.count_distinct("annotator").alias("_annotators"))
    per_topic = labels.groupBy("doc", "topic").agg(F.count_distinct("annotator").alias("_same"))
    rows = labels.join(per_doc, "doc").join(per_topic, ["doc", "topic"])
    out = rows.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count(F.when(F.col("_annotators") > 1, 1)).alias("n_shared"),
        F.count(F.when(F.col("_same") > 1, 1)).alias("n_agree"))
    agreement = F.when(F.col("n_shared") > 0, F.col("n_agree") / F.col("n_shared"))
    return out.select("annotator", "n_labels", "n_shared", "n_agree", agreement.cast("double").alias("agreement"))


def labelled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, topic): documents whose current label has a topic."""
    return current_topic_labels(spark, tables_dir).where(F.col("topic").isNotNull()).select("doc", "topic")


def topic_term_profile(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(topic, rank, term, cnt, n_docs): the ``k`` most frequent terms of each labelled topic."""
    counts = cnt_ops.term_counts(current_tokens(spark, tables_dir))
    labelled = counts.join(labelled_documents(spark, tables_dir), "doc")
    per_topic = labelled.groupBy("topic", "term").agg(F.sum("cnt").cast("bigint").alias("cnt"),
                                                      F.count(F.lit(1)).alias("n_docs"))
    top = ranking.top_k_within(per_topic, ["topic"], ranking.by_count(), k)
    return top.select("topic", "rank", "term", "cnt", "n_docs")
