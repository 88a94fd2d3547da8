"""Which feed a text reads like, by its use of function words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators.tokens import vocabulary_slot
from termtally.operators.vectors import vector_from_slots
from termtally.plans.common import current_tokens
from termtally.session import ensure_checkpoint_dir
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_vocabulary

#: Words whose share varies less than this tell nothing, and feeds whose distances differ by less than TIE are equally near.
LEAST_SPREAD, TIE = 1e-12, 1e-9


def source_attribution(spark: SparkSession, tables_dir: str, vocabulary: Sequence[str] = DEFAULT_VOCABULARY) -> DataFrame:
    """(doc, source, n_tokens, nearest, delta): the feed whose other texts use the vocabulary's words most like this text.

    A text is what one document has from one source; see ``nearest_sources``.
    Texts without a source get a suggestion, and those whose ``nearest`` is another feed may be misfiled.
    """
    words = list(validate_vocabulary(vocabulary))
    known = F.when(F.col("term").isin(words), F.col("term")).alias("term")
    counts = current_tokens(spark, tables_dir, keep=("doc", "source")).groupBy("doc", "source", known).agg(F.count(F.lit(1)).alias("cnt"))
    slot = F.when(F.col("term").isNotNull(), F.struct(vocabulary_slot("term", words).alias("pos"), "cnt"))
    texts = counts.groupBy("doc", "source").agg(
        F.sum("cnt").alias("n_tokens"), F.map_from_entries(F.collect_list(slot)).alias("slots"))  # at most one for each word
    return nearest_sources(texts.select("doc", "source", "n_tokens", vector_from_slots("slots", len(words)).alias("vector")))


def nearest_sources(texts: DataFrame) -> DataFrame:
    """The nearest source of each text in (doc, source, n_tokens, vector), by Burrows's delta.

    Delta is the mean difference between a word's share in the text and in
    all other texts of the source, in standard deviations of that share over
    all texts.  ``nearest`` is null if no source has other texts.  Every task
    gets one vector for each source, of which there are few.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    texts = texts.checkpoint()
    shares = texts.select("n_tokens", F.posexplode("vector").alias("pos", "cnt")).groupBy("pos").agg(
        F.stddev_pop(F.col("cnt") / F.col("n_tokens")).alias("spread"))
    spreads = shares.select(F.transform(F.sort_array(F.collect_list(F.struct("pos", "spread"))), lambda x: x["spread"])).scalar()
    feeds = texts.where("source is not null")
    sizes = feeds.groupBy("source").agg(F.count(F.lit(1)).alias("n_texts"), F.sum("n_tokens").alias("n"))
    sums = feeds.select("source", F.posexplode("vector").alias("pos", "cnt")).groupBy("source", "pos").agg(F.sum("cnt").alias("cnt"))
    totals = sums.groupBy("source").agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "cnt"))), lambda x: x["cnt"]).alias("total"))
    profiles = sizes.join(totals, "source").select(F.sort_array(F.collect_list(F.struct("source", "n_texts", "n", "total")))).scalar()

    def delta(feed: Column) -> Column:
        own = F.when(feed["source"] == F.col("source"), 1).otherwise(0)  # a text isn't compared with itself
        rest = feed["n"] - own * F.col("n_tokens")
        words = F.filter(F.arrays_zip(F.col("vector").alias("cnt"), feed["total"].alias("total"), F.col("spreads").alias("spread")),
                         lambda w: w["spread"] >= LEAST_SPREAD)
        gaps = F.transform(words, lambda w: F.abs(w["cnt"] / F.col("n_tokens") - (w["total"] - own * w["cnt"]) / rest) / w["spread"])
        mean = F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b) / F.size(gaps)
        return F.struct(feed["source"].alias("source"), F.when(feed["n_texts"] > own, mean).alias("delta"))

    compared = texts.withColumns({"spreads": spreads, "feeds": profiles}).withColumn(
        "near", F.filter(F.transform("feeds", delta), lambda x: x["delta"].isNotNull()))
    least = F.array_min(F.transform("near", lambda x: x["delta"]))
    best = F.try_element_at(F.filter("near", lambda x: x["delta"] <= F.col("least") + TIE), F.lit(1))  # feeds are in name order
    return compared.withColumn("least", least).withColumn("best", best).select(
        "doc", "source", "n_tokens", F.col("best.source").alias("nearest"), F.col("best.delta").alias("delta"))
