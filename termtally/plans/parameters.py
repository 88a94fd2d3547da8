"""Jobs driven by the parameter tables: stored vocabularies and prefix requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.operators import counts as cnt_ops
from termtally.operators import ranking
from termtally.operators.joins import bounded_broadcast
from termtally.plans.common import all_documents, current_tokens
from termtally.sources.tables import read_table

# Whole-string checks (Java regex; \z so a trailing line break never passes).
_TERM_OK = "^[a-z0-9]+\\z"


def check_vocab_lists(vocab_lists: DataFrame) -> DataFrame:
    """(list_id, list_name, n_terms, valid, reason): whether each stored vocabulary can be used.

    reason is the first failing check: 'null_or_empty_term', 'bad_characters'
    (outside [a-z0-9]), 'duplicate_term', 'bad_positions' (pos not exactly
    0..n_terms-1, each once); null when the list is valid.  Nothing is trimmed
    or lowercased first.
    """
    term = F.col("term")
    per_list = vocab_lists.groupBy("list_id").agg(
        F.min("list_name").alias("list_name"),
        F.count(F.lit(1)).alias("n_terms"),
        F.count(F.when(term.isNull() | (term == ""), 1)).alias("_empty"),
        F.count(F.when(term.isNotNull() & (term != "") & ~term.rlike(_TERM_OK), 1)).alias("_bad"),
        F.count_distinct("term").alias("_distinct"), F.count("term").alias("_nonnull"),
        F.min("pos").alias("_min"), F.max("pos").alias("_max"), F.count_distinct("pos").alias("_npos"))
    reason = (F.when(F.col("_empty") > 0, "null_or_empty_term")
              .when(F.col("_bad") > 0, "bad_characters")
              .when(F.col("_distinct") < F.col("_nonnull"), "duplicate_term")
              .when((F.col("_min") != 0) | (F.col("_max") != F.col("n_terms") - 1)
                    | (F.col("_npos") != F.col("n_terms")), "bad_positions"))
    return per_list.select("list_id", "list_name", "n_terms", reason.isNull().alias("valid"),
                           reason.alias("reason"))


def valid_vocab_entries(vocab_lists: DataFrame) -> DataFrame:
    """(list_id, pos, term, n_terms): the entries of every valid stored vocabulary."""
    ok = check_vocab_lists(vocab_lists).where("valid").select("list_id", "n_terms")
    return vocab_lists.join(ok, "list_id").select("list_id", "pos", "term", "n_terms")


def check_prefix_requests(requests: DataFrame) -> DataFrame:
    """(request_id, prefix, min_length, valid, reason) for every prefix request.

    reason, first failing: 'null_prefix', 'empty_prefix', 'bad_characters'
    (anything outside [a-z0-9]: capitals, spaces, hyphens, non-ASCII),
    'bad_min_length' (negative); null when valid.  Nothing is trimmed.
    """
    p = F.col("prefix")
    reason = (F.when(p.isNull(), "null_prefix").when(p == "", "empty_prefix")
              .when(~p.rlike(_TERM_OK), "bad_characters")
              .when(F.col("min_length") < 0, "bad_min_length"))
    return requests.select("request_id", "prefix", "min_length", reason.isNull().alias("valid"),
                           reason.alias("reason"))


def validate_vocab_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, list_name, n_terms, valid, reason) for every stored vocabulary."""
    return check_vocab_lists(read_table(spark, tables_dir, "vocab_lists"))


def validate_prefix_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, prefix, valid, reason) for every prefix request."""
    return check_prefix_requests(read_table(spark, tables_dir, "prefix_requests")).drop("min_length")


def multi_prefix_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, term, cnt, rank): corpus-ranked matching terms for every valid prefix request.

    Each distinct corpus term is expanded to its own prefixes (one row per
    character of the term) and equi-joined with the broadcast request table,
    so matching needs no nested loop.  Ranks are exact per request and
    computed without gathering a request's terms into one task.
    """
    requests = check_prefix_requests(read_table(spark, tables_dir, "prefix_requests")).where("valid") \
        .select("request_id", "prefix", F.coalesce("min_length", F.lit(0)).alias("min_length"))
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    prefixes = totals.select("term", "cnt", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("term")), lambda n: F.substring("term", 1, n))).alias("prefix"))
    matched = prefixes.join(bounded_broadcast(requests), "prefix").where(F.length("term") >= F.col("min_length"))
    ranked = ranking.global_row_number(matched.select("request_id", "term", "cnt"), ranking.by_count(),
                                       name="rank", group_cols=["request_id"])
    return ranked.select("request_id", "term", "cnt", "rank")


def vocab_bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, doc, vector): every document's count vector over each valid stored vocabulary.

    The vocabulary table is a small fixed-size parameter table, so its valid
    entries are broadcast to the token scan.  Every (valid list, document)
    pair gets a row: each document is expanded by the (small) array of valid
    list ids, read through a scalar subquery rather than a join.
    """
    entries = valid_vocab_entries(read_table(spark, tables_dir, "vocab_lists"))
    tokens = current_tokens(spark, tables_dir)
    hits = tokens.join(bounded_broadcast(entries.select("term", "list_id", "pos")), "term")
    slots = hits.groupBy("list_id", "doc", "pos").agg(F.count(F.lit(1)).alias("cnt"))
    per_pair = slots.groupBy("list_id", "doc").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "cnt"))).alias("_slots"))
    lists = entries.groupBy("list_id").agg(F.first("n_terms").alias("n_terms"))
    list_array = lists.agg(F.collect_list(F.struct("list_id", "n_terms"))).scalar()
    pairs = all_documents(spark, tables_dir).select("doc", F.explode(list_array).alias("_l")) \
        .select(F.col("_l.list_id").alias("list_id"), "doc", F.col("_l.n_terms").alias("n_terms"))
    out = pairs.join(per_pair, ["list_id", "doc"], "left")
    vector = F.transform(F.sequence(F.lit(0), F.col("n_terms") - 1),
                         lambda i: F.coalesce(F.try_element_at(F.col("_slots"), i), F.lit(0).cast("bigint")))
    return out.select("list_id", "doc", vector.alias("vector"))


def vocab_list_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_id, n_terms, n_present, n_tokens, share): corpus coverage of each valid stored vocabulary."""
    entries = valid_vocab_entries(read_table(spark, tables_dir, "vocab_lists"))
    totals = cnt_ops.term_counts(current_tokens(spark, tables_dir), keys=())
    all_tokens = totals.select(F.sum("cnt")).scalar()
    used = entries.join(totals, "term", "left").groupBy("list_id").agg(
        F.first("n_terms").alias("n_terms"), F.count("cnt").alias("n_present"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"))
    share = F.when(all_tokens > 0, F.col("n_tokens") / all_tokens)
    return used.select("list_id", "n_terms", "n_present", "n_tokens", share.cast("double").alias("share"))
