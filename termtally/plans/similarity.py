"""Duplicate and similarity jobs over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import token_array
from termtally.operators.corpus import in_blocks, with_token_offsets
from termtally.operators.vectors import count_vectors
from termtally.plans.common import current_corpus, current_tokens


def _groups(keyed: DataFrame, key_cols: list[str]) -> DataFrame:
    """(doc, group_doc, group_size) for documents sharing ``key_cols`` with another document."""
    groups = keyed.groupBy(*key_cols).agg(F.min("doc").alias("group_doc"), F.count(F.lit(1)).alias("group_size")) \
        .where(F.col("group_size") > 1)
    return keyed.join(groups, key_cols).select("doc", "group_doc", "group_size")


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, group_doc, group_size): documents whose non-zero default-vocabulary vectors are identical."""
    vectors = count_vectors(current_tokens(spark, tables_dir))
    return _groups(vectors, ["vector"])


def sequence_fingerprints(corpus: DataFrame) -> DataFrame:
    """(doc, n_tokens, fp1, fp2): an order-sensitive 128-bit fingerprint of each document's token sequence.

    Each token contributes hash(position, term) with its position counted over
    the whole document (lines in line_no order); the contributions are XORed,
    which is associative, so documents of any length are fingerprinted by
    partial aggregates.
    """
    lines = in_blocks(corpus).select("doc", "_block", "line_no", token_array("text").alias("toks"))
    placed = with_token_offsets(lines).withColumn("n", F.size("toks"))
    indexed = F.arrays_zip(F.col("toks").alias("t"), F.sequence(F.lit(1), F.greatest(F.col("n"), F.lit(1))).alias("i"))

    def line_hash(seed: int):
        return F.aggregate(indexed, F.lit(0).cast("bigint"),
                           lambda acc, x: F.when(x["t"].isNull(), acc).otherwise(
                               acc.bitwiseXOR(F.xxhash64(F.lit(seed), F.col("offset") + x["i"], x["t"]))))

    hashed = placed.select("doc", "n", line_hash(1).alias("h1"), line_hash(2).alias("h2"))
    return hashed.groupBy("doc").agg(F.sum("n").cast("bigint").alias("n_tokens"),
                                     F.bit_xor("h1").alias("fp1"), F.bit_xor("h2").alias("fp2"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, group_doc, group_size): documents with identical token sequences (ignoring line breaks)."""
    prints = sequence_fingerprints(current_corpus(spark, tables_dir, blocks=True)).where(F.col("n_tokens") > 0)
    return _groups(prints, ["n_tokens", "fp1", "fp2"])
