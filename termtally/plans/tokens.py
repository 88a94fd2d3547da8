"""Token jobs: normalised lines and token occurrences of the current corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import normalized_text
from termtally.operators import tokens as ops
from termtally.plans.common import current_corpus, current_tokens


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, line_no, text): every current line, normalised (null text becomes '')."""
    return current_corpus(spark, tables_dir).select("doc", "line_no", normalized_text("text").alias("text"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, line_no, token_pos, term): one row per token occurrence."""
    return current_tokens(spark, tables_dir, keep=("doc", "line_no"), positions=True)


def filter_min_length(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Token occurrences of at least ``n`` characters, positions counted before filtering."""
    return ops.filter_min_length(tokenize(spark, tables_dir), n)


def filter_prefix(spark: SparkSession, tables_dir: str, prefix: str = "ex") -> DataFrame:
    """Token occurrences starting with ``prefix``, with their positions."""
    return ops.filter_prefix(tokenize(spark, tables_dir), prefix)


def filter_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc, line_no, token_pos, term, pos): occurrences of default-vocabulary words."""
    return ops.filter_vocabulary(tokenize(spark, tables_dir)).withColumn("pos", F.col("pos").cast("int"))
