"""Token operators: normalise, tokenise and filter token occurrences.

Tokens rows carry ``doc`` (and optionally ``line_no`` and ``token_pos``) plus
``term``.  Tokenising runs inside the scan's stage; nothing here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.functions.text import normalized_text, raw_token_array, starts_with
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_prefix, validate_vocabulary


def normalize_text(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each character outside ``[A-Za-z0-9]`` with a space, then lowercase."""
    return corpus.withColumn(text_col, normalized_text(text_col))


def tokenize(corpus: DataFrame, keep: Sequence[str] = ("doc", "line_no"), text_col: str = "text",
             positions: bool = True) -> DataFrame:
    """One row per token occurrence.

    ``keep`` names the corpus columns carried to every token row.  With
    ``positions``, ``token_pos`` is the 1-based position of the token in its
    line.  Null text yields no tokens.
    """
    cols = [F.col(c) for c in keep]
    if positions:
        exploded = corpus.select(*cols, F.posexplode(raw_token_array(text_col)).alias("token_pos", "raw"))
        return exploded.select(*keep, (F.col("token_pos") + 1).cast("bigint").alias("token_pos"),
                               F.lower("raw").alias("term"))
    exploded = corpus.select(*cols, F.explode(raw_token_array(text_col)).alias("raw"))
    return exploded.select(*keep, F.lower("raw").alias("term"))


def vocabulary_slot(term: Column | str, vocabulary: Sequence[str] = DEFAULT_VOCABULARY) -> Column:
    """The 0-based slot of a term in the vocabulary, or null when it is not a vocabulary word."""
    vocab = validate_vocabulary(vocabulary)
    lookup = F.create_map(*[x for i, w in enumerate(vocab) for x in (F.lit(w), F.lit(i))])
    term_c = F.col(term) if isinstance(term, str) else term
    return F.try_element_at(lookup, term_c)


def filter_vocabulary(tokens: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
                      with_slot: bool = True) -> DataFrame:
    """Keep tokens that are vocabulary words (whole-token, exact match).

    The word list is a constant, so the test compiles to a hash-set lookup.
    With ``with_slot`` the word's slot is added as ``pos``.
    """
    vocab = validate_vocabulary(vocabulary)
    kept = tokens.where(F.col("term").isin(list(vocab)))
    if with_slot:
        kept = kept.withColumn("pos", vocabulary_slot("term", vocab).cast("int"))
    return kept


def filter_min_length(tokens: DataFrame, n: int = 2) -> DataFrame:
    """Drop tokens shorter than ``n`` characters."""
    if n < 0:
        raise ValueError("minimum length must not be negative")
    return tokens.where(F.length("term") >= n)


def filter_prefix(tokens: DataFrame, prefix: str = "ex") -> DataFrame:
    """Keep tokens that start with a literal prefix; '' keeps every token."""
    prefix = validate_prefix(prefix)
    return tokens.where(starts_with("term", prefix))
