"""Count vectors over an ordered vocabulary.

A vector has one slot per vocabulary word, in vocabulary order, holding the
word's occurrences in the document (0 when absent).  Counting is done on
(doc, slot) pairs first, so the per-document assembly step sees at most one
row per vocabulary word and map task: its size is bounded by the vocabulary,
whatever the document's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.operators.corpus import left_join_null_safe
from termtally.operators.tokens import vocabulary_slot
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_vocabulary


def slot_counts(tokens: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
                doc_col: str = "doc") -> DataFrame:
    """(doc, pos, cnt): occurrences of each vocabulary slot per document.

    Tokens are kept by a hashed set test and counted per (doc, term); the slot
    lookup then runs once per counted pair instead of once per token.
    """
    vocab = validate_vocabulary(vocabulary)
    counted = tokens.where(F.col("term").isin(list(vocab))).groupBy(doc_col, "term").agg(
        F.count(F.lit(1)).alias("cnt"))
    return counted.select(doc_col, vocabulary_slot("term", vocab).cast("int").alias("pos"), "cnt")


def vector_from_slots(slot_map: str, size: int) -> F.Column:
    """Dense array of ``size`` counts from a map of slot to count (missing slots are 0)."""
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.coalesce(F.try_element_at(F.col(slot_map), i), F.lit(0).cast("bigint")))


def count_vectors(tokens: DataFrame, documents: DataFrame | None = None,
                  vocabulary: Sequence[str] = DEFAULT_VOCABULARY, doc_col: str = "doc") -> DataFrame:
    """(doc, vector): dense count vectors, one per document.

    With ``documents`` (a frame with ``doc``), every listed document gets a
    row, all zeros when it has no vocabulary word; otherwise only documents
    with at least one vocabulary token appear.
    """
    vocab = validate_vocabulary(vocabulary)
    per_doc = slot_counts(tokens, vocab, doc_col).groupBy(doc_col).agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "cnt"))).alias("_slots"))
    if documents is not None:
        per_doc = left_join_null_safe(documents.select(doc_col), per_doc, doc_col)
    return per_doc.select(doc_col, vector_from_slots("_slots", len(vocab)).alias("vector"))


def vectors_from_counts(counts: DataFrame, documents: DataFrame,
                        vocabulary: Sequence[str] = DEFAULT_VOCABULARY, doc_col: str = "doc") -> DataFrame:
    """(doc, vector): like ``count_vectors`` for every document, but from its (doc, term, cnt) counts."""
    vocab = validate_vocabulary(vocabulary)
    slots = counts.select(doc_col, vocabulary_slot("term", vocab).alias("pos"), "cnt").where(F.col("pos").isNotNull())
    per_doc = slots.groupBy(doc_col).agg(F.map_from_entries(F.collect_list(F.struct("pos", "cnt"))).alias("_slots"))
    return left_join_null_safe(documents.select(doc_col), per_doc, doc_col).select(
        doc_col, vector_from_slots("_slots", len(vocab)).alias("vector"))


def sparse_count_vectors(tokens: DataFrame, documents: DataFrame | None = None,
                         vocabulary: Sequence[str] = DEFAULT_VOCABULARY, doc_col: str = "doc") -> DataFrame:
    """(doc, counts, n_nonzero): map from each vocabulary word present to its count."""
    vocab = validate_vocabulary(vocabulary)
    counted = tokens.where(F.col("term").isin(list(vocab))).groupBy(doc_col, "term").agg(
        F.count(F.lit(1)).alias("cnt"))
    per_doc = counted.groupBy(doc_col).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "cnt")))).alias("counts"))
    if documents is not None:
        per_doc = left_join_null_safe(documents.select(doc_col), per_doc, doc_col)
    counts = F.coalesce(F.col("counts"), F.create_map().cast("map<string,bigint>"))
    return per_doc.select(doc_col, counts.alias("counts")).withColumn(
        "n_nonzero", F.size("counts").cast("int"))


def zero_fill(vectors: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
              doc_col: str = "doc") -> DataFrame:
    """(doc, pos, term, cnt): the dense document-by-vocabulary matrix in long form.

    Built by exploding each dense vector, so no join against the vocabulary
    is needed and every document gets exactly one row per slot.
    """
    vocab = validate_vocabulary(vocabulary)
    words = F.array(*[F.lit(w) for w in vocab])
    exploded = vectors.select(doc_col, F.posexplode("vector").alias("pos", "cnt"))
    return exploded.select(doc_col, F.col("pos").cast("int").alias("pos"),
                           F.element_at(words, F.col("pos") + 1).alias("term"),
                           F.col("cnt").cast("bigint").alias("cnt"))
