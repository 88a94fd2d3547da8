"""The operators over whole tables, with their production parameters.

Each function takes a session and the folder that holds the tables and returns
one row per document, page, vector or piece.  Documents that training must not
see are told by a checksum of their id.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm import byte_bpe, centroids, chunk_dedup, class_lm, packing, page_text, simhash, toxicity, vector_graph, word_languages
from termtally.llm.frames import table

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
DOCUMENT_END = 2


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(folds: int) -> Column:
    """The fold of a document, from 0, that its id alone decides."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back: counts and digests of ids and decoded text."""
    ranks = tokenizer_file(BYTE_BPE_RANKS)
    return byte_bpe.token_digests(byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a class model that a seventh of them didn't train."""
    return class_lm.score_held_out(table(spark, tables_dir, "documents"), fold(7) == 2)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return vector_graph.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by labelled examples outside the held-out fifth."""
    return toxicity.score_held_out(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), fold(5) == 0)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return chunk_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_texts(table(spark, tables_dir, "documents"), tokenizer_file(WORD_BPE).decode(), DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("piece").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their components of near duplicates."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, tables_dir, "pages"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's nearest of 16 centroids, with the spread of its cluster and a digest of the centroid."""
    placed, clusters = centroids.cluster_vectors(table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return placed.join(F.broadcast(clusters.select("cluster", "cluster_inertia", "inertia", digest)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, by a model that a quarter of them didn't train."""
    docs, held_out = table(spark, tables_dir, "documents"), fold(4) == 2
    found = word_languages.label_texts(docs, word_languages.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
