"""Corpus cleaning: drop re-delivered copies and superseded versions.

A Corpus is a DataFrame of lines with at least ``doc``, ``version``,
``line_no`` and ``text``.  Rows that agree on (doc, version, line_no) are
copies of one delivered line; a document's current text is its highest
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["doc", "version", "line_no"]
# Lines are grouped into blocks of this many line numbers when computing each
# line's token offset, so no window holds more than one block of one document.
_BLOCK = 4096


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (doc, version, line_no): re-delivered copies count once.

    Copies are identical, so whichever copy is kept gives the same result.
    The shuffle is on the full line key, so a document with very many lines is
    spread over many tasks.
    """
    return lines.dropDuplicates(LINE_KEY)


def latest_versions(lines: DataFrame) -> DataFrame:
    """(doc, version): each document's highest delivered version.

    A partial aggregate: each task sends at most one row per document.
    """
    return lines.groupBy("doc").agg(F.max("version").alias("version"))


def in_blocks(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_block``, if they have none yet: the number of their block of line numbers in the document."""
    return lines if "_block" in lines.columns else lines.withColumn("_block", F.coalesce(F.floor(F.col("line_no") / _BLOCK), F.lit(-1)))


def newest_by_block(lines: DataFrame) -> DataFrame:
    """(doc, _block, _newest): each document's highest version, once for every block of lines that it has.

    Lines joined with it by document and block spread over many tasks, however
    many of them one document has.
    """
    blocks = in_blocks(lines).groupBy("doc", "_block").agg(F.max("version").alias("_version"))
    return blocks.select("doc", "_block", F.max("_version").over(Window.partitionBy("doc")).alias("_newest"))


def current_lines(lines: DataFrame, keys: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Distinct lines of each document's highest version (the current corpus).

    ``keys`` has the same lines when the caller has their keys from a cheaper
    read (default: ``lines``).  ``parts`` sets the number of tasks that share the
    text; without it Spark may give a task so much text that its words fill the memory.  The text is shuffled once, by document and
    block: copies are dropped and versions compared where the lines then are.
    """
    return current_blocks(lines, keys, parts).drop("_block")


def current_blocks(lines: DataFrame, keys: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """``current_lines`` with ``_block``, by which steps on neighbouring lines go on without another shuffle."""
    placed = in_blocks(lines).repartition(*([parts] if parts else []), "doc", "_block").dropDuplicates(["doc", "_block", "version", "line_no"])
    newest = newest_by_block(lines if keys is None else keys)
    # No version is above the newest.  An equality would become a join key, and the text be shuffled by it again.
    return placed.join(newest, ["doc", "_block"]).where(F.col("version") >= F.col("_newest")).select(*lines.columns, "_block")


def with_token_offsets(lines: DataFrame) -> DataFrame:
    """(doc, line_no, toks) lines with ``offset``: the number of tokens in the document's earlier lines.

    It comes from two small windows: block totals per document, then lines
    within one block.  Lines from ``current_blocks`` stay in their tasks.
    """
    lines = in_blocks(lines)
    before = Window.partitionBy("doc").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("doc", "_block").agg(F.sum(F.size("toks")).alias("_n")) \
        .select("doc", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("doc", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    inside = lines.withColumn("_inside", F.coalesce(F.sum(F.size("toks")).over(within), F.lit(0)))
    return inside.join(blocks, ["doc", "_block"]).withColumn("offset", F.col("_earlier") + F.col("_inside")) \
        .drop("_block", "_earlier", "_inside")


def lines_as_of(lines: DataFrame, cutoff: str) -> DataFrame:
    """The lines that had arrived strictly before ``cutoff``, a UTC timestamp string without an offset.

    The session's time zone makes no difference.
    """
    return lines.where(F.col("ingested_at") < F.lit(f"{cutoff}+00:00").cast("timestamp"))


def document_keys(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """(doc): every document in the lines or in the file listing, once."""
    docs = lines.select("doc")
    if manifest is not None:
        docs = docs.unionByName(manifest.select("doc"))
    return docs.distinct()


def left_join_null_safe(groups: DataFrame, per_group: DataFrame, key: str) -> DataFrame:
    """Left join on one key where a null key matches a null key (a null source is a group)."""
    right = per_group.withColumnRenamed(key, "_key")
    return groups.join(right, groups[key].eqNullSafe(right["_key"]), "left").drop("_key")


def keep_empty_documents(per_doc: DataFrame, documents: DataFrame,
                         defaults: dict | None = None, doc_col: str = "doc") -> DataFrame:
    """Give every document a row, filling columns of documents without one.

    ``defaults`` maps a column name to a Column or literal used when the
    document has no row in ``per_doc`` (for instance a zero count).
    """
    out = documents.select(doc_col).join(per_doc, doc_col, "left")
    for name, value in (defaults or {}).items():
        fill = value if hasattr(value, "_jc") else F.lit(value)
        out = out.withColumn(name, F.coalesce(F.col(name), fill))
    return out
