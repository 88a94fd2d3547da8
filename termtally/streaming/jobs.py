"""Streaming word counts: running totals, hourly vocabulary counts, first sightings and per-document state.

Re-delivered copies of a line are dropped with ``dropDuplicates`` on the
line key (doc, version, line_no) and no watermark: files may be consumed out
of arrival order, and a watermark would silently drop the rows it deems
late.  The deduplication state therefore grows with the number of distinct
lines; on a cluster use the RocksDB state store (``build_session`` sets it).
Aggregate state is bounded by the number of terms, hours x vocabulary words,
or documents x terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtally.functions.lists import ranked_list
from termtally.functions.text import raw_token_array, starts_with
from termtally.operators.tokens import vocabulary_slot
from termtally.operators.vectors import vector_from_slots
from termtally.sources.tables import TABLE_SCHEMAS, read_parquet_if_there
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_prefix, validate_vocabulary


def read_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines from Parquet files arriving in ``folder`` (explicit schema)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["doc_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def distinct_line_stream(lines: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a line, whenever they arrive."""
    return lines.dropDuplicates(["doc", "version", "line_no"])


def _tokens(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    return lines.select(*keep, F.explode(raw_token_array("text")).alias("raw")) \
        .select(*keep, F.lower("raw").alias("term"))


def term_counts_stream(lines: DataFrame) -> DataFrame:
    """Running (term, cnt, last_seen) over distinct lines of every version."""
    tokens = _tokens(distinct_line_stream(lines), ["ingested_at"])
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"), F.max("ingested_at").alias("last_seen"))


def hourly_vocab_counts_stream(lines: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY) -> DataFrame:
    """Running (window_start, term, cnt): vocabulary words per UTC hour of writing time.

    There is no watermark on writing time, so a line arriving days late
    still reaches its hour; the state holds at most hours x vocabulary rows.
    """
    vocab = validate_vocabulary(vocabulary)
    tokens = _tokens(distinct_line_stream(lines), ["written_at"]).where(F.col("term").isin(list(vocab)))
    counted = tokens.groupBy(F.window("written_at", "1 hour").alias("w"), "term").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(F.col("w.start").alias("window_start"), "term", "cnt")


def first_sightings(lines: DataFrame) -> DataFrame:
    """(term, first_seen, first_doc, first_line_no): the earliest of the given lines that holds each term.

    Ties in arrival time go to the smaller doc, then the smaller line_no.
    """
    first = _tokens(lines, ["ingested_at", "doc", "line_no"]).groupBy("term").agg(F.min(F.struct("ingested_at", "doc", "line_no")).alias("f"))
    return first.select("term", F.col("f.ingested_at").alias("first_seen"), F.col("f.doc").alias("first_doc"),
                        F.col("f.line_no").alias("first_line_no"))


def _keyed_version_counts(lines: DataFrame, key: F.Column) -> DataFrame:
    """Running (doc, version, key, cnt); every line also counts under a null key so its version is known."""
    distinct = distinct_line_stream(lines)
    tokens = distinct.select("doc", "version", F.explode(F.concat(
        F.array(F.lit(None).cast("string")),
        F.transform(raw_token_array("text"), lambda t: F.lower(t)))).alias("term"))
    return tokens.select("doc", "version", key.alias("key")).groupBy("doc", "version", "key").agg(
        F.count(F.lit(1)).alias("cnt"))


def prefix_distribution_stream(lines: DataFrame, prefix: str = "ex") -> DataFrame:
    """Running (doc, version, key, cnt) state for the per-document prefix distribution.

    ``key`` is a matching term, or null for the per-line marker; turn the
    state into lists with ``latest_prefix_lists``.
    """
    prefix = validate_prefix(prefix)
    return _keyed_version_counts(lines, F.when(starts_with("term", prefix), F.col("term")))


def latest_prefix_lists(state: DataFrame) -> DataFrame:
    """(doc, terms): ranked matching terms of each document's highest version seen (documents with matches)."""
    latest = state.groupBy("doc").agg(F.max("version").alias("version"))
    current = state.join(latest, ["doc", "version"]).where(F.col("key").isNotNull())
    return current.groupBy("doc").agg(ranked_list("key", "cnt").alias("terms"))


def latest_version_vectors_stream(lines: DataFrame, vocabulary: Sequence[str] = DEFAULT_VOCABULARY) -> DataFrame:
    """Running (doc, version, key, cnt) state for vocabulary vectors; key is a slot or null."""
    vocab = validate_vocabulary(vocabulary)
    return _keyed_version_counts(lines, vocabulary_slot("term", vocab).cast("string"))


def latest_vectors(state: DataFrame, size: int = len(DEFAULT_VOCABULARY)) -> DataFrame:
    """(doc, version, vector): each document's vector over its highest version seen."""
    latest = state.groupBy("doc").agg(F.max("version").alias("version"))
    current = state.join(latest, ["doc", "version"])
    slots = current.groupBy("doc", "version").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("key").isNotNull(), F.struct(F.col("key").cast("int"), F.col("cnt"))))).alias("_slots"))
    return slots.select("doc", "version", vector_from_slots("_slots", size).alias("vector"))


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows to the table at ``path``, in a folder of their own that a replay replaces."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current row of each key in a table that ``write_changes`` keeps."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last"))
    return last.select(*keys, "_last.*")


def run_batches(stream: DataFrame, mode: str, write_batch: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch; progress and state live in ``checkpoint``.

    With ``available_now`` the query processes every file present and stops.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if wait:
        query.awaitTermination()
    return query


def run_to_table(stream: DataFrame, output_path: str, checkpoint: str, **options: bool) -> StreamingQuery:
    """Run a streaming aggregate and write the groups that each micro-batch changed to ``output_path``.

    ``latest_rows`` gives the table's current state.
    """
    return run_batches(stream, "update", lambda batch, batch_id: write_changes(batch, output_path, batch_id), checkpoint, **options)


def run_first_seen_terms(lines: DataFrame, output_path: str, checkpoint: str, **options: bool) -> StreamingQuery:
    """Write each term once, in the micro-batch that first holds it, with where it was seen (see ``first_sightings``).

    Lines must come in order of arrival, up to the order within a micro-batch.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found, known = first_sightings(batch), read_parquet_if_there(
            batch.sparkSession, output_path, "term string, batch_id int")
        if known is not None:
            found = found.join(known.where(F.col("batch_id") < batch_id).select("term"), "term", "left_anti")
        write_changes(found, output_path, batch_id)

    return run_batches(distinct_line_stream(lines), "append", write_batch, checkpoint, **options)


def run_late_line_quarantine(lines: DataFrame, output_dir: str, checkpoint: str, delay_hours: int = 24,
                             **options: bool) -> StreamingQuery:
    """Split a line stream into on-time lines, counted per hour, and late lines, quarantined.

    The event-time watermark before micro-batch b is the latest writing time
    seen in batches before b minus ``delay_hours``; a line written before it
    is late.  Each batch writes three small tables under ``output_dir``,
    partitioned by batch id and replaced on replay, so a restart never
    doubles a batch: ``quarantine`` (the late lines), ``on_time`` (hourly
    counts of on-time lines) and ``progress`` (the batch's latest writing
    time, from which later watermarks are derived).
    """
    delay = F.expr(f"interval {int(delay_hours)} hours")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        progress = read_parquet_if_there(batch.sparkSession, f"{output_dir}/progress")
        late = F.lit(False)
        if progress is not None:
            mark = progress.where(F.col("batch_id") < batch_id).select(F.max("max_written")).scalar()
            late = F.coalesce(F.col("written_at") < mark - delay, F.lit(False))
        flagged = batch.withColumn("_late", late).persist()
        try:
            write_changes(flagged.where("_late").select("doc", "version", "line_no", "written_at", "ingested_at", F.lit("late").alias("reason")),
                          f"{output_dir}/quarantine", batch_id)
            hours = flagged.where(~F.col("_late")).groupBy(F.window("written_at", "1 hour").start.alias("window_start"))
            write_changes(hours.agg(F.count(F.lit(1)).alias("n_lines")), f"{output_dir}/on_time", batch_id)
            write_changes(flagged.agg(F.max("written_at").alias("max_written")), f"{output_dir}/progress", batch_id)
        finally:
            flagged.unpersist()

    return run_batches(distinct_line_stream(lines), "append", write_batch, checkpoint, **options)


def late_line_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """(window_start, n_on_time, n_quarantined): per writing hour, lines counted and lines set aside."""
    on_time = spark.read.schema("window_start timestamp, n_lines bigint").parquet(f"{output_dir}/on_time").select(
        "window_start", F.col("n_lines").alias("n_on_time"), F.lit(0).alias("n_quarantined"))
    late = spark.read.schema("written_at timestamp").parquet(f"{output_dir}/quarantine").select(
        F.window("written_at", "1 hour").start.alias("window_start"), F.lit(0).alias("n_on_time"), F.lit(1).alias("n_quarantined"))
    return on_time.unionByName(late).groupBy("window_start").agg(
        F.sum("n_on_time").cast("bigint").alias("n_on_time"), F.sum("n_quarantined").cast("bigint").alias("n_quarantined"))
