"""One dominant document is ranked, sorted and numbered by several tasks."""

import re

import pytest
from pyspark.sql import functions as F

from termtally.operators import ranking
from termtally.operators.corpus import current_blocks, current_lines
from termtally.plans import common
from termtally.plans.similarity import sequence_fingerprints


@pytest.fixture()
def wide(spark):
    """Keep small partitions apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture()
def counts(wide):
    rows = [("big", f"t{i:05d}", i * 7919 % 50 + 1) for i in range(9000)]
    rows += [(f"d{i:03d}", f"t{j}", j % 3 + 1) for i in range(200) for j in range(i % 9)] + [(None, f"t{j}", j) for j in range(1, 40)]
    return wide.createDataFrame(rows, "doc string, term string, cnt bigint")


def tasks_of(df, doc):
    return df.where(F.col("doc") == doc).select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("operator, name, key", [
    (ranking.sort_terms, "term_pos", lambda r: r["term"]),
    (ranking.rank_document_terms, "rank", lambda r: (-r["cnt"], r["term"])),
])
def test_ranks_across_tasks(counts, operator, name, key):
    ranked = operator(counts)
    found = {(r["doc"], r["term"]): r[name] for r in ranked.collect()}
    truth, by_doc = {}, {}
    for r in counts.collect():
        by_doc.setdefault(r["doc"], []).append(r)
    for doc, rows in by_doc.items():
        truth |= {(doc, r["term"]): i for i, r in enumerate(sorted(rows, key=key), 1)}
    assert found == truth
    assert tasks_of(ranked, "big") > 2


def test_lines_of_a_large_document_are_cleaned_in_many_tasks(spark):
    lines = spark.range(200_000).selectExpr("'big' AS doc", "1 + id % 2 AS version", "id DIV 2 AS line_no", "'some text' AS text")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sizes = [r["count"] for r in current_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 100_000
    assert max(sizes) < 50_000


def test_tokens_are_not_shuffled_for_fingerprints(spark, capsys):
    lines = spark.range(20).selectExpr("concat('d', id % 2) AS doc", "1 AS version", "id AS line_no", "concat('text ', id) AS text")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sequence_fingerprints(current_blocks(lines)).explain("formatted")
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    shuffled = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: (.*)$", capsys.readouterr().out, re.M)
    assert sum("text#" in columns for columns in shuffled) == 1
    assert not any("toks#" in columns for columns in shuffled)


def test_more_text_is_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    lines = spark.range(2000).selectExpr("concat('d', id) doc", "1 version", "1L line_no", "'some words' text", "'web' source",
                                         "timestamp'2026-01-01' written_at", "timestamp'2026-01-01' ingested_at")
    lines.coalesce(1).write.parquet(str(tmp_path / "doc_lines.parquet"))
    tasks = lambda: common.current_corpus(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
    assert tasks() <= spark.sparkContext.defaultParallelism
    monkeypatch.setattr(common, "TASK_BYTES", 200)
    assert tasks() > 2 * spark.sparkContext.defaultParallelism
