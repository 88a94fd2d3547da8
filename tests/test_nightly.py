"""A nightly run that was stopped goes on without loss or double counting."""

import pytest
from pyspark.sql import functions as F

from termtally.plans import nightly, reports
from tests.helpers import data_dir


def report_lines(spark, path, step):
    folder = spark.read.parquet(f"{path}/finished/{step}").first()["folder"]
    return sorted(r["value"] for r in spark.read.text(f"{path}/{folder}").collect())


def test_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    tables, path = data_dir("sf0.001"), str(tmp_path / "run")
    write = nightly.write_bow_report

    def stop_half_way(df, out):
        write(df.limit(3), out)
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, "write_bow_report", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_corpus_run(spark, tables, path)
    counted = spark.read.parquet(f"{path}/finished/counts").first()
    monkeypatch.setattr(nightly, "write_bow_report", write)
    for _ in range(2):  # the second time, everything is finished
        balance = nightly.nightly_corpus_run(spark, tables, path).collect()
        assert spark.read.parquet(f"{path}/finished/counts").collect() == [counted]
        vectors = report_lines(spark, path, "vectors")
        assert vectors == sorted(r["line"] for r in reports.bag_of_words(spark, tables).collect())
        lists = report_lines(spark, path, "distribution")
        assert lists == sorted(r["line"] for r in reports.prefix_distribution(spark, tables).collect())
    for r in balance:
        assert r["n_rows"] == r["n_copies"] + r["n_superseded"] + r["n_unreadable"] + r["n_clean"]
    assert sum(r["n_rows"] for r in balance) == spark.read.parquet(f"{tables}/doc_lines.parquet").count()
    counts = [int(n) for line in vectors for n in line.split("\t")[1].split(", ")]
    assert sum(r["n_vocab_tokens"] for r in balance) == sum(counts)


def test_lines_of_a_large_document_are_classified_in_many_tasks(spark):
    lines = spark.range(100_000).selectExpr("'big' AS doc", "1 AS version", "id AS line_no", "'some text' AS text")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(kept, ("-1", "false")):
            spark.conf.set(name, value)
        sizes = [r["count"] for r in nightly.classified_lines(lines).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 100_000 and max(sizes) < 50_000
