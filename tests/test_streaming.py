"""Streams write only what changed, and go on after a stop in the middle of a micro-batch.  All lines are made up."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from termtally.sources.tables import TABLE_SCHEMAS
from termtally.streaming import jobs

START = dt.datetime(2026, 1, 5)
# (doc, version, line_no, text, hours after START); the second delivery repeats a line and replaces document b.
DELIVERIES = [
    [("a", 1, 1, "exit the Extra", 0), ("b", 1, 1, "the old exam", 1), ("a", 1, 2, None, 2)],
    [("a", 1, 1, "exit the Extra", 0), ("b", 2, 1, "extra new", 60), ("c", 1, 1, "late word", 3)],
    [("c", 1, 2, "word", 61), ("d", 1, 1, "tardy", 5)],
]


class Feed:
    """A folder that deliveries arrive in, with a stream's output and checkpoint beside it."""

    def __init__(self, spark, base):
        self.spark, self.folder, self.out, self.checkpoint, self.next = spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", 0

    def deliver(self):
        at = lambda hours: START + dt.timedelta(hours=hours)
        arrival = START + dt.timedelta(days=9 + self.next)
        rows = [(d, v, n, t, "s", at(h), arrival) for d, v, n, t, h in DELIVERIES[self.next]]
        self.spark.createDataFrame(rows, TABLE_SCHEMAS["doc_lines"]).coalesce(1).write.mode("append").parquet(self.folder)
        self.next += 1

    def lines(self):
        return jobs.read_line_stream(self.spark, self.folder)


@pytest.fixture()
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def run_with_a_stop(feed, run, monkeypatch):
    """Run all deliveries; the second one's first attempt fails right after it wrote its rows."""
    write = jobs.write_changes

    def write_and_stop(*args):
        write(*args)
        raise RuntimeError("stopped")

    for i in range(len(DELIVERIES)):
        feed.deliver()
        if i == 1:
            monkeypatch.setattr(jobs, "write_changes", write_and_stop)
            with pytest.raises(StreamingQueryException):
                run(feed.lines(), feed.out, feed.checkpoint)
            monkeypatch.setattr(jobs, "write_changes", write)
        run(feed.lines(), feed.out, feed.checkpoint)


def test_term_counts_write_only_changed_terms(spark, feed, monkeypatch):
    run_with_a_stop(feed, lambda lines, *where: jobs.run_to_table(jobs.term_counts_stream(lines), *where), monkeypatch)
    changes = spark.read.parquet(feed.out)
    assert {(r["batch_id"], r["term"], r["cnt"]) for r in changes.collect()} == {
        (0, "exit", 1), (0, "the", 2), (0, "extra", 1), (0, "old", 1), (0, "exam", 1),
        (1, "extra", 2), (1, "new", 1), (1, "late", 1), (1, "word", 1), (2, "word", 2), (2, "tardy", 1)}
    now = {r["term"]: r["cnt"] for r in jobs.latest_rows(changes, ["term"]).collect()}
    assert now == {"exit": 1, "the": 2, "extra": 2, "old": 1, "exam": 1, "new": 1, "late": 1, "word": 2, "tardy": 1}


def test_each_term_is_emitted_once(spark, feed, monkeypatch):
    run_with_a_stop(feed, jobs.run_first_seen_terms, monkeypatch)
    found = sorted((r["term"], r["first_doc"], r["first_line_no"], r["batch_id"]) for r in spark.read.parquet(feed.out).collect())
    assert found == [("exam", "b", 1, 0), ("exit", "a", 1, 0), ("extra", "a", 1, 0), ("late", "c", 1, 1), ("new", "b", 1, 1),
                     ("old", "b", 1, 0), ("tardy", "d", 1, 2), ("the", "a", 1, 0), ("word", "c", 1, 1)]


def test_documents_follow_their_newest_version(spark, feed, monkeypatch):
    run_with_a_stop(feed, lambda lines, *where: jobs.run_to_table(jobs.prefix_distribution_stream(lines), *where), monkeypatch)
    state = jobs.latest_rows(spark.read.parquet(feed.out), ["doc", "version", "key"])
    lists = {r["doc"]: [tuple(t) for t in r["terms"]] for r in jobs.latest_prefix_lists(state).collect()}
    assert lists == {"a": [("exit", 1), ("extra", 1)], "b": [("extra", 1)]}


def test_late_lines_go_to_quarantine_once(spark, feed, monkeypatch):
    run_with_a_stop(feed, jobs.run_late_line_quarantine, monkeypatch)
    late = spark.read.parquet(f"{feed.out}/quarantine").collect()
    assert [(r["doc"], r["batch_id"]) for r in late] == [("d", 2)]  # hour 5 is more than a day before the second delivery's hour 60
    rows = {(r["window_start"] - START).total_seconds() // 3600: (r["n_on_time"], r["n_quarantined"]) for r in jobs.late_line_summary(spark, feed.out).collect()}
    assert rows == {0: (1, 0), 1: (1, 0), 2: (1, 0), 3: (1, 0), 5: (0, 1), 60: (1, 0), 61: (1, 0)}
