"""What is left after a feed's withdrawal is what a corpus without its documents would give."""

import pytest
from pyspark.sql import functions as F

from termtally.operators.counts import document_frequency, term_counts
from termtally.plans import common, reports, withdrawal
from tests.helpers import data_dir, normalise

FEED = "legal_filings"


def rows(df):
    return normalise(map(tuple, df.collect()))


def test_stopped_withdrawal_is_completed(spark, tmp_path, monkeypatch):
    tables, path, without = data_dir("sf0.001"), str(tmp_path / "kept"), str(tmp_path / "without")
    read = {name: spark.read.parquet(f"{tables}/{name}.parquet") for name in withdrawal.KEPT_TABLES}
    gone = [r["doc"] for r in read["doc_lines"].where(F.col("source") == FEED).select("doc").distinct().collect()]
    assert gone
    for name, df in read.items():
        df.where(~F.col("doc").isin(gone)).write.parquet(f"{without}/{name}.parquet")

    switch = withdrawal.switch

    def stop(spark, path, number):
        if number:
            raise RuntimeError("stopped")
        switch(spark, path, number)

    monkeypatch.setattr(withdrawal, "switch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        withdrawal.withdraw_feed(spark, tables, path)
    monkeypatch.setattr(withdrawal, "switch", switch)
    assert withdrawal.live_copy(spark, path) == (0, f"{path}/kept-a")
    assert withdrawal.withdraw_feed(spark, tables, path).count() > 0
    assert withdrawal.withdraw_feed(spark, tables, path).count() == 0  # nothing is left to withdraw

    number, live = withdrawal.live_copy(spark, path)
    assert number == 1 and not (tmp_path / "kept" / "kept-a" / "doc_lines.parquet").exists()
    for name in withdrawal.KEPT_TABLES:
        assert rows(spark.read.parquet(f"{live}/{name}.parquet")) == rows(spark.read.parquet(f"{without}/{name}.parquet"))
    totals = document_frequency(term_counts(common.current_tokens(spark, without)))
    assert rows(spark.read.parquet(f"{live}/totals.parquet")) == rows(totals)
    for report, job in (("vectors", reports.bag_of_words), ("distribution", reports.prefix_distribution)):
        assert rows(spark.read.text(f"{live}/{report}")) == rows(job(spark, without).select("line"))
    removed = spark.read.parquet(f"{live}/removed.parquet").collect()
    assert sorted(r["doc"] for r in removed) == sorted(gone)
    for name, df in read.items():
        assert sum(r[name] for r in removed) == df.where(F.col("doc").isin(gone)).count()
