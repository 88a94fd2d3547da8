"""Jobs without reference SQL: estimates against exact answers, sinks and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from termtally.operators.counts import term_counts
from termtally.plans import approx, common, counts, reports
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def test_distinct_term_estimates_within_five_percent(spark, tables):
    tokens = common.current_tokens(spark, tables, keep=("doc", "source"))
    exact = {r.source: r.n for r in tokens.groupBy("source").agg(F.count_distinct("term").alias("n")).collect()}
    total = tokens.select(F.count_distinct("term")).first()[0]
    for r in approx.approx_distinct_terms(spark, tables).collect():
        truth = total if r.is_total else exact[r.source]
        assert abs(r.est_terms - truth) <= 0.05 * truth


def test_heavy_hitters(spark, tables):
    totals = counts.corpus_totals(spark, tables)
    n = totals.select(F.sum("cnt")).first()[0]
    truth = {r.term: r.cnt for r in totals.collect()}
    got = {r.term: r.est_cnt for r in approx.approx_top_terms(spark, tables).collect()}
    assert {t for t, c in truth.items() if c >= 0.001 * n} <= set(got)
    assert all(truth[t] >= 0.0005 * n and abs(c - truth[t]) <= 0.0005 * n for t, c in got.items())


def test_length_quantiles_are_members_within_rank_error(spark, tables):
    per_doc = term_counts(common.current_tokens(spark, tables)).groupBy("doc").agg(F.sum("cnt").alias("len"))
    lengths = sorted(r.len for r in per_doc.collect())
    n = len(lengths)
    for r in approx.approx_doc_length_quantiles(spark, tables).where("is_total").collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.q]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_report_plans_stay_in_the_jvm(spark):
    for job in (reports.bag_of_words, reports.prefix_distribution):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "Generate" in plan
