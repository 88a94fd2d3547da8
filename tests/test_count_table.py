"""Merging fresh counts into a count table on disk."""

import os

import pytest
from termtally.plans import timeline
from tests.helpers import data_dir

COUNTS = "doc string, version int, term string, cnt bigint"


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_cutoffs_are_utc_in_every_session_time_zone(spark):
    tables, zone = data_dir("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    found = []
    for name in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", name)
        found.append(sorted(map(tuple, timeline.corpus_as_of(spark, tables).collect())))
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
