"""Operators on small frames built here: laws, odd rows and argument checks."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.functions.text import normalized_text
from termtally.operators.corpus import current_lines
from termtally.operators.counts import counts_with_total, term_counts
from termtally.operators.ranking import global_row_number, by_count
from termtally.operators.tokens import filter_prefix, tokenize
from termtally.operators.vectors import count_vectors, zero_fill
from termtally.vocabulary import DEFAULT_VOCABULARY, validate_prefix, validate_vocabulary

LINES = "doc string, version int, line_no bigint, text string"


def python_tokens(text):
    return [t.lower() for t in re.findall("[A-Za-z0-9]+", text or "")]


def test_default_vocabulary_fingerprint():
    import hashlib

    digest = hashlib.sha256(" ".join(DEFAULT_VOCABULARY).encode()).hexdigest()
    assert digest == "732c5590abfd2bbb52b4aa371db76a0b4b1609c7b56bc8e6a56a09a444f6be17"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9 _-'\t\r.éİK😀x")), max_size=30), min_size=1,
                max_size=8))
def test_tokens_match_a_plain_regex(spark, texts):
    rows = [("d", 1, i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, LINES)
    got = [(r.line_no, r.token_pos, r.term) for r in tokenize(df).orderBy("line_no", "token_pos").collect()]
    want = [(i + 1, j + 1, tok) for i, t in enumerate(texts) for j, tok in enumerate(python_tokens(t))]
    assert got == want
    normal = df.select("line_no", normalized_text("text").alias("n"), F.length("text").alias("len"))
    for r in normal.collect():
        assert len(r.n) == r.len and set(r.n) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ")
        assert [t for t in r.n.split(" ") if t] == python_tokens(texts[r.line_no - 1])


def test_copies_and_old_versions_are_dropped(spark):
    rows = [("a", 1, 1, "the the"), ("a", 2, 1, "the"), ("a", 2, 1, "the"), ("a", 2, 2, None),
            ("b", 1, 1, "to be"), ("b", 1, 1, "to be")]
    cur = current_lines(spark.createDataFrame(rows, LINES))
    assert sorted((r.doc, r.version, r.line_no) for r in cur.collect()) == [("a", 2, 1), ("a", 2, 2), ("b", 1, 1)]


def test_split_lines_do_not_change_counts(spark):
    one = spark.createDataFrame([("d", 1, 1, "the cat and the hat")], LINES)
    many = spark.createDataFrame([("d", 1, 1, "the cat"), ("d", 1, 5, "and"), ("d", 1, 9, "the hat")], LINES)
    a = sorted(map(tuple, term_counts(tokenize(one)).collect()))
    b = sorted(map(tuple, term_counts(tokenize(many)).collect()))
    assert a == b


def test_global_rank_matches_a_sort(spark):
    data = [(f"t{i % 37}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(data, "term string, cnt bigint").dropDuplicates(["term"])
    got = sorted((r.rank, r.term) for r in global_row_number(df, by_count(), partitions=5).collect())
    want = sorted(df.collect(), key=lambda r: (-r.cnt, r.term))
    assert [t for _, t in got] == [r.term for r in want]
    assert [r for r, _ in got] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("words", [[], ["the", "the"], ["The"], ["a b"]])
def test_bad_vocabularies_raise(words):
    with pytest.raises(ValueError):
        validate_vocabulary(words)


@pytest.mark.parametrize("prefix", ["Ex", "e-", " ex"])
def test_bad_prefixes_raise(prefix):
    with pytest.raises(ValueError):
        validate_prefix(prefix)


def test_empty_prefix_keeps_every_token(spark):
    df = spark.createDataFrame([("d", 1, 1, "a bb ccc")], LINES)
    assert filter_prefix(tokenize(df), "").count() == 3


def test_broadcast_hint_only_under_the_row_bound(spark):
    from termtally.operators.joins import bounded_broadcast

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")

    def plan(right):
        joined = big.join(right, "k")
        return joined, joined._jdf.queryExecution().optimizedPlan().toString()

    joined, text = plan(bounded_broadcast(small, max_rows=5))
    assert "broadcast" in text.lower() and joined.count() == 5
    joined, text = plan(bounded_broadcast(small, max_rows=4))
    assert "broadcast" not in text.lower() and joined.count() == 5
