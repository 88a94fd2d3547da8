"""Operators on vectors, labels, pages and conversations, and the pipeline.  All rows are made up for these tests."""

import json
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from termtally.llm import page_text, tool_calls, toxicity, vector_graph
from termtally.llm.frames import settle


def test_vector_links_equal_brute_force(spark):
    dice = np.random.default_rng(1)
    near = lambda n, spread: dice.normal(size=16) + dice.normal(size=(n, 16)) * spread
    middle, aside = np.linalg.qr(dice.normal(size=(16, 2)))[0].T
    tight = [middle + side * 0.19 * aside + dice.normal(size=(100, 16)) * 0.01 for side in (-1, 1)]  # cosine 0.93 between the groups
    vectors = [*dice.normal(size=(600, 16)), *near(300, 0.2), *near(80, 0.3), *([[1.0] * 16] * 40), *tight[0], *tight[1]]
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf")] * 16]
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(vectors)] + [(2000 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node long")
    found = {r["vec_id"]: r for r in vector_graph.near_duplicate_vectors(settle(df)).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert links[-200:-100, -100:].all()
    assert [found[i]["n_links"] for i in range(len(vectors))] == (links.sum(1) - 1).tolist()
    label = vector_graph.merge(np.arange(len(vectors)), *np.nonzero(links))
    assert [found[i]["component_id"] for i in range(len(vectors))] == label.tolist()
    assert all((found[2000 + i]["n_links"], found[2000 + i]["component_id"], found[2000 + i]["kept"]) == (0, 2000 + i, True) for i in range(len(odd)))
    assert vector_graph.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def labelled(n, seed=2):
    """Texts of invented words, of which the toxic ones hold one of two marker words."""
    dice = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 5 == 0
        text = [f"w{dice.randrange(3000)}" for _ in range(40)]
        if toxic:
            text[dice.randrange(40)] = dice.choice(["Markerone,", "markertwo"])
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rows = labelled(1000)
    docs = settle(spark.createDataFrame([r[:2] for r in rows] + [(2000, None), (2001, ""), (2001, "")], "doc_id long, text string"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(2000, None), (None, 1), (5, 1)], "doc_id long, toxic int")
    found = toxicity.score_held_out(docs, labels, F.col("doc_id") % 4 == 0).collect()
    assert len(found) == 1003
    truth = {r[0]: r[2] for r in rows}
    assert all(r["predicted"] == truth.get(r["doc_id"], 0) for r in found)
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == r["predicted"] for r in found)
    nothing = toxicity.score_held_out(docs, labels.where("false"), F.col("doc_id") == 0).collect()
    assert len(nothing) == 1003 and {r["predicted"] for r in nothing} == {0}


def test_block_max_search_equals_comparing_all():
    dice, names = random.Random(3), [b"t%d" % i for i in range(30)]
    model = toxicity.Neighbours({t: dice.uniform(1, 3) for t in names})
    examples = {tuple(sorted({dice.choice(names): dice.randint(1, 4) for _ in range(dice.randint(1, 6))}.items())): (1, 0, i) for i in range(700)}
    model.build(examples)
    vectors = [model.vector(dict(x)) for x in sorted(examples)]
    for _ in range(50):
        query = {dice.choice(names): dice.randint(1, 3) for _ in range(5)}
        own = model.vector(query)
        cosines = sorted((round(sum(w * v.get(t, 0) for t, w in own.items()), 9) for v in vectors), reverse=True)
        assert model.search(query, 15)[1].round(9).tolist() == cosines[:15]


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var x = "</p>";</script></head><body>
<div id="cookie-notice"><p>This site uses cookies, and this notice about them is a rather long line of text.</p></div>
<header><h2>The site</h2></header><nav><ul><li><a href="/a">Start</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="sidebar"><p>Popular articles of this week, listed here in a box beside the text.</p></div>
<{0}><h1>A title</h1><p>First &amp; foremost, a paragraph   with <a href="/c">a link</a><br>and a second line that is long enough.
<p>Be.</p><div class="ad">Buy now!</div><!-- <p>no</p> --><p>5 &lt; 6 &eacute;</p></{0}>
<section class="comments"><article><p>A reader says that this is a very good article and goes on about it at length.</p></article></section>
<form><label>Mail</label><input name=x><button>Send</button></form><footer>All rights reserved</footer></body></html>"""


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_of_a_page(element):
    assert page_text.main_text(PAGE.format(element)).split("\n\n") == [
        "A title", "First & foremost, a paragraph with a link and a second line that is long enough.", "Be.", "5 < 6 é"]


STORY = "<p>" + "A sentence of the story, with many words in it. " * 4 + "</p>"
AROUND = ('<nav><a href="x">Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>{}<div class="related"><p>'
          "Other things that you may like to read, one after another, on and on</p></div><footer>Rights</footer>")


@pytest.mark.parametrize("body", [
    '<div class="content has-sidebar">{0}<div class="sidebar">A menu at the side</div></div>',
    '<article class="post comments-open">{0}<div class="comments"><p>' + "I do not agree at all. " * 30 + "</p></div></article>",
    '<div>{0}</div><article><a href="y">Another</a> tale, told in few words</article>',
    '<form id="page">{0}</form>',
])
def test_names_do_not_outweigh_the_text(body):
    text = page_text.main_text(AROUND.format(body.format(STORY * 3)))
    assert text == "\n\n".join([STORY[3:-5]] * 3)


@pytest.mark.parametrize("broken", ["<a ", "<a \"", "<script ", "<!", "<div>"])
def test_broken_markup_takes_no_longer(broken):
    start = time.monotonic()
    page_text.main_text(broken * (1_000_000 // len(broken)))
    assert time.monotonic() - start < 30


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (4, "<nav>only a menu</nav>"), (5, "<p>" + "word " * 100_000), (6, "plain\ntext")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"), keep=("page_id",)).collect()
    assert [(r["page_id"], r["n_chars"]) for r in found] == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 0), (5, 499_999), (6, 10)]


TOOLS = {"add": {"properties": {"a": {"type": "number"}, "b": {"type": "integer"}}, "required": ["a"], "additionalProperties": False}}


def test_tool_calls(spark):
    calls = [(1, "x", 1, "add", '{"b": 2, "a": 1.50}', None), (1, "y", 3, "add", '{"a": "1", "c": 1}', "x"), (1, "z", 5, "other", "{}", "y"),
             (1, "x", 7, "add", "{}", None), (2, "x", 1, "add", '{"b": 1', "gone"), (3, "p", 1, "add", '{"a": 1}', "q"),
             (3, "q", 2, "add", '{"a": 1}', "p"), (4, None, 1, "add", None, None), (None, "x", None, None, None, None)]
    calls += [(9, f"c{i}", i, "add", '{"a": 1}', f"c{i - 1}") for i in range(70)]
    results = [(1, "x", 2, "three"), (1, "x", 4, "again"), (1, "y", 2, "early"), (5, "x", 1, "lost"), (4, None, 2, None)]
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conversation long, call_id string, position long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conversation long, call_id string, position long, content string"), TOOLS).collect()
    rows = {(r["conversation"], r["call_id"], r["status"]): r for r in found}
    assert len(rows) == len(found) == 70 + 8 + 2
    first = rows[1, "x", "linked"]
    assert (first["message"], first["errors"], first["n_calls"], first["n_results"]) == (
        '{"arguments":{"a":1.5,"b":2},"id":"x","name":"add","result":"three"}', [], 2, 2)
    assert rows[1, "y", "early"]["errors"] == ["type of a", "unknown c"]
    assert rows[1, "z", "unanswered"]["errors"] == ["unknown tool"]
    assert rows[2, "x", "unanswered"]["errors"] == ["arguments are no JSON object"] and json.loads(rows[2, "x", "unanswered"]["message"])["arguments"] is None
    assert [rows[1, i, s]["depth"] for i, s in (("x", "linked"), ("y", "early"), ("z", "unanswered"))] == [0, 1, 2]
    assert rows[3, "p", "unanswered"]["depth"] is None and rows[5, "x", "orphan"]["depth"] is None
    assert all(rows[9, f"c{i}", "unanswered"]["depth"] == i for i in range(70))


@pytest.mark.parametrize("arguments, errors", [
    ({"unit": "km", "route": {"stops": [{"x": 1}, {"x": 2.5, "y": None}]}}, []),
    ({"unit": "mile"}, ["value of unit"]), ({"unit": None}, ["type of unit"]),
    ({"route": {"stops": [{"x": "1"}, 5], "via": 1}}, ["type of route.stops[]", "type of route.stops[].x", "unknown route.via"]),
    ({"route": {}}, ["missing route.stops"]), ({"route": [1]}, ["type of route"]), ({"level": 2}, []), ({"level": 4}, ["value of level"])])
def test_nested_arguments(spark, arguments, errors):
    stop = {"type": "object", "properties": {"x": {"type": "number"}}}
    route = {"type": "object", "properties": {"stops": {"type": "array", "items": stop}}, "required": ["stops"], "additionalProperties": False}
    tools = {"plan": {"properties": {"unit": {"type": "string", "enum": ["km", "m"]}, "route": route, "level": {"enum": [1, 2, "high"]}}}}
    calls = spark.createDataFrame([("plan", json.dumps(arguments))], "name string, arguments string")
    assert calls.select(tool_calls.argument_errors(F.col("name"), F.col("arguments"), tools)).first()[0] == errors
