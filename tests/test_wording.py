"""Contexts, pieces of words and misspellings on small made-up texts."""

import random
import string

from pyspark.sql import functions as F

from termtally.plans import wording


def test_contexts_cross_short_and_empty_lines(spark):
    dice = random.Random(5)
    lines = [("d", n, " ".join(dice.choice(["a", "b", "exit", "Ex", "next"]) for _ in range(dice.choice([0, 0, 1, 2, 12]))))
             for n in range(1, 200)] + [("e", 5000, "exam"), ("e", 9000, None), ("f", 1, "")]
    corpus = spark.createDataFrame(lines, "doc string, line_no bigint, text string")
    truth = []
    for doc in "def":
        toks = [(n, t.lower()) for d, n, text in lines if d == doc for t in (text or "").split()]
        words = [t for _, t in toks]
        truth += [(doc, i + 1, n, t, words[max(0, i - 5):i], words[i + 1:i + 6]) for i, (n, t) in enumerate(toks) if t.startswith("ex")]
    found = [tuple(r) for r in wording.keywords_in_context(corpus, "ex", 5).collect()]
    assert sorted(found) == sorted(truth)


def test_contexts_cross_blocks_and_read_the_text_once(spark):
    # Made-up lines, some of whose numbers lie in blocks with a single word.
    lines = [("d", n, text) for n, text in [(1, "exit a b"), (4095, "c"), (4096, "Exam"), (9000, "d e"), (20000, "f"), (20001, "next exit"), (50000, "g h i j k l")]]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "doc string, line_no bigint, text string"
    corpus = spark.createDataFrame(lines, schema).mapInArrow(counted, schema)
    found = {r["pos"]: (r["line_no"], r["term"], "".join(r["before"]), "".join(r["after"])) for r in wording.keywords_in_context(corpus, "ex", 3).collect()}
    assert found == {1: (1, "exit", "", "abc"), 5: (4096, "exam", "abc", "def"), 10: (20001, "exit", "efnext", "ghi")}
    assert read.value == len(lines)


def test_corrections_match_all_edits(spark):
    # Made-up words over few letters, so that many lie one edit apart.
    dice = random.Random(6)
    words = {"".join(dice.choice("ab") for _ in range(dice.randint(4, 8))) for _ in range(300)} | {"house", "huose", "housse", "hous", "ho1se"}
    totals = {w: dice.choice([1, 2, 3, 150, 250, 900]) for w in sorted(words)} | {"house": 1000, "huose": 3, "housse": 10, "hous": 1, "ho1se": 1}

    def edits(w):
        for i in range(len(w) + 1):
            yield from (w[:i] + c + w[i:] for c in string.ascii_lowercase)
            if i < len(w):
                yield w[:i] + w[i + 1:]
                yield from (w[:i] + c + w[i + 1:] for c in string.ascii_lowercase)
            if i + 1 < len(w):
                yield w[:i] + w[i + 1] + w[i] + w[i + 2:]

    part = {w: n for w, n in totals.items() if len(w) >= 5 and w.isalpha()}
    truth = {}
    for w, n in part.items():
        better = [(-part[e], e) for e in set(edits(w)) - {w} if part.get(e, 0) >= 100 * n]
        if better:
            truth[w] = (n, min(better)[1], -min(better)[0])
    found = wording.one_edit_corrections(spark.createDataFrame(list(totals.items()), "term string, cnt bigint")).collect()
    assert {r["term"]: tuple(r)[1:] for r in found} == truth
    assert truth["huose"][1] == truth["housse"][1] == "house" and len(truth) > 50


def test_written_words(spark):
    text = "don't 'quoted' exposé well-known snake_case it''s Expose\u0301 l’été"
    words = spark.createDataFrame([(text,)], "text string").select(
        F.regexp_extract_all("text", F.lit(wording.WRITTEN_WORD), 0)).first()[0]
    assert words == ["don't", "quoted", "exposé", "well", "known", "snake", "case", "it", "s", "Expose\u0301", "l’été"]
    long = spark.createDataFrame([("a'" * 300_000 + "b",)], "text string")  # no recursion in the matcher
    assert long.select(F.size(F.regexp_extract_all("text", F.lit(wording.WRITTEN_WORD), 0))).first()[0] == 1
