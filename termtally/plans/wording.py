"""Jobs that show how counted terms are written and used: contexts, pieces of longer words, misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.functions.text import TOKEN_PATTERN, line_text, starts_with, token_array
from termtally.operators.corpus import in_blocks
from termtally.operators.counts import term_counts
from termtally.plans.common import current_corpus, current_tokens
from termtally.session import ensure_checkpoint_dir
from termtally.vocabulary import validate_prefix

# A written word: Unicode letters, marks and decimal digits, with single apostrophes inside.
# The possessive quantifiers keep the matcher from recursing on very long words.
WRITTEN_WORD = r"[\p{L}\p{M}\p{Nd}]++(?:['’][\p{L}\p{M}\p{Nd}]++)*+"


def concordance(spark: SparkSession, tables_dir: str, prefix: str = "ex", width: int = 5) -> DataFrame:
    """(doc, pos, line_no, term, before, after): each token that starts with ``prefix`` among its neighbours.

    ``pos`` counts a document's tokens from 1 over all its lines; ``before``
    and ``after`` hold up to ``width`` tokens, in text order, across line breaks.
    """
    return keywords_in_context(current_corpus(spark, tables_dir, blocks=True), prefix, width)


def keywords_in_context(corpus: DataFrame, prefix: str, width: int) -> DataFrame:
    """``concordance`` of (doc, line_no, text) lines.

    Each of the ``width`` lines with tokens before and after a line has at least
    one, so they hold all neighbours.  They are looked up inside a block of lines;
    for tokens near its edge, the neighbouring blocks' outer tokens are added, of
    which there are few.  So a document of any size spreads over many tasks, and
    the text is read once.
    """
    prefix = validate_prefix(prefix)
    ensure_checkpoint_dir(corpus.sparkSession)
    first = lambda words: F.slice(words, 1, width)
    last = lambda words: F.slice(words, F.greatest(F.size(words) - width + 1, F.lit(1)), width)

    def neighbours(group: list[str], order: str, heads: Column, tails: Column) -> tuple[Column, Column]:
        rows = Window.partitionBy(*group).orderBy(order)
        return (last(F.flatten(F.collect_list(tails).over(rows.rowsBetween(-max(width, 1), -1)))),
                first(F.flatten(F.collect_list(heads).over(rows.rowsBetween(1, max(width, 1))))))

    toks, in_block = F.col("toks"), Window.partitionBy("doc", "_block").orderBy("line_no")
    lines = in_blocks(corpus).select("doc", "_block", "line_no", token_array("text").alias("toks")).where(F.size("toks") > 0)
    left, right = neighbours(["doc", "_block"], "line_no", first(toks), last(toks))
    before = F.sum(F.size("toks")).over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    placed = lines.select("*", left.alias("left"), right.alias("right"), F.coalesce(before, F.lit(0)).alias("start"),
                          F.lead("line_no").over(in_block).isNull().alias("ends"))
    hits = F.filter(F.transform("toks", lambda t, i: F.when(starts_with(t, prefix), F.struct(
        t.alias("term"), i.alias("i"), last(F.concat("left", F.slice("toks", F.greatest(i - width + 1, F.lit(1)), F.least(i, F.lit(width))))).alias("before"),
        first(F.concat(F.slice("toks", i + 2, F.lit(width)), "right")).alias("after")))), lambda hit: hit.isNotNull())
    kept = placed.where(F.exists("toks", lambda t: starts_with(t, prefix)) | (F.col("start") == 0) | F.col("ends")).select(
        "doc", "_block", "line_no", "start", hits.alias("hits"),
        F.when(F.col("start") == 0, first(F.concat("toks", "right"))).alias("head"),
        F.when(F.col("ends"), last(F.concat("left", last(toks)))).alias("tail"),
        F.when(F.col("ends"), F.col("start") + F.size("toks")).alias("n")).checkpoint()
    blocks = kept.groupBy("doc", "_block").agg(*[F.max(c).alias(c) for c in ("head", "tail", "n")])
    left, right = neighbours(["doc"], "_block", F.col("head"), F.col("tail"))
    earlier = F.sum("n").over(Window.partitionBy("doc").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    around = blocks.select("doc", "_block", F.coalesce(earlier, F.lit(0)).alias("earlier"), left.alias("left"), right.alias("right"))
    return kept.select("doc", "_block", "line_no", "start", F.explode("hits").alias("hit")).join(around, ["doc", "_block"]).select(
        "doc", (F.col("earlier") + F.col("start") + F.col("hit.i") + 1).alias("pos"), "line_no", "hit.term",
        last(F.concat("left", "hit.before")).alias("before"), first(F.concat("hit.after", "right")).alias("after"))


def fragmented_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, cnt, fragment_cnt, word, word_cnt): terms that are counted as pieces of longer written words.

    An accented letter or an apostrophe splits a written word into several
    tokens.  ``word`` is the written word that most pieces of the term come
    from.  Terms that always stand for whole words have no row.
    """
    words = current_corpus(spark, tables_dir).select(
        F.explode(F.regexp_extract_all(line_text("text"), F.lit(WRITTEN_WORD), 0)).alias("word"))
    # Equal words are counted before they are split, so the second pattern runs once for each.
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    pieces = counted.select("word", "n", F.explode(F.regexp_extract_all("word", F.lit(TOKEN_PATTERN), 0)).alias("raw")) \
        .select(F.lower("raw").alias("term"), F.when(F.col("raw") != F.col("word"), F.col("word")).alias("word"), "n")
    per_word = pieces.groupBy("term", "word").agg(F.sum("n").alias("n"))
    of_word = F.when(F.col("word").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("word").alias("word")))
    return per_word.groupBy("term").agg(
        F.sum("n").alias("cnt"), F.sum(F.when(F.col("word").isNotNull(), F.col("n"))).alias("fragment_cnt"),
        F.min(of_word).alias("best")).where(F.col("best").isNotNull()).select(
            "term", "cnt", "fragment_cnt", F.col("best.word").alias("word"), (-F.col("best.n")).alias("word_cnt"))


def spelling_corrections(spark: SparkSession, tables_dir: str, ratio: int = 100, min_length: int = 5) -> DataFrame:
    """(term, cnt, correction, correction_cnt): rare terms one edit away from a term at least ``ratio`` times as frequent.

    See ``one_edit_corrections``.
    """
    return one_edit_corrections(term_counts(current_tokens(spark, tables_dir), keys=()), ratio, min_length)


def _is_one_edit(a: str, b: str) -> Column:
    """Whether inserting, removing or replacing a letter of ``a``, or swapping two neighbours, gives ``b``."""
    length, distance = F.length(a), F.levenshtein(F.col(a), F.col(b), 2)
    swapped = F.exists(F.sequence(F.lit(1), length - 1), lambda i: F.concat(
        F.substring(F.col(a), F.lit(1), i - 1), F.substring(F.col(a), i + 1, F.lit(1)), F.substring(F.col(a), i, F.lit(1)),
        F.substring(F.col(a), i + 2, length)) == F.col(b))
    return (distance == 1) | ((distance == 2) & (length == F.length(b)) & swapped)


def one_edit_corrections(totals: DataFrame, ratio: int = 100, min_length: int = 5) -> DataFrame:
    """Corrections among (term, cnt) totals; terms of at least ``min_length`` letters a-z take part.

    Two terms one edit apart have a spelling in common once each is left whole
    or loses one letter.  Terms are joined on hashes of these spellings, which
    few terms share, and then compared.  Only terms that occur ``ratio`` times
    can correct another.
    """
    terms = totals.where(F.col("term").rlike(f"^[a-z]{{{min_length},}}$")).select("term", "cnt")
    without_one = F.transform(F.sequence(F.lit(1), F.length("term")), lambda i: F.xxhash64(F.concat(
        F.substring(F.col("term"), F.lit(1), i - 1), F.substring(F.col("term"), i + 1, F.length("term")))))
    keyed = terms.select("term", "cnt", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("term")), without_one))).alias("key"))
    frequent = keyed.where(F.col("cnt") >= ratio).select(F.col("term").alias("correction"), F.col("cnt").alias("correction_cnt"), "key")
    near = keyed.join(frequent, "key").where((F.col("correction_cnt") >= F.col("cnt") * ratio) & _is_one_edit("term", "correction"))
    best = F.min(F.struct((-F.col("correction_cnt")).alias("n"), F.col("correction").alias("word"))).alias("best")
    return near.groupBy("term", "cnt").agg(best).select(
        "term", "cnt", F.col("best.word").alias("correction"), (-F.col("best.n")).alias("correction_cnt"))
