"""Scoring texts with a class-based n-gram model.

Frequent words get one of a few classes by exchange clustering: in each round
every word moves to the class under which the neighbours it has in the corpus are
most likely.  A text's probability is the product, over its words, of the
probability of the word's class after the two classes before it and of the word
within its class.  Words without a cluster share one class, which also holds
words never seen in training; the end of a text is a class of its own.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, settle, utf8, with_row_id

#: Clusters, beside the class of all other words and that of ends.
CLUSTERS = 32
#: The most frequent words, which exchange clustering gives classes.
CLUSTERED_WORDS = 1 << 15
#: The most frequent words, whose counts each task looks up by itself; counts of others come by a join.
NEAR_WORDS = 1 << 18
ROUNDS = 4
#: Weight of the shorter history when class transitions are smoothed.
BACKOFF = 20.0

END = b""  # no word is empty
_HELD_WORDS = 1 << 20


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the binary column ``_text``, with the end of each text counted as the word b""."""
    def work(batches: Iterator[pa.RecordBatch]):
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for data in batch["_text"].to_pylist():
                counts.update(data.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > _HELD_WORDS:
                yield {"word": list(counts), "n": list(counts.values())}
                counts.clear()
        yield {"word": list(counts), "n": list(counts.values())}

    return map_batches(texts, "word binary, n long", work).groupBy("word").agg(F.sum("n").alias("n"))


def word_stream(batch: pa.RecordBatch, index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a batch's words, each text between two ends, and where each text's first end stands.

    One more end comes first, so that each word has two places before it.
    Words that ``index`` lacks get its length as their number.
    """
    texts = [(END, *data.lower().split(), END) for data in batch["_text"].to_pylist()]
    starts = np.cumsum([1, *map(len, texts)])
    words = map(index.get, chain((END,), chain.from_iterable(texts)), repeat(len(index)))
    return np.fromiter(words, np.int32, starts[-1]), starts[:-1]


def neighbours(texts: DataFrame, words: list[bytes], classes: np.ndarray) -> np.ndarray:
    """For each word, how often each class stands before it and after it, over all texts.

    ``classes`` has the class of each word and, last, that of all others.  The
    result has one row for each word, as do the partial sums of each task.
    """
    width, block = 2 * (int(classes.max()) + 1), 256
    shared = texts.sparkSession.sparkContext.broadcast((words, classes))

    def work(batches: Iterator[pa.RecordBatch]):
        words, classes = shared.value
        index = dict(zip(words, range(len(words))))
        total = np.zeros((len(words) + 1) * width, np.int64)
        for batch in batches:
            stream, _ = word_stream(batch, index)
            around = classes[stream]
            for side, own, other in ((0, stream[1:], around[:-1]), (width // 2, stream[:-1], around[1:])):
                total += np.bincount(own * np.int64(width) + (other + side), minlength=len(total))
        for first in range(0, len(words) * width, block * width):
            part = total[first:first + block * width]
            if len(at := np.flatnonzero(part)):
                yield {"first": [first], "gaps": [np.diff(at, prepend=0).astype("<i4").tobytes()],
                       "n": [part[at].astype("<i8").tobytes()]}

    def add(key, parts):
        total = np.zeros(block * width, np.int64)
        for gaps, n in zip(parts["gaps"], parts["n"]):
            total[np.cumsum(np.frombuffer(gaps, "<i4"))] += np.frombuffer(n, "<i8")
        return parts[["first"]].head(1).assign(n=[total.tobytes()])

    parts = map_batches(texts, "first long, gaps binary, n binary", work, limit=4 << 20)
    sums = parts.groupBy("first").applyInPandas(add, "first long, n binary").toArrow().to_pandas()
    out = np.zeros(-(-len(words) // block) * block * width)
    for first, n in zip(sums["first"], sums["n"]):
        out[first:first + block * width] = np.frombuffer(n, "<i8")
    return out[:len(words) * width].reshape(len(words), width)


def exchange(beside: np.ndarray, classes: np.ndarray, clusters: int) -> np.ndarray:
    """Move each word to the cluster under which its neighbours are most likely.

    ``beside`` is the result of ``neighbours`` for ``classes``.  The gain of a
    cluster is the average mutual information that the word's neighbours have
    with it, the measure that exchange clustering raises.
    """
    half = beside.shape[1] // 2
    before, after = np.full((clusters, half), 0.1), np.full((clusters, half), 0.1)
    inside = classes < clusters
    np.add.at(before, classes[inside], beside[inside, :half])
    np.add.at(after, classes[inside], beside[inside, half:])
    gain = np.zeros((len(beside), clusters))
    for counts, own in ((before, beside[:, :half]), (after, beside[:, half:])):
        gain += own @ np.log(counts * counts.sum() / counts.sum(1, keepdims=True) / counts.sum(0)).T
    return np.where(inside, gain.argmax(1), classes).astype(np.int32)


def scored(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A value for each place from the third on, without the ends that texts start with."""
    return np.delete(stream, starts[1:] - 2)


def histories(classes: np.ndarray, size: int) -> np.ndarray:
    """From the third place on, the number of the triple of classes that ends there."""
    return (classes[:-2] * np.int64(size) + classes[1:-1]) * size + classes[2:]


def follow(texts: DataFrame, words: list[bytes], classes: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each two: ``size`` entries in each of three dimensions."""
    shared = texts.sparkSession.sparkContext.broadcast((words, classes))

    def work(batches: Iterator[pa.RecordBatch]):
        words, classes = shared.value
        index, total = dict(zip(words, range(len(words)))), np.zeros(size ** 3, np.int64)
        for batch in batches:
            stream, starts = word_stream(batch, index)
            total += np.bincount(scored(histories(classes[stream], size), starts), minlength=len(total))
        yield {"history": np.flatnonzero(total), "n": total[total > 0]}

    rows = map_batches(texts, "history int, n long", work).groupBy("history").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    out = np.zeros(size ** 3)
    out[rows["history"]] = rows["n"]
    return out.reshape((size,) * 3)


@dataclass
class ClassModel:
    """A trained model.  The arrays have an entry for each of ``words``; all logarithms are to base 10."""

    words: list[bytes]
    counts: np.ndarray
    classes: np.ndarray
    emission: np.ndarray
    transition: np.ndarray  # by the number of a triple of classes
    tokens: int
    vocabulary: int
    discount: float
    other_tokens: int  # of words without a cluster
    unseen: float  # emission of a word never seen
    all_counts: DataFrame


def train(texts: DataFrame, clusters: int = CLUSTERS, clustered_words: int = CLUSTERED_WORDS,
          near_words: int = NEAR_WORDS, rounds: int = ROUNDS) -> ClassModel:
    """Learn a model from all rows of the binary column ``_text``.

    An empty table gives a model that knows no word.
    """
    counts = settle(count_words(texts))
    sizes = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"),
                       F.count_if(F.col("n") == 2).alias("twice")).first()
    tokens = sizes["tokens"] or 0
    # Words from the least count on that at most near_words words have; no task needs to sort them.
    frequent = counts.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).count().toArrow().to_pandas().sort_values("n", ascending=False)
    enough = frequent["n"][frequent["count"].cumsum() <= near_words]
    near = counts.where((F.col("word") != END) & (F.col("n") >= int(enough.min()))).toArrow() if len(enough) else None
    ends = (counts.where(F.col("word") == END).first() or {"n": 0})["n"]
    ranked = sorted(zip(near["n"].to_pylist(), near["word"].to_pylist()), key=lambda x: (-x[0], x[1])) if near else []
    words, n = [END, *(w for _, w in ranked)], np.array([ends, *(c for c, _ in ranked)], np.int64)
    del near, ranked

    # At first the most frequent words have clusters of their own, so that neighbours tell words apart.
    other, end, top = clusters, clusters + 1, words[:clustered_words + 1]
    classes = np.append(np.minimum(np.arange(-1, len(top) - 1), clusters - 1), other).astype(np.int32)
    classes[0] = end
    for _ in range(rounds):
        classes = np.append(exchange(neighbours(texts, top, classes), classes[:-1], clusters), other).astype(np.int32)

    size = clusters + 2
    seen = follow(texts, top, classes, size)
    one = (seen.sum((0, 1)) + 1) / (seen.sum() + size)
    two = (seen.sum(0) + BACKOFF * one) / (seen.sum((0, 2))[:, None] + BACKOFF)
    three = (seen + BACKOFF * two) / (seen.sum(2)[:, :, None] + BACKOFF)

    of_word = np.full(len(words), other, np.int32)
    of_word[:len(top)] = classes[:-1]
    in_class = np.bincount(of_word, n, size)
    other_tokens = int(tokens - n[of_word != other].sum())
    other_words = sizes["words"] - int((of_word != other).sum())
    discount = min(0.9, max(0.1, sizes["once"] / max(1, sizes["once"] + 2 * sizes["twice"])))
    taken = np.where(of_word == other, discount, 0)
    in_class[other] = other_tokens
    emission = np.log10(np.maximum(n - taken, 1e-9) / np.maximum(in_class[of_word], 1))
    emission[0] = 0
    unseen = float(np.log10(discount * other_words / other_tokens)) if other_tokens else 0.0
    return ClassModel(words, n, of_word, emission, np.log10(three).ravel(), tokens, sizes["words"], discount,
                      other_tokens, unseen, counts)


def score(df: DataFrame, model: ClassModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every row's whole text; null counts as empty, and an empty text is its end alone.

    Returns the ``keep`` columns and n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams) and score, both log10
    probabilities of the text.  Each input row gives one row, repeated ones too.
    """
    size = round(len(model.transition) ** (1 / 3))
    shared = df.sparkSession.sparkContext.broadcast(
        (model.words, np.append(model.classes, size - 2), np.append(model.emission, 0), model.transition,
         np.append(np.log10((model.counts + 1) / (model.tokens + model.vocabulary + 1)), 0), model.counts[0] > 0))

    def work(batches: Iterator[pa.RecordBatch]):
        words, classes, emission, transition, base, ends_seen = shared.value
        index = dict(zip(words, range(len(words))))
        for batch in batches:
            stream, starts = word_stream(batch, index)
            at = scored(stream[2:], starts)
            first = starts - 1 - np.arange(len(starts))
            sums = [np.add.reduceat(x, first) for x in (
                np.ones(len(at), np.int64), (at < len(words)).astype(np.int64) - ((at == 0) & (not ends_seen)), base[at],
                emission[at] + transition[scored(histories(classes[stream], size), starts)])]
            rows = batch["_row"].to_pylist()
            # a text's sums travel under a word that no text has, its other words under themselves
            yield {"_row": rows, "_word": [b" %d" % r for r in rows], "_n": [0] * len(rows)} | {
                c: batch[c] for c in keep} | dict(zip(("n_tokens", "n_known", "base_score", "score"), sums))
            far = [(row, word, n) for row, data in zip(rows, batch["_text"].to_pylist())
                   for word, n in Counter(w for w in data.lower().split() if w not in index).items()]
            nothing = [None] * len(far)
            for some in range(0, len(far), 100_000):
                row, word, n = zip(*far[some:some + 100_000])
                yield dict.fromkeys((*keep, "n_tokens", "n_known", "base_score", "score"), nothing[:len(row)]) | {
                    "_row": row, "_word": word, "_n": n}

    source = with_row_id(df.select(*keep, utf8(text).alias("_text")), "_row")
    kept = [f"`{c}` {t}" for c, t in source.dtypes if c in keep]
    parts = map_batches(source, ", ".join([*kept, "_row long, _word binary, _n int, n_tokens long, n_known long, "
                                           "base_score double, score double"]), work)
    count, known = F.col("n"), F.col("n").isNotNull()
    emitted = F.when(known, F.log10((count - model.discount) / F.lit(max(model.other_tokens, 1)))).otherwise(model.unseen)
    base = F.log10((F.coalesce(count, F.lit(0)) + 1) / F.lit(model.tokens + model.vocabulary + 1))
    far_counts = model.all_counts.withColumnRenamed("word", "_word")
    return (parts.join(far_counts, "_word", "left")
            .groupBy("_row").agg(
                *(F.max(c).alias(c) for c in keep), F.sum("n_tokens").alias("n_tokens"),
                (F.sum("n_known") + F.sum(F.when(known, F.col("_n")).otherwise(0))).alias("n_known"),
                F.lit(model.tokens).cast("long").alias("train_tokens"),
                (F.sum("base_score") + F.sum(F.col("_n") * base)).alias("base_score"),
                (F.sum("score") + F.sum(F.col("_n") * emitted)).alias("score"))
            .drop("_row"))


def score_held_out(df: DataFrame, held_out: Column, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Learn from the rows that ``held_out`` doesn't mark, then score all; adds ``held_out`` after the id."""
    marked = df.select(id_column, text, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return score(marked, train(marked.where(~F.col("held_out")).select(utf8(text).alias("_text"))), text,
                 (id_column, "held_out"))
