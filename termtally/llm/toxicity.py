"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over the terms that
tell toxic examples from others.  Each task searches an inverted index whose
posting lists are cut into blocks with the largest weight of each: a block is
read only if those weights leave it a chance to hold one of the nearest.  The
examples found vote, weighted by their cosine, and the votes are turned into
probabilities that hold on the examples themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, settle, utf8

#: Labelled texts to learn from at most, chosen by a hash of their ids.  All texts are scored.
MAX_EXAMPLES = 20_000
#: Terms to compare by at most, and the chi-squared statistic (one degree of freedom) each must reach.
MAX_TERMS, MIN_CHI2 = 5_000, 40.0
NEAREST = 15
BLOCK = 64
#: Weight of the overall share of toxic examples among the votes.
PRIOR_WEIGHT = 0.5

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(data: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of other scripts' bytes, with A-Z in lower case."""
    return data.translate(_LETTERS).split()


@dataclass
class Neighbours:
    """Labelled examples with equal vectors count as one entry, which knows how many of them are toxic."""

    weights: dict[bytes, float]  # inverse document frequency of each term
    share: float = 0.0  # toxic examples among all, and among those without any term
    share_without: float = 0.0
    size: np.ndarray = field(default_factory=lambda: np.zeros(0))
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: list = field(default_factory=list)  # one example of each entry
    postings: dict = field(default_factory=dict)  # term: entries, weights, where each block starts, blocks, their maxima
    slope: float = 1.0
    shift: float = 0.0

    def vector(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        raw = {t: (1 + np.log(n)) * self.weights[t] for t, n in counts.items()}
        length = sum(w * w for w in raw.values()) ** 0.5
        return {t: w / length for t, w in raw.items()}

    def build(self, examples: dict[tuple, tuple[int, int, int]]) -> None:
        """``examples``: term counts (sorted pairs) to number of examples, toxic ones and an id."""
        order = sorted(examples)  # entries with the same terms fall into the same blocks
        self.size, self.toxic = (np.array([examples[x][i] for x in order], float) for i in (0, 1))
        self.ids = [examples[x][2] for x in order]
        lists = defaultdict(list)
        for entry, counts in enumerate(order):
            for term, weight in self.vector(dict(counts)).items():
                lists[term].append((entry, weight))
        for term, posting in lists.items():
            entries, weights = np.array([e for e, _ in posting]), np.array([w for _, w in posting])
            blocks, starts = np.unique(entries // BLOCK, return_index=True)
            self.postings[term] = entries, weights, dict(zip(blocks.tolist(), zip(starts, [*starts[1:], len(entries)]))), \
                blocks, np.maximum.reduceat(weights, starts)

    def search(self, counts: dict[bytes, int], k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of the largest cosine and these; of equal ones the first.  Those at zero don't count."""
        query = [(w, *self.postings[t]) for t, w in self.vector(counts).items() if t in self.postings]
        bound = np.zeros(-(-len(self.size) // BLOCK))
        for w, _, _, _, blocks, largest in query:
            bound[blocks] += w * largest
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == k and bound[block] < cosines[-1] - 1e-12:
                break
            found = np.zeros(BLOCK)
            for w, entries, weights, spans, _, _ in query:
                if span := spans.get(block):
                    found[entries[slice(*span)] - block * BLOCK] += w * weights[slice(*span)]
            new = np.flatnonzero(found)
            best, cosines = np.append(best, new + block * BLOCK), np.append(cosines, found[new])
            first = np.lexsort((best, -cosines.round(12)))[:k]
            best, cosines = best[first], cosines[first]
        return best, cosines

    def vote(self, best: np.ndarray, cosines: np.ndarray, without: tuple[int, bool] | None = None) -> float:
        """The weighted share of toxic examples; ``without`` leaves out one example of an entry."""
        size, toxic = self.size[best], self.toxic[best]
        if without:
            own = best == without[0]
            size, toxic = size - own, toxic - own * without[1]
        weight = cosines / np.maximum(self.size[best], 1)  # an entry has one vote, dealt to its examples
        return float((weight @ toxic + PRIOR_WEIGHT * self.share) / (weight @ size + PRIOR_WEIGHT))

    def calibrate(self, examples: dict[tuple, tuple[int, int, int]]) -> None:
        """Fit a logistic curve from votes to labels, each example judged by the others."""
        votes, labels, repeats = [], [], []
        for entry, counts in enumerate(sorted(examples)):
            n, toxic, _ = examples[counts]
            found = self.search(dict(counts), NEAREST + 1)
            for label, many in ((True, toxic), (False, n - toxic)):
                if many:
                    votes.append(self.vote(*found, (entry, label)))
                    labels.append(label)
                    repeats.append(many)
        if not votes:
            return
        x = np.column_stack([_logit(np.array(votes)), np.ones(len(votes))])
        y, repeats, w = np.array(labels, float), np.array(repeats, float), np.array([1.0, 0.0])
        for _ in range(50):  # Newton's method, held near the votes themselves
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (repeats * (p - y)) + (w - (1, 0))
            w = w - np.linalg.solve((x.T * (repeats * p * (1 - p))) @ x + np.eye(2), slope).clip(-2, 2)
        if w[0] > 0:
            self.slope, self.shift = map(float, w)

    def score(self, counts: dict[bytes, int]) -> tuple[float, list[tuple]]:
        """Probability of being toxic, and the nearest examples with their cosine and share of toxic ones."""
        best, cosines = self.search(counts) if counts else ((), ())
        if not len(best):
            return self.share_without, []
        value = self.slope * _logit(self.vote(best, cosines)) + self.shift
        evidence = [(self.ids[e], float(c), float(self.toxic[e] / self.size[e])) for e, c in zip(best[:3], cosines)]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30)))), evidence


def _logit(p):
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def train(df: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id", label: str = "toxic",
          max_examples: int = MAX_EXAMPLES) -> Neighbours:
    """Learn from the texts of ``df`` that ``labels`` marks 0 or 1.

    Null labels are left out; if an id has both, it counts as toxic.  Without any
    labelled text, every text scores 0.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(F.col(label).cast("int")).alias("_toxic"))
              .orderBy(F.xxhash64(id_column), id_column).limit(max_examples))
    texts = df.select(id_column, utf8(text).alias("_text")).join(F.broadcast(chosen), id_column)
    texts = settle(texts)  # both passes below read these bounded rows only

    def frequencies(batches: Iterator[pa.RecordBatch]):
        seen = (Counter(), Counter())
        for batch in batches:
            for data, toxic in zip(batch["_text"].to_pylist(), batch["_toxic"].to_pylist()):
                seen[toxic > 0].update({b"", *terms(data)})  # b"" counts the texts
        every = list(seen[0] | seen[1])
        yield {"term": every, "clean": [seen[0][t] for t in every], "toxic": [seen[1][t] for t in every]}

    found = settle(map_batches(texts, "term binary, clean long, toxic long", frequencies)
                   .groupBy("term").agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic")))
    all_texts = found.where(F.col("term") == b"").first()
    if not all_texts:
        return Neighbours({})
    clean, toxic = all_texts["clean"], all_texts["toxic"]
    with_term, n = F.col("clean") + F.col("toxic"), clean + toxic
    chi2 = (n * F.pow(F.col("toxic") * (clean - F.col("clean")) - F.col("clean") * (toxic - F.col("toxic")), F.lit(2))
            / F.nullif(with_term * (n - with_term) * clean * toxic, F.lit(0.0)))
    selected = (found.where(F.col("term") != b"").withColumn("chi2", chi2).where(F.col("chi2") >= MIN_CHI2)
                .orderBy(F.desc("chi2"), "term").limit(MAX_TERMS).toArrow().to_pandas())
    weights = {bytes(t): float(np.log((n + 1) / (c + x + 1)) + 1)
               for t, c, x in zip(selected["term"], selected["clean"], selected["toxic"])}
    model = Neighbours(weights, share=toxic / n)

    def count(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            counts = [Counter(t for t in terms(data) if t in weights) for data in batch["_text"].to_pylist()]
            yield {"terms": [sorted(c) for c in counts], "n": [[c[t] for t in sorted(c)] for c in counts],
                   "toxic": batch["_toxic"], "id": batch[id_column]}

    id_type = dict(texts.dtypes)[id_column]
    rows = map_batches(texts, f"terms array<binary>, n array<int>, toxic int, id {id_type}", count)
    examples: dict[tuple, tuple[int, int, int]] = {}
    for row in rows.orderBy("id").collect():  # at most max_examples short rows
        key = tuple(zip(map(bytes, row["terms"]), row["n"]))
        size, bad, first = examples.get(key, (0, 0, row["id"]))
        examples[key] = size + 1, bad + row["toxic"], first
    size, bad, _ = examples.pop((), (0, 0, None))
    model.share_without = bad / size if size else model.share
    model.build(examples)
    model.calibrate(examples)
    return model


def score(df: DataFrame, model: Neighbours, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, score, predicted and evidence for every row.

    A text is predicted toxic (1) from a score of 0.5 on.  The evidence is up to
    three of the nearest examples.  Null, empty and other texts without a telling
    term have no evidence and score as such examples do.
    """
    kept = df.select(*keep, utf8(text).alias("_text"))

    def work(batches: Iterator[pa.RecordBatch]):
        known = model.weights  # the model goes with the task: its size is bounded by the numbers of examples and terms
        for batch in batches:
            scored = [model.score(Counter(t for t in terms(data) if t in known)) for data in batch["_text"].to_pylist()]
            yield {c: batch[c] for c in keep} | {
                "score": [s for s, _ in scored], "predicted": [int(s >= 0.5) for s, _ in scored],
                "evidence": [[{"example": str(i), "cosine": c, "toxic": t} for i, c, t in found] for _, found in scored]}

    return map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), "score double, predicted int, "
                                        "evidence array<struct<example: string, cosine: double, toxic: double>>"]), work)


def score_held_out(df: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the labels of rows that ``held_out`` (an expression on doc_id) doesn't mark, then score all texts."""
    model = train(df, labels.where(~F.coalesce(held_out, F.lit(False))))
    marked = df.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return score(marked, model, keep=("doc_id", "held_out"))
