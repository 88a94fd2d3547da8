"""Language of every word by a linear-chain conditional random field, and of texts by their words.

A word's features are its beginnings and ends, its letter n-grams and, for words of
the lexicon, the word itself.  Together with learned transitions between neighbours
they give each word's languages by the forward-backward algorithm, so texts that
switch between languages are told apart word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches

#: About how many texts of each language the model learns from, and how many runs of how many words of each of them.
TEXTS, RUNS, RUN_WORDS = 400, 3, 24
#: A word is in the lexicon if the examples hold it this often.
LEXICON_LEAST = 3
#: Runs in an example sequence, each of a language of its own.
SWITCHES = 3
#: Longest n-gram, bits of a hashed feature, and the feature that stands for none.
NGRAMS, BUCKET_BITS = 4, 18
NOTHING = 1 << BUCKET_BITS
STEPS, RATE, DECAY = 30, 0.3, 1e-6
#: Words whose scores a worker keeps, and the longest of them.
KNOWN_WORDS, LONGEST = 200_000, 40
#: Words in a block of the forward-backward pass, and letters of a longer text that are labelled at once.
BLOCK, PART = 64, 1 << 20

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased words, as (length, letter), and where each word starts among the letters.

    Words are marked at both ends, so that n-grams there stand for affixes.  Of a very
    long word only the beginning and the end count.  Where no n-gram starts, the
    feature is ``NOTHING``.
    """
    marked = [f"<{w}>" if len(w) <= LONGEST else f"<{w[:LONGEST // 2]}{w[-LONGEST // 2:]}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(letters))  # letters from here to the end of the word
    found, value = np.full((NGRAMS, len(letters)), NOTHING), np.zeros(len(letters), np.uint64)
    for n in range(1, NGRAMS + 1):
        value = value * np.uint64(0x9E3779B97F4A7C15) + np.append(letters[n - 1:], np.zeros(n - 1, np.uint64)) + np.uint64(n)
        there = left >= n
        found[n - 1, there] = (value[there] ^ value[there] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKET_BITS)
    return found, ends - sizes


def marginals(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of languages at each place and of pairs at each step, for sequences of equal length.

    ``scores`` is (sequence, place, language) and ``change`` holds the log scores of transitions.
    """
    near, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(change)
    ahead, behind = near.copy(), np.ones_like(near)
    for i in range(1, near.shape[1]):
        ahead[:, i] *= ahead[:, i - 1] @ step
        ahead[:, i] /= ahead[:, i].sum(1, keepdims=True)
    for i in range(near.shape[1] - 2, -1, -1):
        behind[:, i] = (behind[:, i + 1] * near[:, i + 1]) @ step.T
        behind[:, i] /= behind[:, i].sum(1, keepdims=True)
    single = ahead * behind
    pairs = ahead[:, :-1, :, None] * step * (near * behind)[:, 1:, None, :]
    return single / single.sum(2, keepdims=True), pairs / pairs.sum((2, 3), keepdims=True)


class Model:
    """Weights of features and transitions, learned by gradient ascent on the log likelihood."""

    def __init__(self, examples: list[tuple[str, list[str]]]):
        """``examples`` are runs of ``RUN_WORDS`` words with their language."""
        self.languages = sorted({language for language, _ in examples})
        number = {x: i for i, x in enumerate(self.languages)}
        words, ids, counts = np.unique(np.array([w for _, run in examples for w in run]), return_inverse=True, return_counts=True)
        self.lexicon = {w: NOTHING + 1 + i for i, w in enumerate(words[counts >= LEXICON_LEAST].tolist())}
        self.weights = np.zeros((NOTHING + 1 + len(self.lexicon), len(number)), np.float32)
        self.change = np.zeros((len(number),) * 2)
        order = np.random.default_rng(0).permutation(len(examples))
        order = np.resize(order, -(-len(order) // SWITCHES) * SWITCHES)  # fills the last sequence with the first runs
        runs = ids.reshape(len(examples), RUN_WORDS)[order].reshape(-1, SWITCHES * RUN_WORDS)
        truth = np.array([number[language] for language, _ in examples])[order]
        self.fit(words.tolist(), runs, np.repeat(truth, RUN_WORDS).reshape(runs.shape))

    def known(self, words: list[str]) -> np.ndarray:
        """The lexicon's feature of each word."""
        return np.array([self.lexicon.get(w, NOTHING) for w in words])

    def scores(self, found: np.ndarray, starts: np.ndarray, known: np.ndarray) -> np.ndarray:
        """A row of log scores by language for each word, from all its features."""
        letters = self.weights[found[0]]
        for row in found[1:]:
            letters += self.weights[row]
        return np.add.reduceat(letters, starts) + self.weights[known]

    def fit(self, words: list[str], runs: np.ndarray, truth: np.ndarray) -> None:
        found, starts = features(words)
        owner = np.append(np.tile(np.repeat(np.arange(len(words)), np.diff(starts, append=found.shape[1])), NGRAMS), np.arange(len(words)))
        known = self.known(words)
        every = np.append(found.ravel(), known)
        owner, (used, flat) = owner[every != NOTHING], np.unique(every[every != NOTHING], return_inverse=True)
        n, past, past_change = len(self.languages), 1e-8, 1e-8
        seen = np.eye(n)[truth]
        steps = np.bincount((truth[:, :-1] * n + truth[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
        for _ in range(STEPS):
            single, pairs = marginals(self.scores(found, starts, known)[runs], self.change)
            missing = (seen - single).reshape(-1, n)
            by_word = np.stack([np.bincount(runs.ravel(), x, len(words)) for x in missing.T])
            slope = np.stack([np.bincount(flat, x[owner], len(used)) for x in by_word], 1) - DECAY * runs.size * self.weights[used]
            past = past + slope ** 2
            self.weights[used] += RATE * slope / np.sqrt(past)
            slope = steps - pairs.sum((0, 1))
            past_change = past_change + slope ** 2
            self.change += RATE * slope / np.sqrt(past_change)


class Labeller:
    """Languages of words in many texts at once; keeps the scores of words between calls."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}
        self.scores = np.zeros((KNOWN_WORDS, len(model.languages)), np.float32)

    def rows(self, words: list[str]) -> np.ndarray:
        """Log scores of each word; new words are scored together, and kept while there is room."""
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.nonzero(places < 0)[0]
        found = self.scores[places]
        if len(new):
            fresh = list(dict.fromkeys(words[i] for i in new))
            scored = self.model.scores(*features(fresh), self.model.known(fresh))
            place = {w: i for i, w in enumerate(fresh)}
            found[new] = scored[[place[words[i]] for i in new]]
            keep = [i for i, w in enumerate(fresh) if len(w) <= LONGEST][:KNOWN_WORDS - len(self.known)]
            first = len(self.known)
            self.scores[first:first + len(keep)] = scored[keep]
            self.known.update((fresh[i], first + k) for k, i in enumerate(keep))
        return found

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """The probability of each language for every word of all texts (none empty), one row a word.

        Texts are cut into blocks that are worked on side by side.  A block's product
        of transition matrices carries what is before it to what is after it, so the
        result is that of one pass over each whole text.
        """
        sizes = np.array([len(t) for t in texts])
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        many, n = int(blocks.sum()), len(self.model.languages)
        place = np.arange(sizes.sum()) + np.repeat(first * BLOCK - np.cumsum(sizes) + sizes, sizes)
        scores = self.rows([w for t in texts for w in t])
        near, real = np.ones((many * BLOCK, n), np.float32), np.zeros(many * BLOCK, bool)
        step = np.exp(self.model.change).astype(np.float32)
        near[place], real[place] = np.exp(scores - scores.max(1, keepdims=True)), True
        near, real = near.reshape(many, BLOCK, n), real.reshape(many, BLOCK)

        through = np.eye(n, dtype=np.float32) * near[:, 0, None, :]  # from a block's first word to its last
        for i in range(1, BLOCK):
            longer = through @ step * near[:, i, None, :]
            through = np.where(real[:, i, None, None], longer / longer.max((1, 2), keepdims=True), through)
        enter, leave = np.ones((many, n), np.float32), np.ones((many, n), np.float32)
        for k in range(int(blocks.max()) - 1):
            at = (first + k)[blocks > k + 1]
            after = np.einsum("bi,bij->bj", enter[at], through[at]) @ step
            enter[at + 1] = after / after.max(1, keepdims=True)
            at = (first + blocks - 1 - k)[blocks > k + 1]
            before = np.einsum("bij,bj->bi", through[at], leave[at]) @ step.T
            leave[at - 1] = before / before.max(1, keepdims=True)

        ahead, behind = near.copy(), np.empty_like(near)
        ahead[:, 0] *= enter
        for i in range(1, BLOCK):
            ahead[:, i] *= ahead[:, i - 1] @ step
            ahead[:, i] /= ahead[:, i].max(1, keepdims=True)
        behind[:, -1] = leave
        for i in range(BLOCK - 2, -1, -1):
            before = (behind[:, i + 1] * near[:, i + 1]) @ step.T
            behind[:, i] = np.where(real[:, i + 1, None], before / before.max(1, keepdims=True), leave)
        both = (ahead * behind).reshape(-1, n)[place]
        return both / both.sum(1, keepdims=True)


def parts(text: str) -> Iterator[list[str]]:
    """The lower-cased words of a text, a list for each million letters or so (cut at a space)."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + PART)
        end = len(text) if end < 0 else end
        if words := WORD.findall(text[start:end].lower()):
            yield words
        start = end


def learn(df: DataFrame, taught: Column, text: str = "text", language: str = "lang") -> Model | None:
    """A model of a bounded sample of the rows that ``taught`` marks and whose language isn't null; None without any.

    All examples together hold about TEXTS * RUNS * RUN_WORDS words of each language,
    taken from places all over a text.
    """
    rows = df.where(taught).select(F.col(language).cast("string").alias("language"), F.col(text).alias("_text")).where(
        F.col("language").isNotNull() & F.col("_text").rlike(r"\p{L}"))
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}  # a row for each language

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = []
            for name, whole in zip(batch["language"].to_pylist(), batch["_text"].to_pylist()):
                words = WORD.findall(whole.lower())
                starts = np.linspace(0, max(0, len(words) - RUN_WORDS), RUNS if len(words) > RUN_WORDS else 1).astype(int)
                found += [(name, list(np.resize(words[i:i + RUN_WORDS], RUN_WORDS))) for i in starts]
            yield {"language": [name for name, _ in found], "words": [run for _, run in found]}

    sample = rows.sampleBy("language", {name: min(1.0, TEXTS / n) for name, n in sizes.items()}, seed=1) if sizes else rows
    runs = map_batches(sample, "language string, words array<string>", work).toArrow()
    return Model(list(zip(runs["language"].to_pylist(), runs["words"].to_pylist()))) if runs.num_rows else None


def label_texts(df: DataFrame, model: Model | None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, lang_pred, score and switches for each row.

    lang_pred is the language with the largest mean probability over all words of the
    text, and score that mean.  switches has an entry (language, words) for each run
    of words whose likeliest language is the same.  Texts that are null or without a
    letter, and all texts where there is no model, get 'und', 0 and no entry.
    """
    shared = df.sparkSession.sparkContext.broadcast({"model": model})  # of a bounded sample's size

    def work(batches: Iterator[pa.RecordBatch]):
        here = shared.value  # one object for all tasks of a worker process, which go on with the words known so far
        if here["model"] and "labeller" not in here:
            here["labeller"] = Labeller(here["model"])
        for batch in batches:
            texts = batch["_text"].to_pylist() if here["model"] else []
            names, scores, switches = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            waiting: list[tuple[int, list[str]]] = []
            total = np.zeros((batch.num_rows, len(here["model"].languages) if here["model"] else 1))

            def add() -> None:
                single = here["labeller"].label([words for _, words in waiting])
                rows = np.repeat([row for row, _ in waiting], [len(words) for _, words in waiting])
                likeliest = single.argmax(1)
                ends = np.append(np.nonzero((np.diff(likeliest) != 0) | (np.diff(rows) != 0))[0], len(rows) - 1)
                for end, length in zip(ends.tolist(), np.diff(ends, prepend=-1).tolist()):
                    switches[rows[end]].append({"language": here["model"].languages[likeliest[end]], "words": length})
                starts = np.append(0, np.nonzero(np.diff(rows))[0] + 1)
                total[rows[starts]] += np.add.reduceat(single, starts)
                waiting.clear()

            for row, whole in enumerate(texts):
                for words in parts(whole or ""):
                    waiting.append((row, words))
                    if len(words) > PART // 8:
                        add()
            if waiting:
                add()
            known = total.sum(1) > 0
            mean = total[known] / total[known].sum(1, keepdims=True)
            scores[known] = np.minimum(mean.max(1, initial=0), 1)
            for row, best in zip(np.nonzero(known)[0], mean.argmax(1) if len(mean) else []):
                names[row] = here["model"].languages[best]
            yield {c: batch[c] for c in keep} | {"lang_pred": names, "score": scores, "switches": switches}

    kept = df.select(*keep, F.col(text).cast("string").alias("_text"))
    columns = [f"`{c}` {t}" for c, t in kept.dtypes[:-1]]
    return map_batches(kept, ", ".join([*columns, "lang_pred string, score double, switches array<struct<language:string,words:int>>"]), work)
