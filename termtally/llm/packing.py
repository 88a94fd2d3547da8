"""Packing tokenised examples into training sequences under several limits at once.

Placing examples under limits on tokens, segments and loss-bearing tokens is
vector bin packing.  The open sequence takes, of the examples that fit, the one
whose needs point most nearly the same way as the room that is left (the largest
dot product), so that no limit is used up early.  Where none fits, one is cut.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termtally.llm.frames import map_batches, utf8

#: Bytes that a worker process may spend on remembering words with their ids, what a dictionary and two objects take for
#: each word, and the longest word worth it.
WORD_BYTES, ENTRY_BYTES, MAX_WORD = 64 << 20, 180, 48


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


class WordIds(dict):
    """Words to their packed token ids, for tokenizers that never merge across white space; fills itself."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.room = WORD_BYTES
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        normalizer = self.tokenizer.normalizer
        self.any_case = bool(normalizer) and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        cut, plain = self.tokenizer.pre_tokenizer, ascii_lowercase
        self.model = self.tokenizer.model  # takes words of these letters as they are, if nothing before it changes them
        self.direct = bool(normalizer and cut) and normalizer.normalize_str(plain) == plain and len(cut.pre_tokenize_str(plain)) == 1
        self.marks = frozenset(m for m in b",.;:!?" if cut and len(cut.pre_tokenize_str("a" + chr(m))) == 2)

    def encode(self, data: bytes) -> bytes:
        return b"".join(map(self.__getitem__, (data.lower() if self.any_case else data).split()))

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in self.marks and word[-2:-1].isalpha():  # a mark after a letter is always cut off
            packed = self[word[:-1]] + self[word[-1:]]
        elif self.direct and word.isalpha() and word.islower():
            packed = array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        else:
            packed = array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
        if self.room > 0 and len(word) <= MAX_WORD:  # later words and long ones are rare
            self[word] = packed
            self.room -= ENTRY_BYTES + len(word) + len(packed)
        return packed


class Packer:
    """Packs examples that arrive one after another, holding few of them at a time."""

    def __init__(self, limits: Limits, first_sequence: int = 0):
        self.limits, self.sequence = limits, first_sequence
        self.items: list = []  # any value that stands for an example
        self.start, self.left, self.quiet = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, items: list, lengths: list[int], quiet: list[int]) -> None:
        """``quiet``: how many tokens at an example's start bear no loss."""
        self.items += items
        self.start = np.append(self.start, np.zeros(len(items), np.int64))
        self.left, self.quiet = np.append(self.left, lengths), np.append(self.quiet, quiet)

    def sequences(self, last: bool = False) -> Iterator[list[tuple]]:
        """Full sequences as lists of (item, start, length, sequence, offset).

        What doesn't fill a sequence waits for more examples.  With ``last`` it
        goes into ever shorter sequences of a power of two, which need no padding.
        """
        while (total := int(self.left.sum())) >= self.limits.tokens or last and total:
            room = min(self.limits.tokens, 1 << total.bit_length() - 1)
            yield self.fill(room)
            self.sequence += 1
        some = self.left > 0
        self.items = [x for x, there in zip(self.items, some) if there]
        self.start, self.left, self.quiet = self.start[some], self.left[some], self.quiet[some]

    def fill(self, tokens: int) -> list[tuple]:
        size = np.array([tokens, self.limits.segments, min(tokens, self.limits.loss_tokens)], float)
        room, placed = size.copy(), []
        loss = np.maximum(self.left - np.maximum(self.quiet - self.start, 0), 0)
        while room.min() >= 1 or room[0] >= 1 <= room[1] and (self.left > loss).any():
            whole = (self.left > 0) & (self.left <= room[0]) & (loss <= room[2])
            fit = self.left * (room[0] / size[0] ** 2) + loss * (room[2] / max(size[2], 1) ** 2)
            if room[1] > 1 and whole.any():
                i = int(np.where(whole, fit, -1).argmax())
                length = int(self.left[i])
            else:  # the longest is cut, or fills the last segment
                silent = np.minimum(np.maximum(self.quiet - self.start, 0), self.left)
                able = np.minimum(np.minimum(self.left, silent + room[2]), room[0])
                i = int(np.lexsort((self.left, able))[-1])
                length = int(able[i])
                if not length:
                    break
            placed.append((self.items[i], int(self.start[i]), length, self.sequence, int(tokens - room[0])))
            heard = max(0, length - max(0, int(self.quiet[i] - self.start[i])))
            room -= length, 1, heard
            self.start[i] += length
            self.left[i] -= length
            loss[i] -= heard
        return placed


_PIECES = "start long, length long, piece binary, doc_tokens long, sequence_id long, offset long"


def _pieces(examples: Iterator[tuple[list[bytes], list[int], list[tuple]]], keep: tuple[str, ...], limits: Limits,
            waiting: int) -> Iterator[dict[str, list]]:
    """Pack a task's examples, given in groups of packed ids, silent tokens and values of the ``keep`` columns."""
    packer = Packer(limits, TaskContext.get().partitionId() << 40)

    def placed(last: bool) -> Iterator[dict[str, list]]:
        rows = [(*values, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, number, offset)
                for sequence in packer.sequences(last) for (ids, values), start, length, number, offset in sequence]
        if rows:
            yield dict(zip((*keep, "start", "length", "piece", "doc_tokens", "sequence_id", "offset"), map(list, zip(*rows))))

    for ids, quiet, values in examples:
        packer.add(list(zip(ids, values)), [len(x) // 4 for x in ids], quiet)
        if len(packer.items) >= waiting:
            yield from placed(False)
    yield from placed(True)


def pack(df: DataFrame, limits: Limits = Limits(), ids: str = "ids", keep: tuple[str, ...] = ("doc_id",),
         quiet: str | None = None, waiting: int = 2048) -> DataFrame:
    """Pieces of all examples: ``keep``, start, length, piece (packed ids), doc_tokens, sequence_id, offset.

    ``ids`` holds token ids as packed little-endian 32-bit integers.  Each task
    packs the rows of its partition, about ``waiting`` at a time.  The optional
    column ``quiet`` says how many tokens at an example's start bear no loss, such
    as a prompt's.  Rows without ids give no piece.
    """
    def work(batches: Iterator[pa.RecordBatch]):
        yield from _pieces((([x or b"" for x in batch["_ids"].to_pylist()], [x or 0 for x in batch["_quiet"].to_pylist()],
                             list(zip(*(batch[c].to_pylist() for c in keep)))) for batch in batches), keep, limits, waiting)

    kept = df.select(*keep, F.col(ids).alias("_ids"), (F.col(quiet) if quiet else F.lit(0)).cast("long").alias("_quiet"))
    return map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-2]), _PIECES]), work)


def pack_texts(df: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), text: str = "text",
               keep: tuple[str, ...] = ("doc_id",), waiting: int = 2048) -> DataFrame:
    """Like ``pack`` for whole texts, each followed by ``end_id``; all tokens bear loss.

    ``tokenizer`` is the content of a tokenizer file.  Null texts count as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})  # of one vocabulary's size

    def work(batches: Iterator[pa.RecordBatch]):
        here = shared.value  # one object for all tasks of a worker process, which go on with the words known so far
        words = here["words"] = here.get("words") or WordIds(here["tokenizer"])
        end = array("I", [end_id]).tobytes()
        yield from _pieces((([words.encode(x) + end for x in batch["_text"].to_pylist()], [0] * batch.num_rows,
                             list(zip(*(batch[c].to_pylist() for c in keep)))) for batch in batches), keep, limits, waiting)

    kept = df.select(*keep, utf8(text).alias("_text"))
    return map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), _PIECES]), work)
