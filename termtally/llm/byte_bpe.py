"""Byte-level BPE encoding and decoding.

The merge ranks are compiled into a finite-state transducer that reads bytes and
writes token ids.  A token sequence is the BPE encoding of its bytes exactly when
each token encodes to itself and each adjacent pair of tokens encodes to that
pair, so a nondeterministic machine only has to remember the last token and the
bytes read since.  It is determinised lazily: a state is the set of readings
still possible, with the ids on which they differ held back.  Ids are written as
soon as all readings agree on them, which takes at most the length of the
longest token.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import map_batches, utf8

#: How a text is cut before merging; merges never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Compiled states, and encoded pieces of at most CACHED_CHARS characters, that a worker
#: process keeps.  Beyond these it compiles states anew and encodes further pieces each
#: time; results don't change.
MAX_STATES = 250_000
MAX_PIECES = 500_000
CACHED_CHARS = 64
NEVER = 1 << 40  # a rank above all ranks


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class MergeTransducer:
    """Writes the BPE ids of a byte string."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.fits: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.start = (((), -1, b""),)
        self.numbers = {self.start: 0}
        self.states = [self.start]
        self.arcs: dict[int, tuple[tuple[int, ...], int]] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge made ``token`` last; None if it is one byte or merges don't make it."""
        if token not in self.parts:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return self.parts[token]

    def follows(self, last: int, token: int) -> bool:
        """Whether the encoding of the two tokens' bytes is these two tokens.

        Goes back in time along the seam between them: the merges that made both
        are undone, latest first.  The seam holds if at no time the tokens beside
        it would have merged before either was merged away from it.
        """
        known = self.fits.get(last << 32 | token)
        if known is None:
            if len(self.fits) > self.max_states * 2:
                self.fits.clear()
            left, right = self.tokens[last], self.tokens[token]
            left_until = right_until = NEVER
            while known is None:
                across = self.ranks.get(left + right, NEVER)
                if across < left_until and across <= right_until and across != NEVER:
                    known = False
                elif len(left) == len(right) == 1:
                    known = True
                elif len(right) == 1 or len(left) > 1 and self.ranks[left] > self.ranks[right]:
                    left_until, left = self.ranks[left], self.halves(left)[1]
                else:
                    right_until, right = self.ranks[right], self.halves(right)[0]
            self.fits[last << 32 | token] = known
        return known

    def arc(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        """Compile the step from a state on a byte: the ids it writes and the next state."""
        readings = []
        for held, last, part in self.states[state]:
            part += bytes((byte,))
            if part in self.prefixes:
                readings.append((held, last, part))
            token = self.ranks.get(part)
            if token is not None and (len(part) == 1 or self.halves(part)) and (last < 0 or self.follows(last, token)):
                readings.append(((*held, token), token, b""))
        agreed = os.path.commonprefix([held for held, _, _ in readings])
        following = tuple(sorted((held[len(agreed):], last, part) for held, last, part in readings))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.arcs[state << 8 | byte] = found = (tuple(agreed), number)
        return found

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:  # a piece that is a token stays whole, even if no merges lead to it
            return [self.ranks[data]]
        if len(self.states) > self.max_states:
            self.forget()
        ids: list[int] = []
        state, arcs = 0, self.arcs
        for byte in data:
            written, state = arcs.get(state << 8 | byte) or self.arc(state, byte)
            if written:
                ids += written
        ids += next(held for held, _, part in self.states[state] if not part)
        return ids


class Pieces(dict):
    """Pieces of text to their packed ids; fills itself."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= CACHED_CHARS:
            if len(self) < MAX_PIECES:  # later pieces are rare ones
                self[piece] = packed
        return packed


def decode_stream(token_bytes: Iterable[bytes], size: int = 1 << 16) -> Iterator[str]:
    """Text of a stream of tokens' bytes, ``size`` tokens at a time.

    The decoder is a state machine over bytes: it keeps the first bytes of a
    character that later tokens complete.  Bytes that are no UTF-8 become U+FFFD.
    """
    decoder, tokens = codecs.getincrementaldecoder("utf-8")("replace"), iter(token_bytes)
    while some := list(islice(tokens, size)):
        yield decoder.decode(b"".join(some))
    yield decoder.decode(b"", final=True)


def encode_texts(df: DataFrame, ranks: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The ``keep`` columns and ``ids``: each whole text's token ids as packed little-endian 32-bit integers.

    ``ranks`` is the content of a rank file.  Null and empty texts have no ids;
    every input row gives one row, in tasks that read the input's own partitions.
    """
    shared = df.sparkSession.sparkContext.broadcast({"ranks": ranks})  # of one vocabulary's size

    def work(batches: Iterator[pa.RecordBatch]):
        here = shared.value  # one object for all tasks of a worker process, which go on with what is compiled so far
        pieces = here["pieces"] = here.get("pieces") or Pieces(MergeTransducer(read_ranks(here["ranks"])))
        cut = regex.compile(pattern).findall
        for batch in batches:
            texts = (data.decode("utf-8", "replace") for data in batch["_text"].to_pylist())
            yield {name: batch[name] for name in keep} | {
                "ids": [b"".join(map(pieces.__getitem__, cut(t))) for t in texts]}

    kept = df.select(*keep, utf8(text).alias("_text"))
    return map_batches(kept, ", ".join([*(f"`{c}` {t}" for c, t in kept.dtypes[:-1]), "ids binary"]), work)


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text of the packed ids."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]):
        token_bytes = {rank: token for token, rank in read_ranks(shared.value).items()}

        def text_of(packed: bytes | None) -> str:
            return "".join(decode_stream(map(token_bytes.__getitem__, np.frombuffer(packed or b"", "<u4").tolist())))

        for batch in batches:
            yield {name: batch[name] for name in batch.schema.names} | {
                "decoded": list(map(text_of, batch[ids].to_pylist()))}

    return map_batches(df, ", ".join([*(f"`{c}` {t}" for c, t in df.dtypes), "decoded string"]), work)


def token_digests(df: DataFrame) -> DataFrame:
    """Per encoded and decoded document: number of tokens, and SHA-256 of its ids and of its decoded text."""
    return df.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                     F.sha2("ids", 256).alias("ids_sha256"),
                     F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
