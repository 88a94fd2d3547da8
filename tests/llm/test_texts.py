"""Operators on texts against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termtally.llm import byte_bpe, chunk_dedup, class_lm, packing, simhash
from termtally.llm.components import connected
from termtally.llm.frames import broadcast_if_small, settle
from termtally.llm.queries import BYTE_BPE_RANKS, DOCUMENT_END, WORD_BPE, tokenizer_file

SCHEMA = "doc_id long, text string, bits string, _row string"  # the last two clash with names used inside
ODD = [None, "", " \t\n", "a", "A b", "a B", "aaaaaaa " * 400, "Été 中文 🎉 don't 12.5!\n\n  x", "<|endoftext|> x", "ß́ é"]


def words(n, seed):
    return [f"w{random.Random(f'{seed}/{i}').randrange(10 ** 6)}" for i in range(n)]


@pytest.fixture(scope="module")
def rows():
    near = words(300, "near")
    texts = [*ODD, *ODD, " ".join(near), " ".join(near).upper(), " ".join([*near[:-1], "other"]), " ".join(words(30000, "long"))]
    return [*((i, t, "x", "y") for i, t in enumerate(texts)), (3, "a", "x", "y"), (None, "a", None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return settle(spark.createDataFrame(rows, SCHEMA))


def test_byte_bpe_equals_the_library_and_decodes(spark, docs, rows):
    ranks = tokenizer_file(BYTE_BPE_RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, keep=("doc_id", "text")), ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")


def test_transducer_on_random_strings():
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE_RANKS))
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    machine, dice = byte_bpe.MergeTransducer(ranks, max_states=500), random.Random(1)
    for _ in range(2000):
        text = "".join(dice.choices("aabtheinr é中-=.\n", k=dice.randint(1, 40)))
        assert machine.encode(text.encode()) == library.encode_ordinary(text)


def test_decoding_joins_characters_across_tokens_and_marks_broken_ones():
    assert "".join(byte_bpe.decode_stream([b"\xe4", b"\xb8", b"\xad", b"a"], size=1)) == "中a"
    assert "".join(byte_bpe.decode_stream([b"a\xe4", b"b"], size=1)) == "a�b"


def test_class_model_is_a_distribution_and_beats_unigrams(spark):
    dice = random.Random(4)
    text = lambda: " ".join(dice.choice(["the red cat sat", "a blue dog ran", "le chat noir dort"]) for _ in range(20))
    docs = spark.createDataFrame([(i, text()) for i in range(200)] + [(200, None), (201, "unseen words"), (201, "unseen words")], "doc_id long, text string")
    scored = settle(class_lm.score_held_out(docs, docs.doc_id % 5 == 0)).toPandas().set_index("doc_id")
    assert len(scored) == 203 and (scored.n_tokens.loc[200], scored.n_known.loc[200]) == (1, 1)
    assert scored.score[scored.held_out].sum() > scored.base_score[scored.held_out].sum() + 50
    # over the known words and one that stands for all others, the probabilities of a first word sum to one
    model = class_lm.train(docs.where("doc_id < 200").selectExpr("cast(text as binary) as _text"), near_words=6, clustered_words=4)
    vocabulary = [r["word"].decode() for r in model.all_counts.where("length(word) > 0").collect()]
    ones = spark.createDataFrame([(0, "")] + [(i + 1, w) for i, w in enumerate([*vocabulary, "never"])], "doc_id long, text string")
    size = class_lm.CLUSTERS + 2
    last = lambda word: model.transition[((size - 1) * size + (model.classes[model.words.index(word)] if word in model.words else size - 2)) * size + size - 1]
    found = {r["doc_id"]: r["score"] for r in class_lm.score(ones, model).collect()}
    total = 10 ** found[0] + sum(10 ** (found[i + 1] - last(w.encode())) for i, w in enumerate([*vocabulary, "never"]))
    assert 0.999 < total < 1 + 1e-9  # clusters that got no word keep a trace of it


def test_class_model_without_training_rows(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, None)], "doc_id long, text string")
    found = class_lm.score_held_out(docs, docs.doc_id >= 0).collect()
    assert {r["train_tokens"] for r in found} == {0} and all(r["score"] < 0 and r["n_known"] == 0 for r in found)


def test_exact_duplicates_equal_grouping_by_text(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    found = chunk_dedup.exact_duplicates(docs, keep=("text",)).collect()
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    for row in found:
        data = (row["text"] or "").encode().lower()
        ids = groups[data]
        assert (row["keep_id"], row["group_size"]) == (max(i for i in ids if i is not None), len(ids))
        assert row["text_sha256"] == hashlib.sha256(data).hexdigest() and (not row["kept"] or row["doc_id"] == row["keep_id"])


def test_chunks_are_whole_and_follow_content():
    data = " ".join(words(20000, "chunks")).encode()
    parts = chunk_dedup.chunks(data)
    assert b"".join(parts) == data and max(map(len, parts)) <= chunk_dedup.LARGEST
    assert len(set(parts) & set(chunk_dedup.chunks(b"new start " + data))) > len(parts) * 0.9
    assert chunk_dedup.chunks(b"") == [b""] and b"".join(chunk_dedup.chunks(b"a" * 200_000)) == b"a" * 200_000


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, linked):
    label, links = {v: v for v in values}, [p for p in combinations(values, 2) if linked(*p)]
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(docs, rows):
    prints = {text: plain_fingerprint(text) for _, text, *_ in rows}
    label = plain_components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    found = simhash.near_duplicates(docs, keep=("text",)).collect()
    assert len(found) == len(rows)
    for row in found:
        own = prints[row["text"]]
        assert row["fingerprint"] == f"{own:016x}"
        assert row["component_id"] == min(i for i, t, *_ in rows if i is not None and label[prints[t]] == label[own])


def test_near_pairs_on_random_fingerprints(spark):
    dice = np.random.default_rng(5)
    centres = dice.integers(0, 1 << 63, 60, np.uint64) * np.uint64(2)
    values = {int(c) ^ sum(1 << int(b) for b in dice.choice(64, k, replace=False)) for c in centres for k in (0, 1, 2, 3, 4)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = simhash.near_pairs(settle(spark.createDataFrame([(signed(v),) for v in values], "bits long"))).collect()
    expected = {frozenset(map(signed, p)) for p in combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= 3}
    assert {frozenset(p) for p in found} == expected


def test_connected_components(spark):
    dice = random.Random(6)
    links = [(dice.randrange(200), dice.randrange(200)) for _ in range(110)] + [(1000, i) for i in range(900, 1000)] + [(i, i + 1) for i in range(300, 340)] + [(7, None)]
    pairs = {tuple(sorted(link)) for link in links if None not in link}
    label = plain_components(sorted({x for pair in pairs for x in pair}), lambda a, b: (a, b) in pairs)
    found = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {x: found.get(x, x) for x in label} == label
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_packing_keeps_every_id_within_the_limits(docs, rows):
    tokenizer = tokenizer_file(WORD_BPE).decode()
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    pieces = packing.pack_texts(docs, tokenizer, DOCUMENT_END, packing.Limits(512, 8, 512), keep=("doc_id", "text")).toPandas()
    for text in {t for _, t, *_ in rows}:
        own = pieces[pieces.text.isna() if text is None else pieces.text == text]
        copies = sum(t == text for _, t, *_ in rows)
        expected = [*library.encode(text or "", add_special_tokens=False).ids, DOCUMENT_END]
        assert own.length.sum() == copies * len(expected) and set(own.doc_tokens) == {len(expected)}
        for piece, start in zip(own.piece, own.start):
            ids = np.frombuffer(piece, "<u4").tolist()
            assert ids == expected[start:start + len(ids)]
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 512 and len(own) <= 8


def test_packing_short_and_unspaced_texts(spark):
    rows = [(i, f"w{i % 900}" if i % 3 else "so") for i in range(20_000)]
    pieces = packing.pack_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), tokenizer_file(WORD_BPE).decode(), DOCUMENT_END)
    used = pieces.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    padded = sum(0 if n & (n - 1) == 0 else 4096 - n for n in used)
    assert padded < 0.05 * used.sum() and used.max() <= 4096
    words = packing.WordIds(tokenizer_file(WORD_BPE).decode())
    for i in range(300):
        words.encode("".join(chr(0x4E00 + (i * 31 + k * 7) % 5000) for k in range(400)).encode() + b" a%d" % i)
    assert packing.WORD_BYTES - words.room < 300 * 300 and len(words) == 300  # the long words are not kept


def test_packing_limits_tokens_that_bear_loss():
    packer, dice = packing.Packer(packing.Limits(100, 5, 60)), random.Random(7)
    lengths = [dice.randint(1, 150) for _ in range(500)]
    quiet = [dice.randint(0, n) for n in lengths]
    packer.add(list(range(500)), lengths, quiet)
    total = 0
    for sequence in packer.sequences(last=True):
        assert len(sequence) <= 5 and sum(n for _, _, n, _, _ in sequence) <= 100
        assert sum(max(0, start + n - max(start, quiet[i])) for i, start, n, _, _ in sequence) <= 60
        total += sum(n for _, _, n, _, _ in sequence)
    assert total == sum(lengths)


def test_broadcasts_are_bounded_by_bytes(spark):
    long_rows = spark.range(100).select("id", F.array_repeat(F.lit(1).cast("long"), 1000).alias("places"))
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(long_rows.select("id"), 10_000))
    assert not hinted(broadcast_if_small(long_rows, 10_000))
    assert hinted(broadcast_if_small(long_rows, 1_000_000))
