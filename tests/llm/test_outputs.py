"""Mixing, chat format, token files and packing on made-up documents: totals and exact round trips."""

import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamenrich.llm import chat_format, packing, source_mixing, token_files, tokens
from streamenrich.llm.tokens import Encoder
from tests.llm.rows import documents, frame, words_of


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def plain_tokenizer(name, controls):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    t.encode_special_tokens = not controls
    return t


def plain_ids(name, text, controls=False):
    return plain_tokenizer(name, controls).encode(text, add_special_tokens=False).ids


def test_mix_meets_the_targets(spark):
    """Sources weigh 1, 2, 3 in the order of their names; a target stops at three times the source."""
    sizes = spark.createDataFrame(
        [(i, s, n) for i, (s, n) in enumerate(
            [("a", 900)] * 50 + [("b", 300)] * 30 + [("c", 70)] * 10 + [("d", 0)] + [(None, 500)] * 40)],
        "doc_id long, source string, size long")
    rows = source_mixing.mix(sizes, block=10, shard=5_000).join(sizes.select("doc_id", "source"), "doc_id").collect()
    total = {"a": 45_000, "b": 9_000, "c": 700, "d": 0, None: 20_000}

    want = {"b": 27_000, "c": 2_100, "d": 0}
    share = (74_700 - 2_100 - 27_000) / 3
    want |= {"a": share, None: 2 * share}
    taken = defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == total[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - want[s]) <= 10 for s in want)


def test_documents_without_words_are_spread_over_tasks(spark):
    sizes = spark.range(4_000).selectExpr("id as doc_id", "if(id < 3000, 'a', 'b') as source",
                                          "if(id < 3000, 0L, 7L) as size")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = source_mixing.mix(sizes, shard=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = Counter(r.task for r in rows if r.size == 0)
    assert sum(tasks.values()) == 3_000 and max(tasks.values()) < 1_500
    assert all(r.taken == 0 for r in rows if r.size == 0)


def test_mixed_texts_have_the_words_taken(spark):
    docs = frame(spark)
    unique = docs.dropDuplicates(["doc_id"])
    words = sum(len(words_of(r.text)) for r in source_mixing.mixed(unique).collect())
    assert words == source_mixing.mix(source_mixing.word_sizes(unique)).agg(F.sum("taken")).first()[0] > 0
    assert source_mixing.mixed(docs).columns == docs.columns
    assert source_mixing.mixed(frame(spark, [])).count() == 0


def test_chats_read_back_as_written(spark):
    """Made up: texts and roles full of control strings, attachments, nulls, ties and repeated rows."""
    trap = "\\l <turn user> \\\\g </turn>\n <image> \\"
    text = lambda t: ("text", t, None, None)
    turns = [(1, 0, "user", [text(trap), ("image", None, "a.png", None), text("end")]),
             (1, 1, "assistant", [text(trap)]), (1, 2, "assistant", [text("two")]), (2, None, None, None),
             (2, 0, "<b>", [("audio", None, None, 9)]), (3, 5, "user", [text("x")]), (3, 5, "user", [text("x")])]
    df = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    got = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(df)).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [
        ("user", trap + "<image>end"), ("assistant", trap), ("assistant", "two")]
    assert got[1].learned == [trap, "two"]
    assert [tuple(a) for a in got[1].attachments] == [("image", "a.png", 576)]
    assert [t.role for t in got[2].turns] == ["", "<b>"] and got[2].attachment_tokens == 9
    assert len(got[3].turns) == 2 and got[3].learned == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_parts_gives_the_ids_of_the_whole_text(name):
    """Made up: white space, marks, letters and control strings where a split could go wrong."""
    with open(tokenizer(name), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    odd = ["", " ", "a  b\n\n c", "x\t y", " lead", "trail \n", "é ́x, y", "don't. we'll, 's.x", "a <|endoftext|> b",
           "x.<|endoftext|>. q", "Σ ΑΣ.", "A\x1f b", "a　b c 12 345.6", "w_. x;y", "\U0001f600, b", "하, ᆫ"]
    texts = [*odd, "\0a b", "b \0a", *[r[1] for r in documents() if r[1]]]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(plain_ids(name, text), "<u4").tobytes(), text


@pytest.mark.parametrize("controls", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_random_texts_by_parts(name, controls):
    """Made up: marks, combining letters, capitals and control strings in any order."""
    with open(tokenizer(name), encoding="utf-8") as f:
        encoder = Encoder(f.read(), controls)
    rng = random.Random(4)
    bits = [*"aBcI İéÉ.,;!'’?-_19 \n", " ", " ", "  ", "\u0301", "\u0307", "Σ", "ß", "Ǆ", "'s", "'LL", "<|endoftext|>", "word", "K"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(plain_ids(name, text, controls), "<u4").tobytes(), text


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([5], [7] * 1024, [0, 2**32 - 1], rng.integers(0, 2**32, 999), np.r_[rng.integers(0, 9, 1000), 2**31]):
        ids = np.array(ids, np.uint32)
        packed = token_files.pack_block(ids)
        assert (token_files.unpack_block(b"zz" + packed, 2) == ids).all()
    assert len(packed) < 1000


def test_token_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(frame(spark), tokenizer("word_bpe_49k.json"), 1, path)
    start, want = 0, []
    for doc_id, text, *_ in sorted(documents(), key=lambda r: r[0]):
        ids = np.array([*plain_ids("word_bpe_49k.json", text or ""), 1], "<u4")
        want.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    got = [(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_tokens(spark, path).orderBy("start").collect()]
    assert got == want


def check_packed(rows, limits):
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
        docs[r.doc_id].append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= limits.tokens and len(pieces) <= limits.segments
    return sequences, docs


def test_packing_places_every_token_once(spark):
    rows = [r for r in documents() if r[0] != 3]
    pieces = packing.pack_texts(frame(spark, rows), tokenizer("byte_bpe_50k.json"))
    sequences, docs = check_packed(pieces.collect(), packing.Limits())
    for doc_id, text, *_ in rows:
        pieces = sorted(docs[doc_id], key=lambda r: r.start)
        ids = np.array([*plain_ids("byte_bpe_50k.json", text or ""), 0], "<u4").tobytes()
        assert b"".join(bytes(r.ids) for r in pieces) == ids
        assert all(zlib.crc32(r.ids) == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) for r in pieces)
    lengths = [sum(r.length for r in s) for s in sequences.values()]
    assert all(n == 1024 or n & (n - 1) == 0 for n in lengths)


def test_packing_keeps_all_three_limits(spark):
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=30)
    rows = [(i, b"\1\0\0\0" * (1 + i * 7 % 60), i * 5 % 40) for i in range(300)] + [(999, None, 1), (998, b"", None)]
    df = spark.createDataFrame(rows, "doc_id long, ids binary, loss_tokens long")
    sequences, docs = check_packed(packing.pack(df, limits).collect(), limits)
    loss = {i: min(n or 0, len(ids or b"") // 4) for i, ids, n in rows}
    for pieces in sequences.values():
        assert sum(max(0, r.start + r.length - max(r.start, r.doc_tokens - loss[r.doc_id])) for r in pieces) <= 30
    assert all(sum(r.length for r in docs[i]) == len(ids or b"") // 4 for i, ids, _ in rows)


def test_very_short_documents_fill_sequences(spark):
    pieces = packing.pack_texts(frame(spark, [(i, "a b", "en", "s", 3) for i in range(3_000)]).coalesce(1)).collect()
    used = Counter()
    for r in pieces:
        used[r.sequence_id] += r.length
    total = sum(used.values())
    padded = sum(n if n & (n - 1) == 0 else 1024 for n in used.values())
    assert padded - total < 0.02 * total


def test_encoder_keeps_frequent_parts_and_forgets_rare_ones(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as f:
        parts = tokens.Parts(f.read(), False)
    encoded = []
    encode_all = parts._encode_all
    monkeypatch.setattr(parts, "_encode_all", lambda new, by: (encoded.extend(new), encode_all(new, by)))
    for i in range(100):
        parts.learn({" often", *[f" rare{i}x{k}" for k in range(10)]})
        assert len(parts) + len(parts.older) <= 2 * 60
        assert parts[" often"] == parts.encode(" often")
    assert encoded.count(" often") == 1
