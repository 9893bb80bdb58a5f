"""Operators that deal, pack and format texts: round trips and laws."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm.chat import format_conversations, parse_conversation
from tidepool.llm.packing import best_fit_decreasing, pack_documents
from tidepool.llm.queries import conversation_digests, rank_file
from tidepool.llm.sharding import shard_documents
from tidepool.llm.tokens import TextEncoder
from tidepool.sources.tables import read_table

ODD_TEXTS = ["", " ", "a", " a  b\n\nc ", "it's we'll so　no", "x\x1c y\x85 z", "<|endoftext|> 12,345.6", "a <|endoftext|> b", "<|endoftext|><|endoftext|>x  <|endoftext|>", "<|endoftext| <|ENDOFTEXT|>", "é ü\n ß\t\tß", "🙂 🙂🙂 \r\n end", "w" * 3000, "tab\there  ", "日本 語 です。 ok"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer(spark, data_root, tokenizer):
    texts = ODD_TEXTS + [row.text for row in read_table(spark, os.path.join(data_root, "sf0.001"), "documents").collect()]
    encoder = TextEncoder(rank_file(), remembered=50)
    for text, expected in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected.ids


def test_packed_pieces_make_up_the_documents(spark, tokenizer):
    texts = [*ODD_TEXTS, None, "word " * 5000, "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1)).coalesce(1)
    pieces = pack_documents(docs, rank_file(), size=64, pending_tokens=500).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc, text in enumerate(texts):
        parts = sorted(by_doc[doc], key=lambda piece: piece.start)
        ids = np.frombuffer(b"".join(piece.ids for piece in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] and {piece.doc_tokens for piece in parts} == {len(ids)}
        assert [piece.start for piece in parts] == [0, *np.cumsum([piece.length for piece in parts])[:-1]]
    for own in by_sequence.values():
        own.sort(key=lambda piece: piece.offset)
        ends = np.cumsum([piece.length for piece in own])
        assert [piece.offset for piece in own] == [0, *ends[:-1]] and ends[-1] <= 64


def test_best_fit_takes_the_tightest_window():
    random.seed(1)
    lengths = [random.randint(1, 100) for _ in range(400)]
    room, expected = [], {}
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [left for left in room if left >= lengths[index]]
        left = min(fitting, default=100)
        if fitting:
            room.remove(left)
        room.append(left - lengths[index])
        expected[index] = 100 - left
    places = best_fit_decreasing(lengths, 100)
    assert {i: offset for i, (_, offset) in enumerate(places)} == expected
    assert len({window for window, _ in places}) == len(room)


def test_shards_have_equal_sizes_and_gapless_slots(spark):
    random.seed(2)
    rows = [(i, "same text" if i % 3 == 0 else "x" * random.randint(0, 60), i) for i in range(3000)] + [(3000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    found = shard_documents(docs, 7).collect()
    sizes, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for row in found:
        assert row["size"] == len(row.text or "") + 16
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        texts[row.text].add(row.shard)
    assert len(found) == len(rows) and sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 4 * 76
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sum(len(own) > 1 for own in texts.values()) <= 6
    assert shard_documents(docs.limit(0), 7).count() == 0
    assert {row.shard for row in shard_documents(docs.limit(1), 7).collect()} <= set(range(7))


def test_conversations_can_be_read_back(spark, data_root):
    # Turns made up of the template's own control strings, in every state of escaping.
    nasty = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s> [\\INST]", "<", "s>", "", "[", "a\n</s", None]
    rows = [(1, i, "assistant" if i % 4 < 2 else "user", text) for i, text in enumerate(nasty)]
    rows += [(2, 1, "system", "a"), (2, 1, "system", "a"), (2, None, None, "b"), (2, 5, "[INST]\n", "c"), (None, 1, "assistant", "d")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(0))
    found = {row.conv_id: row for row in format_conversations(turns).withColumn("turns", parse_conversation(F.col("formatted"))).collect()}
    for conversation, own in found.items():
        expected = sorted((-1 if turn is None else turn, role or "", text or "") for conv_id, turn, role, text in rows if conv_id == conversation)
        assert [tuple(turn) for turn in own.turns] == [turn[1:] for turn in expected]
        assert "".join(piece.text for piece in own.segments) == own.formatted
    digest = {row.conv_id: row for row in conversation_digests(turns).collect()}[1]
    learned = "".join(text or "" for _, _, role, text in rows[: len(nasty)] if role == "assistant")
    assert digest.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and digest.loss_chars == len(learned)
    assert digest.n_turns == len(nasty) and digest.formatted_chars == len(found[1].formatted)


def test_a_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "cast(id as string) text")
    row = conversation_digests(turns).first()
    assert row.n_turns == 60_000
