"""Packing: nothing is lost, little is padded, and cuts are the cheapest there are."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlens.llm.packing import Encoder, cheapest_cuts, pack_documents

_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(_PATH)
    own.encode_special_tokens = True
    return own


def _padding(length, window):
    return 0 if length & (length - 1) == 0 else window - length


@given(st.lists(st.tuples(st.integers(1, 16), st.integers(0, 30)), min_size=1, max_size=40))
@settings(max_examples=100, deadline=None)
def test_cuts_are_cheapest(steps):
    places, price = [0], [0]
    for step, own in steps:
        places.append(places[-1] + step)
        price.append(own)
    cost = {0: 0}
    for k in range(1, len(places)):
        within = [p for p in places[:k] if places[k] - p <= 16]
        cost[places[k]] = price[k] + min(cost[p] + _padding(places[k] - p, 16) for p in within)
    cuts = cheapest_cuts(np.array(places), np.array(price), 16).tolist()
    own = dict(zip(places, price, strict=True))
    assert cuts[0] == 0 and cuts[-1] == places[-1]
    assert sum(own[b] + _padding(b - a, 16) for a, b in zip(cuts, cuts[1:], strict=False)) == cost[places[-1]]


def test_ids_are_those_of_the_vocabulary(tokenizer):
    with open(_PATH, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for text in ["", "It's 3.14 — naïve 日本語 !", "<|endoftext|>", "a" * 5000, " " * 1_500_000 + "x", "\x00\x1c\x85 \t\n  ok"]:
        assert encoder(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("stretch", [1 << 20, 3000])
def test_every_token_lies_in_one_piece(spark, tokenizer, stretch):
    texts = [f"Sentence {i} of a text. " * (i % 60) for i in range(300)] + ["no end of a sentence " * 4000, None, "", "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "doc_id as length", "'x' as other")
    pieces = pack_documents(docs.repartition(2), ["doc_id", "length", "other"], _PATH, window=256, stretch_tokens=stretch).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert piece.other == "x" and len(piece.ids) == 4 * piece.length > 0
        of_doc[piece.doc_id].append(piece)
        of_sequence[piece.sequence_id].append(piece)
    assert len(of_doc) == len(texts)
    for key, own in of_doc.items():
        own.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    padding = total = 0
    for own in of_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        size = sum(p.length for p in own)
        assert size <= 256
        padding, total = padding + _padding(size, 256), total + size
    assert padding < 0.05 * total


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), ["doc_id"], _PATH).count() == 0
