"""Packing: ids equal the tokenizer's, nothing is lost, and cuts are the cheapest possible."""

import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from loomstat.llm import packing
from loomstat.llm.tokens import load_encoding, sentence_ends, vocabulary_path


@lru_cache
def reference_tokenizer():
    return Tokenizer.from_file(vocabulary_path())


@lru_cache(maxsize=2000)
def reference_ids(text):
    return reference_tokenizer().encode(text or "", add_special_tokens=False).ids


def padding(length, limit):
    return 0 if length & (length - 1) == 0 else limit - length


def test_encoder_equals_tokenizers_library():
    texts = ["", " ", "Hello  world\n\n x", "été naïve ß 日本語 🙂👍🏽", "a b c\r\n\td", "<|endoftext|> x",
             "it's I'LL 123 4,5 --- ...", "x" * 3000, "\x00\x01", "see <|endoftext|> here", "\n" * 1_000_000, "a" + " " * 1_000_000 + "b", "́e 1٠ ﻿"]
    encoding = load_encoding(vocabulary_path())
    for text in texts:
        assert encoding.encode(text) == reference_ids(text)


def test_cuts_are_the_cheapest():
    rng = random.Random(8)
    for _ in range(60):
        at = np.unique([0, *np.cumsum([rng.randint(1, 6) for _ in range(rng.randint(1, 14))])])
        price = np.array([0, *(rng.choice([0, 8, 32]) for _ in at[1:])])
        limit = 16

        def total(cuts):
            index = {int(p): int(c) for p, c in zip(at, price)}
            return sum(padding(b - a, limit) + index[b] + packing.SEQUENCE_COST
                       for a, b in zip(cuts, cuts[1:]))

        inner = at[1:-1].tolist()
        options = ([0, *(p for k, p in enumerate(inner) if pick >> k & 1), int(at[-1])]
                   for pick in range(1 << len(inner)))
        best = min(total(c) for c in options if max(np.diff(c)) <= limit)
        got = packing.choose_cuts(at, price, limit).tolist()
        assert max(np.diff(got)) <= limit and total(got) == best


def check_packing(rows, texts, limit):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for key, parts in pieces.items():
        ids = np.array([*reference_ids(texts[key]), 0], "<u4")
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start:at].tobytes())
        assert at == len(ids)
    lost = tokens = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= limit
        lost, tokens = lost + padding(at, limit), tokens + at
    return lost / (lost + tokens)


def test_every_id_is_packed_once_with_little_padding(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert check_packing(packing.packed_documents_from(spark, sf_dir).collect(), texts, 1024) < 0.01


def test_cuts_fall_between_sentences(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    cuts = [r for r in packing.packed_documents_from(spark, sf_dir).collect() if r.start]
    closing = sentence_ends(vocabulary_path())
    inside = [r for r in cuts if reference_ids(texts[r.doc_id])[r.start - 1] not in closing]
    assert len(cuts) > 500 and len(inside) < 0.1 * len(cuts)


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "one long run " * 40000, 4: "x" * 5000, 5: "Short. Text!\nYes?",
             6: "One.<|endoftext|>Two."}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()],
                                 "doc_id long, text string, length int")
    assert check_packing(packing.pack_documents(docs, vocabulary_path()).collect(), texts, 1024) < 0.05
    small = packing.pack_documents(docs, vocabulary_path(), length=7)
    check_packing(small.collect(), texts, 7)
    twice = packing.pack_documents(docs.where("doc_id = 5").union(docs.where("doc_id = 5")), vocabulary_path())
    assert sorted(r.start for r in twice.collect() if r.start == 0) == [0, 0]
    assert packing.pack_documents(docs.limit(0), vocabulary_path()).collect() == []
