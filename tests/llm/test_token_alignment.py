"""Token alignment against a plain loop over bytes."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitalstream.llm import token_alignment
from vitalstream.llm.token_alignment import align_tokens, vocabularies

SCHEMA = "doc_id long, text string, pair string, slot int"

TEXTS = [
    None, "", " ", "  two  blanks ", "the cat sat on the mat", "the cat sat on the mat", "The café’s naïve über-dog…", "a\tb\n\n c\r\n  d",
    "one  two  three　 four\x1f five", "▁ literal ▁mark", "<|endoftext|> <s> </s> <unk> <0x41>", "don't we'll they've", "日本語の テキスト です。 漢字",
    "\U0001f600 \U0001f468‍\U0001f469‍\U0001f467 ok", "x" * 3000, "the " * 900, "\x00\x01 control", "12345 6.789e10 !!! ???", "﻿bom ﬁne ①",
]


def brute(texts):
    definition, model = vocabularies()
    a, b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    alphabet, extra = {}, 256
    for x in range(256):
        if 33 <= x <= 126 or 161 <= x <= 172 or 174 <= x <= 255:
            alphabet[chr(x)] = x
        else:
            alphabet[chr(extra)] = x
            extra += 1
    documents, found = Counter(), []
    for text in texts:
        if not text:
            found.append(None)
            continue
        sides = []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        for ids, data in [
            (ids_a, [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]),
            (ids_b, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]),
        ]:
            at, spans = 0, []
            for i, x in zip(ids, data):
                spans.append((at, at + len(x), i))
                at += len(x)
            sides.append((spans, b"".join(data)))
        (A, x), (B, y) = sides
        if not x == y == (" " + text).encode():
            found.append(None)
            continue
        links = [(i, j) for s, e, i in A for t, f, j in B if s < f and t < e]
        documents.update(set(links))
        ends, groups = sorted({e for _, e, _ in A} & {e for _, e, _ in B}), []
        for lo, hi in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for s, e, i in side if lo < e <= hi) for side in (A, B)))
        found.append((len(A), len(B), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    rows = [(*f[:3], len(f[3]), sum(documents[x] == best[x[0]] for x in f[3]), sum(documents[x] for x in f[3]), f[4]) if f else (0,) * 6 + ("",) for f in found]
    return rows, documents, Counter(x for f in found if f for x in f[3])


@pytest.mark.parametrize("container", [1 << 20, 40])
def test_alignment_equals_a_plain_loop(spark, monkeypatch, container):
    monkeypatch.setattr(token_alignment, "CONTAINER", container)
    rows, documents, links = brute(TEXTS)
    docs = spark.createDataFrame([(None if k == 3 else k, text, "x", 1) for k, text in enumerate(TEXTS)], SCHEMA).coalesce(2)
    got, pairs = align_tokens(docs, *vocabularies())
    got = {r.doc_id: tuple(r)[1:] for r in got.collect()}
    assert got == {None if k == 3 else k: row for k, row in enumerate(rows)}
    assert {((r.a, r.b), r["count"], r.links) for r in pairs.collect()} == {(k, n, links[k]) for k, n in documents.items()}


def test_empty_table_has_no_alignment(spark):
    documents, pairs = align_tokens(spark.createDataFrame([], SCHEMA), *vocabularies())
    assert documents.isEmpty() and pairs.isEmpty()


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="no tables")
def test_alignment_of_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect() if len(r.text or "") < 3000}
    rows, _, _ = brute(texts.values())
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("text is null or length(text) < 3000")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *vocabularies())[0].collect()}
    assert got == dict(zip(texts, rows))
