"""Sharding, packing, vector search, URL rules and the pipeline."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import documents, invented_texts
from vitalstream.llm.packing import pack_documents, plan_sequences, word_vocabulary
from vitalstream.llm.search import top_vectors
from vitalstream.llm.sharding import permute, shard_documents
from vitalstream.llm.url_trust import host_links, judge_pages


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one(count):
    assert sorted(permute(np.arange(count), count, seed=5)) == list(range(count))


def test_shards_are_even_gapless_and_do_not_depend_on_the_partitions(spark):
    texts = invented_texts()
    docs = documents(spark, texts).union(documents(spark, ["again"] * 3).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars"))
    rows = shard_documents(docs, 7).collect()
    assert len(rows) == len(texts) + 3
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 8, zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows if r.doc_id is not None)
    assert sorted(map(str, rows)) == sorted(map(str, shard_documents(docs.repartition(5), 7).collect()))
    assert shard_documents(docs.limit(0)).isEmpty()


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    texts = [*invented_texts(), "It's 3 o'clock, ok.. İstanbul ÉTÉ été déjà, ,. a b\x1cc", "word, Word. WORD " * 400]
    tokenizer = Tokenizer.from_str(word_vocabulary(os.environ["TOKENIZER_DIR"]))
    rows = pack_documents(documents(spark, texts), word_vocabulary(), size=256, keep_ids=True).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, []))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts)}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.1 * sum(ends.values()) / 256 + 1


def test_plan_places_every_piece():
    histogram = np.random.default_rng(1).integers(0, 50, 513)
    used = np.zeros(513, dtype=int)
    for lengths, repeats in plan_sequences(histogram, 512):
        assert sum(lengths) <= 512 and repeats > 0
        np.add.at(used, lengths, repeats)
    assert (used[1:] == histogram[1:]).all()


def test_top_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(k, (draw.integers(-3, 4, 6) / 4).tolist()) for k in range(230)]
    odd = [(300, None), (400, [1.0, None]), (500, [float("nan")]), (600, [float("inf")]), (700, []), (800, [1.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(4)
    usable = {k: np.pad(np.floor(1024 * np.array(v)), (0, 6 - len(v))).astype(int) for k, v in [*vectors, *odd[4:]]}
    got = {}
    for r in top_vectors(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == {q: [(k, -s) for s, k in sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:10]] for q in usable if q % 100 == 0}
    assert top_vectors(table.limit(0), table.limit(0)).isEmpty()


def test_rules_come_first_and_links_decide_the_rest(spark):
    link = lambda host: f'<a class="x" href="http://{host}/y">y</a>'
    pages = [
        (1, "http://A.good.org/x?q#f", link("news.net")),
        (2, "http://example.org/es/a", ""),
        (3, "https://www.example.org/en/12", ""),
        (4, "http://x.com/de/1", ""),
        (5, "http://news.net/z", ""),
        (6, "http://farm.net", link("x.com") * 3),
        (7, None, None),
        (8, "no scheme", ""),
        (9, "http://bare.org", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {
        1: ("a.good.org", "/x", "org/", "allow"),
        2: ("example.org", "/es/a", "example.org/es/", "block"),
        3: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        4: ("x.com", "/de/1", "com/de/", "block"),
        5: ("news.net", "/z", None, "allow"),
        6: ("farm.net", "", None, "block"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("bare.org", "", None, "allow"),
    }


def test_hosts_are_tied_through_domains_without_pages(spark):
    hosts = ["a.x.com", "b.x.com", "y.com", "10.0.0.1", "11.0.0.1", "m.z.com:80"]
    pages = spark.createDataFrame([(h, '<a href="/in">in</a>') for h in hosts], "host string, html string")
    ties = {(r.host, r.to, r.links) for r in host_links(pages, pages.select("host")).collect()}
    pairs = [("a.x.com", "x.com"), ("b.x.com", "x.com"), ("m.z.com:80", "z.com:80")]
    assert ties == {(*p, 1) for p in pairs} | {(*p[::-1], 1) for p in pairs}
    urls = [(k, f"http://a.x.com/de/{k}", "") for k in range(9)] + [(9, "http://b.x.com/en/", ""), (10, "http://y.com/en/", "")]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(urls, "page_id long, url string, html string")).collect()}
    assert (got[9].verdict, got[10].verdict) == ("block", "allow") and got[9].distrust > 0 == got[10].distrust


def test_pipeline_keeps_the_columns_until_it_packs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, sf0001)
        assert docs.columns == columns
    assert 0.5 * count < docs.count() <= count
