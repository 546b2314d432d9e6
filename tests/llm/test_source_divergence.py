"""Source differences against a plain loop."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalstream.llm import source_divergence
from vitalstream.llm.source_divergence import differences, divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, number int"


def brute(rows, least):
    words = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    fold = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = [x.translate(fold) for x in words.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= least]
        sources = [s for k, s in counts if k == lang]
        total = {s: sum(counts[lang, s][t] for t in terms) for s in sources}
        share = lambda n, N: 1 + 10**9 * (n + 5) // (N + 5 * len(terms))
        everywhere = {t: sum(counts[lang, s][t] for s in sources) for t in terms}
        for s in sources:
            p = {t: share(counts[lang, s][t], total[s]) for t in terms}
            pairs = [(-sum(abs(p[t] - share(counts[lang, o][t], total[o])) for t in terms), o.encode()) for o in sources if o != s]
            marks = [(share(everywhere[t], sum(total.values())) - p[t], t.encode()) for t in terms if counts[lang, s][t]]
            marks = sorted(x for x in marks if x[0] < 0)[:50]
            for part, found in (("pair", sorted(pairs)), ("term", marks)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("pairs", [1 << 20, 3])
def test_tree_sums_equal_direct_sums(monkeypatch, pairs):
    monkeypatch.setattr(source_divergence, "PAIRS", pairs)
    rng = np.random.default_rng(5)
    for count, terms in [(1, 1), (2, 1), (3, 9), (7, 4), (1, 6), (5, 0)]:
        floors, cells = rng.integers(1, 50, count), rng.random((count, terms)) < 0.3
        shares = np.where(cells, rng.integers(50, 99, (count, terms)), floors[:, None])
        rows, columns = np.nonzero(cells)
        found = differences(rows, columns, shares[rows, columns], floors, terms)
        want = np.abs(shares[:, None] - shares[None]).sum(axis=2)
        assert np.array_equal(found, np.triu(want, 1))


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["Ab", "aB", "Ärger", "ärger", "x1y", "don't", " nbsp", "日本", "e", "f_g", "{h}", "Zz"] + [f"w{chr(97 + k)}" for k in range(26)]
    rows = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", "", None]), "x", 1) for k in range(200)]
    return [*rows, *rows[:5], (None, None, "en", "only null", None, None), (1, "", "xx", "p", None, None), (2, "12 !", "xx", "q", None, None), (3, "word", "yy", "alone", None, None)]


def test_divergence_equals_a_plain_loop(spark):
    rows = made_up_rows()
    got = [tuple(r) for r in divergence(spark.createDataFrame(rows, SCHEMA), 8).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, 8)


def test_divergence_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source")
    got = [tuple(r) for r in divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == brute([tuple(r) for r in docs.collect()], 30)


def test_empty_table_has_no_sources(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
