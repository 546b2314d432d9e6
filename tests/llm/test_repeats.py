"""Repeated passages, near copies and test items against plain nested loops."""

import pyarrow as pa
import pytest

from tests.llm.texts import documents, invented_texts
from vitalstream.llm import repeated_text
from vitalstream.llm.decontamination import drop_leaks, find_leaks
from vitalstream.llm.near_copies import drop_near_copies, group_near_copies, runs_needed
from vitalstream.llm.repeated_text import cut_repeats


def words_of(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("seed", [3, 4])
def test_cut_repeats_matches_a_scan_in_order(spark, seed):
    texts = invented_texts(seed)
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        words = words_of(text)
        cut = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                cut.update(range(i, i + 20))
            seen.add(window)
        expected[k] = (len(words), len(cut), b" ".join(w for i, w in enumerate(words) if i not in cut).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_repeats(documents(spark, texts)).collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_near_copies_match_all_pairs(spark):
    texts = invented_texts()
    sets = {}
    for text in texts:
        if words := words_of(text):
            sets[text] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    similar = {t: {u for u in sets if u != t and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in sets}

    def group(text):
        found, waiting = {text}, [text]
        while waiting:
            new = similar[waiting.pop()] - found
            found |= new
            waiting += new
        return found

    expected = {k: (min(texts.index(x) for x in group(t)), len(similar[t]), texts.count(t)) if t in sets else (k, 0, 1) for k, t in enumerate(texts)}
    docs = documents(spark, texts)
    got = {r.doc_id: (r.class_id, r.links, r.copies) for r in group_near_copies(docs).collect()}
    assert got == expected
    assert any(links for _, links, _ in expected.values())
    kept = {r.doc_id for r in drop_near_copies(docs).collect()}
    assert kept == {k for k, (first, _, _) in expected.items() if k == first}


def test_runs_reach_the_recall():
    runs = runs_needed(0.8, 0.99)
    assert 1 - (1 - 0.8**3) ** runs >= 0.99 > 1 - (1 - 0.8**3) ** (runs - 1)


def test_leaks_are_found_whole_and_reordered_but_not_in_part(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    words = item.split()
    texts = [
        f"before {item} after",
        f"Before: {item.upper()}!",
        " ".join(["x", *words[10:], "y", *words[:10], "z"]),
        " ".join(words[:10]),
        "nothing of it",
        None,
        "",
    ]
    docs = documents(spark, texts).withColumnRenamed("source", "coverage")  # a name that the result has too
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in find_leaks(docs, items).collect()}
    assert got == {(0, 7): (1.0, 1), (1, 7): (1.0, 1), (2, 7): (1.0, 2)}
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {3, 4, 5, 6}
    assert find_leaks(docs, items.limit(0)).isEmpty()
    assert find_leaks(docs.where("doc_id > 3"), items).isEmpty()


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert cut_repeats(empty).isEmpty()
    assert group_near_copies(empty).isEmpty()


def test_near_copies_without_ids_and_with_clashing_columns(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(None, text, 1, "a"), (None, text, 1, "a"), (5, text + " end", 2, "b"), (6, "something else that is alone here", 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id int, kept_key string")
    assert {(r.doc_id, r.class_id, r.links) for r in group_near_copies(docs).collect()} == {(None, 5, 1), (5, 5, 1), (6, 6, 0)}
    assert sorted((r.doc_id, r.kept_id, r.kept_key) for r in drop_near_copies(docs).collect()) == [(5, 2, "b"), (6, 3, None)]


def test_a_worker_takes_up_a_megabyte_of_text_at_once():
    batch = pa.record_batch([pa.array(["word " * 200] * 5000)], names=["text"])
    parts = [part["text"][0].as_py() for part in repeated_text._per_slice(iter([batch]), lambda part, words, rows: [pa.array([part["text"].nbytes])], ["text"])]
    assert len(parts) > 1 and max(parts) < 1.1 * 2**20
