"""Language, toxicity and personal data on invented texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, invented_texts
from vitalstream.llm.characters import CharacterModel, count_runs, fit, fold, pack, read_letters
from vitalstream.llm.language import keep_known_languages, predict_languages, train_languages
from vitalstream.llm.personal_data import KINDS, find_personal_data, mask_personal_data, passes_luhn, pattern_spans, train_field
from vitalstream.llm.toxicity import Restorer, score_documents, train_toxicity

SOUNDS = {"aa": ["ta", "ko", "mi", "ra"], "bb": ["sch", "ung", "pf", "ür"]}


def invented_languages(count: int = 240) -> list[tuple[int, str, str, str]]:
    draw = random.Random(1)
    word = lambda lang: "".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 3)))
    langs = [draw.choice(list(SOUNDS)) for _ in range(count)]
    return [(k, " ".join(word(lang) for _ in range(40)), lang, "s") for k, lang in enumerate(langs)]


def test_letters_are_lower_case_with_single_blanks():
    letters, begins = read_letters(pa.array(["AÉ -- b", None, "", "\U0001f600z"]))
    rows = ["".join(chr(c) if c else " " for c in letters[a : b - 3]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    assert [r.rstrip() for r in rows] == ["aé b", "", "", "z"]


def test_probabilities_of_a_model_add_up_to_one(spark):
    texts = spark.createDataFrame([("abra cadabra", "x"), ("banana band", "x")], "text string, lang string")
    model: CharacterModel = fit(count_runs(texts))
    letters = [0, *map(ord, sorted(set("abracadabrabananaband")))]
    for context in ("abr", "ban", "zzz"):
        runs = pack(np.concatenate([np.array([*map(ord, context), c], dtype=np.uint64) for c in letters]))[::4]
        assert 2.0 ** model.log_probabilities(runs)[:, 0] @ np.ones(len(letters)) == pytest.approx(1, abs=0.2)


def test_a_small_language_keeps_its_runs_beside_a_large_one(spark):
    runs = pack(np.array([*map(ord, "abracadabra")], dtype=np.uint64))
    small = spark.createDataFrame([(f"small{k}", int(run), 1) for k in range(9) for run in runs], "lang string, run long, times long")
    model = fit(small.union(spark.range(900_000).selectExpr("'large'", "id * 7919 + 1", "2L")))
    assert model.languages[1:] == [f"small{k}" for k in range(9)]
    assert (model.log_probabilities(runs)[:, 1:] > -3).all()


def test_languages_are_told_apart_and_noise_is_rejected(spark):
    rows = invented_languages()
    odd = [(1000, None, "aa", "s"), (1001, "12 34", "aa", "s"), (1002, "qxzjw vkqxj wzqkx jqxzv " * 9, None, "s")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in predict_languages(docs, train_languages(docs)).collect()}
    assert all(got[k].lang_pred == lang and got[k].accepted for k, _, lang, _ in rows)
    assert [got[k].lang_pred for k in (1000, 1001)] == ["und", "und"]
    assert not any(got[k].accepted for k in (1000, 1001, 1002))
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows}
    nameless = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in predict_languages(nameless, train_languages(nameless)).collect()} == {"und"}


def test_disguised_insults_are_restored_and_scored(spark):
    # The texts and the insult are made up for the test.
    draw = random.Random(2)
    rows, labels = [], []
    for k, text, _, _ in invented_languages(600):
        toxic = draw.random() < 0.4
        rows.append((k, f"{text} {'you idiot' if toxic else 'you friend'} {text}"))
        labels.append((k, 1, int(toxic)))
    disguised = {2000: "you 1d10t", 2001: "you i d i o t", 2002: "you idiiiiot", 2003: "you friend", 2004: None, 2005: ""}
    docs = spark.createDataFrame(rows + list(disguised.items()), "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert Restorer(model.restorer.model).restore(["1d10t", "", "1d10t,"]) == ["idiot", "", "idiot"]
    got = {r.doc_id: r for r in score_documents(docs, model).collect()}
    assert [got[k].predicted for k in disguised] == [1, 1, 1, 0, 0, 0]
    assert all(got[k].predicted == toxic for k, _, toxic in labels)
    assert all(0 <= r.score <= 1 for r in got.values())


def plain_spans(text):
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_equal_plain_regular_expressions():
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(["@", ".", "a", "b-", "_", "1", "25", "300", "+", " ", "(", "4111111111111111", "1.2.3.4", "x@y.z"], k=draw.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_similar_words_share_their_label_and_are_masked(spark):
    # All addresses and numbers are made up for the test.
    filler = [f"call +1 (555) 555-{k:04} or mail user{k}@mail.example.com, order {k}" for k in range(1000, 1080)]
    texts = [*filler, "card 4111111111111111 and again 5111111111111111 there", "a b", None, ""]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in find_personal_data(docs, train_field(docs)).collect()}
    card = got[len(filler)]
    assert (card.n_card, card.base, card.spans) == (1, "card:5:21", "card:5:21,card:32:48")
    assert all(got[k].spans == "" and got[k].n_phone == 0 for k in range(len(filler) + 1, len(texts)))
    assert all(len(got[k].base.split(",")) == 2 for k in range(len(filler)))
    masked = {r.doc_id: r for r in mask_personal_data(docs).collect()}
    assert masked[0].text == "call <PHONE> or mail <EMAIL>, order 1000" and masked[0].n_chars == len(masked[0].text)
    assert masked[len(texts) - 2].text is None and KINDS[0] == "email"


def test_odd_texts_do_not_break_the_models(spark):
    docs = documents(spark, invented_texts())
    labels = docs.selectExpr("doc_id", "1 as quality", "cast(doc_id % 2 as int) as toxic")
    assert predict_languages(docs, train_languages(docs)).count() == docs.count()
    assert score_documents(docs, train_toxicity(docs, labels)).count() == docs.count()
    empty = docs.limit(0)
    assert score_documents(empty, train_toxicity(empty, labels.limit(0))).isEmpty()
    assert find_personal_data(empty, train_field(empty)).isEmpty()


def test_usual_bits_come_from_every_training_text(spark):
    # Made-up texts; more than any fixed number of documents would show.
    docs = spark.range(9000).selectExpr("id as doc_id", "concat(repeat('ab ', 40), md5(cast(id as string)), repeat(' cab', 3)) as text", "if(id % 3 = 0, 'xx', 'yy') as lang")
    model = train_languages(docs)
    rows = docs.where(fold() != 1).toArrow()
    bits, lengths = model.characters.cross_entropies(rows["text"].combine_chunks())
    lang = np.array(rows["lang"].to_pylist())
    assert (lengths >= 100).all()
    want = [bits[lang == name, k].mean() for k, name in enumerate(model.characters.languages)]
    assert np.allclose(model.usual, want, rtol=1e-12)


def test_noise_does_not_vouch_for_itself(spark):
    # Made-up texts; the noise claims to be of one of the languages.
    rows, draw = invented_languages(), random.Random(8)
    noise = [(k, " ".join("".join(draw.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(60)), rows[0][2], "s") for k in range(1000, 1006)]
    docs = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string, source string")
    assert {r.f for r in docs.where("doc_id >= 1000").select(fold().alias("f")).collect()} == {0, 1, 2}
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == [k for k, *_ in rows]
