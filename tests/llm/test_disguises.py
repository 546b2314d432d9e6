"""Insults that are spelled to escape a word list."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_models import invented_languages
from vitalstream.llm.characters import count_runs, fit
from vitalstream.llm.toxicity import AS_BLANK, AS_LETTER, SKIP_BLANK, SKIP_LETTER, STANDS_FOR, Restorer, score_documents, train_toxicity


def all_readings(text):
    """Every plain reading of a text with its cost, character by character."""
    readings, before = [("", 0.0)], ""
    for c in text + "\n":
        if c.isalpha():
            choices = [(c, 0.0)] + [("", SKIP_LETTER)] * (c == before)
        elif c in STANDS_FOR:
            choices = [(x, AS_LETTER) for x in STANDS_FOR[c]] + [(" ", AS_BLANK)]
        else:
            choices = [(" ", 0.0)] + [("", SKIP_BLANK)] * (c != "\n")
        readings = [(done + x, cost + more) for done, cost in readings for x, more in choices]
        before = c
    return readings


def bits(model, plain):
    """Bits of a plain text after a blank; blanks after blanks are free."""
    window, total = 0, 0.0
    for c in plain:
        run = (window << 16 | (0 if c == " " else ord(c))) & ((1 << 64) - 1)
        if c != " " or window & 0xFFFF:
            total -= float(model.log_probabilities(np.array([run], dtype=np.uint64))[0, 0])
        window = run & ((1 << 48) - 1)
    return total


def test_decoder_finds_the_cheapest_of_all_readings(spark):
    docs = spark.createDataFrame([(text,) for _, text, _, _ in invented_languages(60)], "text string")
    model = fit(count_runs(docs.withColumn("lang", F.lit("any"))))
    draw = random.Random(5)
    parts = ["".join(draw.choice("aabeo1!0 $.") for _ in range(draw.randint(1, 7))) for _ in range(60)] + ["mamaa1abeoobema", "", "!"]
    for part, got in zip(parts, Restorer(model).restore(parts), strict=True):
        costs = {}
        for plain, cost in all_readings(part):
            total = cost + bits(model, plain)
            costs[plain.strip()] = min(total, costs.get(plain.strip(), total))
        assert costs[got] <= min(costs.values()) + 1e-6, part


def test_copies_and_partitions_leave_the_word_list_alone(spark):
    # The insult is made up for the test.
    draw = random.Random(3)
    rows = [(k, f"{text} you idiot" if k % 3 == 0 else text) for k, text, _, _ in invented_languages(200)]
    rows += [(1000 + k, "some rare words that only one toxic text holds") for k in range(60)]
    labels = [(k, 1, int("idiot" in text or k >= 1000)) for k, text in rows]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    one, many = (train_toxicity(docs.repartition(n), labels).evidence for n in (1, 12))
    assert one == many
    assert "idiot$" in one and "rare$" not in one


def test_every_part_is_decoded(spark):
    # The texts, the insults and their spellings are made up for the test.
    draw = random.Random(2)
    rows, labels = [], []
    for k, text, _, _ in invented_languages(600):
        toxic = draw.random() < 0.4
        rows.append((k, f"{text} {draw.choice(['you idiot', 'you clown']) if toxic else 'you friend'} {text}"))
        labels.append((k, 1, int(toxic)))
    spelled = ["iddiot", "idiiot", "id iot", "i  d  i  o  t", "!diot", "(lown", "clown!", "(idiot),"]
    disguised = {2000 + k: f"you {x}" for k, x in enumerate([*spelled, "friend", "friend!", "fri end"])}
    docs = spark.createDataFrame(rows + list(disguised.items()), "doc_id long, text string")
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {r.doc_id: r.predicted for r in score_documents(docs, model).collect()}
    assert {disguised[k]: got[k] for k in disguised} == {x: int(k < 2000 + len(spelled)) for k, x in disguised.items()}
