"""Find personal data, by patterns and by a skip-chain conditional random field.

Patterns give the sure spans. The field then labels the other words that hold a
digit or an at sign, or that repeat the name part of an address. A word shares
potentials with the one before it and, over any distance, with the previous word
that is the same or similar, so a number that is a phone number in one place is
one everywhere in its document. Loopy message passing finds the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.llm.tables import read_table, ship_package

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits or at signs that the field's weights are learned from, at most about so many.
SAMPLE = 20_000
ROUNDS = 10
#: An added span needs at least this probability.
SURE = 0.8
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")


def passes_luhn(digits: str) -> bool:
    """Check digit rule of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each sign is tried once, so long texts take linear time."""
    end = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            end = domain.end()
            yield begin, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Sure spans (kind, start, end), by kind and then by start."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def marked_words(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Words that can be personal data: with a digit or at sign, or repeating an address's name."""
    found = set()
    end = 0
    for m in iter(lambda: _MARKED.search(text, end), None):
        begin = m.start()
        while begin > end and not text[begin - 1].isspace():
            begin -= 1
        word = _WORD.match(text, begin)
        end = word.end()
        found.add((begin, end))
    names = {text[s:e].split("@")[0] for kind, s, e in spans if kind == 0}
    names = [re.escape(x) for x in names if len(x) > 4 and not x.isdigit()]
    if names:
        found.update(m.span() for m in re.finditer(rf"(?<!\S)(?:{'|'.join(sorted(names, key=len, reverse=True))})(?!\S)", text))
    return sorted(found)


def describe(word: str) -> list[float]:
    """Shape of a word, as numbers from 0 to 1."""
    digits, letters = sum(c.isdigit() for c in word), sum(c.isalpha() for c in word)
    core = word.strip(".,;:!?\"'")
    return [1.0, "@" in word, word.startswith("+"), "(" in word or ")" in word, core.count(".") == 3 and not letters, "-" in word, letters > 0, letters > 8, digits == 0, 0 < digits < 5, 5 <= digits < 8, 8 <= digits < 12, 12 <= digits < 16, 16 <= digits < 20, digits >= 20]


def same_thing(word: str) -> str:
    """What repeated or similar words have in common: the last digits, or the name before an at sign."""
    digits = "".join(c for c in word if c.isdigit())
    return digits[-7:] if len(digits) > 6 else word.split("@")[0].strip(".,;:!?\"'()").lower()


@dataclass
class Field:
    """Potentials of labels (0: none, then the kinds): by shape, by the word before, and by similar words."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, unary: np.ndarray, edges: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """Probability of each label at each word, by loopy message passing."""
        if not len(edges):
            beliefs = unary
        else:
            tables = np.where(skips[:, None, None], self.skip, self.chain)
            source, target = np.concatenate([edges, edges[:, ::-1]]).T
            tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(edges))
            messages = np.zeros((len(source), unary.shape[1]))
            for _ in range(ROUNDS):
                beliefs = unary.copy()
                np.add.at(beliefs, target, messages)
                out = np.logaddexp.reduce((beliefs[source] - messages[back])[:, :, None] + tables, axis=1)
                messages = 0.5 * messages + 0.5 * (out - out.max(axis=1, keepdims=True))
            beliefs = unary.copy()
            np.add.at(beliefs, target, messages)
        beliefs = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
        return beliefs / beliefs.sum(axis=1, keepdims=True)

    def added_spans(self, text: str, sure: list[Span]) -> list[Span]:
        """Spans that the field adds to the sure ones; none overlaps those."""
        words = marked_words(text, sure)
        labels = known_labels(words, sure)
        if not (labels == 0).any() or not (labels > 0).any():
            return []
        edges, skips = links(text, words)
        unary = np.array([describe(text[s:e]) for s, e in words], dtype=float) @ self.shape
        unary[labels > 0] = -50.0
        unary[labels > 0, labels[labels > 0]] = 0.0
        chance = self.marginals(unary, edges, skips)
        best = chance.argmax(axis=1)
        new = np.flatnonzero((labels == 0) & (best > 0) & (chance.max(axis=1) >= SURE))
        spans: list[Span] = []
        for k in new:
            begin, end = words[k]
            if spans and spans[-1][0] == best[k] - 1 and text[spans[-1][2] : begin].isspace() and begin - spans[-1][2] == 1:
                begin = spans.pop()[1]
            spans.append((int(best[k]) - 1, begin, end))
        return spans


def known_labels(words: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Label of each word that a sure span touches, else 0."""
    labels = np.zeros(len(words), dtype=int)
    starts = np.array([s for s, _ in words])
    ends = np.array([e for _, e in words])
    for kind, s, e in spans:
        labels[np.searchsorted(ends, s, side="right") : np.searchsorted(starts, e)] = kind + 1
    return labels


def links(text: str, words: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that share potentials, and which of them are skips to a similar word."""
    pairs, skips, last = [], [], {}
    for k, (s, e) in enumerate(words):
        if k and s - words[k - 1][1] == 1:
            pairs.append((k - 1, k))
            skips.append(False)
        key = same_thing(text[s:e])
        if len(key) > 4:
            if key in last:
                pairs.append((last[key], k))
                skips.append(True)
            last[key] = k
    return np.array(pairs, dtype=int).reshape(-1, 2), np.array(skips, dtype=bool)


def train_field(docs: DataFrame, most: int = SAMPLE) -> Field:
    """Learn potentials from the sure spans of about ``most`` documents with digits or at signs.

    Shapes are weighted by logistic regression, neighbours and similar words by
    how often their labels go together. The documents are chosen by a hash.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    share = min(1.0, most / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    size, kinds = len(describe("")), len(KINDS) + 1

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple, int] = {}
        for batch in batches:
            for text in batch["text"].to_pylist():
                sure = pattern_spans(text)
                words = marked_words(text, sure)
                labels = known_labels(words, sure)
                edges, skips = links(text, words)
                seen = [("shape", int("".join(str(int(x)) for x in describe(text[s:e])), 2), int(y)) for (s, e), y in zip(words, labels, strict=True)]
                seen += [("skip" if skip else "chain", int(labels[a]), int(labels[b])) for (a, b), skip in zip(edges, skips, strict=True)]
                for x in seen:
                    rows[x] = rows.get(x, 0) + 1
        if rows:
            kind, a, b = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(kind), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(list(rows.values()), pa.int64())], names=["what", "a", "b", "n"])

    # At most one row for each combination of shape and label.
    counts = sample.mapInArrow(observe, "what string, a long, b long, n long").groupBy("what", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes = [r for r in counts if r["what"] == "shape"]
    weights = np.zeros((size, kinds))
    if shapes:
        x = np.array([[float(c) for c in f"{r['a']:0{size}b}"] for r in shapes])
        y, n = np.eye(kinds)[[r["b"] for r in shapes]], np.array([r["n"] for r in shapes], dtype=float)
        for _ in range(500):
            guess = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
            guess /= guess.sum(axis=1, keepdims=True)
            weights += x.T @ ((y - guess) * n[:, None]) / n.sum() * 2.0 - 1e-4 * weights
    tables = {}
    for what in ("chain", "skip"):
        table = np.ones((kinds, kinds))
        for r in counts:
            if r["what"] == what:
                table[r["a"], r["b"]] += r["n"]
        table = (table + table.T) / table.sum() / 2
        tables[what] = np.log(table / np.outer(table.sum(axis=1), table.sum(axis=0)))
    # Similar words agree: what the sample shows of them is never weaker than even odds of ten.
    tables["skip"] = np.maximum(tables["skip"], np.log(10.0) * (2 * np.eye(kinds) - 1))
    return Field(weights, tables["chain"], tables["skip"])


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Sure and added spans of one text."""
    if not _MARKED.search(text):
        return [], []
    sure = pattern_spans(text)
    return sure, field.added_spans(text, sure) if sure else []


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Sure spans of each document by number and as text, and all spans as text.

    Spans are written kind:start:end in characters. Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string"
    names = [x.split()[0] for x in schema.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text or "", shared.value) for text in batch["text"].to_pylist()]
            counts = [pa.array([sum(s[0] == k for s in sure) for sure, _ in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.record_batch([batch["doc_id"], *counts, pa.array([_written(sure) for sure, _ in found], pa.string()), pa.array([_written(sure + added) for sure, added in found], pa.string())], names=names)

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets.

    All columns stay; ``n_chars``, if there is one, becomes the new length.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(train_field(docs))

    @F.udf("string", useArrow=True)
    def masked(text: str | None) -> str | None:
        if not text:
            return text
        sure, added = all_spans(text, shared.value)
        out, end = [], 0
        for kind, start, stop in sorted(sure + added, key=lambda span: (span[1], -span[2])):
            if start >= end:
                out += [text[end:start], f"<{KINDS[kind].upper()}>"]
            end = max(end, stop)
        return "".join([*out, text[end:]])

    out = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns)).to(T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_field(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
