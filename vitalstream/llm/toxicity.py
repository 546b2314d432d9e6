"""Score texts for toxicity after undoing disguises.

Insults are often spelled with digits and signs, letters set apart, or letters
repeated. Such a spelling is read as a lattice of what each character may stand
for, and the likeliest path under a character model of the corpus restores the
text. Restored words are then looked up among words and word beginnings that
labelled toxic documents hold far more often than others.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.characters import ORDER, CharacterModel, count_runs, fit, fold, is_letter
from vitalstream.llm.tables import read_table, ship_package
from vitalstream.llm.words import slices

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t", "(": "c"}
#: Cost in bits of reading a sign as a letter, as a blank, and of skipping a repeated letter or a blank.
AS_LETTER, AS_BLANK, SKIP_LETTER, SKIP_BLANK = 2.0, 6.0, 1.0, 0.5
#: Labelled documents that the word list is learned from, at most; the whole table if it is smaller.
LABELLED = 400_000
THRESHOLD = 0.7

_APART = re.compile(r"(?<![^\W_])[^\W_](?:(?:\s+|[.*_\-])[^\W_]){3,}(?![^\W_])")
_LETTERS = re.compile(r"[^\W\d_]+")
#: ASCII signs that stand for no letter; at the edge of a part they are blanks like the one that follows.
_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalpha() and c not in STANDS_FOR)
_REMEMBERED = 400_000
_BLANK, _NOTHING, _END = ord(" "), 0, ord("\n")
_STATE = np.uint64((1 << 16 * (ORDER - 1)) - 1)


@dataclass
class Restorer:
    """Viterbi decoder over the readings of disguised text.

    The character model knows a path by its last three letters. After three
    letters with a single reading, all paths agree on these, so what comes
    before and after can be decoded apart. Only the stretches between such
    letters have several paths; each different stretch is decoded once, many at
    a time. No path is given up before another one is known to be better.
    """

    model: CharacterModel
    known: dict[tuple[str, str], str] = field(default_factory=dict)

    def restore(self, parts: list[str]) -> list[str]:
        """The likeliest plain reading of each piece of lower-case text; a blank follows each."""
        if not parts:
            return []
        parts = [x.strip(_EDGES) for x in parts]
        text = "".join(f"{x}\n" for x in parts)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        ends = np.cumsum(lengths)
        starts = ends - lengths
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        one_reading = np.zeros(len(codes), dtype=bool)
        one_reading[1:] = codes[1:] != codes[:-1]
        one_reading[starts] = True
        one_reading &= is_letter(codes)
        one_reading[ends - 1] = True
        several = np.flatnonzero(~one_reading)
        owner = np.searchsorted(ends, several, side="right")
        new = np.ones(len(several), dtype=bool)
        new[1:] = (np.diff(several) >= ORDER) | (np.diff(owner) > 0)
        begin, part = several[new], owner[new]
        end = np.minimum(several[np.roll(new, -1)] + ORDER, ends[part])
        before = np.maximum(begin - (ORDER - 1), starts[part])
        stretches = [(text[a:b], text[b:c]) for a, b, c in zip(before.tolist(), begin.tolist(), end.tolist(), strict=True)]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self.decode([x for x in dict.fromkeys(stretches) if x not in self.known])
        out, done = parts, -1
        pieces: list[str] = []
        at = 0
        for k, b, c, stretch in zip(part.tolist(), begin.tolist(), end.tolist(), stretches, strict=True):
            if k != done:
                if pieces:
                    out[done] = ("".join(pieces) + text[at : int(ends[done])]).strip()
                pieces, at, done = [], int(starts[k]), k
            pieces += (text[at:b], self.known[stretch])
            at = c
        if pieces:
            out[done] = ("".join(pieces) + text[at : int(ends[done])]).strip()
        return out

    def decode(self, stretches: list[tuple[str, str]]) -> None:
        """Decode stretches, each given with the letters before it; similar lengths go together."""
        stretches.sort(key=lambda x: len(x[1]))
        begin = 0
        while begin < len(stretches):
            end = begin + 1
            most = max(16, 2 * len(stretches[begin][1]))
            while end < len(stretches) and end - begin < 50_000 and len(stretches[end][1]) <= most:
                end += 1
            some = stretches[begin:end]
            self.known.update(zip(some, self._decode(some), strict=True))
            begin = end

    def _bits(self, runs: np.ndarray) -> np.ndarray:
        if not self.model.languages:
            return np.zeros(len(runs))
        different, place = np.unique(runs, return_inverse=True)
        return -self.model.log_probabilities(different)[place, 0].astype(float)

    def _decode(self, stretches: list[tuple[str, str]]) -> list[str]:
        lengths = np.array([len(text) for _, text in stretches])
        codes = np.zeros((lengths.max(), len(stretches)), dtype=np.uint32)
        for k, (_, text) in enumerate(stretches):
            codes[: len(text), k] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        state = np.zeros(len(stretches), dtype=np.uint64)
        for k, (before, _) in enumerate(stretches):
            for c in before:
                state[k] = (int(state[k]) << 16 | ord(c) & 0xFFFF) & int(_STATE)
        last = np.array([ord(before[-1]) if before else 0 for before, _ in stretches], dtype=np.uint32)
        owner, cost = np.arange(len(stretches)), np.zeros(len(stretches))
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        for step, row in enumerate(codes):
            going = lengths[owner] > step
            path, read, more = _readings(row[owner], last[owner], going)
            emitted = np.where(read == _BLANK, 0, read & 0xFFFF).astype(np.uint64)
            run = state[path] << np.uint64(16) | emitted
            total = cost[path] + more
            priced = (read != _NOTHING) & ((read != _BLANK) | (state[path] & np.uint64(0xFFFF) > 0))
            total[priced] += self._bits(run[priced])
            after = np.where(read == _NOTHING, state[path], run & _STATE)
            order = np.lexsort((total, after, owner[path]))
            best = np.ones(len(order), dtype=bool)
            best[1:] = (np.diff(owner[path][order]) > 0) | (after[order][1:] != after[order][:-1])
            kept = order[best]
            steps.append((path[kept], read[kept]))
            owner, state, cost, last = owner[path[kept]], after[kept], total[kept], row
        order = np.lexsort((cost, owner))
        at = order[np.unique(owner[order], return_index=True)[1]]
        out = np.zeros(codes.shape, dtype=np.uint32)
        for step in range(len(steps) - 1, -1, -1):
            path, read = steps[step]
            out[step] = read[at]
            at = path[at]
        return [column[column != _NOTHING].tobytes().decode("utf-32-le") for column in np.ascontiguousarray(out.T)]


def _reading_table() -> tuple[np.ndarray, np.ndarray]:
    """First and second letter that each ASCII sign may stand for."""
    table = np.zeros((2, 128), dtype=np.uint32)
    for sign, letters in STANDS_FOR.items():
        table[: len(letters), ord(sign)] = [ord(x) for x in letters]
    return table[0], table[1]


_FIRST, _SECOND = _reading_table()


def _readings(codes: np.ndarray, before: np.ndarray, going: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the next character of each path may stand for: the path, the character read, and its cost."""
    letter = is_letter(codes)
    ascii_code = np.minimum(codes, 127)
    first, second = (np.where(codes < 127, table[ascii_code], 0) for table in (_FIRST, _SECOND))
    sign = ~letter & (first > 0)
    other = ~letter & ~sign
    choices = [
        (~going, _NOTHING, 0.0),
        (going & letter, codes, 0.0),
        (going & letter & (codes == before), _NOTHING, SKIP_LETTER),
        (going & sign, first, AS_LETTER),
        (going & sign & (second > 0), second, AS_LETTER),
        (going & sign, _BLANK, AS_BLANK),
        (going & other, _BLANK, 0.0),
        (going & other & (codes != _END), _NOTHING, SKIP_BLANK),
    ]
    paths = [np.flatnonzero(where) for where, _, _ in choices]
    read = [x[path] if isinstance(x, np.ndarray) else np.full(len(path), x, dtype=np.uint32) for path, (_, x, _) in zip(paths, choices, strict=True)]
    more = [np.full(len(path), x) for path, (_, _, x) in zip(paths, choices, strict=True)]
    return np.concatenate(paths), np.concatenate(read), np.concatenate(more)


@dataclass
class Parts:
    """Texts cut at their blanks: for each occurrence its text and its part, both by number."""

    different: list[str]
    text: np.ndarray
    part: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Parts:
        """Parts of lower-case texts in order; letters set apart follow as one more part."""
        cut = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
        apart = [(k, " ".join(m.split())) for k, text in enumerate(texts) for m in _APART.findall(text)]
        found = pa.chunked_array([cut.flatten(), pa.array([x for _, x in apart], pa.string())]).combine_chunks().dictionary_encode()
        owner = np.repeat(np.arange(len(texts)), np.diff(cut.offsets.to_numpy()))
        return cls(found.dictionary.to_pylist(), np.append(owner, [k for k, _ in apart]).astype(np.int64), found.indices.to_numpy())


#: Evidence of a part, its restored text, the number of the beginning that its last word is (or 0), and the first letter.
Reading = tuple[float, str, int, int]


def _then(beginning: np.ndarray | int, letter: np.ndarray | int) -> np.ndarray | int:
    """One number for a beginning of a word and the letter after it."""
    return beginning * 0x110000 + letter


@dataclass
class ToxicityModel:
    """Evidence of words (log odds), and what share of texts with so much evidence is toxic."""

    restorer: Restorer
    evidence: dict[str, float] = field(default_factory=dict)
    steps: tuple[np.ndarray, np.ndarray] = field(default_factory=lambda: (np.array([-9.0, 9.0]), np.array([0.0, 1.0])))
    known: dict[str, Reading] = field(default_factory=dict)
    beginnings: dict[str, int] = field(default_factory=dict)
    continued: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    heads: set[str] = field(default_factory=set)

    def learn(self, evidence: dict[str, float]) -> None:
        """Take over the evidence, and how its words may begin before a blank cuts them."""
        self.evidence = evidence
        longer = sorted({x[:k] for x in evidence for k in range(2, len(x.rstrip("$")) + 1)})
        self.beginnings = {x: k for k, x in enumerate(dict.fromkeys(x[:-1] for x in longer), 1)}
        self.continued = np.array([_then(self.beginnings[x[:-1]], ord(x[-1])) for x in longer], dtype=np.int64)
        self.heads = {x[:3] for x in evidence}
        self.known.clear()

    def weigh(self, word: str) -> float:
        """The greatest evidence that a word gives."""
        return max(self.evidence.get(x, -9.0) for x in features(word))

    def read(self, parts: list[str]) -> list[Reading]:
        """What each part says; words count as restored and as written."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [x for x in parts if x not in self.known]
        for part, restored in zip(new, self.restorer.restore(new), strict=True):
            evidence = max([self.weigh(x) for x in words(part, restored) if f"{x}$"[:3] in self.heads], default=-9.0)
            plain = [restored] if restored.isalpha() else _LETTERS.findall(restored) or [""]
            self.known[part] = (evidence, restored, self.beginnings.get(plain[-1], 0), ord(plain[0][:1] or "\0"))
        return [self.known[x] for x in parts]

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The greatest evidence that any word of each text gives, also if blanks cut the word."""
        parts = Parts.of([text.lower() for text in texts])
        best = np.full(len(texts), -9.0)
        if not parts.different:
            return best
        found = self.read(parts.different)
        np.maximum.at(best, parts.text, np.array([x[0] for x in found])[parts.part])
        for k, value in self._cut_words(parts, found, best):
            best[k] = max(best[k], value)
        return best

    def _cut_words(self, parts: Parts, found: list[Reading], best: np.ndarray) -> Iterator[tuple[int, float]]:
        """Evidence of words that blanks cut into neighbouring parts, with the number of the text.

        Only a part that begins a word with evidence can be the first of these.
        The next part must go on with a letter that follows in such a word. The
        decoder decides whether the blanks belong there.
        """
        opens, letter = (np.array([x[k] for x in found], dtype=np.int64)[parts.part] for k in (2, 3))
        first = np.flatnonzero(opens[:-1])
        first = first[np.isin(_then(opens[first], letter[first + 1]), self.continued)]
        joined: list[tuple[int, str, str, float]] = []
        for begin in first.tolist():
            text, end = parts.text[begin], begin + 1
            word = _LETTERS.findall(found[parts.part[begin]][1])[-1]
            while word in self.beginnings and end < len(parts.text) and parts.text[end] == text:
                following = _LETTERS.search(found[parts.part[end]][1])
                if not following:
                    break
                word, end = word + following[0], end + 1
                if (value := self.weigh(word)) > best[text]:
                    joined.append((int(text), " ".join(parts.different[k] for k in parts.part[begin:end]), word, value))
        plain = self.restorer.restore([x for _, x, _, _ in joined])
        for (text, _, word, value), reading in zip(joined, plain, strict=True):
            if word in _LETTERS.findall(reading):
                yield text, value

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score of each text; long texts are read in turn, short ones together."""
        strongest = [self.strongest([x or "" for x in texts[a:b].to_pylist()]) for a, b in slices(texts, 1 << 22)]
        return np.interp(np.concatenate([np.zeros(0), *strongest]), *self.steps)


def words(part: str, restored: str) -> list[str]:
    """Words of a part as restored, then those as written."""
    if restored.isalpha() and part.strip(_EDGES) == restored:
        return [restored]
    found = _LETTERS.findall(restored)
    return found if part == restored else found + [x for x in _LETTERS.findall(part) if x not in found]


def features(word: str) -> list[str]:
    """A word as a whole, and its first three to six letters."""
    return [f"{word}$", *(word[:k] for k in range(3, min(6, len(word)) + 1))]


def different(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in order; for many of them, faster than hashing."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) > 0]


def count_features(texts: list[str], toxic: np.ndarray, restorer: Restorer) -> tuple[list[str], tuple[np.ndarray, np.ndarray]]:
    """In how many clean and toxic texts each feature occurs."""
    parts = Parts.of([text.lower() for text in texts])
    numbers: dict[str, int] = {}
    held = [
        [numbers.setdefault(x, len(numbers)) for x in {x for word in words(part, restored) for x in features(word)}]
        for part, restored in zip(parts.different, restorer.restore(parts.different), strict=True)
    ]
    sizes = np.array([len(x) for x in held], dtype=np.int64)
    flat = np.array([x for some in held for x in some], dtype=np.int64)
    pairs = different(parts.text * max(1, len(held)) + parts.part)  # a part counts once in a text
    text, part = np.divmod(pairs, max(1, len(held)))
    within = np.arange(sizes[part].sum()) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
    feature = flat[np.repeat((np.cumsum(sizes) - sizes)[part], sizes[part]) + within]
    text, feature = np.divmod(different(np.repeat(text, sizes[part]) * max(1, len(numbers)) + feature), max(1, len(numbers)))
    clean, marked = (np.bincount(feature[toxic[text] == k], minlength=len(numbers)) for k in (0, 1))
    return list(numbers), (clean, marked)


def learn_words(labelled: DataFrame, model: ToxicityModel, least: int = 3) -> dict[str, float]:
    """Log odds of the features that mark toxic documents, by the lower bound of their precision.

    A text that many documents copy says no more than one; it counts as toxic if
    at least half of its labels say so. The number of features is bounded by
    that of the labelled documents, as each one needs ``least`` toxic texts.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())

        def out() -> pa.RecordBatch:
            names = list(found[0].keys() | found[1].keys())
            batch = pa.record_batch([pa.array(names, pa.string()), *(pa.array([f[x] for x in names], pa.int64()) for f in found)], names=["feature", "clean", "toxic"])
            for f in found:
                f.clear()
            return batch

        for batch in batches:
            for begin, end in slices(batch["text"], 1 << 22):
                toxic = batch["toxic"][begin:end].to_numpy()
                names, times = count_features(batch["text"][begin:end].to_pylist(), toxic, shared.value.restorer)
                for f, n in zip(found, times, strict=True):
                    f.update({names[k]: int(n[k]) for k in np.flatnonzero(n)})
                if len(found[0]) > 500_000:
                    yield out()
        yield out()

    texts = labelled.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    counted = texts.mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total, z = F.col("clean") + F.col("toxic"), 1.64
    share = F.col("toxic") / total
    low = (share + z * z / 2 / total - z * F.sqrt(share * (1 - share) / total + z * z / 4 / total / total)) / (1 + z * z / total)
    marked = counted.where(F.col("toxic") >= least).select("feature", low.alias("low")).where("low > 0.3")
    return {r["feature"]: math.log(r["low"] / (1 - r["low"])) for r in marked.collect()}


def calibrate(labelled: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from evidence to the share of toxic documents, by pooling adjacent violators."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], 1 << 22):
                part = batch.slice(begin, end - begin)
                yield pa.record_batch([pa.array(np.round(shared.value.strongest(part["text"].to_pylist()), 1)), part["toxic"]], names=["evidence", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(measure, "evidence double, toxic int").groupBy("evidence").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).orderBy("evidence").collect()
    pools: list[list[float]] = []
    for evidence, n, toxic in rows:
        pools.append([evidence, evidence, n, toxic])
        while len(pools) > 1 and pools[-2][3] / pools[-2][2] >= pools[-1][3] / pools[-1][2]:
            _, high, n, toxic = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + n, pools[-1][3] + toxic]
    if not pools:
        return np.array([-9.0, 9.0]), np.array([0.0, 1.0])
    edges = np.array([x for low, high, _, _ in pools for x in (low, high + 1e-6)])
    shares = np.array([toxic / n for _, _, n, toxic in pools for _ in range(2)])
    return np.append(edges, max(9.0, edges[-1] + 1)), np.append(shares + 1e-3 * np.tanh(edges / 5), 1.0).clip(0, 1)


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> ToxicityModel:
    """Learn the character model from all texts, words from one fold and their weight from another.

    Of more than ``most`` labels, a share chosen by a hash of the id is used.
    """
    ship_package(docs.sparkSession)
    model = ToxicityModel(Restorer(fit(count_runs(docs.select("text", F.lit("any").alias("lang"))))))
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(fold() != 1)
    share = min(1.0, most / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most `most` rows of 12 bytes
    model.learn(learn_words(labelled.where(fold() == 0), model))
    model.steps = calibrate(labelled.where(fold() == 2), model)
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score and prediction for each document.

    Null and empty texts score as texts without any evidence. Without labels,
    no text gives evidence and all score low.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(shared.value.scores(batch["text"]))], names=["doc_id", "held_out", "score"])

    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    scored = docs.select("doc_id", held_out, "text").mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    return score_documents(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
