"""Character language models with interpolated Kneser-Ney smoothing.

Texts are seen as lower-case letters with one blank between words; everything
that is not a letter counts as a blank. A model holds one or several languages.
Each has its own arrays of probabilities, sorted by the hash of the characters,
one array for each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.llm.tables import ship_package, stage
from vitalstream.llm.words import mix, slices, utf8

ORDER = 4
BITS = np.uint64(16)


@lru_cache
def _letters() -> np.ndarray:
    """Code of each character: its lower-case form within 16 bits, or 0 if it isn't a letter."""
    codes = np.zeros(0x110000, dtype=np.uint16)
    for k in range(0x110000):
        if (c := chr(k)).isalpha():
            codes[k] = ord(c.lower()[0]) & 0xFFFF or 1
    return codes


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter."""
    return _letters()[codes] > 0


def read_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all rows, and where each begins; ``ORDER - 1`` blanks precede each row."""
    text, starts = utf8(column)
    lead = (text & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    first = text[at].astype(np.uint32)
    size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
    code = np.where(size == 1, first, first & (0x7F >> size))
    padded = np.concatenate([text, np.zeros(3, dtype=np.uint8)])
    for k in range(1, 4):
        more = size > k
        if more.any():
            code[more] = code[more] << 6 | padded[at[more] + k] & 0x3F
    letters = _letters()[np.minimum(code, 0x10FFFF)]
    row = np.searchsorted(at, starts)  # the first character of each row
    before = np.ones(len(letters), dtype=bool)
    before[1:] = letters[:-1] == 0
    before[row[:-1][row[:-1] < len(letters)]] = True
    keep = (letters > 0) | ~before
    kept = np.concatenate([[0], np.cumsum(keep)])[row]
    begins = kept + (ORDER - 1) * np.arange(1, len(row) + 1)
    out = np.zeros(int(kept[-1]) + (ORDER - 1) * len(column), dtype=np.uint64)
    shift = np.repeat((ORDER - 1) * np.arange(1, len(column) + 1), np.diff(kept))
    out[np.arange(int(kept[-1])) + shift] = letters[keep]
    return out, begins


def pack(letters: np.ndarray) -> np.ndarray:
    """Each character with the ``ORDER - 1`` before it, in one number; the first ones are left out."""
    out = np.zeros(max(0, len(letters) - ORDER + 1), dtype=np.uint64)
    for k in range(ORDER):
        out = out << BITS | letters[k : k + len(out)]
    return out


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` characters occurs in each language (lang, run, times)."""
    ship_package(docs.sparkSession)

    def merged(runs: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        run, place = np.unique(np.concatenate(runs), return_inverse=True)
        return run, np.bincount(place, np.concatenate(times)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[list, list]] = {}
        for batch in batches:
            for begin, end in slices(batch["text"], 1 << 20):
                part = batch.slice(begin, end - begin)
                letters, begins = read_letters(part["text"])
                packed = pack(letters)
                langs = part["lang"].dictionary_encode()
                code = langs.indices.to_numpy()
                real = np.zeros(len(letters) + 1, dtype=np.int32)
                np.add.at(real, begins[:-1], 1)
                np.add.at(real, begins[1:] - (ORDER - 1), -1)
                real = np.cumsum(real)[ORDER - 1 : -1] > 0
                lang = np.repeat(code, np.diff(begins))[: len(packed)]
                for k, name in enumerate(langs.dictionary.to_pylist()):
                    runs, times = found.setdefault(name, ([], []))
                    run, n = np.unique(packed[real & (lang == k)], return_counts=True)
                    runs.append(run)
                    times.append(n)
                    if len(runs) > 16:
                        run, n = merged(runs, times)
                        runs[:], times[:] = [run], [n]
        for name, (runs, times) in found.items():
            run, n = merged(runs, times)
            yield pa.record_batch([pa.array([name] * len(run), pa.string()), pa.array(run.view(np.int64)), pa.array(n)], names=["lang", "run", "times"])

    return docs.select("text", "lang").mapInArrow(count, "lang string, run long, times long").groupBy("lang", "run").agg(F.sum("times").alias("times"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in a sorted array, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


@dataclass
class Probabilities:
    """Log2 probabilities of one language by length of run: sorted hashes, and a number for each."""

    rest: float
    runs: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def look_up(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        if order == 0:
            return np.full(len(packed), self.rest, dtype=np.float32)
        keys, values = self.runs[order - 1]
        at, there = _find(keys, mix(packed))
        out = values[at]
        if not there.all():
            missing = packed[~there]
            shorter = self.look_up(missing & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            keys, values = self.contexts[order - 1]
            at, known = _find(keys, mix(missing >> BITS))
            out[~there] = shorter + np.where(known, values[at], 0)
        return out


@dataclass
class CharacterModel:
    """The probabilities of each language; none depends on the runs of another."""

    languages: list[str]
    tables: list[Probabilities]

    @property
    def rest(self) -> np.ndarray:
        """Log2 probability of a character that a language has never seen."""
        return np.array([table.rest for table in self.tables])

    def only(self, language: str) -> CharacterModel:
        """The model of one of the languages; it's empty if no text of that language had a letter."""
        tables = [table for name, table in zip(self.languages, self.tables) if name == language]
        return CharacterModel([language] * len(tables), tables)

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """For each run and language, the log2 probability of its last character after the others."""
        return np.stack([table.look_up(packed) for table in self.tables], axis=1)

    def cross_entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each row under each language, and the row's number of characters."""
        letters, begins = read_letters(column)
        lengths = np.maximum(np.diff(begins) - (ORDER - 1), 0)
        bits = np.zeros((len(column), len(self.languages)))
        if not len(letters):
            return bits, lengths
        different, place = np.unique(pack(letters), return_inverse=True)
        sums = np.zeros(len(letters) + 1)
        for k, table in enumerate(self.tables):
            np.cumsum(table.look_up(different)[place], out=sums[ORDER:], dtype=float)
            bits[:, k] = sums[begins[:-1]] - sums[begins[:-1] + lengths]
        return bits / np.maximum(lengths, 1)[:, None], lengths


def fit_language(packed: np.ndarray, times: np.ndarray, rest: float) -> Probabilities:
    """Probabilities from how often each run of one language occurs."""
    levels = [(packed, times.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        packed, kinds = np.unique(packed & np.uint64((1 << 16 * order) - 1), return_counts=True)
        levels.append((packed, kinds.astype(float)))
    made = Probabilities(rest)
    for order, (packed, times) in enumerate(reversed(levels), 1):
        once, twice = (times == 1).sum(), (times == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.75
        context, place = np.unique(packed >> BITS, return_inverse=True)
        total = np.bincount(place, times)
        left = discount * np.bincount(place) / total
        shorter = made.look_up(packed & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        chance = left[place] * np.exp2(shorter) + (times - discount) / total[place]
        for part, names, values in ((made.runs, packed, chance), (made.contexts, context, left)):
            hashes = mix(names)
            order_by = np.argsort(hashes)
            part.append((hashes[order_by], np.log2(values[order_by]).astype(np.float32)))
    return made


def fit(counts: DataFrame) -> CharacterModel:
    """Fit a model to all counts of :func:`count_runs`.

    Languages are fitted one after another, so the driver holds the counts of
    one language at a time. The model takes 12 bytes for each run of a language,
    and somewhat more for its shorter runs and contexts.
    """
    counts = stage(counts, "character-runs")
    letters = counts.select("lang", F.col("run").bitwiseAND(0xFFFF).alias("letter")).distinct().groupBy("lang").count().collect()
    rest = -float(np.log2(sum(r["count"] for r in letters) + 1))
    languages = sorted(r["lang"] for r in letters)
    tables = []
    for name in languages:
        table = counts.where(F.col("lang") == name).select("run", "times").toArrow()
        tables.append(fit_language(table["run"].to_numpy().view(np.uint64), table["times"].to_numpy(), rest))
    return CharacterModel(languages, tables)


def fold(doc_id: str = "doc_id") -> Column:
    """0, 1 or 2 for each document, by a checksum of its id; fold 1 is held out from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3
