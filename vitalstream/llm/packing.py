"""Pack tokenised documents into sequences of fixed length with little padding.

Only the histogram of piece lengths reaches the driver. Patterns of few lengths
that fill a sequence are enumerated, their repeat counts are fitted to the
histogram by non-negative least squares and rounded, and what is left is packed
best-fit, pattern by pattern. Each piece then finds its place from its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from vitalstream.llm.tables import read_table, ship_package, stage

SEQUENCE = 2048
END = b"\0\0\0\0"
#: Words whose ids one Python worker remembers, about 60 MB. It keeps them from task to task.
REMEMBERED = 250_000
#: Bytes of text whose words are looked up together.
BLOCK = 4 << 20
STOPS = (".", ",")


@dataclass
class WordTokenizer:
    """Token ids of texts as little-endian bytes, with the ids of words seen before kept.

    The vocabulary splits at white space first, so the ids of a text are those
    of its parts between spaces, one after the other.
    """

    definition: str
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task already
        self.tokenizer = Tokenizer.from_str(self.definition)
        # The same merges without normalising and splitting, for words that need neither.
        self.bare = Tokenizer.from_str(self.definition)
        self.bare.normalizer = normalizers.Sequence([])
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends[number] = token.endswith("</w>")

    def _learn_words(self, words: list[str]) -> None:
        """Encode lower-case words of letters only, many at a time, and cut the ids at word ends."""
        groups = [words[i : i + 400] for i in range(0, len(words), 400)]
        for group, encoded in zip(groups, self.bare.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            data, begin = ids.tobytes(), 0
            for word, cut in zip(group, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), strict=True):
                self.known[word] = data[begin:cut]
                begin = cut

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of parts of a text; a plain word is learned without its last stop."""
        known, stems, rest = self.known, {}, {stop for stop in STOPS if stop not in self.known}
        for part in parts:
            stem = part[:-1] if part[-1:] in STOPS else part
            if stem.isalpha() and (stem.isascii() or stem.islower() and is_normalized("NFC", stem)):
                stems[part] = stem
            else:
                rest.add(part)
        self._learn_words([stem for stem in set(stems.values()) if stem not in known])
        others = list(rest)
        for part, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[part] = np.array(encoded.ids, dtype="<u4").tobytes()
        for part, stem in stems.items():
            if part != stem:
                known[part] = known[stem] + known[part[-1]]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; a null text has none. Each different part is looked up once."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = parts.flatten()
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words).dictionary_encode()
        different = words.dictionary.to_pylist()
        if need := [word for word in different if word not in self.known]:
            if len(self.known) + len(need) > REMEMBERED:
                need = different
                self.known.clear()
            self.learn(need)
        found = [self.known[word] for word in different]
        ids, lengths = np.frombuffer(b"".join(found), dtype="<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        row = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[row])])
        # Where each part's ids start among the different ones, less where they go.
        shift = (np.cumsum(lengths) - lengths)[row] - ends[:-1]
        stream = ids[np.repeat(shift, lengths[row]) + np.arange(ends[-1])]
        cuts = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])].tolist()
        for begin, end in pairwise(cuts):
            yield stream[begin:end].tobytes()


_tokenizers: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that this Python process keeps from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def text_blocks(batch: pa.RecordBatch, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text, or one longer text, each."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(batch)]
    for begin, end in pairwise(cuts):
        if end > begin:
            yield batch.slice(begin, end - begin)


def tokenise(docs: DataFrame, definition: str, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` ids, with each piece's rank among those of its length in its task."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long" + ", ids binary" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = worker_tokenizer(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch):
                rows = []
                for doc, ids in zip(block["doc_id"].to_pylist(), tokenizer.encode(block["text"]), strict=True):
                    ids += END
                    for k, start in enumerate(range(0, len(ids), 4 * size)):
                        piece = ids[start : start + 4 * size]
                        length = len(piece) // 4
                        rows.append((doc, k, start // 4, length, zlib.crc32(piece), part, int(seen[length]), piece)[: 7 + keep_ids])
                        seen[length] += 1
                columns = zip(*rows, strict=True)
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                names = [x.split()[0] for x in schema.split(", ")]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=False)], names=names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def full_patterns(size: int, present: np.ndarray) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence, as rows with zeros for none.

    All pairs are listed. For triples, the shortest length is combined with
    lengths spread evenly over the possible ones, 8 for each.
    """
    single = np.array([[size, 0, 0]])
    low = np.arange(1, size // 2 + 1)
    pairs = np.stack([size - low, low, 0 * low], axis=1)
    short = np.repeat(np.arange(1, size // 3 + 1), 8)
    middle = short + ((size - short) // 2 - short) * np.tile(np.arange(8), size // 3) // 8
    triples = np.stack([size - short - middle, middle, short], axis=1)
    every = np.unique(np.concatenate([single, pairs, triples]), axis=0)
    return every[(present[every] | (every == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats whose lengths add up to the histogram."""
    if not len(patterns):
        return np.zeros(0)
    used = patterns > 0
    gather = lambda by_length: (by_length[patterns] * used).sum(axis=1)
    target, repeats = gather(histogram.astype(float)), np.full(len(patterns), histogram.sum() / (2.0 * len(patterns)))
    for _ in range(steps):
        covered = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), minlength=len(histogram))
        repeats *= target / np.maximum(gather(covered), 1e-12)
    return repeats


def plan_sequences(histogram: np.ndarray, size: int = SEQUENCE) -> list[tuple[list[int], int]]:
    """Patterns (lengths in order) and how many sequences follow each; every piece has its place."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan = []
    patterns = full_patterns(size, left > 0)
    fitted = fit_repeats(patterns, left)
    whole = np.diff(np.round(np.cumsum(fitted)), prepend=0).astype(np.int64)
    for k in np.argsort(-fitted, kind="stable"):
        lengths, counts = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        if repeats := int(min(whole[k], (left[lengths] // counts).min())):
            left[lengths] -= repeats * counts
            plan.append((patterns[k][patterns[k] > 0].tolist(), repeats))
    while len(there := np.flatnonzero(left)):
        lengths, room = [int(there[-1])], size - int(there[-1])
        taken = {lengths[0]: 1}
        while room > 0:
            fitting = there[: np.searchsorted(there, room, side="right")]
            best = next((int(x) for x in fitting[::-1] if left[x] > taken.get(int(x), 0)), 0)
            if not best:
                break
            lengths.append(best)
            taken[best] = taken.get(best, 0) + 1
            room -= best
        repeats = min(int(left[x]) // n for x, n in taken.items())
        for x, n in taken.items():
            left[x] -= repeats * n
        plan.append((lengths, repeats))
    return plan


def place_ranges(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset, sorted; ranks of a length follow the plan's order."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Place of every piece of every document in sequences of at most ``size`` tokens.

    A document is its token ids and one end mark (id 0), so a null or empty text
    is one piece of length 1. Only documents longer than a sequence are cut.
    Repeated rows and ids are packed one by one; an empty table gives no rows.
    With ``keep_ids`` the pieces carry their ids as little-endian 32-bit numbers.
    """
    pieces = stage(tokenise(docs, definition, size, keep_ids), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(counts.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0))), "ranks")
    histogram = np.zeros(size + 1, dtype=np.int64)
    for length, rows in starts.groupBy("length").agg(F.sum("rows")).collect():  # one row for each length
        histogram[length] = rows
    ranges = docs.sparkSession.sparkContext.broadcast(place_ranges(plan_sequences(histogram, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = ranges.value
        keys = table[:, 0] << 48 | table[:, 1]
        row = table[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank.to_numpy() - row[:, 1], "offset": row[:, 3]})

    ranked = pieces.join(starts.select("length", "part", "first"), ["length", "part"]).withColumn("place", place("length", F.col("first") + F.col("rank")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * keep_ids)


def word_vocabulary(folder: str | None = None) -> str:
    """Definition of the word-end BPE vocabulary in ``folder``, which defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens over the whole corpus."""
    return pack_documents(read_table(spark, folder, "documents"), word_vocabulary())
