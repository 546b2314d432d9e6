"""Cut passages that occurred before out of a corpus, word for word.

Runs of 20 words are compared. Winnowing picks seeds, short runs of words chosen
by their hash, such that two equal runs of 20 words always hold the same seed at
the same place. Documents meet on equal seeds only. A seed whose surroundings
also agree settles all runs through it at once; where they differ, at the borders
of repeats and in near copies, the match is extended run by run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage
from vitalstream.llm.words import hash_runs, hash_spans, hash_words, mix, slices, utf8, within_rows

WINDOW = 20
SEED = 6
_SLICE = 1 << 20  # bytes of text that a worker takes up at once; it needs about 20 times that for hashes and places
_PLACE = np.uint64((1 << 22) - 1)
_REACH = WINDOW - SEED  # words on either side of a seed that a run through it can hold


def _sliding(x: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        x, width = of(x[:-width], x[width:]), 2 * width
    return of(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


def _rank(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of the seed at each place, and the least rank in each run of 20 words.

    The lower bits hold the place, counted down, so that the last of equal seeds wins.
    """
    runs = hash_runs(words, SEED)
    ranked = (runs & ~_PLACE) | (_PLACE - (np.arange(len(runs), dtype=np.uint64) & _PLACE))
    return ranked, _sliding(ranked, _REACH + 1, np.minimum)


def winnow(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the seeds: in every run of 20 words of a row, the last of the seeds with the least hash."""
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    ranked, least = _rank(words)
    least[~within_rows(rows, WINDOW)] = 0
    around = np.zeros(len(least) + 2 * _REACH, dtype=np.uint64)
    around[_REACH : _REACH + len(least)] = least
    return np.flatnonzero(_sliding(around, _REACH + 1, np.maximum) == ranked)


def _per_slice(batches: Iterator[pa.RecordBatch], work: Callable[..., list[pa.Array]], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch["text"], _SLICE):
            part = batch.slice(begin, end - begin)
            words, rows = hash_words(*utf8(part["text"]))
            yield pa.record_batch(work(part, words, rows), names=names)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def find_seeds(docs: DataFrame) -> DataFrame:
    """Seeds of all documents: hash, hash of the surroundings, and place.

    ``again`` marks those whose seed and surroundings occur earlier among the
    texts at hand. They are settled and need not meet the others: they get a
    random seed, so a passage that a third of all documents share, or that one
    document repeats, does not gather in one task.
    """

    def work(part: pa.RecordBatch, words: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        at = winnow(words, rows)
        row = np.searchsorted(rows, at, side="right") - 1
        begin, end = np.maximum(at - _REACH, rows[row]), np.minimum(at + SEED + _REACH, rows[row + 1])
        near = mix(hash_spans(words, begin, end) + (at - begin).astype(np.uint64))
        place = part["version"].to_numpy()[row] << 32 | (at - rows[row])
        seed, doc = hash_runs(words, SEED)[at], part["doc_id"].take(pa.array(row))
        ids = pc.fill_null(doc, np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((place, ids, near, seed))
        same = (np.diff(seed[order]) == 0) & (np.diff(near[order]) == 0)
        elsewhere = (np.diff(ids[order]) != 0) | (np.diff(place[order]) != 0)
        again = np.zeros(len(at), dtype=bool)
        for a, b in zip(*_groups(same), strict=True):
            again[order[a + 1 + np.argmax(elsewhere[a:b]) : b + 1]] = elsewhere[a:b].any()
        seed[again], near[again] = mix(place[again].view(np.uint64) + ids[again].view(np.uint64)), 0
        return [_signed(seed), _signed(near), doc, pa.array(place), pa.array(again)]

    names = ["seed", "near", "doc_id", "place", "again"]
    return docs.mapInArrow(lambda batches: _per_slice(batches, work, names), "seed long, near long, doc_id long, place long, again boolean")


def _groups(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of neighbours that are the same."""
    edge = np.diff(np.concatenate([[0], same.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def seeds_only(docs: DataFrame) -> DataFrame:
    """The hashes of :func:`find_seeds` alone."""

    def work(_: pa.RecordBatch, words: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        return [_signed(hash_runs(words, SEED)[winnow(words, rows)])]

    return docs.select("text").mapInArrow(lambda batches: _per_slice(batches, work, ["seed"]), "seed long")


def extend(docs: DataFrame, open_seeds: DataFrame) -> DataFrame:
    """The runs of 20 words that picked one of the given seeds, with two hashes each."""
    lists = open_seeds.groupBy("doc_id", F.shiftright("place", 32).alias("version")).agg(F.collect_list((F.col("place").bitwiseAND(2**32 - 1)).cast("int")).alias("places"))
    joined = docs.join(lists, docs.doc_id.eqNullSafe(lists.doc_id) & (docs.version == lists.version)).select(docs.doc_id, docs.version, "text", "places")

    def work(part: pa.RecordBatch, words: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
        places = part["places"]
        row = np.repeat(np.arange(len(part)), places.value_lengths().to_numpy())
        at = rows[row] + places.flatten().to_numpy()
        begin = (at[:, None] - np.arange(_REACH + 1)).ravel()
        row = np.repeat(row, _REACH + 1)
        inside = (begin >= rows[row]) & (begin + WINDOW <= rows[row + 1])
        begin, at = begin[inside], np.repeat(at, _REACH + 1)[inside]
        if len(begin):
            picked = _PLACE - (_rank(words)[1][begin] & _PLACE)
            begin = np.unique(begin[picked == (at.astype(np.uint64) & _PLACE)])
        row = np.searchsorted(rows, begin, side="right") - 1
        place = part["version"].to_numpy()[row] << 32 | (begin - rows[row])
        return [_signed(hash_spans(x, begin, begin + WINDOW)) for x in (words, mix(words))] + [part["doc_id"].take(pa.array(row)), pa.array(place)]

    names = ["seed", "near", "doc_id", "place"]
    return joined.mapInArrow(lambda batches: _per_slice(batches, work, names), "seed long, near long, doc_id long, place long")


def _with_first(found: DataFrame) -> DataFrame:
    """Add to each place whether the same text occurs earlier."""
    place = F.struct(F.col("doc_id"), F.col("place"))
    first = found.groupBy("seed", "near").agg(F.min(place).alias("first"))
    return found.join(first, ["seed", "near"]).withColumn("again", ~F.col("first").eqNullSafe(place))


def repeated_places(docs: DataFrame) -> DataFrame:
    """Spans of words (from, to) of each document that occurred earlier in the corpus."""
    often = seeds_only(docs).groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed")
    seeds = stage(find_seeds(docs).join(often.withColumn("often", F.lit(True)), "seed", "left").where("again or often").drop("often"), "seeds")
    settled, waiting = seeds.where("again"), seeds.where("not again").drop("again")
    judged = stage(_with_first(waiting).select("seed", "near", "doc_id", "place", "again").unionByName(settled), "judged-seeds")
    several = judged.where("not again").groupBy("seed").agg(F.countDistinct("near").alias("kinds")).where("kinds > 1").select("seed")
    runs = stage(extend(docs, judged.where("not again").join(several, "seed", "left_semi")), "runs")
    again = _with_first(runs).where("again")
    spans = lambda df, before, after: df.select("doc_id", F.shiftright("place", 32).alias("version"), (F.col("place").bitwiseAND(2**32 - 1) - before).alias("from"), (F.col("place").bitwiseAND(2**32 - 1) + after).alias("to"))
    return spans(judged.where("again"), _REACH, WINDOW).unionByName(spans(again, 0, WINDOW))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Every document with the words that are left, and how many were cut.

    A word is cut if it lies in a run of 20 words that also begins earlier: in a
    document of smaller id, or before in the same one. Null texts have no words.
    Rows that agree in id and text count as one document, so they do not cut each
    other; rows that agree in the id only are ordered by a hash of the text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.shiftright(F.crc32(F.col("text").cast("binary")), 1))
    spans = repeated_places(docs).groupBy("doc_id", "version").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    joined = docs.join(spans, docs.doc_id.eqNullSafe(spans.doc_id) & (docs.version == spans.version), "left").select(docs.doc_id, "text", "spans.from", "spans.to")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], _SLICE):
                part = batch.slice(begin, end - begin)
                rows = []
                for i, text in enumerate(part["text"].cast(pa.binary())):
                    words = text.as_py().split()
                    count = len(words)
                    if part["from"][i].is_valid:
                        edge = np.zeros(count + 1, dtype=np.int64)
                        np.add.at(edge, np.maximum(part["from"][i].values.to_numpy(), 0), 1)
                        np.add.at(edge, np.minimum(part["to"][i].values.to_numpy(), count), -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                    rows.append((count, count - len(words), b" ".join(words)))
                total, removed, kept = zip(*rows, strict=True)
                yield pa.record_batch([part["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def novel_text(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of each document once repeated passages are cut."""
    cut = cut_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
