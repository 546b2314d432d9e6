"""Find documents that contain test items, also in another order.

Documents and items are joined on shared runs of five words. Greedy string tiling
then covers each item with the longest runs it shares with the document, none
overlapping another, and the covered share of the item decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstream.llm.tables import read_table, ship_package
from vitalstream.llm.words import hash_runs, hash_words, slices, utf8, within_rows

LEAST = 5
COVERAGE = 0.8
#: Bytes of test items that are broadcast together; more are searched in further passes.
BLOCK_BYTES = 16_000_000
_FILTER = np.uint64((1 << 22) - 1)

# Letters count in either case, and ASCII punctuation separates words as spaces do.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a column's words without case and punctuation, and each row's first word."""
    text, starts = utf8(column)
    return hash_words(_PLAIN[text], starts)


def _free_runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of ``size`` words that no tile covers."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    places = np.flatnonzero(taken[size:] == taken[:-size])
    return places, hash_runs(words, size)[places]


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, length), longest first.

    Each round finds the greatest length at which the uncovered parts still
    share a run, by halving over Karp-Rabin hashes, and marks all its matches.
    """
    free_text, free_item = np.ones(len(text), dtype=bool), np.ones(len(item), dtype=bool)
    tiles: list[tuple[int, int, int]] = []

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = _free_runs(text, free_text, size)
        of, wanted = _free_runs(item, free_item, size)
        hit = np.isin(hashes, wanted)
        return at[hit], hashes[hit], of, wanted

    longest = min(len(text), len(item))
    while longest >= least and len(shared(least)[0]):
        low, high = least, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        longest = low
        at, hashes, of, wanted = shared(longest)
        places: dict[int, list[int]] = {}
        for j, h in zip(of.tolist(), wanted.tolist(), strict=True):
            places.setdefault(h, []).append(j)
        for i, h in zip(at.tolist(), hashes.tolist(), strict=True):
            if places[h] and free_text[i : i + longest].all():
                while places[h]:
                    j = places[h].pop(0)
                    if free_item[j : j + longest].all():
                        free_text[i : i + longest] = free_item[j : j + longest] = False
                        tiles.append((i, j, longest))
                        break
    return tiles


@dataclass
class TestItems:
    """A block of test items with their runs of words as sorted seeds."""

    ids: list[int | None]
    words: np.ndarray
    rows: np.ndarray

    def __post_init__(self) -> None:
        seeds = hash_runs(self.words, LEAST)
        at = np.flatnonzero(within_rows(self.rows, LEAST))
        order = at[np.argsort(seeds[at], kind="stable")]
        self.seeds, self.places = seeds[order], order
        self.items = np.searchsorted(self.rows, order, side="right") - 1
        self.filter = np.zeros(int(_FILTER) + 1, dtype=bool)
        self.filter[self.seeds & _FILTER] = True

    def leaks(self, column: pa.Array, coverage: float) -> Iterator[tuple[int, int | None, float, int]]:
        """Row, item, covered share and number of tiles wherever the share suffices."""
        words, rows = plain_words(column)
        runs = hash_runs(words, LEAST)
        hits = np.flatnonzero(self.filter[runs & _FILTER])
        hits = hits[within_rows(rows, LEAST)[hits]]
        low, high = np.searchsorted(self.seeds, runs[hits]), np.searchsorted(self.seeds, runs[hits], side="right")
        hits, low, counts = hits[high > low], low[high > low], (high - low)[high > low]
        seed = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        place = np.repeat(hits, counts)
        row = np.searchsorted(rows, place, side="right") - 1
        order = np.lexsort((place, self.items[seed], row))
        place, seed, row, item = place[order], seed[order], row[order], self.items[seed][order]
        cuts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        for a, b in zip(cuts, np.append(cuts, len(row))[1:], strict=True):
            begin, end = self.rows[item[a]], self.rows[item[a] + 1]
            possible = np.unique((self.places[seed[a:b]][:, None] + np.arange(LEAST)).ravel())
            if len(possible) < coverage * (end - begin):
                continue
            covered = np.unique((place[a:b][:, None] + np.arange(LEAST)).ravel())
            text = np.insert(words[covered], np.flatnonzero(np.diff(covered) > 1) + 1, 0)  # 0 parts what is not adjacent
            tiles = greedy_tiles(text, self.words[begin:end])
            if (share := sum(t[2] for t in tiles) / (end - begin)) >= coverage:
                yield int(row[a]), self.ids[item[a]], float(share), len(tiles)


def item_blocks(items: DataFrame, most: int = BLOCK_BYTES) -> Iterator[TestItems]:
    """The test items in blocks of about ``most`` bytes, read one after the other."""
    items = items.where("text is not null").select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        if len(table):
            text = table["text"].combine_chunks()
            yield TestItems(table["item_id"].to_pylist(), *plain_words(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text))


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """A row for each document and test item it holds: share covered and number of tiles.

    Items of fewer than five words are never found, and neither are null texts.
    Repeated documents and items give a row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, item_id long, coverage double, tiles int"
    names = [x.split()[0] for x in schema.split(", ")]
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, end in slices(batch["text"]):
                    part = batch.slice(begin, end - begin)
                    leaks = list(shared.value.leaks(part["text"], coverage))
                    if leaks:
                        row, item, share, tiles = zip(*leaks, strict=True)
                        yield pa.record_batch([part["doc_id"].take(pa.array(row)), pa.array(item, pa.int64()), pa.array(share, pa.float64()), pa.array(tiles, pa.int32())], names=names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    ship_package(docs.sparkSession)
    schema = T.StructType(docs.schema.fields)
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text = batch.column(batch.schema.names.index("text"))
                for begin, end in slices(text):
                    clean = np.ones(end - begin, dtype=bool)
                    clean[[leak[0] for leak in shared.value.leaks(text.slice(begin, end - begin), coverage)]] = False
                    yield batch.slice(begin, end - begin).filter(pa.array(clean))

        docs = docs.mapInArrow(keep, schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the corpus that would leak benchmark items into training."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
