"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join: in every run each set picks a shared token, its shingle with
the least hash, and sets that pick the same one meet. Buckets that are too large
are split again by the next token, up to three times; the others are compared in
full. A pair at the threshold survives three splits with probability 0.51, so
runs are repeated until such a pair is found with the wanted probability. Copies
of a text are joined once, and no list of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage
from vitalstream.llm.words import hash_runs, hash_words, mix, slices, utf8, within_rows

SHINGLE = 5
SIMILAR = 0.8
LEVELS = 3
RECALL = 0.995
#: A bucket of more sets is split while levels are left, and compared in blocks of two such parts after that.
SMALL = 256


def runs_needed(similar: float, recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold was in a common bucket with probability ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similar**levels)))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, sorted, and where each row begins.

    A text of one to four words has itself as its only shingle.
    """
    words, rows = hash_words(*utf8(column))
    runs = hash_runs(words, SHINGLE)
    at = np.flatnonzero(within_rows(rows, SHINGLE))
    row = np.searchsorted(rows, at, side="right") - 1
    counts = np.diff(rows)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = np.array([hash_runs(words[rows[i] : rows[i + 1]], int(counts[i]))[0] for i in short], dtype=np.uint64)
    row, shingles = np.concatenate([row, short]), np.concatenate([runs[at], whole])
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def choose_tokens(docs: DataFrame, runs: int) -> DataFrame:
    """The tokens that each text with words picks, ``LEVELS`` for every run."""
    seeds = mix(np.arange(1, runs * LEVELS + 1, dtype=np.uint64))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                shingles, rows = shingle_sets(part["text"])
                filled = np.flatnonzero(np.diff(rows))
                picked = np.zeros((len(filled), len(seeds)), dtype=np.uint64)
                if len(filled):
                    for k, seed in enumerate(seeds):
                        spread = (shingles ^ seed) * np.uint64(0x9E3779B97F4A7C15)
                        picked[:, k] = np.minimum.reduceat(spread ^ (spread >> np.uint64(32)), rows[filled])
                offsets = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * len(seeds))
                tokens = pa.ListArray.from_arrays(offsets, pa.array(picked.ravel().view(np.int64)))
                yield pa.record_batch([*(part[x].take(pa.array(filled)) for x in ("doc_id", "text_key")), tokens], names=["doc_id", "text_key", "tokens"])

    return docs.mapInArrow(choose, "doc_id long, text_key string, tokens array<long>")


def choose_paths(texts: DataFrame, runs: int) -> DataFrame:
    """Buckets (path, text_key) of two texts or more, without those that hold the same texts as another."""
    each = F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
    token = lambda level: F.element_at("tokens", (F.col("run") * LEVELS + level).cast("int"))
    waiting = texts.select("text_key", "tokens", each.alias("run")).select("text_key", "run", *(token(k + 1).alias(f"token{k}") for k in range(LEVELS)))
    waiting = waiting.withColumn("path", F.xxhash64("run", "token0"))
    leaves = None
    for level in range(1, LEVELS + 1):
        members = F.sum(F.xxhash64("text_key").cast("decimal(38,0)")).alias("members")
        buckets = stage(waiting.groupBy("path").agg(F.count("*").alias("size"), members).where("size > 1"), "buckets")
        split = F.col("size") > SMALL if level < LEVELS else F.lit(False)
        found = buckets.where(~split)
        leaves = found if leaves is None else leaves.unionByName(found)
        joined = waiting.join(buckets, "path")
        placed = joined.where(~split).select("path", "text_key")
        all_placed = placed if level == 1 else all_placed.unionByName(placed)
        if level < LEVELS:
            waiting = stage(joined.where(split).drop("size", "members").withColumn("path", F.xxhash64("path", f"token{level}")), "split")
    kept = leaves.groupBy("size", "members").agg(F.min("path").alias("path"))
    return stage(all_placed.join(kept.select("path", "size"), "path"), "paths")


def compare(keys: np.ndarray, part: np.ndarray, sets: list[np.ndarray], paths: list[np.ndarray], path: int, tiles: tuple[int, int], similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set of a bucket that count here, and the first set it is linked with, directly or not.

    A pair that shares several buckets counts in the one with the least path.
    """
    count = len(keys)
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    _, column = np.unique(every, return_inverse=True)
    common = np.zeros((count, count), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    step = max(1, (1 << 21) // count)
    for low in range(0, int(column[-1]) + 1, step):
        piece = slice(*np.searchsorted(column, [low, low + step]))
        block = np.zeros((count, min(step, int(column[-1]) + 1 - low)), dtype=np.float32)
        block[owner[piece], column[piece] - low] = 1
        common += block @ block.T
    sizes = np.array([len(s) for s in sets])
    linked = common >= similar * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if tiles[0] != tiles[1]:
        linked &= part[:, None] != part[None, :]
    a, b = np.nonzero(np.triu(linked))
    links = np.zeros(count, dtype=np.int64)
    widest = max(len(p) for p in paths)
    table = np.array([np.pad(p, (0, widest - len(p)), mode="edge") for p in paths])
    for at in range(0, len(a), 1 << 14):
        i, j = a[at : at + (1 << 14)], b[at : at + (1 << 14)]
        shared = (table[i][:, :, None] == table[j][:, None, :]).any(axis=2)
        here = np.where(shared, table[i], np.iinfo(np.int64).max).min(axis=1) == path
        links += np.bincount(i[here], minlength=count) + np.bincount(j[here], minlength=count)
    leader = np.arange(count)
    while len(a):
        low = np.minimum(leader[a], leader[b])
        before = leader.copy()
        np.minimum.at(leader, a, low)
        np.minimum.at(leader, b, low)
        leader = leader[leader]
        if (leader == before).all():
            break
    return links, leader


def link_buckets(docs: DataFrame, texts: DataFrame, paths: DataFrame, similar: float) -> DataFrame:
    """Compare the sets of each bucket: rows of text, number of links and a text of the same group."""
    lists = paths.groupBy("text_key").agg(F.sort_array(F.collect_list("path")).alias("paths"), F.collect_list(F.struct("path", "size")).alias("buckets"))
    first = texts.select("text_key", "doc_id").join(lists, "text_key")
    joined = docs.join(first, (docs.text_key == first.text_key) & docs.doc_id.eqNullSafe(first.doc_id)).select(docs.text_key, "text", "paths", "buckets")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                shingles, rows = shingle_sets(part["text"])
                short = (shingles >> np.uint64(32)).astype("<u4").tobytes()
                sets = [short[4 * a : 4 * b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
                yield pa.record_batch([part["text_key"], pa.array(sets, pa.binary()), part["paths"], part["buckets"]], names=["text_key", "shingles", "paths", "buckets"])

    sets = joined.mapInArrow(read_sets, "text_key string, shingles binary, paths array<long>, buckets array<struct<path:long,size:long>>")
    rows = sets.select("text_key", "shingles", "paths", F.explode("buckets").alias("bucket")).select("text_key", "shingles", "paths", "bucket.*")
    # Large buckets: each set goes to every block that compares its part with one part.
    parts = F.ceil(F.col("size") / SMALL).cast("int")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text_key"), parts).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = rows.select("path", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "text_key", "shingles", "paths")
    sorted_rows = rows.repartition("path", "low", "high").sortWithinPartitions("path", "low", "high", "text_key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(block: tuple, members: dict) -> pa.RecordBatch:
            keys = np.array(list(members))
            part, shingles, paths = (list(x) for x in zip(*members.values(), strict=True))
            links, leader = compare(keys, np.array(part), [np.frombuffer(s, "<u4") for s in shingles], [np.array(p) for p in paths], block[0], block[1:], similar)
            some = np.flatnonzero((leader != np.arange(len(keys))) | (links > 0))
            return pa.record_batch([pa.array(keys[some], pa.string()), pa.array(links[some]), pa.array(keys[leader[some]], pa.string())], names=["text_key", "links", "with_key"])

        open_block, members = None, {}
        for batch in batches:
            for row in zip(*(batch[x].to_pylist() for x in ("path", "low", "high", "part", "text_key", "shingles", "paths")), strict=True):
                if row[:3] != open_block:
                    if len(members) > 1:
                        yield linked(open_block, members)
                    open_block, members = row[:3], {}
                members[row[4]] = (row[3], row[5], row[6])
        if len(members) > 1:
            yield linked(open_block, members)

    return sorted_rows.mapInArrow(link, "text_key string, links long, with_key string")


def label_groups(links: DataFrame) -> DataFrame:
    """Connected texts get the least key of their group as label.

    Every round hands the least label to the neighbours and then jumps to the
    label's own label, which halves long chains.
    """
    edges = links.where("text_key <> with_key").select(F.col("text_key").alias("a"), F.col("with_key").alias("b"))
    edges = stage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stage(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels, "a").groupBy(F.col("b").alias("a")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("next"), "label")
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("far"))
        after = stage(lower.join(jump, "next").select("a", F.least("next", "far").alias("label"), (F.least("next", "far") < F.col("label")).alias("moved")), "labels")
        labels = after.select("a", "label")
        if after.where("moved").isEmpty():
            return labels.withColumnRenamed("a", "text_key")


def _with_keys(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("text_key"))


def group_near_copies(docs: DataFrame, similar: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """Class, links and representative of every document.

    ``links`` counts the other texts that are similar enough, ``copies`` the
    documents with exactly this text. ``class_id`` is the least doc_id of the
    class. Texts without words are in no class: their ``class_id`` is their own
    id, and each represents itself. Rows with equal id and text are copies.
    """
    ship_package(docs.sparkSession)
    keyed, runs = _with_keys(docs), runs_needed(similar, recall)
    picked = stage(choose_tokens(keyed, runs), "tokens")
    copies = picked.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = copies.select(F.col("text_key").alias("first_key"), F.col("doc_id").alias("first_id"))
    tokens = picked.join(first, (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").dropDuplicates(["text_key"]).select("text_key", "tokens")
    copies = stage(copies, "texts")
    linked = stage(link_buckets(keyed, copies, choose_paths(tokens, runs), similar), "links")
    labelled = copies.join(label_groups(linked), "text_key", "left").join(linked.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
    labelled = stage(labelled.select("text_key", "doc_id", "copies", F.coalesce("label", "text_key").alias("label"), F.coalesce("links", F.lit(0)).alias("links")), "classes")
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = labelled.drop("doc_id").join(least, "label")
    ids = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"))
    out = ids.join(classes, "text_key", "left")
    class_id = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return out.select("doc_id", class_id.alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies"), "text_key")


def drop_near_copies(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One document of each class, the one with the least id, with all its columns.

    Rows with equal id and text are one document and stay or go together. Rows
    without an id go if a document with one represents them.
    """
    groups = group_near_copies(docs, similar)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    key = F.md5(docs["text"].cast("binary"))
    same = docs["doc_id"].eqNullSafe(first["kept_id"]) & key.eqNullSafe(first["kept_key"])
    return docs.join(first, same, "left_semi")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies over the whole corpus, a row for each document."""
    return group_near_copies(read_table(spark, folder, "documents")).drop("text_key")
