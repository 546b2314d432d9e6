"""How much the sources of a language differ in their words.

Each source of a language has smoothed term shares. Two sources differ by the sum
of the absolute differences of their shares over all kept terms. Most sources
lack most terms, so the matrix of sources and terms is stored block by block as
a quadtree in which an all-zero quadrant is one bit. Two sources are compared by
walking the tree for both at once: where both quadrants are zero, all terms in
them differ by the same amount and are priced without being visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage
from vitalstream.llm.words import slices, utf8

SCALE = 1_000_000_000
SMOOTHING = 5
#: Pairs of quadrants that are expanded at once.
PAIRS = 1 << 20
# ASCII letters in lower case and all bytes beyond ASCII stay; any other byte parts terms.
FOLD = bytes(x if x >= 128 or 97 <= x <= 122 else x + 32 if 65 <= x <= 90 else 32 for x in range(256))
CELLS = "lang string, source string, term string, count long, documents long"


def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term by lang and source in one batch."""
    text, starts = utf8(batch["text"])
    folded = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(starts.copy()), pa.py_buffer(text.tobytes().translate(FOLD)))
    parts = pc.split_pattern(folded, " ")
    words = parts.flatten()
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(parts).to_numpy())
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    words, row = words.filter(pa.array(filled)).dictionary_encode(), row[filled]
    different = max(1, len(words.dictionary))
    key, times = np.unique(row * different + words.indices.to_numpy(), return_counts=True)
    row, term = key // different, key % different
    lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
    sources = max(1, len(source.dictionary))
    group = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
    key, cell = np.unique(group[row] * different + term, return_inverse=True)
    total = lambda weights: pa.array(np.bincount(cell, weights, minlength=len(key)).astype(np.int64))
    group, term = pa.array(key // different // sources), pa.array(key % different)
    columns = [lang.dictionary.take(group), source.dictionary.take(pa.array(key // different % sources)), words.dictionary.take(term).cast(pa.string())]
    return pa.record_batch([*columns, total(times), total(None)], names=[x.split()[0] for x in CELLS.split(", ")])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term by lang and source, and how many documents hold it."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch["text"], 16 << 20):
                yield count_terms(batch.slice(begin, end - begin))

    found = docs.select("text", "lang", "source").mapInArrow(run, CELLS)
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of SCALE, as a whole number; 0 if no terms are kept."""
    exact = lambda x: x.cast("decimal(19,0)")
    whole = F.call_function("div", exact(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), exact(total + terms * SMOOTHING))
    return F.when(terms > 0, whole + 1).otherwise(F.lit(0).cast("long"))


def quadtree(rows: np.ndarray, columns: np.ndarray, height: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each level the number of every quadrant's child, or -1 if it is all zero, and the cells' order as leaves.

    Children come in the order of their row half, then their column half.
    """
    code = np.zeros(len(rows), dtype=np.int64)
    for bit in range(height):
        code |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
    order = np.argsort(code)
    levels, parents = [], 1
    for level in range(1, height + 1):
        nodes = np.unique(code >> 2 * (height - level))
        above = np.unique(nodes >> 2)
        children = np.full(4 * parents, -1, dtype=np.int64)
        children[np.searchsorted(above, nodes >> 2) * 4 + (nodes & 3)] = np.arange(len(nodes))
        levels.append(children)
        parents = len(nodes)
    return levels, order


def differences(rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, floors: np.ndarray, terms: int) -> np.ndarray:
    """Summed share differences over ``terms`` columns for each pair of rows (upper triangle).

    A row has ``shares`` in its non-zero cells and its floor elsewhere.
    """
    count = len(floors)
    height = max(1, int(max(count, terms) - 1).bit_length())
    levels, order = quadtree(rows, columns, height)
    leaves = shares[order]
    sums, zeros = np.zeros(count * count), np.zeros((count, count), dtype=np.int64)
    waiting = [(0, np.zeros((4, 1), dtype=np.int64))]
    empty = [np.zeros((-(-count // (1 << height - k)),) * 2, dtype=np.int64) for k in range(1, height + 1)]
    while waiting:
        level, (a, b, i, j) = waiting.pop()
        if len(a) > PAIRS:
            waiting += [(level, x) for x in np.array_split(np.stack([a, b, i, j]), -(-len(a) // PAIRS), axis=1)]
            continue
        children, size, made = levels[level], 1 << height - level - 1, []
        for half_i, half_j in ((0, 0), (0, 1), (1, 0), (1, 1)):
            row_i, row_j = 2 * i + half_i, 2 * j + half_j
            inside = (row_j * size < count) & ((row_i <= row_j) if size > 1 else (row_i < row_j))
            for half in (0, 1):
                child = lambda node, side: np.where(node < 0, -1, children[np.maximum(node, 0) * 4 + 2 * side + half])
                made.append(np.stack([child(a, half_i), child(b, half_j), row_i, row_j])[:, inside])
        a, b, i, j = found = np.concatenate(made, axis=1)
        zero = (a < 0) & (b < 0)
        np.add.at(empty[level], (i[zero], j[zero]), size)
        a, b, i, j = found = found[:, ~zero]
        if size > 1:
            if len(a):
                waiting.append((level + 1, found))
        else:
            here = lambda node, row: np.where(node < 0, floors[row], leaves[np.maximum(node, 0)]) if len(leaves) else floors[row]
            sums += np.bincount(i * count + j, np.abs(here(a, i) - here(b, j)), minlength=count * count)
    for level, quadrants in enumerate(empty):
        size = 1 << height - level - 1
        zeros += np.repeat(np.repeat(quadrants, size, axis=0), size, axis=1)[:count, :count]
    # Columns beyond the last term are zero in every row.
    zeros -= (1 << height) - terms
    return np.triu(sums.reshape(count, count).astype(np.int64) + zeros * np.abs(floors[:, None] - floors[None, :]), 1)


def compare_block(table: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one block of a language's terms."""
    table = table.combine_chunks()
    head = table.filter(pc.is_valid(table["floors"]))
    floors = np.array(head["floors"][0].as_py(), dtype=np.int64)
    cells = table.filter(pc.is_null(table["floors"]))
    terms = pa.chunked_array(cells["term"]).combine_chunks().dictionary_encode()
    columns = terms.indices.to_numpy().astype(np.int64) if len(cells) else np.zeros(0, np.int64)
    found = differences(cells["number"].to_numpy(), columns, cells["share"].to_numpy(), floors, len(terms.dictionary))
    i, j = np.triu_indices(len(floors), 1)
    return pa.table({"lang": pa.array([head["lang"][0].as_py()] * len(i), pa.string()), "i": i, "j": j, "value": found[i, j]})


def divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark a source.

    Terms are runs of letters (any character beyond ASCII counts as one); a language
    keeps those in at least ``least_documents`` of its documents. Rows of part ``pair`` name another
    source and the summed difference of shares; those of part ``term`` name the
    ``top`` terms whose share in the source most exceeds that in the language.

    Null texts, languages and sources count as empty text, and repeated rows count
    each time. A source without kept terms is compared too; a source that is alone
    in its language has no pairs. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = stage(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("everywhere"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents")
    cells = stage(counts.drop("documents").join(kept, ["lang", "term"]), "kept-terms")
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = cells.groupBy("lang", "term").agg(F.first("everywhere").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stage(groups.withColumn("number", number.cast("long")).withColumn("floor", share(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    shares = cells.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))
    above = F.col("share") - share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    rank = lambda: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    marks = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    marks = marks.withColumn("rank", rank()).where(F.col("rank") <= top)

    # A block has so many terms that all its pairs of cells fit in a few steps.
    heads = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("number", "floor"))).floor.alias("floors"), F.max("terms").alias("terms"))
    width = F.greatest(F.lit(1), F.least(F.lit(8192), F.floor(F.lit(4 * PAIRS) / F.pow(F.size("floors"), 2))))
    heads = heads.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / width)))
    blocks = shares.join(heads.select("lang", "blocks"), "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "number", "term", "share")
    heads = heads.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "floors")
    compared = blocks.unionByName(heads, allowMissingColumns=True).groupBy("lang", "block").applyInArrow(compare_block, "lang string, i long, j long, value long")
    pairs = compared.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "value", F.inline(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))))
    named = lambda key, name: groups.select("lang", F.col("number").alias(key), F.col("source").alias(name))
    pairs = pairs.join(named("i", "source"), ["lang", "i"]).join(named("j", "item"), ["lang", "j"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", rank())
    return pairs.unionByName(marks)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of the corpus use words unlike the others, and which words."""
    return divergence(read_table(spark, folder, "documents"))
