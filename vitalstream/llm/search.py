"""Exact top-k search over vectors by inner product.

Vectors are treated as sparse rows of integer weights. Each query adds its
weight times the postings of one term after another to a dense row of scores;
a partial selection keeps the best, and the winners of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage

SCALE = 1024
#: Queries that are broadcast together; more are searched in further passes.
BLOCK = 4096
#: Vectors and queries whose scores are held at once (8 bytes each).
ROWS, TOGETHER = 8192, 128
Postings = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def postings(batch: pa.RecordBatch, scale: int = SCALE) -> Postings:
    """Ids, and row, term and weight of each non-zero component, sorted by term.

    Left out are rows with a null id, a null vector or a component that is null
    or not finite. Weights beyond 62 bits are kept as Python integers.
    """
    vectors = batch["embedding"].cast(pa.large_list(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors)
    numbers = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(batch)), sizes)
    term = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    good = np.isfinite(numbers)
    keep = (vectors.is_valid().to_numpy(False) & batch["vec_id"].is_valid().to_numpy(False)) & (np.bincount(row[~good], minlength=len(batch)) == 0)
    number = np.cumsum(keep) - 1
    chosen = keep[row]
    weight = np.floor(numbers[chosen] * scale)
    if np.abs(weight).max(initial=0) < 2.0**62:
        weight = weight.astype(np.int64)
    else:
        weight = np.array([int(x) * scale if abs(x) > 2.0**53 else math.floor(x * scale) for x in numbers[chosen].tolist()], dtype=object)
    row, term = number[row[chosen]], term[chosen]
    order = np.lexsort((row, term))
    order = order[weight[order] != 0]
    return batch["vec_id"].filter(pa.array(keep)).to_numpy(), row[order], term[order], weight[order]


def dense_scores(queries: Postings, begin: int, end: int, vectors: Postings) -> np.ndarray:
    """Scores of queries ``begin`` to ``end`` against all vectors, term at a time.

    Where the weights are so large that a sum might leave 64 bits, Python integers
    are added up instead; a score that really does leave them is an error.
    """
    ids, row, term, weight = vectors
    _, q_row, q_term, q_weight = queries
    mine = (q_row >= begin) & (q_row < end)
    q_row, q_term, q_weight = q_row[mine] - begin, q_term[mine], q_weight[mine]
    largest = [float(np.abs(x).max()) if len(x) else 0.0 for x in (q_weight, weight)]
    exact = largest[0] * largest[1] * (len(np.unique(q_term)) + 1) >= 2.0**63
    if exact:
        q_weight, weight = q_weight.astype(object), weight.astype(object)
    scores = np.zeros((end - begin, len(ids)), dtype=object if exact else np.int64)
    for t in np.unique(q_term):
        q = slice(*np.searchsorted(q_term, [t, t + 1]))
        v = slice(*np.searchsorted(term, [t, t + 1]))
        if v.stop - v.start == len(ids) and q.stop - q.start == len(scores):
            scores += q_weight[q][:, None] * weight[v][None, :]
        else:
            scores[np.ix_(q_row[q], row[v])] += q_weight[q][:, None] * weight[v][None, :]
    if exact:
        scores[queries[0][begin:end, None] == ids[None, :]] = 0  # a query's own row is no result
    return scores.astype(np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int, distinct: bool) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores; of equal ones those with the smaller id. An id counts once, with its best score."""
    if distinct and len(ids) > k:
        least = np.partition(scores, len(ids) - k)[len(ids) - k]
        kept = np.flatnonzero(scores >= least)
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))
    if not distinct:
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
    return ids[order[:k]], scores[order[:k]]


def search_block(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's k best vectors for every query of one block."""
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(postings(queries.toArrow().combine_chunks().to_batches(max_chunksize=1 << 30)[0]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block[0])
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = postings(batch.slice(at, ROWS))
                distinct = len(np.unique(part[0])) == len(part[0])
                for begin in range(0, len(block[0]), TOGETHER):
                    end = min(begin + TOGETHER, len(block[0]))
                    for q, scores in enumerate(dense_scores(block, begin, end, part), begin):
                        other = part[0] != block[0][q]
                        ids, scores = best(part[0][other], scores[other], k, distinct)
                        found[q] = best(np.concatenate([found[q][0], ids]), np.concatenate([found[q][1], scores]), k, False)
        if rows := sum(len(ids) for ids, _ in found):
            query = np.repeat(block[0], [len(ids) for ids, _ in found])
            yield pa.record_batch([pa.array(query), pa.array(np.concatenate([x for x, _ in found])), pa.array(np.concatenate([x for _, x in found]))], names=["query_id", "vec_id", "score"])
            assert len(query) == rows

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest integer inner product for every query row.

    Both tables hold vec_id and embedding. Vectors of different lengths are
    compared on the terms they share. A query never finds rows with its own id;
    it finds all others if there are fewer than k. Repeated rows count once; of
    different vectors with one id a query uses the smallest, and a result the best.
    No usable query, no rows.
    """
    ship_package(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    queries = queries.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    vectors, queries = vectors.select("vec_id", "embedding"), stage(queries, "search-queries")
    blocks = -(-queries.count() // BLOCK)
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        if not mine.isEmpty():
            found = found.unionByName(search_block(vectors, mine, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest vectors of every hundredth embedding, to judge an index or find clusters."""
    vectors = read_table(spark, folder, "embeddings")
    return top_vectors(vectors, vectors.where("vec_id % 100 = 0"))
