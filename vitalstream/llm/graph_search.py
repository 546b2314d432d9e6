"""Nearest vectors by inner product over navigable small-world graphs.

The vectors are dealt to shards of bounded size, and each shard gets its own graph
with a hierarchy of layers. A vector joins a layer by linking to close vectors that
joined before it, chosen so that the links point in different directions; each layer
above holds about one in sixteen vectors of the one below. A layer is one flat array
of neighbour numbers. A search enters at the top, walks every layer towards the query
and keeps the best vectors it meets; the shards' results are merged.

For the largest inner product the vectors get one more component, which brings all
of a shard to the same length: then near vectors and large products are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage

#: Vectors of a shard, about; a shard's graph is built and searched in one task.
SHARD = 8192
#: Links of a vector in the lowest layer; half as many above.
LINKS = 32
#: Earlier vectors from which a new one chooses its links.
CANDIDATES = 64
#: Vectors that a search keeps while it walks; more find more and take longer.
BEAM = 96
#: Queries that are broadcast together, and those that walk together.
BLOCK, TOGETHER = 16_384, 512
INDEX = "length int, shard long, ids array<long>, firsts array<long>, vectors array<double>, layers array<array<int>>"


def spread(points: np.ndarray, near: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` links for each row of ``near`` (numbers, nearest first, -1 for none).

    A vector is passed over at first if it lies closer to a chosen one than to the row's own;
    left places go to the nearest of those passed over.
    """
    around = points[near].astype(np.float32)
    between = around @ around.transpose(0, 2, 1)
    chosen, closest = np.zeros(near.shape, dtype=bool), np.full(near.shape, -np.inf)
    for k in range(near.shape[1]):
        take = (near[:, k] >= 0) & (sims[:, k] > closest[:, k]) & (chosen.sum(axis=1) < most)
        chosen[take, k] = True
        closest[take] = np.maximum(closest[take], between[take, k])
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, axis=1)


def link_layer(points: np.ndarray, most: int) -> np.ndarray:
    """Neighbour numbers of one layer, ``most`` for each vector (-1 for none)."""
    count, sources, targets = len(points), [], []
    for begin in range(0, count, 256):
        end = min(begin + 256, count)
        sims = points[begin:end] @ points[:end].T
        sims[np.arange(end) >= np.arange(begin, end)[:, None]] = -np.inf  # only vectors that joined before
        near = np.argpartition(-sims, min(CANDIDATES, end) - 1, axis=1)[:, :CANDIDATES]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, axis=1), axis=1, kind="stable"), axis=1)
        sims = np.take_along_axis(sims, near, axis=1)
        links = spread(points, np.where(np.isinf(sims), -1, near), sims, most // 2)
        sources.append(np.repeat(np.arange(begin, end), links.shape[1]))
        targets.append(links.ravel())
    source, target = np.concatenate(sources), np.concatenate(targets)
    source, target = source[target >= 0], target[target >= 0]
    # Links go both ways; where too many arrive, the nearest ones are spread anew.
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    sims = np.einsum("ij,ij->i", points[source], points[target])
    order = np.lexsort((-sims, source))
    source, target, sims = source[order], target[order], sims[order]
    degree = np.bincount(source, minlength=count)
    rank = np.arange(len(source)) - np.repeat(np.cumsum(degree) - degree, degree)
    kept = rank < 4 * most
    near, near_sims = np.full((count, 4 * most), -1), np.full((count, 4 * most), -np.inf)
    near[source[kept], rank[kept]], near_sims[source[kept], rank[kept]] = target[kept], sims[kept]
    out = near[:, :most].copy()
    full = np.flatnonzero(degree > most)
    for begin in range(0, len(full), 128):
        rows = full[begin : begin + 128]
        out[rows] = spread(points, near[rows], near_sims[rows], most)
    return out.astype(np.int32)


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the vectors, and the layers over it, lowest first.

    A layer above holds the first vectors of that order.
    """
    scaled = vectors / np.abs(vectors).max()
    squares = np.einsum("ij,ij->i", scaled, scaled)
    points = np.concatenate([scaled, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1)
    levels = np.random.default_rng(len(vectors)).geometric(1 - 2 / LINKS, len(vectors))
    order = np.argsort(-levels, kind="stable")
    points = points[order]
    return order, [link_layer(points[: int((levels >= level).sum())], LINKS if level == 1 else LINKS // 2) for level in range(1, levels.max() + 1)]


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int, step: int = 4) -> np.ndarray:
    """The ``beam`` best vectors that each query meets from its ``entries`` on; -1 for none."""
    count = len(queries)
    met = np.full((count, len(links)), -1, dtype=np.int32)
    best, sims, open_ = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32), np.zeros((count, beam), dtype=bool)
    rows, arrived = np.arange(count), entries
    while len(rows):
        # Each query looks at a vector once, even if several links lead there at the same time.
        place = np.arange(arrived.shape[1], dtype=np.int32)[None, :]
        new = (arrived >= 0) & (met[rows[:, None], arrived] < 0)
        at = np.nonzero(new)
        met[rows[at[0]], arrived[at]] = np.broadcast_to(place, arrived.shape)[at]
        new &= met[rows[:, None], arrived] == place
        found = np.where(new, (points[arrived] @ queries[rows][:, :, None])[:, :, 0], -np.inf)
        all_sims = np.concatenate([sims[rows], found], axis=1)
        top = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        sims[rows] = np.take_along_axis(all_sims, top, axis=1)
        best[rows] = np.take_along_axis(np.concatenate([best[rows], np.where(new, arrived, -1)], axis=1), top, axis=1)
        open_[rows] = np.take_along_axis(np.concatenate([open_[rows], new], axis=1), top, axis=1)
        rows = rows[open_[rows].any(axis=1)]
        waiting = np.where(open_[rows], sims[rows], -np.inf)
        next_ = np.argpartition(-waiting, min(step, beam) - 1, axis=1)[:, :step]
        chosen = np.where(np.take_along_axis(open_[rows], next_, axis=1), np.take_along_axis(best[rows], next_, axis=1), -1)
        open_[rows[:, None], next_] = False
        arrived = np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(len(rows), chosen.shape[1] * links.shape[1])
    return best


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed component by component, so equal vectors score the same."""
    total = np.zeros(queries.shape[:-1])
    for k in range(queries.shape[-1]):
        total += queries[..., k] * vectors[..., k]
    return total


def index_shard(table: pa.Table) -> pa.Table:
    """The graph of one shard. Equal vectors are one node with several ids."""
    table = table.combine_chunks()
    ids = table["vec_id"].to_numpy()
    vectors = pa.chunked_array(table["embedding"]).combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors, node = np.unique(vectors, axis=0, return_inverse=True)
    order, layers = build_graph(vectors)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    pairs = np.unique(np.stack([place[node.ravel()], ids], axis=1), axis=0)  # ids of a node in order, repeated rows once
    firsts = np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))
    columns = [[table["length"][0].as_py()], [table["shard"][0].as_py()], [pairs[:, 1]], [firsts], [vectors[order].ravel()], [[layer.ravel() for layer in layers]]]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.list_(pa.int32()))]
    names = [x.split()[0] for x in INDEX.split(", ")]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def search_shard(shard: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one shard for each query, without the query's own id."""
    ids, firsts = shard["ids"], shard["firsts"]
    vectors = shard["vectors"].reshape(len(firsts) - 1, -1)
    scale = np.abs(vectors).max()
    points = (vectors / scale).astype(np.float32)
    aims = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
    found = np.zeros((len(queries), 1), dtype=np.int64)
    layers = [layer.reshape(-1, LINKS if number == 0 else LINKS // 2) for number, layer in enumerate(shard["layers"])]
    beam = max(BEAM, 2 * k)
    for number in range(len(layers) - 1, -1, -1):
        found = walk(points, layers[number], aims, found, min(beam if number == 0 else 8, len(layers[number])))
    query, place = np.nonzero(found >= 0)
    node = found[query, place]
    score = products(queries[query], vectors[node])
    # The first k + 1 ids of a node are enough: one may be the query's own.
    copies = np.minimum(np.diff(firsts)[node], k + 1)
    at = np.repeat(firsts[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    query, score, vec_id = np.repeat(query, copies), np.repeat(score, copies), ids[at]
    other = vec_id != query_ids[query]
    rows = pd.DataFrame({"query_id": query_ids[query], "vec_id": vec_id, "score": score})[other]
    rows = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["query_id", "vec_id"])
    return rows.groupby("query_id").head(k)


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors of every shard for one block of queries."""
    table = queries.toArrow().combine_chunks()
    ids, vectors = table["vec_id"].to_numpy(), table["embedding"].to_pylist()
    lengths = np.array([len(x) for x in vectors])
    by_length = {int(n): (ids[lengths == n], np.array([x for x in vectors if len(x) == n])) for n in np.unique(lengths)}
    shared = index.sparkSession.sparkContext.broadcast(by_length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch[name][row].values.to_numpy() for name in ("ids", "firsts", "vectors")}
                shard["layers"] = [layer.values.to_numpy() for layer in batch["layers"][row]]
                query_ids, aims = shared.value.get(batch["length"][row].as_py(), ([], []))
                for begin in range(0, len(query_ids), TOGETHER):
                    part = slice(begin, begin + TOGETHER)
                    yield pa.RecordBatch.from_pandas(search_shard(shard, query_ids[part], aims[part], k), preserve_index=False)

    return index.mapInArrow(search, "query_id long, vec_id long, score double")


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and double vectors of the rows that take part."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite: Column = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame) -> DataFrame:
    """One row for each shard: ids, vectors and the flat neighbour arrays of all layers."""
    ship_package(vectors.sparkSession)
    rows = usable(vectors).withColumn("length", F.size("embedding"))
    shards = stage(rows.groupBy("length").agg(F.ceil(F.count("*") / SHARD).alias("shards")), "vector-shards")
    dealt = rows.join(shards, "length").select("length", F.pmod(F.xxhash64("vec_id"), "shards").alias("shard"), "vec_id", "embedding")
    # The work of a shard lies in its graph, not in its bytes: as many tasks as shards.
    dealt = dealt.repartition(max(1, shards.agg(F.sum("shards")).first()[0] or 0), "length", "shard")
    return stage(dealt.groupBy("length", "shard").applyInArrow(index_shard, INDEX), "vector-graphs")


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the k vectors with the largest inner product for every query.

    Both tables hold vec_id and embedding. Left out are rows with a null id and
    vectors that are null, all zero, or hold a null or a value that is not finite.
    Vectors are compared with those of their own length. A query never finds its own
    id; it finds all others if there are fewer than k. Repeated rows count once. Of
    different vectors with one id a query uses the smallest, and a result the best.
    Every vector is indexed; the search itself can miss some, at 0.9 recall or better
    on the data it was tested with.
    """
    index = build_index(vectors)
    index = index.repartition(max(1, index.count()), "length", "shard")
    queries = stage(usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "graph-queries")
    blocks = -(-queries.count() // BLOCK)
    mine = [queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block) for block in range(blocks)]
    found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    for block in mine:
        if not block.isEmpty():
            found = found.unionByName(search_index(index, block, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, for clustering and retrieval."""
    vectors = read_table(spark, folder, "embeddings")
    return near_vectors(vectors, vectors.where("vec_id % 20 = 0"))
