"""Reproducible shuffle of a corpus into shards by a keyed permutation.

Documents are numbered in the order of their id. A Feistel network permutes the
numbers 0..n-1, and the permuted number alone gives shard and slot. Anyone who
knows a document's number, the row count and the seed can compute its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalstream.llm.tables import read_table, ship_package, stage

ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function; every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Permute numbers of 0..count-1 among themselves.

    The network permutes the next power of four. A result outside the range is
    permuted again until it falls inside, which keeps the mapping one-to-one.
    """
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32 * 2**16))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mix(right + key) & mask)
        return (left << half) | right

    out = network(np.asarray(numbers, dtype=np.uint64))
    while (outside := out >= count).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def number_rows(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add ``number``, the row's rank from 0 in ``order``, and count the rows.

    The rows are sorted in ranges. Only the row count of each range, not the
    rows, comes together in one place. ``order`` must name all columns of ``df``,
    so that rows of equal rank are equal and may swap places; they are spread
    over several ranges if there are many.
    """
    spread = df.withColumn("spread", F.rand(7))
    ranged = spread.repartitionByRange(*order, "spread").sortWithinPartitions(*order, "spread")
    placed = stage(ranged.drop("spread").withColumn("place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(sizes.select("part", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "ranges")
    count = starts.agg(F.sum("rows")).first()[0] or 0
    numbered = (
        placed.withColumn("part", part)
        .join(F.broadcast(starts.select("part", "start")), "part")  # one row for each range
        .withColumn("number", F.col("start") + F.col("place").bitwiseAND(2**33 - 1))
    )
    return numbered.drop("part", "start", "place"), count


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 0) -> DataFrame:
    """Put every document into one of ``shards`` shards; row counts differ by one at most.

    A null text has size 8 and the checksum of the empty text. Null and repeated
    ids keep a row each. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered, count = number_rows(sized, "doc_id", "size", "text_crc32")

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), count, seed))

    return numbered.withColumn("shuffled", shuffled("number")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("shuffled") % shards).cast("int").alias("shard"),
        F.floor(F.col("shuffled") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "number",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for a shuffled training set of 24 shards."""
    return shard_documents(read_table(spark, folder, "documents"))
