"""Align the tokens of two vocabularies over a whole corpus.

A text is cut where a blank follows a character that is no white space. Neither
vocabulary has a token across such a cut, so the tokens of a text are those of
its units, and each different unit of a block of texts is encoded and aligned once.

Tokens are linked if their byte ranges overlap. The links are kept inverted: for
every pair of token ids and every container of documents a row holds compressed
bitmaps of documents, one for each binary digit of the number of links (a
multiplicity plane). The planes of a pair merged with OR give its documents;
popcounts over all containers give the corpus-wide count. Containers are
disjoint, so their counts add up. The postings then carry the counts back to
the documents of their container.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalstream.llm.tables import read_table, ship_package, stage

#: Bytes of text and documents in a container of bitmaps; a longer text is alone.
CONTAINER, SLOTS = 2 << 20, 1 << 16
#: Units that are encoded as one text.
TOGETHER = 200
BLANK, NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: Last byte, or first two bytes, of characters beyond ASCII that are or may be white space.
WHITE_AFTER_C2 = (0x85, 0xA0)
WHITE_STARTS = ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def text_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Units of all texts with a blank put before each, and how many units each text has.

    Null and empty texts have none.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.if_else(pc.equal(filled, ""), filled, pc.binary_join_element_wise(BLANK, filled, NOTHING))
    _, offsets, data = spaced.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    text = np.frombuffer(data or b"", dtype=np.uint8)[: starts[-1]]
    one, two, three = (np.concatenate([np.full(k, 32, np.uint8), text[:-k]])[: len(text)] for k in (1, 2, 3))
    blank = WHITE[one] | ((two == 0xC2) & np.isin(one, WHITE_AFTER_C2))
    for first, second in WHITE_STARTS:
        blank |= (three == first) & (two == second)
    cut = (text == 32) & ~blank
    cut[starts[1:][np.diff(starts) > 0] - 1] = False  # a last blank alone would be no text of its own
    cut[starts[:-1][np.diff(starts) > 0]] = True
    begins = np.flatnonzero(cut)
    units = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(text)).astype(np.int64)), pa.py_buffer(text))
    return units, np.diff(np.searchsorted(begins, starts))


@dataclass
class Units:
    """Different units: are they the same bytes in both vocabularies, and what they hold."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray  # of all units, one after the other
    groups: pa.Array  # ids as text, each group closed by a semicolon


class Aligner:
    """Both vocabularies and the bytes of their tokens."""

    def __init__(self, definition_a: str, model_b: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core has a task already
        self.a = Tokenizer.from_str(definition_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        # Byte-level vocabularies write printable bytes as themselves and the rest as characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(hidden)}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.bytes_a[number] = bytes(byte[x] for x in token) if all(x in byte for x in token) else token.encode()
        pieces = [(self.b.id_to_piece(k), self.b.is_byte(k)) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if single else piece.replace("▁", " ").encode() for piece, single in pieces]
        self.size_a, self.size_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of both vocabularies for texts that begin with a blank, and whether both keep every byte."""
        # The tokenizer returns much more than ids, so that only some texts are encoded at a time.
        ids_a = [x.ids for k in range(0, len(texts), 256) for x in self.a.encode_batch_fast(texts[k : k + 256], add_special_tokens=False)]
        ids_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        join = lambda table, ids: b"".join([table[k] for k in ids])
        return ids_a, ids_b, [join(self.bytes_a, x) == text.encode() == join(self.bytes_b, y) for x, y, text in zip(ids_a, ids_b, texts, strict=True)]

    def align(self, units: list[str]) -> Units:
        # Units are encoded many at a time. One that ends in white space is the last of its group:
        # a blank after it would not part tokens.
        cuts = [0]
        for k, unit in enumerate(units, 1):
            if k - cuts[-1] == TOGETHER or unit[-1].isspace():
                cuts.append(k)
        cuts += [len(units)] * (cuts[-1] < len(units))
        a, b, valid = [], [], np.ones(len(units), dtype=bool)
        for begin, end, x, y, good in zip(cuts, cuts[1:], *self.encode(["".join(units[i:j]) for i, j in pairwise(cuts)])):
            if not good:  # find the units that lose bytes
                ids_a, ids_b, valid[begin:end] = self.encode(units[begin:end])
                x, y = ([k for ids, kept in zip(side, valid[begin:end], strict=True) if kept for k in ids] for side in (ids_a, ids_b))
            a.append(np.array(x, dtype=np.int64))
            b.append(np.array(y, dtype=np.int64))
        a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (a, b))
        unit_ends = np.concatenate([[0], np.cumsum(np.array([len(unit.encode()) for unit in units], dtype=np.int64) * valid)])
        counts = [np.diff(np.searchsorted(np.cumsum(size[ids]), unit_ends, side="right")) for size, ids in ((self.size_a, a), (self.size_b, b))]
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        begin_a, begin_b = end_a - self.size_a[a], end_b - self.size_b[b]
        first = np.searchsorted(end_b, begin_a, side="right")
        links = np.searchsorted(begin_b, end_a, side="left") - first
        pairs = np.repeat(a, links) << 32 | b[ranges(first, links)]
        # Groups end where tokens of both vocabularies end.
        ends = np.intersect1d(end_a, end_b, assume_unique=True)
        unit_a, group_a, group_b = np.repeat(np.arange(len(units)), counts[0]), np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        group = np.concatenate([group_a, group_b])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        key = (group * 2 + side)[order]
        last = np.append(key[1:] != key[:-1], True) if len(key) else np.zeros(0, bool)
        mark = np.where(last, np.where(key % 2, ";", "|"), ",")
        written = pc.binary_join_element_wise(pa.array(np.concatenate([a, b])[order]).cast(pa.large_string()), pa.array(mark, pa.large_string()), NOTHING)
        token_ends = np.cumsum(counts[0] + counts[1])
        at = np.frombuffer(written.buffers()[1], dtype=np.int64)[np.concatenate([[0], token_ends])] if len(written) else np.zeros(len(units) + 1, np.int64)
        text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(units), [None, pa.py_buffer(at), written.buffers()[2] if len(written) else pa.py_buffer(b"")])
        count = lambda units_of, weights=None: np.bincount(units_of, weights, minlength=len(units)).astype(np.int64)
        return Units(valid, *counts, count(unit_a[np.searchsorted(end_a, ends)]), count(unit_a, links), pairs, text)


def document_rows(found: Units, row: np.ndarray, sizes: np.ndarray) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray]:
    """Counts and digest of each text from its units ``row``, and which texts have tokens."""
    document = np.repeat(np.arange(len(sizes)), sizes)
    good = (np.bincount(document, ~found.valid[row], minlength=len(sizes)) == 0) & (sizes > 0)
    total = lambda column: np.bincount(document, column[row], minlength=len(sizes)).astype(np.int64) * good
    written = found.groups.take(pa.array(row))
    at = np.frombuffer(written.buffers()[1], dtype=np.int64)[np.concatenate([[0], np.cumsum(sizes)])].tolist() if len(row) else [0] * (len(sizes) + 1)
    data = memoryview(written.buffers()[2] or b"") if len(row) else memoryview(b"")
    digests = [hashlib.sha256(data[at[k] : at[k + 1] - 1]).hexdigest() if good[k] else "" for k in range(len(sizes))]
    return {name: total(getattr(found, name)) for name in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": digests}, good


def postings(found: Units, row: np.ndarray, sizes: np.ndarray, good: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Multiplicity planes of every pair: sorted 16-bit document slots, or a bitset where that is smaller."""
    kept = np.repeat(good, sizes)
    slot, unit = np.repeat(np.arange(len(sizes)), sizes)[kept], row[kept]
    key, times = np.unique(slot << 32 | unit, return_counts=True)
    slot, unit = key >> 32, key & 0xFFFFFFFF
    names, number = np.unique(found.pairs, return_inverse=True)
    links = found.n_links[unit]
    pair = number[ranges((np.cumsum(found.n_links) - found.n_links)[unit], links)]
    key, group = np.unique(pair << 16 | np.repeat(slot, links), return_inverse=True)
    times = np.bincount(group, np.repeat(times, links), minlength=len(key)).astype(np.int64)
    planes = []
    seen = np.zeros(len(key), dtype=bool)
    for digit in range(int(times.max(initial=0)).bit_length()):
        plane = np.flatnonzero(times >> digit & 1)
        # Documents that no earlier plane of the pair holds: together they are the OR of its planes.
        starts = np.flatnonzero(np.diff(key[plane] >> 16, prepend=-1))
        new = np.add.reduceat(~seen[plane], starts, dtype=np.int64) if len(plane) else np.zeros(0, np.int64)
        seen[plane] = True
        planes.append((np.full(len(starts), digit), key[plane][starts] >> 16, np.diff(np.append(starts, len(plane))), key[plane] & 0xFFFF, new))
    digit, pair, members, slots, new = (np.concatenate(x) for x in zip(*planes, strict=True)) if planes else [np.zeros(0, np.int64)] * 5
    width = (len(sizes) + 7) // 8
    dense = members * 2 > width
    at = np.concatenate([[0], np.cumsum(members)])
    data = slots.astype("<u2").view(np.uint8)
    bitmaps = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(members), [None, pa.py_buffer(at * 2), pa.py_buffer(data)])
    if dense.any():
        sets = []
        for k in np.flatnonzero(dense).tolist():
            bits = np.zeros(width * 8, dtype=bool)
            bits[slots[at[k] : at[k + 1]]] = True
            sets.append(np.packbits(bits).tobytes())
        bitmaps = pc.replace_with_mask(bitmaps, pa.array(dense), pa.array(sets, pa.large_binary()))
    return {"pair": names[pair], "plane": digit, "dense": dense, "documents": new, "members": members, "bitmap": bitmaps}


def containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of about CONTAINER bytes of text and at most SLOTS documents."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            end = min(max(begin + 1, int(np.searchsorted(ends, before + CONTAINER, side="right"))), begin + SLOTS)
            yield batch.slice(begin, end - begin)
            begin = end


DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "pair long, plane long, dense boolean, documents long, members long, bitmap binary"


def inverted_links(docs: DataFrame, definition_a: str, model_b: bytes) -> DataFrame:
    """Rows of documents (with their slot) and rows of postings, by container."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((definition_a, model_b))
    document, posting = ([x.split()[0] for x in part.split(", ")] for part in (DOCUMENT, POSTING))
    fields = [("container", pa.int64()), ("slot", pa.int64()), ("doc_id", pa.int64()), *((x, pa.int64()) for x in document[:-1]), (document[-1], pa.string())]
    schema = pa.schema([*fields, ("pair", pa.int64()), ("plane", pa.int64()), ("dense", pa.bool_()), ("documents", pa.int64()), ("members", pa.int64()), ("bitmap", pa.large_binary())])

    def rows(size: int, columns: dict) -> pa.RecordBatch:
        empty = lambda kind: pa.nulls(size, kind)
        return pa.record_batch([pa.array(columns[x.name], x.type) if x.name in columns else empty(x.type) for x in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(*shared.value), TaskContext.get().partitionId()
        for number, batch in enumerate(containers(batches)):
            units, sizes = text_units(batch["text"])
            different = units.dictionary_encode()
            row = different.indices.to_numpy().astype(np.int64)
            found = aligner.align(different.dictionary.to_pylist())
            container = task << 32 | number
            columns, good = document_rows(found, row, sizes)
            yield rows(len(batch), columns | {"container": np.full(len(batch), container), "slot": np.arange(len(batch)), "doc_id": batch["doc_id"]})
            links = postings(found, row, sizes, good)
            links["container"] = np.full(len(links["pair"]), container)
            whole = rows(len(links["pair"]), links)
            for at in range(0, len(whole), 50_000):
                yield whole.slice(at, 50_000)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"container long, slot long, doc_id long, {DOCUMENT}, {POSTING}")


def return_scores(table: pa.Table) -> pa.Table:
    """Sums over the links of each document of one container, from its postings."""
    table = table.combine_chunks()
    column = lambda name: table[name].to_numpy()
    dense, weight = column("dense").astype(bool), 1 << column("plane")
    bitmaps = pa.chunked_array(table["bitmap"]).combine_chunks().cast(pa.large_binary())
    sparse = bitmaps.filter(pa.array(~dense))
    slots = [np.frombuffer(b"".join(sparse.to_pylist()), dtype="<u2").astype(np.int64)]
    row = [np.repeat(np.flatnonzero(~dense), pc.binary_length(sparse).to_numpy() // 2)]
    for k in np.flatnonzero(dense).tolist():
        slots.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[k].as_py(), dtype=np.uint8))))
        row.append(np.full(len(slots[-1]), k))
    slot, row = np.concatenate(slots), np.concatenate(row)
    sums = np.zeros((2, int(slot.max(initial=-1)) + 1), dtype=np.int64)
    for out, values in zip(sums, (weight * column("best"), weight * column("count")), strict=True):
        np.add.at(out, slot, values[row])
    at = np.flatnonzero(sums[1])
    return pa.table({"container": np.full(len(at), table["container"][0].as_py()), "slot": at, "n_best": sums[0][at], "count_sum": sums[1][at]})


def align_tokens(docs: DataFrame, definition_a: str, model_b: bytes) -> tuple[DataFrame, DataFrame]:
    """Token links of two vocabularies: per document, and per pair of token ids.

    The first table has one row per row of ``docs``: how many tokens, groups and links
    it has, how many links go to the most frequent partner of their first token
    (ties included), and the sum of its links' counts. The second has the pairs with
    their numbers of documents and links. A null or empty text, and one that a
    vocabulary does not keep byte by byte, has no tokens. Repeated rows are
    documents of their own; an empty table gives no rows.
    """
    rows = stage(inverted_links(docs, definition_a, model_b), "alignment")
    posted = rows.where("pair is not null").select("container", *[x.split()[0] for x in POSTING.split(", ")])
    # A plane holds as many links as documents times the value of its digit.
    links = F.sum(F.col("members") * F.pow(F.lit(2), F.col("plane")).cast("long"))
    pairs = posted.groupBy("pair").agg(F.sum("documents").alias("count"), links.alias("links"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    pairs = stage(pairs.withColumn("best", (F.col("count") == most).cast("long")), "alignment-pairs")
    scored = posted.join(pairs.select("pair", "count", "best").hint("merge"), "pair").select("container", "plane", "dense", "bitmap", "count", "best")
    scores = scored.groupBy("container").applyInArrow(return_scores, "container long, slot long, n_best long, count_sum long")
    documents = rows.where("slot is not null").join(scores, ["container", "slot"], "left").fillna(0, ["n_best", "count_sum"])
    documents = documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return documents, pairs.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "count", "links")


def vocabularies(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level and the piece vocabulary of ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of two vocabularies match, document by document."""
    return align_tokens(read_table(spark, folder, "documents"), *vocabularies())[0]
