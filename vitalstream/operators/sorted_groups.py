"""Walk key groups of a partition that Spark has clustered and sorted.

Used inside ``mapInPandas`` and ``mapInArrow``: the input partition arrives as Arrow batches in
key order; a group that straddles two batches is carried over to the next
one, so every complete group is handed over exactly once and memory stays
bounded by one batch plus one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa


def group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions at which a new group begins; missing keys equal each other."""
    new = np.zeros(len(rows), dtype=bool)
    new[0] = True
    for key in keys:
        values, missing = rows[key].to_numpy(), rows[key].isna().to_numpy()
        new[1:] |= (values[1:] != values[:-1]) & ~(missing[1:] & missing[:-1])
    return np.flatnonzero(new)


def complete_groups(batches: Iterator[pd.DataFrame], keys: list[str], with_keys: bool = True) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Each group's key and rows, with or without the key columns."""
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        starts = group_starts(pdf, keys)
        names = zip(*(pdf[key].iloc[starts].tolist() for key in keys))
        rows = pdf if with_keys else pdf.drop(columns=keys)
        for name, begin, end in zip(names, starts[:-1], starts[1:]):
            group = rows.iloc[begin:end]
            group.index = pd.RangeIndex(end - begin)
            yield name, group
        carry = pdf.iloc[starts[-1] :]
    if carry is not None:
        rows = carry if with_keys else carry.drop(columns=keys)
        yield tuple(carry[key].iloc[0] for key in keys), rows.reset_index(drop=True)


def complete_slices(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Each group's key and its rows' ``columns`` as a slice of an Arrow batch.

    Making a frame costs milliseconds and a slice microseconds, which counts where groups are small and many.
    """
    carry = None
    for batch in batches:
        if carry is not None:
            batch = pa.concat_batches([carry, batch])
        if not len(batch):
            continue
        new = np.zeros(len(batch), dtype=bool)
        new[0] = True
        for key in keys:
            codes = batch[key].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            new[1:] |= codes[1:] != codes[:-1]
        starts = np.flatnonzero(new)
        names = list(zip(*(batch[key].take(pa.array(starts)).to_pylist() for key in keys)))
        rows = batch.select(columns)
        for name, begin, end in zip(names, starts[:-1], starts[1:]):
            yield name, rows.slice(begin, end - begin)
        carry, last = batch.slice(starts[-1]), names[-1]
    if carry is not None:
        yield last, carry.select(columns)


def complete_tables(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Each group's key and all its columns as an Arrow table."""
    first = next(batches, None)
    if first is not None:
        for key, rows in complete_slices(chain([first], batches), keys, first.schema.names):
            yield key, pa.Table.from_batches([rows])
