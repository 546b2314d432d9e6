"""Run any function over the closed windows of a stream.

``intake.closed_readings`` gives the readings of the windows that a micro-batch
closes. They are grouped like those of a table, and each group goes to the function, once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalstream.config import ALERT_WINDOW_MS
from vitalstream.functions.time import window_start_millis
from vitalstream.operators.sorted_groups import complete_groups
from vitalstream.session import ship_python_code
from vitalstream.sources.records import POSITION

# Rows that a task gathers from several windows before it hands them on.
ROWS_AT_ONCE = 10_000


def frame_of(result, names: list[str]) -> pd.DataFrame:
    """What a window function returned (a frame, a dict or a list of dicts) as a frame."""
    if isinstance(result, dict):
        result = [result]
    frame = result if isinstance(result, pd.DataFrame) else pd.DataFrame.from_records(result, columns=names)
    return frame[names]


def process_closed_windows(
    readings: DataFrame,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | dict | list[dict]],
    schema: StructType,
    key: str = "monitor_id",
    length_ms: int = ALERT_WINDOW_MS,
) -> DataFrame:
    """Apply ``fn(key, window_readings)`` to every key and window of ``readings``.

    ``fn`` gets ``(key, window_start, window_end)`` (UTC) and the window's readings
    in order of event time, each record position once. It returns zero or more rows of
    ``schema``: a frame, a dict or a list of dicts. Readings without a key are left out.

    One shuffle brings each window's readings together, sorted; a task holds one
    Arrow batch and one window at a time.
    """
    names = schema.names
    start = window_start_millis("event_time", length_ms)
    rows = readings.where(F.col(key).isNotNull()).select(F.col(key).alias("window_key"), start.alias("window_ms"), *readings.columns)
    rows = rows.repartition("window_key", "window_ms").distinct()
    rows = rows.sortWithinPartitions("window_key", "window_ms", "event_time", *POSITION)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames, size = [], 0
        for (name, ms), group in complete_groups(batches, ["window_key", "window_ms"], with_keys=False):
            bounds = pd.Timestamp(ms, unit="ms"), pd.Timestamp(ms + length_ms, unit="ms")
            result = fn((name, *bounds), group)
            if len(result):
                frames.append(frame_of(result, names))
                size += len(frames[-1])
            if size >= ROWS_AT_ONCE:
                yield pd.concat(frames, ignore_index=True)
                frames, size = [], 0
        if frames:
            yield pd.concat(frames, ignore_index=True)

    ship_python_code()
    return rows.mapInPandas(run, schema)
