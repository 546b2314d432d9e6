"""Signal value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_float32(x: Column) -> Column:
    """Round a double to the nearest float32 and widen it back.

    Monitors carry the signal as a 32-bit float, so 2.00000001 becomes exactly
    2.0 (and no longer exceeds a 2.0 threshold) while 2.7 becomes
    2.700000047683716.
    """
    return x.cast("float").cast("double")


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
