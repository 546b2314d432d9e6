"""Keep Catalyst from merging projections across a point in a plan.

``fence(df)`` re-emits every row through ``inline`` of a one-element array.
The optimizer neither collapses projections nor pushes filters across a
generator, so columns computed below the fence are evaluated once per row
even when a filter or a higher-order function above references them (a
reference inside a lambda counts once but runs once per array element).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
