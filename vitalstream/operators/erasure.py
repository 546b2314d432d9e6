"""Remove one patient's data from every table after an erasure request."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def names_patient(rows: DataFrame, patient: str) -> Column:
    """Whether any text, binary or map value of a row holds the patient's id as a whole word.

    Bytes are searched too, so messages that cannot be decoded are found.
    """
    word = rf"(?<![A-Za-z0-9]){re.escape(patient)}(?![A-Za-z0-9])"
    holds = lambda text: F.coalesce(text.contains(patient) & text.rlike(word), F.lit(False))
    tests = []
    for field in rows.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            tests.append(holds(value.cast("string")))
        elif isinstance(field.dataType, T.MapType):
            parts = F.concat(F.map_keys(value).cast("array<string>"), F.map_values(value).cast("array<string>"))
            tests.append(F.coalesce(F.exists(parts, holds), F.lit(False)))
    return reduce(Column.__or__, tests, F.lit(False))


def without_patient(tables: dict[str, DataFrame], patient: str, files: str = "archived_readings", objects: str = "archive_objects") -> dict[str, DataFrame]:
    """Each table without the patient's rows; all other rows stay as they are, repeats included.

    A file of ``objects`` goes as a whole if a row of ``files`` under its name is the patient's.
    """
    kept = {name: rows.where(~names_patient(rows, patient)) for name, rows in tables.items()}
    named = tables[files].where(names_patient(tables[files], patient)).select("object_name").distinct()
    kept[objects] = kept[objects].join(named, "object_name", "left_anti").select(*tables[objects].columns)
    return kept
