"""The SQL alert table: a Spark catalog table, or any JDBC table.

``SqlTable`` gives jobs one interface (``ensure``, ``read``, ``append``,
``replace``) over two back ends:

* a Spark catalog table stored as Parquet at a location in the shared
  folder (the default, and what tests use);
* a JDBC table (e.g. PostgreSQL/TimescaleDB) when ``jdbc_url`` is given.
  Spark's JDBC writer creates the table on first append.

Replacing a table that the new contents are computed from is done by first
writing the new contents to a staging folder, so the table is never read and
overwritten by the same job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalstream.sources.tables import quote, quote_table

ALERT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("room", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("max_ecg_signal", T.DoubleType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)


class SqlTable:
    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: T.StructType = ALERT_TABLE_SCHEMA,
        location: str | None = None,
        jdbc_url: str | None = None,
        jdbc_properties: dict | None = None,
        staging_dir: str | None = None,
    ) -> None:
        if jdbc_url is None and location is None:
            raise ValueError("a catalog table needs a location in the shared folder")
        if jdbc_url is not None and staging_dir is None:
            raise ValueError("a JDBC table needs a staging folder that all executors share")
        self.spark = spark
        self.name = name
        self.schema = schema
        self.location = location
        self.jdbc_url = jdbc_url
        self.jdbc_properties = jdbc_properties or {}
        self.staging_dir = staging_dir or (f"{location}_staging" if location else None)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ensure(self) -> "SqlTable":
        """Create the table if it does not exist yet."""
        if self.jdbc_url is None:
            cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {quote_table(self.name)} ({cols}) USING parquet LOCATION '{self.location}'"
            )
        return self

    def read(self) -> DataFrame:
        if self.jdbc_url is not None:
            return self.spark.read.jdbc(self.jdbc_url, self.name, properties=self.jdbc_properties)
        self.spark.sql(f"REFRESH TABLE {quote_table(self.name)}")
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        rows = rows.select(*self.columns)
        if self.jdbc_url is not None:
            rows.write.jdbc(self.jdbc_url, self.name, mode="append", properties=self.jdbc_properties)
            return
        rows.write.insertInto(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole contents with ``rows`` (which may be derived from
        this table): rows are staged first, then swapped in."""
        staged = f"{self.staging_dir}/{uuid.uuid4().hex}"
        rows.select(*self.columns).write.parquet(staged)
        fresh = self.spark.read.parquet(staged)
        if self.jdbc_url is not None:
            fresh.write.jdbc(
                self.jdbc_url, self.name, mode="overwrite", properties={**self.jdbc_properties, "truncate": "true"}
            )
            return
        self.spark.sql(f"ALTER TABLE {quote_table(self.name)} SET LOCATION '{staged}'")
        self.location = staged
        self.spark.sql(f"REFRESH TABLE {quote_table(self.name)}")
