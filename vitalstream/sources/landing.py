"""Raw topic records landed in a lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.sources.records import POSITION, RECORD_SCHEMA, distinct_records


def land_records(spark: SparkSession, records: DataFrame, location: str) -> DataFrame:
    """Add the records whose position the table at ``location`` lacks; returns the table.

    A run that was cut short is completed by running it again.
    """
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(location)
    landed = spark.read.schema(RECORD_SCHEMA).parquet(location).select(*POSITION)
    new = distinct_records(records).join(landed, POSITION, "left_anti")
    new.select(*RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(location)
    return spark.read.schema(RECORD_SCHEMA).parquet(location)


def landing_report(landed: DataFrame) -> DataFrame:
    """Per topic and partition: records, first and last offset, offsets missing between them."""
    first, last = F.min("offset"), F.max("offset")
    return landed.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last - first + 1 - F.count("*")).alias("missing"),
    )
