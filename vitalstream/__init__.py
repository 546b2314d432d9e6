"""vitalstream: Spark-native processing of bedside ECG monitor telemetry.

The package turns raw topic records into typed readings, raises voltage-spike
alerts over event-time windows, archives readings as checksummed Parquet,
validates self-describing JSON messages and lands alerts in SQL tables. Every
transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.

Layout:

* ``functions`` - column expressions (strict JSON, event time, float32 rounding).
* ``sources``   - readers and writers of records, topics, tables and objects.
* ``operators`` - decoding, windows, alerts, validation, archive, alert store.
* ``plans``     - whole batch jobs that chain operators and write their outputs.
* ``streaming`` - the same jobs as checkpointed streaming queries.
"""

from vitalstream import config

__all__ = ["config"]
