"""Specification SQL (DuckDB dialect) stating what some jobs return.

Each constant is a query over the input tables registered as views under
their table names. Tests run them with DuckDB and compare the results with
the Spark jobs; they are specifications, not the implementation.
"""

# Every record position once, undecoded (copies of a position are identical).
RAW_RECORD_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value
FROM ecg_records
"""

# MD5 digest and sidecar text of every data object of the listing.
ARCHIVE_CHECKSUMS_SQL = """
SELECT DISTINCT bucket, object_name,
       regexp_extract(object_name, '([^/]*)$', 1) AS file_name,
       md5(content) AS md5,
       md5(content) || '  ' || regexp_extract(object_name, '([^/]*)$', 1) || chr(10) AS sidecar
FROM archive_objects
WHERE object_name LIKE '%.parquet'
"""

# Label and archive key of every archived row, as the lake exposes them.
LAKE_TABLE_SCAN_SQL = """
SELECT monitor_id, patient_id, room, "timestamp", ecg_signal, lead, sampling_rate, object_name,
       CASE WHEN strpos(object_name, '/') > 0 THEN split_part(object_name, '/', 1)
            WHEN regexp_matches(object_name, '^(.*)_.{19}\\.parquet$') THEN regexp_extract(object_name, '^(.*)_.{19}\\.parquet$', 1)
       END AS archive_key,
       CASE WHEN regexp_matches(object_name, '.{19}\\.parquet$') THEN regexp_extract(object_name, '(.{19})\\.parquet$', 1) END AS label
FROM archived_readings
"""

# One patient's archived readings over one hour (UTC).
LAKE_PATIENT_RANGE_SQL = """
SELECT *
FROM archived_readings
WHERE patient_id = 'P00000001'
  AND regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2026-03-02 07:00:00'
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2026-03-02 08:00:00'
"""

# Rows, distinct rows and misfiled rows per archived object.
ARCHIVE_AUDIT_SQL = """
WITH rows AS (
  SELECT *,
         try_strptime(regexp_extract(object_name, '(.{19})\\.parquet$', 1), '%Y-%m-%d_%H-%M-%S') AS label_ts,
         CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM archived_readings
), per_object AS (
  SELECT object_name, count(*) AS "rows",
         sum(CASE WHEN ts IS NOT NULL AND label_ts IS NOT NULL
                       AND ts >= label_ts - INTERVAL 60 SECOND AND ts < label_ts THEN 0 ELSE 1 END) AS misfiled
  FROM rows GROUP BY object_name
), distinct_rows AS (
  SELECT object_name, count(*) AS distinct_rows
  FROM (SELECT DISTINCT monitor_id, patient_id, room, "timestamp", ecg_signal, lead, sampling_rate, object_name
        FROM archived_readings)
  GROUP BY object_name
)
SELECT p.object_name, p."rows", d.distinct_rows, p.misfiled
FROM per_object p JOIN distinct_rows d USING (object_name)
"""

ORACLES = {
    "raw_record_scan": RAW_RECORD_SCAN_SQL,
}
