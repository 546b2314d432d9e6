"""What producers really send, beside the registered field list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstream.config import READING_SCHEMA
from vitalstream.functions.json import INTEGER_LITERAL, strict_json_from_parts, strict_json_parts
from vitalstream.operators.fence import fence
from vitalstream.sources.records import POSITION


def payload_kinds(records: DataFrame) -> DataFrame:
    """Every message with a payload object once, with the kind of each payload value by key.

    Records that are null, not UTF-8 or not one JSON document are no messages.
    """
    text = F.col("_text")
    wrapped, digest = strict_json_parts(text)
    rows = records.select(*POSITION, "timestamp", F.col("value").cast("string").alias("_text")).where(F.is_valid_utf8("_text"))
    rows = rows.select(*POSITION, "timestamp", "_text", wrapped.alias("_wrapped"), digest.alias("_digest"))
    payload = F.try_variant_get(strict_json_from_parts(F.col("_wrapped"), F.col("_digest")), "$.payload", "variant")
    rows = fence(rows.select(*POSITION, "timestamp", "_text", payload.alias("_payload")).where(F.schema_of_variant("_payload").startswith("OBJECT")))
    # The payload's values as JSON text tell 7.0 from 7.
    literals = F.from_json("_text", "payload map<string,string>").payload
    rows = fence(rows.select(*POSITION, "timestamp", F.try_variant_get("_payload", "$", "map<string,variant>").alias("_values"), literals.alias("_literals")))

    def kind(key, value):
        of = F.schema_of_variant(value)
        whole = (of == "BIGINT") | F.coalesce(F.element_at("_literals", key).rlike(INTEGER_LITERAL), F.lit(False))
        return (
            F.when(value.isNull() | (of == "VOID"), "null")
            .when(of.startswith("OBJECT"), "object")
            .when(of.startswith("ARRAY"), "array")
            .when(of == "STRING", "string")
            .when(of == "BOOLEAN", "boolean")
            .when(whole, "integer")
            .otherwise("decimal")
        )

    entries = F.transform(F.map_entries("_values"), lambda x: F.struct(x["key"].alias("field"), kind(x["key"], x["value"]).alias("kind")))
    return rows.select(*POSITION, "timestamp", entries.alias("entries")).distinct()


def schema_drift(records: DataFrame, fields: DataFrame, schema_name: str = READING_SCHEMA) -> DataFrame:
    """Messages by payload key and kind of value, and registered fields that messages lack.

    ``fields`` is the registered field list; a few names of it go to every task.
    """
    registered = fields.where(F.col("schema_name") == schema_name).groupBy("field").agg(F.max_by("type", "position").alias("registered_type"))
    names = registered.agg(F.collect_list("field").alias("_names")).withColumn("_k", F.lit(1))
    messages = payload_kinds(records).withColumn("_k", F.lit(1)).join(F.broadcast(names), "_k")
    absent = F.transform(F.array_except("_names", F.col("entries.field")), lambda x: F.struct(x.alias("field"), F.lit("absent").alias("kind")))
    seen = messages.select("timestamp", F.inline(F.concat("entries", absent))).groupBy("field", "kind")
    counts = seen.agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return counts.join(registered, "field", "left").select("field", "kind", "registered_type", "messages", "first_seen", "last_seen")
