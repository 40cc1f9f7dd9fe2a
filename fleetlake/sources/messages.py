"""Message-bus records (topic, partition, offset, key, value, timestamp_ms).

Event metadata travels as JSON on the metadata topic. Parsing uses the
declared event schema; a value that is not a JSON object lands in the corrupt
record column, which routes it to quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import parse_utc_time
from fleetlake.sources.schemas import EVENT

METADATA_TOPIC = "fleet.metadata"
SENSOR_TOPIC = "fleet.sensor.raw"
STATUS_TOPIC = "fleet.vehicle.status"
ALERT_TOPIC = "fleet.alert"
REQUEST_TOPIC = "fleet.annotation.request"

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(EVENT.fields + [T.StructField(_CORRUPT, T.StringType())])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Redelivered messages (same topic, partition and offset) once."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def trimmed(text: Column | str) -> Column:
    """``text`` without white space of any kind at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_json_object(value: Column | str) -> Column:
    return F.coalesce(F.get_json_object(value, "$").startswith("{"), F.lit(False))


def text_member(value: Column, path: str) -> Column:
    """The member at ``path`` of a parsed JSON value (a variant) if it is a string, else null."""
    member = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(value, path, "string"))


def _blank(c):
    return c.isNull() | (trimmed(c) == "")


def parse_events(messages: DataFrame) -> DataFrame:
    """Metadata messages with the parsed event in ``event`` and a ``reason`` when the message is bad.

    Bad means: not a JSON object, or event_id / vehicle_id missing or blank. A
    field of the wrong type is null; the rest of its message counts.
    """
    meta = messages.filter(F.col("topic") == METADATA_TOPIC)
    parsed = meta.withColumn("event", F.from_json("value", _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT}))
    reason = (
        F.when(~is_json_object("value"), F.lit("not_a_json_object"))
        .when(_blank(F.col("event.event_id")), F.lit("missing_event_id"))
        .when(_blank(F.col("event.vehicle_id")), F.lit("missing_vehicle_id"))
    )
    return parsed.withColumn("reason", reason)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad metadata messages with where they came from and why they were rejected."""
    return parsed.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value", "timestamp_ms")


def valid_events(parsed: DataFrame) -> DataFrame:
    """Flat rows of the good metadata messages."""
    e = F.col("event")
    return parsed.filter(F.col("reason").isNull()).select(
        "partition",
        "offset",
        e["event_id"].alias("event_id"),
        trimmed(e["vehicle_id"]).alias("vehicle_id"),
        e["trigger_type"].alias("trigger_type"),
        parse_utc_time(e["trigger_time_utc"]).alias("trigger_time"),
        e["location"]["latitude"].alias("latitude"),
        e["location"]["longitude"].alias("longitude"),
        e["scenario_tags"].alias("scenario_tags"),
        e["trigger_details"]["rule_hit"].alias("rule_hit"),
        F.timestamp_millis(F.col("timestamp_ms")).alias("message_time"),
        "timestamp_ms",
        e.alias("event"),
    )


def event_messages_from_index(events: DataFrame, topic: str = METADATA_TOPIC) -> DataFrame:
    """Keyed JSON messages of event records; nulls are written as JSON null."""
    fields = [f.name for f in EVENT.fields]
    return events.select(
        F.lit(topic).alias("topic"),
        F.col("event_id").alias("key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def envelope_messages(df: DataFrame, topic: str, key_col: str, payload: dict) -> DataFrame:
    """Generic producer: a JSON envelope of the given columns, keyed by ``key_col``."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).alias("key"),
        F.to_json(F.struct(*[v.alias(k) for k, v in payload.items()]), {"ignoreNullFields": "false"}).alias("value"),
    )


def sensor_messages(readings: DataFrame) -> DataFrame:
    """Sensor-raw envelopes of all columns of ``readings``, keyed by vehicle id, as a reading may belong to several events."""
    return envelope_messages(readings, SENSOR_TOPIC, "vehicle_id", {c: F.col(c) for c in readings.columns})


def status_messages(status: DataFrame) -> DataFrame:
    """Vehicle status envelopes keyed by vehicle id: vehicle id, time and the status struct."""
    return envelope_messages(status, STATUS_TOPIC, "vehicle_id", {"vehicle_id": F.col("vehicle_id"), "timestamp": F.col("timestamp"), "status": F.col("status")})


ALERT_LEVELS = ("INFO", "WARNING", "CRITICAL")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert envelopes keyed by event id with level, message, time and metadata."""
    return envelope_messages(
        alerts,
        ALERT_TOPIC,
        "event_id",
        {
            "event_id": F.col("event_id"),
            "alert_level": F.col("alert_level"),
            "alert_message": F.col("alert_message"),
            "timestamp": F.col("timestamp"),
            "metadata": F.col("metadata"),
        },
    )


def require_key_and_time(messages: DataFrame, key: str = "vehicle_id", time: str = "timestamp") -> DataFrame:
    """Rows whose key and time are present and not blank."""
    return messages.filter(~_blank(F.col(key)) & ~_blank(F.col(time).cast("string")))
