"""The event index and its merge with metadata messages.

The index keeps one row per event_id: the newest version by version time,
where a landed row's version time is ``ingested_at`` and a message's is its
bus timestamp. On equal times a message beats a landed row, and among
messages the higher partition and then offset wins. Merging is a single
grouped ``max_by`` over the union of the index and the candidate messages, so
rerunning it on its own output with the same messages changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources import messages as msg

INDEX_COLUMNS = ("event_id", "vehicle_id", "trigger_type", "trigger_time_utc", "scenario_tags", "rule_hit", "version_time", "from_message")


def index_from_events(trigger_events: DataFrame) -> DataFrame:
    """Landed events in index form (every row is a candidate; the merge keeps the newest)."""
    return trigger_events.select(
        "event_id",
        "vehicle_id",
        "trigger_type",
        "trigger_time_utc",
        "scenario_tags",
        F.col("trigger_details.rule_hit").alias("rule_hit"),
        F.col("ingested_at").alias("version_time"),
        F.lit(False).alias("from_message"),
        F.lit(-1).alias("_partition"),
        F.lit(-1).cast("long").alias("_offset"),
    )


def message_candidates(messages: DataFrame) -> DataFrame:
    """Metadata messages whose value is a JSON object with a non-empty event_id."""
    parsed = msg.parse_events(msg.distinct_messages(messages))
    ok = msg.is_json_object("value") & (F.length("event.event_id") > 0)
    e = F.col("event")
    return parsed.filter(ok).select(
        e["event_id"].alias("event_id"),
        e["vehicle_id"].alias("vehicle_id"),
        e["trigger_type"].alias("trigger_type"),
        e["trigger_time_utc"].alias("trigger_time_utc"),
        e["scenario_tags"].alias("scenario_tags"),
        e["trigger_details"]["rule_hit"].alias("rule_hit"),
        F.timestamp_millis("timestamp_ms").alias("version_time"),
        F.lit(True).alias("from_message"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )


def merge_messages(index: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert metadata messages into an index; one row per event_id with its newest version."""
    base = index if "_partition" in index.columns else index.withColumn("_partition", F.lit(-1)).withColumn("_offset", F.lit(-1).cast("long"))
    cands = base.unionByName(message_candidates(messages))
    value = F.struct(*[F.col(c) for c in INDEX_COLUMNS[1:]])
    order = F.struct("version_time", "from_message", "_partition", "_offset")
    merged = cands.groupBy("event_id").agg(F.max_by(value, order).alias("_w"))
    return merged.select("event_id", *[F.col(f"_w.{c}").alias(c) for c in INDEX_COLUMNS[1:]])
