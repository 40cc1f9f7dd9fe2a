"""The latest reported status of every vehicle, kept current from the stream of status messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_utc_time
from fleetlake.sources import messages as msg
from fleetlake.sources.schemas import MESSAGES
from fleetlake.streaming.ingest import distinct_message_stream
from fleetlake.streaming.io import read_latest, run_to_completion, stream_table, write_batch_version


def _number_member(value: Column, path: str) -> Column:
    """A member of a JSON object if it is a number, else null."""
    member = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, path, "double"))


def vehicle_reports(messages: DataFrame) -> DataFrame:
    """Status messages with their vehicle, status time, mode and battery level.

    Values that aren't JSON objects and those without a vehicle id are left out.
    The bus time stands in for a missing or broken status time.
    """
    value = F.try_parse_json("value")
    reports = messages.filter((F.col("topic") == msg.STATUS_TOPIC) & msg.is_json_object("value")).select(
        msg.trimmed(msg.text_member(value, "$.vehicle_id")).alias("vehicle_id"),
        F.coalesce(parse_utc_time(msg.text_member(value, "$.timestamp")), F.timestamp_millis("timestamp_ms")).alias("status_time"),
        "timestamp_ms",
        "partition",
        "offset",
        msg.text_member(value, "$.status.mode").alias("mode"),
        _number_member(value, "$.status.battery_pct").alias("battery_pct"),
    )
    return reports.filter("vehicle_id <> ''")


def latest_reports(reports: DataFrame) -> DataFrame:
    """Per vehicle, its report with the latest status time and the number of its reports.

    Reports are compared by their own times, so the order in which they arrive doesn't matter.
    """
    newest = F.max(F.struct("status_time", "timestamp_ms", "partition", "offset", "mode", "battery_pct")).alias("_r")
    return reports.groupBy("vehicle_id").agg(newest, F.count(F.lit(1)).alias("updates")).select(
        "vehicle_id", "_r.mode", "_r.battery_pct", "_r.status_time", "updates"
    )


def vehicle_status_stream(
    spark: SparkSession, source_root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Each micro-batch adds the new rows of the vehicles that reported to ``<out>/vehicle_status``."""
    raw = stream_table(spark, source_root, "event_messages", MESSAGES, max_files_per_trigger)
    statuses = distinct_message_stream(raw.filter(F.col("topic") == msg.STATUS_TOPIC))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/vehicle_status", batch_id)

    writer = latest_reports(vehicle_reports(statuses)).writeStream.outputMode("update").foreachBatch(sink)
    return run_to_completion(writer.option("checkpointLocation", checkpoint), available_now)


def current_status(spark: SparkSession, out: str) -> DataFrame:
    """One row per vehicle."""
    return read_latest(spark, f"{out}/vehicle_status", ["vehicle_id"])
