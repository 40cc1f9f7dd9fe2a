"""Vehicle health and health alerts kept current over a stream of landed event rows.

Every micro-batch lands what they need of each event. Health is counted on
reading, over the newest version of each event: re-uploads never count twice,
and an event whose vehicle changes moves between vehicles.

Health alerts rest on the counts at the time of each event, so an event that
comes late or changes can alter all later alerts of its vehicle. Their stream
judges the events of the vehicles that it concerns anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.events import latest_events
from fleetlake.operators.monitoring import health_alerts, vehicle_health
from fleetlake.sources.schemas import TRIGGER_EVENTS
from fleetlake.streaming.io import read_latest, read_versions, run_to_completion, stream_table, write_batch_version


def _needed(spark: SparkSession, source_root: str, max_files_per_trigger: int | None) -> DataFrame:
    """The stream of events with the columns that health depends on."""
    events = stream_table(spark, source_root, "trigger_events", TRIGGER_EVENTS, max_files_per_trigger)
    return events.select("event_id", "vehicle_id", "trigger_type", "trigger_time_utc", "ingested_at", F.struct("trigger_details.rule_hit").alias("trigger_details"))


def vehicle_health_stream(
    spark: SparkSession, source_root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Land the newest version of each micro-batch's events in ``<out>/health_events``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(latest_events(batch), f"{out}/health_events", batch_id)

    return run_to_completion(_needed(spark, source_root, max_files_per_trigger).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def current_health(spark: SparkSession, out: str) -> DataFrame:
    return vehicle_health(read_versions(spark, f"{out}/health_events").drop("batch_id"))


def health_alert_stream(
    spark: SparkSession, source_root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Land what alerts need of each event in ``<out>/alert_events``, and write the judged events to ``<out>/judged_events``.

    A micro-batch judges all events of the vehicles that its events belong or
    belonged to, whatever the order in which they came. An event without an alert
    is written too, as it may take back an earlier one. Replaying a batch gives the
    same rows: it reads no later batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/alert_events", batch_id)
        landed = read_versions(spark, f"{out}/alert_events").filter(F.col("batch_id") <= batch_id)
        sent = landed.filter(F.col("batch_id") == batch_id).select("event_id").distinct()
        vehicles = landed.join(sent, "event_id", "left_semi").select("vehicle_id").distinct()
        concerned = latest_events(landed.drop("batch_id")).join(vehicles, "vehicle_id", "left_semi")
        alerts = health_alerts(concerned).drop("vehicle_id")
        write_batch_version(concerned.select("event_id", "vehicle_id").join(alerts, "event_id", "left"), f"{out}/judged_events", batch_id)

    return run_to_completion(_needed(spark, source_root, max_files_per_trigger).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def current_health_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that hold now."""
    judged = read_latest(spark, f"{out}/judged_events", ["event_id"]).filter("alert_type is not null")
    return judged.select("event_id", "vehicle_id", "alert_type", "severity", "score")
