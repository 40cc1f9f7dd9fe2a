"""What vehicles did around each reported event, kept current while messages and frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.triggers import nan_to_null
from fleetlake.sources import messages as msg
from fleetlake.sources.schemas import FRAMES, MESSAGES
from fleetlake.streaming.ingest import distinct_message_stream
from fleetlake.streaming.io import read_versions, run_to_completion, stream_table, write_batch_version

#: Names one version of an event: the message that reported it.
VERSION = ("event_id", "partition", "offset")


def join_context(events: DataFrame, frames: DataFrame, pre_s: int = 10, post_s: int = 20) -> DataFrame:
    """Pairs of each event version and the frames of its vehicle around it.

    Both streams are kept, on disk, without a time limit: a frame or a message
    counts however late it comes. They are keyed by vehicle and a stretch of time,
    so a busy vehicle is spread over tasks.
    """
    width = (pre_s + post_s) * 1000
    start, end = F.col("event_ms") - pre_s * 1000, F.col("event_ms") + post_s * 1000
    timed = events.select(*VERSION, "vehicle_id", F.unix_millis("trigger_time").alias("event_ms")).filter("event_ms is not null")
    near = timed.withColumn("stretch", F.explode(F.array_distinct(F.array(F.floor(start / width), F.floor(end / width)))))
    seen = frames.select(
        F.col("vehicle_id").alias("frame_vehicle"),
        F.floor(F.col("timestamp_ms") / width).alias("frame_stretch"),
        "timestamp_ms",
        nan_to_null(F.col("vehicle_speed_kmh")).alias("speed"),
        nan_to_null(F.col("longitudinal_accel_mps2")).alias("accel"),
        nan_to_null(F.col("brake_pedal_pos_pct")).alias("brake"),
        "takeover_request",
    )
    same_place = (F.col("vehicle_id") == F.col("frame_vehicle")) & (F.col("stretch") == F.col("frame_stretch"))
    return near.join(seen, same_place & F.col("timestamp_ms").between(start, end))


def _summary(clip_frames: str, took_over: str) -> list:
    """The measures of a clip; those of its parts combine in the same way."""
    return [
        F.expr(clip_frames).alias("clip_frames"),
        F.max("speed").alias("speed"),
        F.min("accel").alias("accel"),
        F.max("brake").alias("brake"),
        F.bool_or(took_over).alias("took_over"),
    ]


def event_context_stream(
    spark: SparkSession, source_root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Reported events go to ``<out>/reported``; each micro-batch adds what new pairs say about an event to ``<out>/context``."""
    raw = stream_table(spark, source_root, "event_messages", MESSAGES, max_files_per_trigger)
    events = msg.valid_events(msg.parse_events(distinct_message_stream(raw.filter(F.col("topic") == msg.METADATA_TOPIC))))
    frames = stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger).dropDuplicates(["vehicle_id", "seq"])

    def keep_events(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/reported", batch_id)

    def keep_context(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch.groupBy(*VERSION).agg(*_summary("count(1)", "takeover_request")), f"{out}/context", batch_id)

    reported = events.select(*VERSION, "vehicle_id", "trigger_time", "message_time").writeStream.foreachBatch(keep_events)
    context = join_context(events, frames).writeStream.foreachBatch(keep_context).option("checkpointLocation", f"{checkpoint}/context")
    reported = reported.option("checkpointLocation", f"{checkpoint}/reported")
    if not available_now:
        reported.start()
        return run_to_completion(context, available_now)
    run_to_completion(reported)
    return run_to_completion(context)


def current_context(spark: SparkSession, out: str) -> DataFrame:
    """One row per event, by its newest message."""
    order = F.struct("message_time", "partition", "offset")
    newest = read_versions(spark, f"{out}/reported").groupBy("event_id").agg(
        F.max_by(F.struct("partition", "offset", "vehicle_id", "trigger_time"), order).alias("e")
    )
    parts = read_versions(spark, f"{out}/context").groupBy(*VERSION).agg(*_summary("sum(clip_frames)", "took_over"))
    return newest.select("event_id", "e.*").join(parts, list(VERSION), "left").select(
        "event_id",
        "vehicle_id",
        "trigger_time",
        F.coalesce("clip_frames", F.lit(0)).cast("long").alias("clip_frames"),
        F.col("speed").alias("max_speed_kmh"),
        F.col("accel").alias("min_accel_mps2"),
        F.col("brake").alias("max_brake_pct"),
        F.coalesce("took_over", F.lit(False)).alias("driver_took_over"),
    )
