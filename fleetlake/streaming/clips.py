"""Clips cut live: the stream of frames joined with the stream of trigger events.

Whichever comes first waits for the other, an event for the frames around it
or a frame for an event that still has to be uploaded. The watermark ends the
wait: state is dropped once both streams are ``lateness`` past a clip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.events import with_event_time
from fleetlake.sources.schemas import FRAMES, TRIGGER_EVENTS
from fleetlake.streaming.io import read_versions, run_to_completion, stream_table, write_batch_version

CLIP_FRAMES = (
    T.StructType()
    .add("event_id", "string")
    .add("ingested_at", "timestamp")
    .add("seq", "long")
    .add("vehicle_id", "string")
    .add("offset_ms", "long")
    .add("clip_date", "date")
)


def join_clips(events: DataFrame, frames: DataFrame, lateness: str, pre_s: int = 10, post_s: int = 20) -> DataFrame:
    """Frames from ``pre_s`` seconds before to ``post_s`` after each event of their vehicle.

    Both sides are keyed by vehicle and a stretch of time as long as a clip, so an
    event meets only frames close to it and a busy vehicle is spread over tasks.
    """
    width = pre_s + post_s
    timed = with_event_time(events).select("event_id", "vehicle_id", "ingested_at", F.timestamp_millis("event_ms").alias("event_time"))
    around = F.transform(F.array(F.lit(-pre_s), F.lit(post_s)), lambda s: F.floor((F.unix_seconds("event_time") + s) / width))
    near = timed.withWatermark("event_time", lateness).withColumn("stretch", F.explode(F.array_distinct(around)))
    seen = frames.select(F.col("vehicle_id").alias("frame_vehicle"), "seq", F.timestamp_millis("timestamp_ms").alias("frame_time"))
    seen = seen.withWatermark("frame_time", lateness).withColumn("frame_stretch", F.floor(F.unix_seconds("frame_time") / width))
    within = F.expr(f"frame_time >= event_time - interval {pre_s} seconds and frame_time <= event_time + interval {post_s} seconds")
    clips = near.join(seen, (F.col("vehicle_id") == F.col("frame_vehicle")) & (F.col("stretch") == F.col("frame_stretch")) & within)
    offset = F.unix_millis("frame_time") - F.unix_millis("event_time")
    return clips.select("event_id", "ingested_at", "seq", "vehicle_id", offset.alias("offset_ms"), F.to_date("frame_time").alias("clip_date"))


def clip_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    lateness: str = "8 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Write clip frames by date to ``<out>/clips``, and the versions of all events to ``<out>/clip_events``.

    Frames and events that come more than ``lateness`` after newer ones of both
    streams may be left out.
    """
    events = stream_table(spark, source_root, "trigger_events", TRIGGER_EVENTS, max_files_per_trigger)
    frames = stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger)

    def keep_versions(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/clip_events", batch_id)

    def keep_clips(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/clips", batch_id, ["clip_date"])

    versions = events.select("event_id", "ingested_at").writeStream.foreachBatch(keep_versions).option("checkpointLocation", f"{checkpoint}/events")
    clips = join_clips(events, frames, lateness).writeStream.foreachBatch(keep_clips).option("checkpointLocation", f"{checkpoint}/clips")
    if not available_now:
        versions.start()
        return run_to_completion(clips, available_now)
    run_to_completion(versions)
    return run_to_completion(clips)


def current_clips(spark: SparkSession, out: str) -> DataFrame:
    """The clip frames of every event's newest version, each once."""
    newest = read_versions(spark, f"{out}/clip_events").groupBy("event_id").agg(F.max("ingested_at").alias("ingested_at"))
    clips = read_versions(spark, f"{out}/clips", CLIP_FRAMES)
    return clips.join(newest, ["event_id", "ingested_at"], "left_semi").dropDuplicates(["event_id", "seq"]).select("event_id", "seq", "vehicle_id", "offset_ms")
