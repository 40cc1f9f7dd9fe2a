"""Windowed frame statistics on a stream, kept as mergeable partial aggregates.

Each micro-batch adds partial sums, counts, minima and maxima per (vehicle,
window) as a versioned batch folder; reading merges the partials. A window
therefore stays exact however late its frames arrive, and no open window is
held back waiting for a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.triggers import nan_to_null
from fleetlake.sources.schemas import FRAMES
from fleetlake.streaming.ingest import distinct_frame_stream
from fleetlake.streaming.io import read_versions, run_to_completion, stream_table, write_batch_version


def window_partials(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Partial tumbling-window aggregates of one batch of distinct frames."""
    width = th.window_s * 1000
    speed = nan_to_null(F.col("vehicle_speed_kmh"))
    lon = nan_to_null(F.col("longitudinal_accel_mps2"))
    lat = nan_to_null(F.col("lateral_accel_mps2"))
    brake = nan_to_null(F.col("brake_pedal_pos_pct"))
    return frames.groupBy("vehicle_id", F.floor(F.col("timestamp_ms") / width).cast("long").alias("window_index")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp_ms").alias("first_ts"),
        F.max("timestamp_ms").alias("last_ts"),
        F.sum(F.coalesce(speed, F.lit(0.0))).alias("sum_speed"),
        F.sum(F.coalesce(lon, F.lit(0.0))).alias("sum_long"),
        F.sum(F.coalesce(lat, F.lit(0.0))).alias("sum_lat"),
        F.max(brake).alias("max_brake"),
        F.count_if((lon < th.hard_brake_mps2) & (speed > th.min_speed_kmh)).alias("hard_brake_count"),
    )


def merge_window_partials(partials: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    width = th.window_s * 1000
    m = partials.groupBy("vehicle_id", "window_index").agg(
        F.sum("n").alias("frame_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("sum_speed").alias("s1"),
        F.sum("sum_long").alias("s2"),
        F.sum("sum_lat").alias("s3"),
        F.max("max_brake").alias("mb"),
        F.sum("hard_brake_count").alias("hard_brake_count"),
    )
    n = F.col("frame_count")
    return m.select(
        "vehicle_id",
        F.timestamp_millis(F.col("window_index") * width).alias("window_start"),
        F.timestamp_millis((F.col("window_index") + 1) * width).alias("window_end"),
        F.col("frame_count").cast("long").alias("frame_count"),
        "first_ts",
        "last_ts",
        (F.col("s1") / n).alias("mean_speed"),
        (F.col("s2") / n).alias("mean_long_accel"),
        (F.col("s3") / n).alias("mean_lat_accel"),
        F.greatest(F.coalesce(F.col("mb"), F.lit(0.0)), F.lit(0.0)).alias("max_brake"),
        F.col("hard_brake_count").cast("long").alias("hard_brake_count"),
    )


def tumbling_stats_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    th: Thresholds = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Per-vehicle tumbling-window statistics of a frame stream; repeated frames are dropped exactly."""
    frames = stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger)
    narrow = frames.select(
        "vehicle_id", "seq", "timestamp_ms", "vehicle_speed_kmh", "longitudinal_accel_mps2", "lateral_accel_mps2", "brake_pedal_pos_pct"
    )
    deduped = distinct_frame_stream(narrow)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(window_partials(batch, th), f"{out}/window_partials", batch_id)

    writer = deduped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def current_windows(spark: SparkSession, out: str, th: Thresholds = DEFAULT) -> DataFrame:
    return merge_window_partials(read_versions(spark, f"{out}/window_partials"), th)


def activity_partials(frames: DataFrame) -> DataFrame:
    """Per-vehicle partial frame counts and the latest arrival of one batch of distinct frames."""
    return frames.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct("arrival_ms", "seq", "timestamp_ms"), F.struct("arrival_ms", "seq")).alias("last"),
    )


def vehicle_activity_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Per-vehicle frame counts and most recent arrival over the frame stream, as mergeable partials."""
    frames = stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger)
    deduped = distinct_frame_stream(frames.select("vehicle_id", "seq", "timestamp_ms", "arrival_ms"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(activity_partials(batch), f"{out}/activity_partials", batch_id)

    return run_to_completion(deduped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def current_activity(spark: SparkSession, out: str) -> DataFrame:
    merged = read_versions(spark, f"{out}/activity_partials").groupBy("vehicle_id").agg(
        F.sum("n").cast("long").alias("frame_count"), F.max_by("last", F.struct("last.arrival_ms", "last.seq")).alias("last")
    )
    return merged.select(
        "vehicle_id",
        "frame_count",
        F.col("last.arrival_ms").alias("last_arrival_ms"),
        F.col("last.seq").alias("last_seq"),
        F.col("last.timestamp_ms").alias("last_timestamp_ms"),
    )
