"""Statistics over every 100 frames of a vehicle, kept current over the frame stream.

A frame that comes late moves all later frames of its vehicle to another place.
The number of frames in each hour tells where an hour begins, so only the hours
from the earliest new frame on are numbered again: for frames that come in order,
these are the last ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.monitoring import count_windows
from fleetlake.operators.sequence import HOUR_MS, chunk_of
from fleetlake.sources.schemas import FRAMES
from fleetlake.streaming.ingest import distinct_frame_stream
from fleetlake.streaming.io import read_latest, read_versions, run_to_completion, stream_table, write_batch_version

SIGNALS = ("vehicle_id", "seq", "timestamp_ms", "vehicle_speed_kmh", "longitudinal_accel_mps2", "brake_pedal_pos_pct")
LANDED = T.StructType([FRAMES[c] for c in SIGNALS]).add("hour", "long").add("frame_date", "date")


def hours_to_number(counts: DataFrame, batch_id: int, group: int) -> DataFrame:
    """The hours of each vehicle that hold frames of groups which this batch changes.

    ``start`` is the place of an hour's first frame, ``since`` that of the first changed group's.
    """
    hours = counts.groupBy("vehicle_id", "hour").agg(F.sum("n").alias("n"), F.bool_or(F.col("batch_id") == batch_id).alias("changed"))
    before = Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    placed = hours.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    first = placed.filter("changed").groupBy("vehicle_id").agg(F.min("start").alias("first"))
    changed = first.select("vehicle_id", (F.col("first") - F.col("first") % group).alias("since"))
    return placed.join(changed, "vehicle_id").filter(F.col("start") + F.col("n") > F.col("since")).select("vehicle_id", "hour", "start", "since")


def count_window_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    th: Thresholds = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land frames in ``<out>/landed_frames`` and write each micro-batch's changed groups to ``<out>/count_windows``."""
    frames = distinct_frame_stream(stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger).select(*SIGNALS))
    dated = frames.withColumns({"hour": chunk_of(F.col("timestamp_ms")), "frame_date": F.to_date(F.timestamp_millis("timestamp_ms"))})

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/landed_frames", batch_id, ["frame_date"])
        landed = read_versions(spark, f"{out}/landed_frames", LANDED).filter(F.col("batch_id") <= batch_id)
        added = landed.filter(F.col("batch_id") == batch_id).groupBy("vehicle_id", "hour").agg(F.count(F.lit(1)).alias("n"))
        write_batch_version(added, f"{out}/hour_counts", batch_id)
        hours = hours_to_number(read_versions(spark, f"{out}/hour_counts").filter(F.col("batch_id") <= batch_id), batch_id, th.count_window)
        earliest = hours.agg(F.to_date(F.timestamp_millis(F.min("hour") * HOUR_MS)).alias("d")).first()["d"]
        concerned = landed.filter(F.col("frame_date") >= F.lit(earliest)).join(hours, ["vehicle_id", "hour"])
        place = F.row_number().over(Window.partitionBy("vehicle_id", "hour").orderBy("timestamp_ms", "seq")) - 1
        numbered = concerned.withColumn("rn", F.col("start") + place).filter(F.col("rn") >= F.col("since"))
        write_batch_version(count_windows(numbered, th), f"{out}/count_windows", batch_id)

    return run_to_completion(dated.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def current_count_windows(spark: SparkSession, out: str) -> DataFrame:
    """The newest statistics of every complete group."""
    return read_latest(spark, f"{out}/count_windows", ["vehicle_id", "group_index"])
