"""Readings of several sources matched in time: fused camera samples and driving demonstrations.

Every match to a nearest reading is found in one sorted pass over all sources
(``nearest_of_each``), whatever their number, instead of one join for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT
from fleetlake.operators.alignment import CAMERA, OTHER_SENSORS, SHORT
from fleetlake.operators.triggers import nan_to_null

GPS = "gps_rtk"
FRAME = "frame"
CONTROLS = ("vehicle_speed_kmh", "steering_angle_deg", "brake_pedal_pos_pct", "throttle_pos_pct")


def nearest_of_each(points: DataFrame, anchor: str, sources: Sequence[str], tolerance_ms: int, bucket_ms: int = 600_000) -> DataFrame:
    """For each point of the source ``anchor``, the same vehicle's nearest point of every other source.

    ``points`` has ``vehicle_id``, ``source``, ``ts``, ``id`` and a struct
    ``value``. The result has the anchors' columns and, for each source, a
    struct of the same name with the ``ts``, ``id`` and ``value`` of the nearest
    point within ``tolerance_ms``, or null. The earlier point wins a tie, then
    the smaller id. Repeated points change nothing.

    Each vehicle's time is cut into buckets, and points near a border are
    copied into the bucket across it, so no task holds a whole vehicle. The
    buckets are dealt to a fixed number of tasks, the session's shuffle
    partitions: joined by their compressed size, they would fill a task's memory
    once they are sorted.
    """
    ts = F.col("ts")
    home = F.floor(ts / bucket_ms)
    reach = F.sequence(F.floor((ts - tolerance_ms) / bucket_ms), F.floor((ts + tolerance_ms) / bucket_ms))
    # A source is sorted as its number, which is shorter than its name; the anchor is 0.
    number = F.array_position(F.array(*[F.lit(s) for s in (anchor, *sources)]), F.col("source")) - 1
    is_anchor = F.col("_source") == 0
    staged = (
        points.filter(F.col("source").isin(anchor, *sources))
        .select("vehicle_id", number.cast("int").alias("_source"), "ts", "id", "value")
        .withColumn("_bucket", F.explode(F.when(is_anchor, F.array(home)).otherwise(reach)))
        .repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), "vehicle_id", "_bucket")
    )
    bucket = Window.partitionBy("vehicle_id", "_bucket")
    # The last point before an anchor is the nearest one, so smaller ids and the anchors themselves come last.
    earlier = bucket.orderBy(F.asc("ts"), is_anchor, F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    later = bucket.orderBy(F.desc("ts"), is_anchor, F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)

    def last_of(source: str, window) -> Column:
        return F.last(F.when(F.col("_source") == sources.index(source) + 1, F.struct("ts", "id", "value")), ignorenulls=True).over(window)

    # Only anchors keep what was found, as all points are sorted once more.
    found = staged.select("*", *[F.when(is_anchor, last_of(s, earlier)).alias(f"_{s}_before") for s in sources])
    found = found.select("*", *[last_of(s, later).alias(f"_{s}_after") for s in sources]).filter(is_anchor)

    def nearest(source: str) -> Column:
        before, after = F.col(f"_{source}_before"), F.col(f"_{source}_after")
        gap_before, gap_after = ts - before["ts"], after["ts"] - ts
        return F.when((gap_before <= tolerance_ms) & (gap_after.isNull() | (gap_before <= gap_after)), before).when(gap_after <= tolerance_ms, after)

    return found.select("vehicle_id", "ts", "id", "value", *[nearest(s).alias(s) for s in sources])


def fuse_frames(samples: DataFrame, frames: DataFrame, tolerance_ms: int = DEFAULT.sync_tolerance_ms) -> DataFrame:
    """One row for each reading of the long-range camera, with the readings and the frame taken at the same time.

    ``reason`` tells why a reading is of no use: ``unsynced`` if the lidar,
    radar, GPS, IMU or frame is missing within the tolerance, else
    ``sensor_fault`` if a payload is null or empty, the IMU has no values or the
    GPS no fix. It is null for a good sample.
    """
    sensor, gps = F.col("sensor"), F.col(GPS)
    works = F.when(sensor == GPS, gps["fix"] > 0).when(sensor == "imu", F.col("imu_data").isNotNull()).otherwise(F.length("payload") > 0)
    readings = samples.select(
        "vehicle_id",
        sensor.alias("source"),
        F.col("timestamp_ms").alias("ts"),
        F.col("sample_id").alias("id"),
        F.struct(F.coalesce(works, F.lit(False)).alias("works"), gps["lat"].alias("lat"), gps["lon"].alias("lon"), F.lit(None).cast("double").alias("speed")).alias("value"),
    )
    none = F.lit(None).cast("double")
    signals = frames.select(
        "vehicle_id",
        F.lit(FRAME).alias("source"),
        F.col("timestamp_ms").alias("ts"),
        F.col("seq").alias("id"),
        F.struct(F.lit(True).alias("works"), none.alias("lat"), none.alias("lon"), nan_to_null(F.col("vehicle_speed_kmh")).alias("speed")).alias("value"),
    )
    parts = (*OTHER_SENSORS, FRAME)
    fused = nearest_of_each(readings.unionByName(signals), CAMERA, parts, tolerance_ms)
    missing = F.array_contains(F.array(*[F.col(p).isNull() for p in parts]), True)
    working = F.col("value.works")
    for p in OTHER_SENSORS:
        working = working & F.col(p)["value"]["works"]
    return fused.select(
        F.col("id").alias("sample_id"),
        "vehicle_id",
        F.col("ts").alias("timestamp_ms"),
        F.col(FRAME)["id"].alias("seq"),
        *[F.col(s)["id"].alias(f"{SHORT[s]}_sample_id") for s in OTHER_SENSORS],
        F.col(GPS)["value"]["lat"].alias("latitude"),
        F.col(GPS)["value"]["lon"].alias("longitude"),
        F.col(FRAME)["value"]["speed"].alias("vehicle_speed_kmh"),
        F.when(missing, F.lit("unsynced")).when(~working, F.lit("sensor_fault")).alias("reason"),
    )


def takeover_demonstrations(
    frames: DataFrame, samples: DataFrame, length_ms: int = 20_000, tolerance_ms: int = DEFAULT.sync_tolerance_ms
) -> DataFrame:
    """The path and controls of the driver in the ``length_ms`` after each takeover, one row for each GPS fix.

    The controls come from the frame nearest to the fix; they are null if none
    lies within the tolerance. Takeovers that overlap each get all their fixes,
    and one without fixes gives no rows. The controls of a fix are looked up
    once, before the fixes are dealt to the takeovers.
    """
    gps = F.col(GPS)
    fixes = samples.filter((F.col("sensor") == GPS) & (gps["fix"] > 0) & gps["lat"].isNotNull() & gps["lon"].isNotNull())
    none = F.lit(None).cast("double")
    points = fixes.select(
        "vehicle_id",
        F.lit(GPS).alias("source"),
        F.col("timestamp_ms").alias("ts"),
        F.col("sample_id").alias("id"),
        F.struct(gps["lat"].alias("latitude"), gps["lon"].alias("longitude"), *[none.alias(c) for c in CONTROLS]).alias("value"),
    )
    signals = frames.select(
        "vehicle_id",
        F.lit(FRAME).alias("source"),
        F.col("timestamp_ms").alias("ts"),
        F.col("seq").alias("id"),
        F.struct(none.alias("latitude"), none.alias("longitude"), *[nan_to_null(F.col(c)).alias(c) for c in CONTROLS]).alias("value"),
    )
    path = nearest_of_each(points.unionByName(signals), GPS, [FRAME], tolerance_ms).withColumn("_slot", F.floor(F.col("ts") / length_ms))
    start = F.col("timestamp_ms")
    takeovers = (
        frames.filter("takeover_request")
        .select("vehicle_id", F.col("seq").alias("takeover_seq"), "timestamp_ms")
        .dropDuplicates(["takeover_seq"])
        .withColumn("_slot", F.explode(F.sequence(F.floor(start / length_ms), F.floor((start + length_ms) / length_ms))))
    )
    return (
        takeovers.join(path, ["vehicle_id", "_slot"])
        .withColumn("offset_ms", F.col("ts") - start)
        .filter(F.col("offset_ms").between(0, length_ms))
        .select(
            "takeover_seq",
            F.col("id").alias("sample_id"),
            "vehicle_id",
            "offset_ms",
            "value.latitude",
            "value.longitude",
            *[F.col(FRAME)["value"][c].alias(c) for c in CONTROLS],
        )
    )
