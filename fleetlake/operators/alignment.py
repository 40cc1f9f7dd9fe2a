"""Time and space alignment: frame assembly, sensor sync, clip extraction, road lookup, key frames.

Range and nearest-neighbour matches are written as equi-joins on a bucket
or grid cell plus a filter, so each row is compared only with the few rows
of neighbouring buckets, never with all rows of its vehicle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import SENSORS
from fleetlake.functions.geo import EARTH_RADIUS_M, haversine_m, usable_position
from fleetlake.operators.events import with_event_time
from fleetlake.operators.sequence import HOUR_MS, time_blocks

CAMERA = "camera_front_long"
OTHER_SENSORS = tuple(s for s in SENSORS if s != CAMERA)
SHORT = {"lidar_front": "lidar", "radar_front": "radar", "gps_rtk": "gps", "imu": "imu"}


def assemble_frames(frames: DataFrame, window_ms: int = 5000, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Distinct frames with the shadow-model decision in effect at each one.

    The shadow model reports on only some frames. A frame keeps its own
    decision; otherwise it takes the decision of the first later frame of its
    vehicle, in (timestamp, seq) order, that is at most ``window_ms`` later.
    Adds ``shadow_seq`` (the frame the decision came from) and
    ``shadow_lag_ms``; all three are null when no decision qualifies. Frames
    without vehicle or timestamp keep only their own decision.

    A forward lookup over time is a trailing one over negated time: each
    vehicle's frames are cut into time buckets, the first ``window_ms`` of the
    next bucket is copied in, and one descending sort per (vehicle, bucket)
    finds every answer, so no task holds a whole vehicle. Repeated frames are
    adjacent in that sort and are dropped in the same pass.
    """
    own = F.struct(F.col("timestamp_ms").alias("ts"), F.col("seq").alias("seq"), F.col("shadow").alias("shadow"))
    staged = time_blocks(
        frames.withColumn("_neg_ms", -F.col("timestamp_ms")).withColumn("_src", F.when(F.col("shadow").isNotNull(), own)),
        "_neg_ms",
        window_ms,
        bucket_ms,
    )
    w = Window.partitionBy("vehicle_id", "_bucket").orderBy(F.desc("timestamp_ms"), F.desc("seq"))
    found = (
        staged.withColumn("_next", F.last("_src", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_prev_seq", F.lag("seq").over(w))
        .filter(~F.coalesce(F.col("_halo"), F.lit(False)) & ~F.coalesce(F.col("_prev_seq") == F.col("seq"), F.lit(False)))
    )
    near = F.col("vehicle_id").isNotNull() & (F.col("_next.ts") - F.col("timestamp_ms") <= window_ms)
    chosen = F.when(F.col("shadow").isNotNull(), F.col("_src")).when(near, F.col("_next"))
    return (
        found.withColumn("_chosen", chosen)
        .withColumn("shadow", F.col("_chosen.shadow"))
        .withColumn("shadow_seq", F.col("_chosen.seq"))
        .withColumn("shadow_lag_ms", F.when(F.col("_src").isNotNull(), F.lit(0).cast("long")).otherwise(F.col("_chosen.ts") - F.col("timestamp_ms")))
        .drop("_neg_ms", "_src", "_bucket", "_halo", "_next", "_prev_seq", "_chosen")
    )


def nearest_readings(samples: DataFrame, tolerance_ms: int, anchor: str = CAMERA, others: Sequence[str] = OTHER_SENSORS) -> DataFrame:
    """For each ``anchor`` reading, the same vehicle's nearest reading of every other sensor within tolerance.

    Ties go to the earlier reading, then the smaller sample_id. Buckets of the
    tolerance's width make every candidate sit in the anchor's bucket or a
    neighbour. Returns anchor ``sample_id``, ``vehicle_id``, ``timestamp_ms`` and,
    per sensor s, ``<s>_id`` and ``<s>_ts`` (null when none qualifies).
    """
    width = max(int(tolerance_ms), 1)
    base = samples.select("sample_id", "vehicle_id", "sensor", "timestamp_ms")
    anchors = base.filter(F.col("sensor") == anchor).select(
        F.col("sample_id"), "vehicle_id", F.col("timestamp_ms"), F.floor(F.col("timestamp_ms") / width).alias("_b")
    )
    probes = anchors.withColumn("_b", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)))
    cands = base.filter(F.col("sensor").isin(*others)).select(
        F.col("sample_id").alias("_oid"),
        "vehicle_id",
        "sensor",
        F.col("timestamp_ms").alias("_ots"),
        F.floor(F.col("timestamp_ms") / width).alias("_b"),
    )
    near = (
        probes.join(cands, ["vehicle_id", "_b"])
        .withColumn("_d", F.abs(F.col("_ots") - F.col("timestamp_ms")))
        .filter(F.col("_d") <= tolerance_ms)
    )
    aggs = []
    for s in others:
        key = F.when(F.col("sensor") == s, F.struct("_d", "_ots", "_oid"))
        aggs.append(F.min_by(F.struct("_oid", "_ots"), key).alias(f"_{s}"))
    picked = near.groupBy("sample_id").agg(*aggs)
    out = anchors.drop("_b").join(picked, "sample_id", "left")
    for s in others:
        out = out.withColumn(f"{s}_id", F.col(f"_{s}._oid")).withColumn(f"{s}_ts", F.col(f"_{s}._ots")).drop(f"_{s}")
    return out


def align_sensors(samples: DataFrame, tolerance_ms: int = 50) -> DataFrame:
    near = nearest_readings(samples, tolerance_ms)
    return near.select("sample_id", "vehicle_id", *[F.col(f"{s}_id").alias(f"{SHORT[s]}_sample_id") for s in OTHER_SENSORS])


def check_time_sync(samples: DataFrame, tolerance_ms: int = 50, search_ms: int = 500) -> DataFrame:
    """Spread of each camera reading's group (nearest reading per sensor within ``search_ms``) against the tolerance."""
    near = nearest_readings(samples, search_ms)
    times = F.array_compact(F.array(F.col("timestamp_ms"), *[F.col(f"{s}_ts") for s in OTHER_SENSORS]))
    missing = F.array_compact(F.array(*[F.when(F.col(f"{s}_id").isNull(), F.lit(s)) for s in OTHER_SENSORS]))
    spread = F.array_max(times) - F.array_min(times)
    return near.select(
        "sample_id",
        "vehicle_id",
        spread.alias("spread_ms"),
        ((spread <= tolerance_ms) & (F.size(missing) == 0)).alias("in_sync"),
        missing.alias("missing"),
    )


def extract_clips(events: DataFrame, frames: DataFrame, pre_s: int = 10, post_s: int = 20, bucket_ms: int = 30_000) -> DataFrame:
    """Frames in [t - pre, t + post] of each timed event of the same vehicle, with their offset from t."""
    ev = with_event_time(events).select("event_id", "vehicle_id", F.col("event_ms").alias("_t"))
    lo, hi = F.col("_t") - pre_s * 1000, F.col("_t") + post_s * 1000
    probes = ev.withColumn("_b", F.explode(F.sequence(F.floor(lo / bucket_ms), F.floor(hi / bucket_ms))))
    fr = (
        frames.select("vehicle_id", "seq", "timestamp_ms")
        .dropDuplicates(["seq"])
        .withColumn("_b", F.floor(F.col("timestamp_ms") / bucket_ms))
    )
    joined = probes.join(fr, ["vehicle_id", "_b"]).filter(F.col("timestamp_ms").between(lo, hi))
    return joined.select("event_id", "seq", "vehicle_id", (F.col("timestamp_ms") - F.col("_t")).alias("offset_ms"), "timestamp_ms")


def key_frames(clips: DataFrame, interval_ms: int = 2000, pre_ms: int = 10_000) -> DataFrame:
    """The frame nearest the trigger ('trigger') plus the first frame of every interval bucket ('interval').

    ``offset_ms`` is the frame's time from the trigger.
    """
    frame = F.struct("offset_ms", "seq")
    trig = clips.groupBy("event_id").agg(
        F.min_by(frame, F.struct(F.abs("offset_ms"), F.col("offset_ms"), F.col("seq"))).alias("_f")
    ).withColumn("reason", F.lit("trigger"))
    inter = (
        clips.groupBy("event_id", F.floor((F.col("offset_ms") + pre_ms) / interval_ms).alias("_bucket"))
        .agg(F.min(frame).alias("_f"))
        .select("event_id", "_f", F.lit("interval").alias("reason"))
    )
    both = trig.unionByName(inter)
    return both.groupBy("event_id", "_f.seq").agg(F.max("reason").alias("reason"), F.min("_f.offset_ms").alias("offset_ms"))


def _sphere_cell(lat: Column, lon: Column, cell_m: float) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    xyz = (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))
    return [F.floor(c * EARTH_RADIUS_M / cell_m).cast("long") for c in xyz]


def nearest_lane(points: DataFrame, lane_map: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """The nearest lane-map point within ``radius_m`` of each usable position (smaller point_id on a tie).

    ``points`` has ``lat`` and ``lon``; its other columns identify a row. They come
    back with ``road_name``, ``lane_id`` and ``distance_m``; positions without a
    match are left out.

    Both sides get cells of a 3D grid on the earth sphere with side = radius;
    a chord never exceeds its arc, so every match lies in one of the 27 cells
    around the position. The map side is expanded to its neighbour cells.
    """
    keys = [c for c in points.columns if c not in ("lat", "lon")]
    cx, cy, cz = _sphere_cell(F.col("lat"), F.col("lon"), radius_m)
    probes = points.filter(usable_position(F.col("lat"), F.col("lon"))).select("*", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
    mx, my, mz = _sphere_cell(F.col("m_lat"), F.col("m_lon"), radius_m)
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    pts = (
        lane_map.select("point_id", "road_name", "lane_id", F.col("lat").alias("m_lat"), F.col("lon").alias("m_lon"))
        .withColumn("_ox", F.explode(offsets))
        .withColumn("_oy", F.explode(offsets))
        .withColumn("_oz", F.explode(offsets))
        .select("point_id", "road_name", "lane_id", "m_lat", "m_lon", (mx + F.col("_ox")).alias("cx"), (my + F.col("_oy")).alias("cy"), (mz + F.col("_oz")).alias("cz"))
    )
    return (
        probes.join(pts, ["cx", "cy", "cz"])
        .withColumn("distance_m", haversine_m(F.col("lat"), F.col("lon"), F.col("m_lat"), F.col("m_lon")))
        .filter(F.col("distance_m") <= radius_m)
        .groupBy(*keys)
        .agg(F.min_by(F.struct("road_name", "lane_id", "distance_m"), F.struct("distance_m", "point_id")).alias("_m"))
        .select(*keys, "_m.*")
    )


def lookup_road(events: DataFrame, lane_map: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Road and lane of each event by the nearest lane-map point, 'UNKNOWN' without one."""
    ev = events.select("event_id", F.col("location.latitude").alias("lat"), F.col("location.longitude").alias("lon"))
    return ev.join(nearest_lane(ev, lane_map, radius_m), "event_id", "left").select(
        "event_id",
        F.coalesce("road_name", F.lit("UNKNOWN")).alias("road_name"),
        F.coalesce("lane_id", F.lit("UNKNOWN")).alias("lane_id"),
        "distance_m",
    )


def write_locations(samples: DataFrame) -> DataFrame:
    """GPS fixes (fix > 0) as a location table for map and road lookups."""
    g = F.col("gps_rtk")
    return samples.filter((F.col("sensor") == "gps_rtk") & g.isNotNull() & (g["fix"] > 0)).select(
        "sample_id",
        "vehicle_id",
        F.timestamp_millis("timestamp_ms").alias("fix_time"),
        g["lat"].alias("lat"),
        g["lon"].alias("lon"),
        g["heading"].alias("heading"),
        g["fix"].alias("fix"),
    )
