"""Packaging firing frames into nested trigger events.

An event carries its clip's scenario tags, the middle GPS fix of the clip,
sensor status, the production and shadow decisions, the declared data window
and a manifest of raw files. Sensor readings are matched to clips with a
prefix pass over readings and clip end points instead of a range join, so
the work does not depend on how long a clip's time span is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, SENSORS, Thresholds
from fleetlake.functions.ids import event_id_for, object_path
from fleetlake.operators.sequence import prefix_totals
from fleetlake.operators.triggers import firing_frames
from fleetlake.session import materialize
from fleetlake.sources.messages import sensor_messages

DEFAULT_BUCKET = "fleet-raw-data"


def scenario_tag_list(mean_speed: Column, plan: Column, ood: Column, th: Thresholds = DEFAULT) -> Column:
    """Speed class of the clip, then obstacle avoidance, out-of-distribution and weather tags."""
    speed_tag = F.when(mean_speed > 80, F.lit("highway")).when(mean_speed > 40, F.lit("urban_road")).otherwise(F.lit("low_speed"))
    return F.array_compact(
        F.array(
            speed_tag,
            F.when(plan.isNotNull() & (plan != "NONE"), F.lit("obstacle_avoidance")),
            F.when(ood > th.ood_score, F.lit("ood_scenario")),
            F.lit("clear_weather"),
        )
    )


def scenario_tags(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    fired = firing_frames(frames, th)
    return fired.select(
        "vehicle_id",
        "seq",
        F.col("clip_mean_speed").alias("mean_speed"),
        scenario_tag_list(F.col("clip_mean_speed"), F.col("plan"), F.col("ood_score"), th).alias("tags"),
    )


def clip_summaries(fired: DataFrame, samples: DataFrame) -> DataFrame:
    """Per firing frame (vehicle_id, seq): what the sensors recorded during its clip.

    Returns ``n_readings`` (any sensor), ``gps_fixed`` (the first GPS reading
    has a fix), the middle GPS fix (``mid_gps``: lat, lon, alt, heading) and the
    payload size of the first camera and lidar readings.

    No clip is compared with readings one by one. Readings and the clips' start
    and end points are put in one time order per vehicle, and running counts
    per reading class give, at each clip end point, how many readings of each
    class came before it. Differences of those counts are the clip's reading
    counts, and the count at the start is the rank of the clip's first reading
    of a class, which is then fetched with an equi-join on (vehicle, rank).
    """
    is_gps = F.col("sensor") == "gps_rtk"
    classes = {
        "any": F.lit(True),
        "gps": is_gps,
        "fix": is_gps & F.col("gps_rtk").isNotNull(),
        "cam": F.col("sensor") == "camera_front_long",
        "lid": F.col("sensor") == "lidar_front",
    }
    readings = samples.select(
        "vehicle_id", "sample_id", "sensor", F.col("timestamp_ms").alias("_t"), "payload_bytes", "gps_rtk", F.lit(1).alias("_kind")
    )
    for c, cond in classes.items():
        readings = readings.withColumn(f"_i_{c}", cond.cast("long"))
    # Start points sort before readings of the same time, end points after them.
    probes = fired.select("vehicle_id", "seq", F.col("clip_start_ms").alias("_t"), F.lit(0).alias("_kind")).unionByName(
        fired.select("vehicle_id", "seq", F.col("timestamp_ms").alias("_t"), F.lit(2).alias("_kind"))
    )
    both = readings.unionByName(probes, allowMissingColumns=True)
    counted = prefix_totals(
        both,
        "vehicle_id",
        "_t",
        ["_t", "_kind", "sample_id"],
        {f"_c_{c}": (F.coalesce(F.col(f"_i_{c}"), F.lit(0)), "sum") for c in classes},
    )
    # For a reading, its rank in its class is the count before it.
    ranked = counted.filter(F.col("_kind") == 1)
    at = counted.filter(F.col("_kind") != 1).groupBy("vehicle_id", "seq").agg(
        *[F.max(F.when(F.col("_kind") == k, F.col(f"_c_{c}"))).alias(f"_{side}_{c}") for c in classes for k, side in ((0, "s"), (2, "e"))]
    )

    def n(c: str) -> Column:
        return F.col(f"_e_{c}") - F.col(f"_s_{c}")

    picked = ("gps", "fix", "cam", "lid")
    rank_at = {
        "gps": F.when(n("gps") > 0, F.col("_s_gps")),
        "fix": F.when(n("fix") > 0, F.col("_s_fix") + F.floor(n("fix") / 2)),
        "cam": F.when(n("cam") > 0, F.col("_s_cam")),
        "lid": F.when(n("lid") > 0, F.col("_s_lid")),
    }
    # One row per (clip, class) whose reading is wanted: the rank of that reading.
    wanted = at.select(
        "vehicle_id",
        "seq",
        n("any").alias("n_readings"),
        F.explode_outer(F.filter(F.array(*[F.struct(F.lit(c).alias("cls"), rank_at[c].alias("rank")) for c in picked]), lambda e: e["rank"].isNotNull())).alias("_w"),
    ).select("vehicle_id", "seq", "n_readings", F.col("_w.cls").alias("_cls"), F.col("_w.rank").alias("_rank"))

    gps_point = F.struct(
        F.col("gps_rtk.lat").alias("lat"), F.col("gps_rtk.lon").alias("lon"), F.col("gps_rtk.alt").alias("alt"), F.col("gps_rtk.heading").alias("heading")
    )
    # One row per (reading, class it belongs to), keyed by its rank in that class,
    # so all four picks are fetched with one equi-join.
    offered = ranked.select(
        "vehicle_id",
        F.explode(
            F.filter(
                F.array(*[F.struct(F.lit(c).alias("cls"), (F.col(f"_c_{c}") - 1).alias("rank"), F.col(f"_i_{c}").alias("is")) for c in picked]),
                lambda e: e["is"] == 1,
            )
        ).alias("_o"),
        F.coalesce(F.col("gps_rtk.fix") > 0, F.lit(False)).alias("_fixed"),
        gps_point.alias("_point"),
        "payload_bytes",
    ).select("vehicle_id", F.col("_o.cls").alias("_cls"), F.col("_o.rank").alias("_rank"), "_fixed", "_point", "payload_bytes")

    def value(cls: str, v: Column) -> Column:
        return F.max(F.when(F.col("_cls") == cls, v))

    out = (
        wanted.join(offered, ["vehicle_id", "_cls", "_rank"], "left")
        .groupBy("vehicle_id", "seq")
        .agg(
            F.max("n_readings").alias("n_readings"),
            value("gps", F.col("_fixed")).alias("gps_fixed"),
            value("fix", F.col("_point")).alias("mid_gps"),
            value("cam", F.col("payload_bytes")).alias("camera_bytes"),
            value("lid", F.col("payload_bytes")).alias("lidar_bytes"),
        )
    )
    return out.select("vehicle_id", "seq", "n_readings", "gps_fixed", "mid_gps", "camera_bytes", "lidar_bytes")


def with_event_ids(fired: DataFrame, samples: DataFrame, block_readings: int = 64) -> DataFrame:
    """The sensor readings within firing frames' clips, each once, with the sorted ``event_ids`` of all clips that cover it.

    As in ``clip_summaries`` the clips are not compared with all readings: each
    reading gets its rank in the vehicle's time order from a prefix count, and a
    clip's start and end points get the counts before them. Each clip is then
    listed at the blocks of ``block_readings`` ranks that it touches, and a
    reading picks its events from the list of its block. So a clip is not copied
    for each of its readings, and no reading's ids, which take far more room
    than the reading itself, are shuffled.
    """
    readings = samples.withColumn("_t", F.col("timestamp_ms")).withColumn("_kind", F.lit(1))
    probes = fired.select("vehicle_id", "seq", F.col("clip_start_ms").alias("_t"), F.lit(0).alias("_kind")).unionByName(
        fired.select("vehicle_id", "seq", F.col("timestamp_ms").alias("_t"), F.lit(2).alias("_kind"))
    )
    counted = prefix_totals(
        readings.unionByName(probes, allowMissingColumns=True),
        "vehicle_id",
        "_t",
        ["_t", "_kind", "sample_id"],
        {"_c": ((F.col("_kind") == 1).cast("long"), "sum")},
    )
    # A clip's last point is its frame, so the latest time is the event's.
    clips = (
        counted.filter(F.col("_kind") != 1)
        .groupBy("vehicle_id", "seq")
        .agg(F.max(F.when(F.col("_kind") == 0, F.col("_c"))).alias("_s"), F.max(F.when(F.col("_kind") == 2, F.col("_c"))).alias("_e"), F.max("_t").alias("_event_ms"))
        .filter(F.col("_e") > F.col("_s"))
        .select("vehicle_id", event_id_for(F.col("vehicle_id"), F.col("_event_ms"), F.col("seq")).alias("event_id"), "_s", "_e")
    )

    def block(rank: Column) -> Column:
        return F.floor(rank / block_readings)

    listed = (
        clips.withColumn("_block", F.explode(F.sequence(block(F.col("_s")), block(F.col("_e") - 1))))
        .groupBy("vehicle_id", "_block")
        .agg(F.array_sort(F.collect_list(F.struct("event_id", "_s", "_e"))).alias("_clips"))
    )
    rank = F.col("_c") - 1
    ranked = counted.filter(F.col("_kind") == 1).withColumn("_block", block(rank))

    def covers(clip: Column) -> Column:
        return (clip["_s"] <= rank) & (rank < clip["_e"])

    # The lists are many times larger than Spark's estimate, which would have them sent to every worker.
    return (
        ranked.join(listed.hint("merge"), ["vehicle_id", "_block"])
        .filter(F.exists("_clips", covers))
        .select(*samples.columns, F.transform(F.filter("_clips", covers), lambda c: c["event_id"]).alias("event_ids"))
    )


def sensor_messages_of(frames: DataFrame, samples: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Sensor-raw bus messages: each reading of a packaged event's clip once, with the ids of all events that need it."""
    fired = materialize(firing_frames(frames, th).select("vehicle_id", "seq", "timestamp_ms", "clip_start_ms"), "firing_clips")
    rows = with_event_ids(fired, samples).select(
        "event_ids",
        F.col("sensor").alias("sensor_type"),
        F.timestamp_millis(F.col("timestamp_ms")).alias("timestamp"),
        "vehicle_id",
        "sample_id",
        "payload",
        "payload_bytes",
        "gps_rtk",
        "imu_data",
    )
    return sensor_messages(rows)


def clip_location_columns(summary_gps: Column) -> dict[str, Column]:
    has = summary_gps.isNotNull()
    return {
        "latitude": F.when(has, summary_gps["lat"]).otherwise(F.lit(0.0)),
        "longitude": F.when(has, summary_gps["lon"]).otherwise(F.lit(0.0)),
        "altitude": F.when(has, summary_gps["alt"]).otherwise(F.lit(0.0)),
        "heading": F.when(has, summary_gps["heading"]).otherwise(F.lit(0.0)),
        "road_name": F.when(has, F.lit(None).cast("string")).otherwise(F.lit("UNKNOWN")),
    }


def sensor_status_map(n_readings: Column, gps_fixed: Column) -> Column:
    """All five sensors ERROR without readings; otherwise OK with GPS FIXED or FLOAT."""
    has = F.coalesce(n_readings, F.lit(0)) > 0
    gps = F.when(F.coalesce(gps_fixed, F.lit(False)), F.lit("FIXED")).otherwise(F.lit("FLOAT"))
    pairs = []
    for s in SENSORS:
        value = gps if s == "gps_rtk" else F.lit("OK")
        pairs += [F.lit(s), F.when(has, value).otherwise(F.lit("ERROR"))]
    return F.create_map(*pairs)


def _with_clips(frames: DataFrame, samples: DataFrame, th: Thresholds) -> DataFrame:
    # The firing frames feed three branches (clip starts, clip ends, the result),
    # so they are written once to the shared folder instead of recomputed.
    fired = materialize(firing_frames(frames, th), "firing_frames")
    return fired.join(clip_summaries(fired, samples), ["vehicle_id", "seq"], "left")


def clip_location(frames: DataFrame, samples: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    clipped = _with_clips(frames, samples, th)
    loc = clip_location_columns(F.col("mid_gps"))
    return clipped.select(
        "vehicle_id",
        "seq",
        loc["latitude"].alias("latitude"),
        loc["longitude"].alias("longitude"),
        loc["heading"].alias("heading"),
        loc["road_name"].alias("road_name"),
    )


def clip_sensor_status(frames: DataFrame, samples: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    clipped = _with_clips(frames, samples, th)
    return clipped.select("vehicle_id", "seq", sensor_status_map(F.col("n_readings"), F.col("gps_fixed")).alias("sensor_status"))


def _decision(plan: Column, speed: Column) -> Column:
    return F.concat(F.coalesce(plan, F.lit("NONE")), F.lit(" (speed: "), F.format_number(F.coalesce(speed, F.lit(0.0)), 0), F.lit("km/h)"))


def _manifest(bucket: str, th: Thresholds) -> Column:
    """Camera and lidar files when the clip has readings (sized by the first of each), CSV and JSON always."""
    vid, eid, etime = F.col("vehicle_id"), F.col("event_id"), F.col("event_time")

    def entry(name: str, kind: str, fmt: str, size: Column) -> Column:
        return F.struct(
            F.lit(name).alias("file_name"),
            F.lit(kind).alias("type"),
            F.lit(fmt).alias("format"),
            size.cast("long").alias("size_bytes"),
            object_path(bucket, vid, eid, etime, F.lit(name)).alias("s3_path"),
        )

    has = F.coalesce(F.col("n_readings"), F.lit(0)) > 0
    sensors = F.when(
        has,
        F.array(
            entry("camera_front_long.h264", "video_raw", "h264", F.col("camera_bytes")),
            entry("lidar_front.pcd", "pointcloud_raw", "pcd", F.col("lidar_bytes")),
        ),
    ).otherwise(F.array().cast("array<struct<file_name:string,type:string,format:string,size_bytes:bigint,s3_path:string>>"))
    logs = F.array(
        entry("can_signals.csv", "can_bus", "csv", F.lit(None)),
        entry("planning_decision.json", "planning_log", "json", F.lit(None)),
    )
    return F.concat(sensors, logs)


def package_events(frames: DataFrame, samples: DataFrame, th: Thresholds = DEFAULT, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Nested event records, one per distinct firing frame, with stable ids."""
    clipped = _with_clips(frames, samples, th)
    loc = clip_location_columns(F.col("mid_gps"))
    staged = clipped.withColumn("event_id", event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq"))).withColumn(
        "event_time", F.timestamp_millis(F.col("timestamp_ms"))
    )
    shadow_present = F.col("shadow_plan").isNotNull() | F.col("shadow_target_speed").isNotNull()
    return staged.select(
        "event_id",
        "vehicle_id",
        "seq",
        "event_time",
        "trigger_type",
        F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("trigger_time_utc"),
        F.struct(
            loc["latitude"].alias("latitude"),
            loc["longitude"].alias("longitude"),
            loc["altitude"].alias("altitude"),
            loc["heading"].alias("heading"),
            F.coalesce(loc["road_name"], F.lit("UNKNOWN")).alias("road_name"),
            F.lit("UNKNOWN").alias("lane_id"),
        ).alias("location"),
        scenario_tag_list(F.col("clip_mean_speed"), F.col("plan"), F.col("ood_score"), th).alias("scenario_tags"),
        F.struct(
            F.col("rule_hit"),
            _decision(F.col("plan"), F.col("plan_target_speed")).alias("production_model_decision"),
            F.when(shadow_present, _decision(F.col("shadow_plan"), F.col("shadow_target_speed")))
            .otherwise(F.lit("N/A"))
            .alias("shadow_model_decision"),
            F.col("max_confidence").alias("perception_max_confidence"),
            F.col("uncertainty_entropy"),
            F.lit(None).cast("double").alias("ttc_to_obstacle"),
            F.col("speed_drop").alias("speed_range"),
            F.col("longitudinal_accel_mps2").alias("acceleration"),
        ).alias("trigger_details"),
        F.struct(
            F.lit(th.pre_trigger_s).alias("pre_trigger_seconds"),
            F.lit(th.post_trigger_s).alias("post_trigger_seconds"),
            F.lit(th.pre_trigger_s + th.post_trigger_s).alias("total_duration_seconds"),
        ).alias("data_window"),
        sensor_status_map(F.col("n_readings"), F.col("gps_fixed")).alias("sensor_status"),
        _manifest(bucket, th).alias("file_manifest"),
    )


def flat_events_of(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Flat view of the packaged events (ids, type, codes, tags) straight from the funnel."""
    fired = firing_frames(frames, th)
    return fired.select(
        "vehicle_id",
        "seq",
        event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq")).alias("event_id"),
        F.timestamp_millis("timestamp_ms").alias("event_time"),
        "trigger_type",
        "rule_hit",
        scenario_tag_list(F.col("clip_mean_speed"), F.col("plan"), F.col("ood_score"), th).alias("scenario_tags"),
    )
