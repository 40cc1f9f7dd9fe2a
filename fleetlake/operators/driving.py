"""How the fleet drives: takeovers per software version, risky lanes, and what other trigger thresholds would fire on."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.alignment import nearest_lane, write_locations
from fleetlake.operators.events import is_aeb, latest_events
from fleetlake.operators.sequence import with_previous
from fleetlake.operators.triggers import enrich_frames, frame_features, model_codes, nan_to_null, uncertainty_codes, with_triggers
from fleetlake.sources.messages import trimmed


def intervention_report(frames: DataFrame, fleet: DataFrame, gap_ms: int = 1000) -> DataFrame:
    """Per software version: how far its vehicles drove themselves, and how often people took over.

    A frame's speed holds until the next frame, unless that is more than ``gap_ms``
    later. An unbroken run of takeover requests counts once. A repeated frame
    follows its copy at once, so it adds neither distance nor a takeover.
    """
    signals = frames.select(
        "vehicle_id",
        "seq",
        "timestamp_ms",
        F.coalesce(F.upper(trimmed("autopilot_status")) == "ENGAGED", F.lit(False)).alias("self_driven"),
        F.coalesce(nan_to_null(F.col("vehicle_speed_kmh")), F.lit(0.0)).alias("speed"),
        F.coalesce("takeover_request", F.lit(False)).alias("takeover"),
    )
    pairs = with_previous(signals, ["vehicle_id"], "timestamp_ms", ["timestamp_ms", "seq"], gap_ms, ["self_driven", "speed", "takeover"])
    hours = (F.col("timestamp_ms") - F.col("previous.time_ms")) / 3_600_000
    per_vehicle = pairs.groupBy("vehicle_id").agg(
        F.sum(F.when(F.col("previous.self_driven"), F.col("previous.speed") * hours).otherwise(0.0)).alias("km"),
        F.count_if(F.col("takeover") & ~F.coalesce("previous.takeover", F.lit(False))).alias("takeovers"),
    )
    per_version = per_vehicle.join(fleet.select("vehicle_id", "sw_version"), "vehicle_id", "left").groupBy("sw_version")
    return per_version.agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("km").alias("self_driven_km"),
        F.sum("takeovers").alias("takeovers"),
        F.when(F.sum("takeovers") > 0, F.sum("km") / F.sum("takeovers")).alias("km_per_takeover"),
    )


def road_risk_map(trigger_events: DataFrame, samples: DataFrame, lane_map: DataFrame) -> DataFrame:
    """Events per hour driven on every lane of the map; a vehicle records about one fix a second."""
    lane = ["road_name", "lane_id"]
    fixes = nearest_lane(write_locations(samples).select("sample_id", "vehicle_id", "lat", "lon"), lane_map)
    driven = fixes.groupBy(*lane, "vehicle_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*lane)
    positions = latest_events(trigger_events).select(
        "event_id",
        is_aeb(F.col("trigger_details.rule_hit")).alias("braking"),
        F.col("location.latitude").alias("lat"),
        F.col("location.longitude").alias("lon"),
    )
    happened = nearest_lane(positions, lane_map).groupBy(*lane)
    counts = (
        lane_map.select(*lane)
        .distinct()
        .join(driven.agg(F.sum("n").alias("fixes"), F.count(F.lit(1)).alias("vehicles")), lane, "left")
        .join(happened.agg(F.count(F.lit(1)).alias("events"), F.count_if("braking").alias("braking_events")), lane, "left")
        .fillna(0, ["fixes", "vehicles", "events", "braking_events"])
    )
    return counts.withColumn("events_per_hour", F.when(F.col("fixes") > 0, F.col("events") * 3600 / F.col("fixes")))


def backtest_triggers(
    frames: DataFrame,
    steering_rate_deg_s: float = 100.0,
    ood_score: float = 0.7,
    entropy: float = 1.5,
    current: Thresholds = DEFAULT,
) -> DataFrame:
    """What the trigger funnel fires on and uploads with the ``current`` and with the proposed thresholds.

    One row per profile and trigger type, and one with a null type for all firing
    frames. Every firing frame asks for the recording around it; time that several
    frames of a vehicle ask for is uploaded once. Both profiles are judged in one
    pass, as these thresholds need none of the vehicle's history.
    """
    proposed = replace(current, steering_rate_deg_s=steering_rate_deg_s, ood_score=ood_score, entropy=entropy)
    features = frame_features(
        frames, current, _mc_next=F.array_join(model_codes(proposed), ", "), _uc_next=F.array_join(uncertainty_codes(proposed), ", ")
    )
    judged = with_triggers(enrich_frames(features, current), current).withColumnsRenamed({"trigger_type": "_now", "_mc_next": "_mc", "_uc_next": "_uc"})
    profiles = F.array(
        F.struct(F.lit("current").alias("profile"), F.col("_now").alias("fires")),
        F.struct(F.lit("proposed").alias("profile"), F.col("trigger_type").alias("fires")),
    )
    fired = with_triggers(judged, proposed).select("vehicle_id", "seq", "timestamp_ms", F.inline(profiles)).filter("fires is not null")
    counted = fired.withColumn("trigger_type", F.explode(F.array("fires", F.lit(None))))
    clip_ms = (current.pre_trigger_s + current.post_trigger_s) * 1000
    group = ["profile", "trigger_type"]
    clips = with_previous(counted, [*group, "vehicle_id"], "timestamp_ms", ["timestamp_ms", "seq"], clip_ms)
    new_ms = F.coalesce(F.col("timestamp_ms") - F.col("previous.time_ms"), F.lit(clip_ms))
    per_vehicle = clips.groupBy(*group, "vehicle_id").agg(F.count(F.lit(1)).alias("n"), F.sum(new_ms).alias("ms"))
    return per_vehicle.groupBy(*group).agg(
        F.sum("n").alias("fired"), F.count(F.lit(1)).alias("vehicles"), (F.sum("ms") / 1000).alias("upload_seconds")
    )
