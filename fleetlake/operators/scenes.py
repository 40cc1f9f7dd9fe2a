"""Scenes: the overlapping recordings of a burst of events as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.events import latest_events, with_event_time
from fleetlake.operators.sequence import prefix_totals, with_previous


def merge_scenes(trigger_events: DataFrame, pre_s: int = 10, post_s: int = 20) -> DataFrame:
    """One row per scene: the events of a vehicle whose recordings overlap or touch, directly or through others.

    All recordings are equally long, so a scene begins at each event that none
    precedes by at most that length. Numbering these beginnings along the
    vehicle's time gives every event its scene without a vehicle in one task.
    Events without a time are left out.
    """
    length_s, order = pre_s + post_s, ["event_ms", "event_id"]
    events = with_event_time(latest_events(trigger_events)).select("event_id", "vehicle_id", "event_ms")
    linked = with_previous(events, ["vehicle_id"], "event_ms", order, length_s * 1000)
    begins = F.col("previous").isNull().cast("long")
    scenes = prefix_totals(linked, "vehicle_id", "event_ms", order, {"scene": (begins, "sum")}).groupBy("vehicle_id", "scene")
    merged = scenes.agg(
        F.array_sort(F.collect_list(F.struct(*order)))["event_id"].alias("event_ids"),
        (F.min("event_ms") - pre_s * 1000).alias("start_ms"),
        (F.max("event_ms") + post_s * 1000).alias("end_ms"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return merged.select(
        F.col("event_ids")[0].alias("scene_id"),
        "vehicle_id",
        F.timestamp_millis("start_ms").alias("scene_start"),
        F.timestamp_millis("end_ms").alias("scene_end"),
        "event_count",
        "event_ids",
        (length_s * F.col("event_count") - (F.col("end_ms") - F.col("start_ms")) / 1000).alias("saved_seconds"),
    )
