"""Fleet monitoring: event windows, alerts, vehicle health and dashboards.

Trailing per-event windows use time buckets with halo rows and running
totals use chunked prefix sums (see ``sequence``), so a vehicle with a large
share of the fleet's events never ends up in one task. Fixed windows
(tumbling, sliding, count) are plain grouped aggregations with map-side
combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.events import event_measures, is_aeb, latest_events, with_event_time
from fleetlake.operators.sequence import number_rows, prefix_totals, row_blocks, trailing_sums
from fleetlake.operators.triggers import nan_to_null

STAT_COLUMNS = ("event_count", "aeb_count", "high_conf_count", "low_conf_count", "risk_tag_count")


def timed_events(trigger_events: DataFrame) -> DataFrame:
    """Latest version of each event with a parsed, non-null event time."""
    return with_event_time(latest_events(trigger_events))


def _measures(confidence: Column, rule_hit: Column, tags: Column) -> dict[str, Column]:
    return event_measures(confidence, rule_hit, tags)


def trailing_stats(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Per event: stats over the vehicle's events in the trailing window up to and including it."""
    ev = timed_events(trigger_events)
    measures = _measures(
        F.col("trigger_details.perception_max_confidence"), F.col("trigger_details.rule_hit"), F.col("scenario_tags")
    )
    out = trailing_sums(ev, "vehicle_id", "event_ms", "event_id", measures, th.window_s * 1000)
    return out.select("event_id", "vehicle_id", *STAT_COLUMNS)


def frequent_aeb_alerts(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        trailing_stats(trigger_events, th)
        .filter(F.col("aeb_count") >= th.frequent_aeb)
        .select("event_id", "vehicle_id", F.lit("FREQUENT_AEB").alias("alert_type"), "aeb_count")
    )


def high_risk_alerts(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        trailing_stats(trigger_events, th)
        .filter(F.col("risk_tag_count") >= th.high_risk_tags)
        .select("event_id", "vehicle_id", F.lit("HIGH_RISK_SCENARIOS").alias("alert_type"), "risk_tag_count")
    )


def window_alerts(events: DataFrame, key_cols: list[str], th: Thresholds = DEFAULT) -> DataFrame:
    """One row per event and alert type that holds over its trailing window stats."""
    alerts = F.array_compact(
        F.array(
            F.when(F.col("aeb_count") >= th.frequent_aeb, F.lit("FREQUENT_AEB")),
            F.when(F.col("risk_tag_count") >= th.high_risk_tags, F.lit("HIGH_RISK_SCENARIOS")),
        )
    )
    return events.select(*key_cols, F.explode(alerts).alias("alert_type"), "event_count", "aeb_count", "risk_tag_count")


def alert_records(alerts: DataFrame, time: Column) -> DataFrame:
    """Bus form of window alerts: level (emergency braking is CRITICAL, the rest WARNING), text, time and metadata."""
    return alerts.select(
        "event_id",
        F.when(F.col("alert_type") == "FREQUENT_AEB", F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("alert_level"),
        F.concat(
            F.col("alert_type"),
            F.lit(": "),
            F.col("aeb_count").cast("string"),
            F.lit(" emergency-braking events, "),
            F.col("risk_tag_count").cast("string"),
            F.lit(" risk tags in the last minute"),
        ).alias("alert_message"),
        time.alias("timestamp"),
        F.struct("vehicle_id", "alert_type").alias("metadata"),
    )


def event_stats(trigger_events: DataFrame) -> DataFrame:
    """Per vehicle: counts by confidence and braking, and trigger-type and tag histograms."""
    ev = latest_events(trigger_events)
    m = _measures(F.col("trigger_details.perception_max_confidence"), F.col("trigger_details.rule_hit"), F.col("scenario_tags"))
    counts = ev.groupBy("vehicle_id").agg(
        *[F.sum(m[c]).cast("long").alias(c) for c in ("event_count", "high_conf_count", "low_conf_count", "aeb_count")]
    )
    types = (
        ev.groupBy("vehicle_id", "trigger_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vehicle_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("trigger_type", "n"))).alias("type_histogram"))
    )
    tags = (
        ev.select("vehicle_id", F.explode("scenario_tags").alias("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("vehicle_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("vehicle_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("tag_histogram"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    return (
        counts.join(types, "vehicle_id", "left")
        .join(tags, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "event_count",
            "high_conf_count",
            "low_conf_count",
            "aeb_count",
            F.coalesce("type_histogram", empty).alias("type_histogram"),
            F.coalesce("tag_histogram", empty).alias("tag_histogram"),
        )
    )


def _is_rule(trigger_type: Column) -> Column:
    return trigger_type.isin("RULE_BASED", "rule_based")


def health_score(aeb: Column, rule: Column) -> Column:
    return F.greatest(F.lit(0), F.lit(100) - aeb * 5 - rule * 2).cast("int")


def health_status(aeb: Column) -> Column:
    return F.when(aeb == 0, F.lit("normal")).when(aeb < 5, F.lit("warning")).otherwise(F.lit("critical"))


def vehicle_health(trigger_events: DataFrame) -> DataFrame:
    """Lifetime health per vehicle: 100 - 5 per emergency-braking event - 2 per rule event, floored at 0."""
    ev = latest_events(trigger_events)
    agg = ev.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_aeb(F.col("trigger_details.rule_hit"))).alias("aeb_events"),
        F.count_if(_is_rule(F.col("trigger_type"))).alias("rule_events"),
        F.max("ingested_at").alias("last_update"),
    )
    return agg.select(
        "vehicle_id",
        "event_count",
        "aeb_events",
        "rule_events",
        health_score(F.col("aeb_events"), F.col("rule_events")).alias("score"),
        health_status(F.col("aeb_events")).alias("status"),
        "last_update",
    )


def running_health(trigger_events: DataFrame) -> DataFrame:
    """Health as it stands right after each event, in (time, event_id) order."""
    ev = timed_events(trigger_events)
    out = prefix_totals(
        ev,
        "vehicle_id",
        "event_ms",
        ["event_ms", "event_id"],
        {
            "events_so_far": (F.lit(1).cast("long"), "sum"),
            "aeb_so_far": (is_aeb(F.col("trigger_details.rule_hit")).cast("long"), "sum"),
            "rule_so_far": (_is_rule(F.col("trigger_type")).cast("long"), "sum"),
        },
    )
    return out.select(
        "event_id",
        "vehicle_id",
        "events_so_far",
        "aeb_so_far",
        "rule_so_far",
        health_score(F.col("aeb_so_far"), F.col("rule_so_far")).alias("score"),
        health_status(F.col("aeb_so_far")).alias("status"),
        is_aeb(F.col("trigger_details.rule_hit")).alias("_aeb_event"),
    )


def health_alerts(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """First alert that holds on lifetime counts: frequent AEB, many triggers, or a low score."""
    rh = running_health(trigger_events)
    kind = (
        F.when(F.col("_aeb_event") & (F.col("aeb_so_far") >= th.frequent_aeb), F.lit("AEB_FREQUENT"))
        .when(F.col("events_so_far") >= th.health_events, F.lit("HIGH_FREQUENCY_TRIGGERS"))
        .when(F.col("score") < th.low_health_score, F.lit("LOW_HEALTH_SCORE"))
    )
    return (
        rh.withColumn("alert_type", kind)
        .filter(F.col("alert_type").isNotNull())
        .select(
            "event_id",
            "vehicle_id",
            "alert_type",
            F.when(F.col("alert_type") == "AEB_FREQUENT", F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
            "score",
        )
    )


def _window_signal_aggs(th: Thresholds) -> list[Column]:
    speed = nan_to_null(F.col("vehicle_speed_kmh"))
    lon = nan_to_null(F.col("longitudinal_accel_mps2"))
    lat = nan_to_null(F.col("lateral_accel_mps2"))
    brake = nan_to_null(F.col("brake_pedal_pos_pct"))
    return [
        F.count(F.lit(1)).alias("frame_count"),
        F.min("timestamp_ms").alias("first_ts"),
        F.max("timestamp_ms").alias("last_ts"),
        F.avg(F.coalesce(speed, F.lit(0.0))).alias("mean_speed"),
        F.avg(F.coalesce(lon, F.lit(0.0))).alias("mean_long_accel"),
        F.avg(F.coalesce(lat, F.lit(0.0))).alias("mean_lat_accel"),
        F.greatest(F.coalesce(F.max(brake), F.lit(0.0)), F.lit(0.0)).alias("max_brake"),
        F.count_if((lon < th.hard_brake_mps2) & (speed > th.min_speed_kmh)).alias("hard_brake_count"),
    ]


def tumbling_stats(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Per vehicle and epoch-aligned event-time window: frame count, signal means, max brake, hard brakes.

    Copies of a frame share vehicle and window, so partitioning on (vehicle,
    window) serves both the de-duplication and the aggregation with one shuffle.
    """
    width = th.window_s * 1000
    staged = frames.withColumn("_w", F.floor(F.col("timestamp_ms") / width).cast("long"))
    distinct = staged.repartition("vehicle_id", "_w").dropDuplicates(["vehicle_id", "_w", "seq"])
    agg = distinct.groupBy("vehicle_id", "_w").agg(*_window_signal_aggs(th))
    return agg.select(
        "vehicle_id",
        F.timestamp_millis(F.col("_w") * width).alias("window_start"),
        F.timestamp_millis((F.col("_w") + 1) * width).alias("window_end"),
        "frame_count",
        "first_ts",
        "last_ts",
        "mean_speed",
        "mean_long_accel",
        "mean_lat_accel",
        "max_brake",
        "hard_brake_count",
    )


def sliding_stats(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Event stats over windows [s, s + window) for every s on the slide grid; each event is in window/slide windows."""
    ev = timed_events(trigger_events)
    slide, width = th.slide_s * 1000, th.window_s * 1000
    per = width // slide
    m = _measures(F.col("trigger_details.perception_max_confidence"), F.col("trigger_details.rule_hit"), F.col("scenario_tags"))
    slot = F.floor(F.col("event_ms") / slide).cast("long")
    staged = ev.select("vehicle_id", F.explode(F.sequence(slot - (per - 1), slot)).alias("_s"), *[m[c].alias(c) for c in STAT_COLUMNS])
    agg = staged.groupBy("vehicle_id", "_s").agg(*[F.sum(c).cast("long").alias(c) for c in STAT_COLUMNS])
    return agg.select(
        "vehicle_id",
        F.timestamp_millis(F.col("_s") * slide).alias("window_start"),
        F.timestamp_millis(F.col("_s") * slide + width).alias("window_end"),
        *STAT_COLUMNS,
    )


def count_window_stats(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Stats per consecutive group of ``count_window`` distinct frames of a vehicle; partial last groups are dropped."""
    return count_windows(number_rows(frames, "vehicle_id", "timestamp_ms", ["timestamp_ms", "seq"], distinct_on="seq"), th)


def count_windows(numbered: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """The complete groups of frames that are numbered per vehicle in ``rn``."""
    n = th.count_window
    speed = nan_to_null(F.col("vehicle_speed_kmh"))
    lon = nan_to_null(F.col("longitudinal_accel_mps2"))
    brake = nan_to_null(F.col("brake_pedal_pos_pct"))
    agg = numbered.groupBy("vehicle_id", F.floor(F.col("rn") / n).cast("long").alias("group_index")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("seq", "rn").alias("first_seq"),
        F.min_by("timestamp_ms", "rn").alias("first_ts"),
        F.max_by("timestamp_ms", "rn").alias("last_ts"),
        F.avg(F.coalesce(speed, F.lit(0.0))).alias("mean_speed"),
        F.greatest(F.coalesce(F.max(brake), F.lit(0.0)), F.lit(0.0)).alias("max_brake"),
        F.count_if((lon < th.hard_brake_mps2) & (speed > th.min_speed_kmh)).alias("hard_brake_count"),
    )
    return agg.filter(F.col("_n") == n).drop("_n")


def window_history(frames: DataFrame, th: Thresholds = DEFAULT, recent: int = 10) -> DataFrame:
    """Running totals over a vehicle's closed tumbling windows and the starts of its last ``recent`` windows."""
    windows = tumbling_stats(frames, th).withColumn("_ms", F.unix_millis("window_start"))
    totals = prefix_totals(
        windows,
        "vehicle_id",
        "_ms",
        ["_ms"],
        {"frames_so_far": (F.col("frame_count"), "sum"), "hard_brakes_so_far": (F.col("hard_brake_count"), "sum")},
        chunk_ms=24 * 3_600_000,
    )
    numbered = number_rows(totals, "vehicle_id", "_ms", ["_ms"], chunk_ms=24 * 3_600_000)
    blocked = row_blocks(numbered, "rn", recent - 1)
    w = Window.partitionBy("vehicle_id", "_block").orderBy("rn").rowsBetween(-(recent - 1), 0)
    return (
        blocked.withColumn("recent_windows", F.collect_list("window_start").over(w))
        .filter(~F.col("_halo"))
        .select("vehicle_id", "window_start", "frames_so_far", "hard_brakes_so_far", "recent_windows")
    )


def vehicle_activity(frames: DataFrame) -> DataFrame:
    """Per vehicle: distinct frames and the most recently arrived one (largest seq on a tie)."""
    distinct = frames.select("vehicle_id", "seq", "timestamp_ms", "arrival_ms").dropDuplicates(["seq"])
    agg = distinct.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("frame_count"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        F.max_by(F.struct("seq", "timestamp_ms"), F.struct("arrival_ms", "seq")).alias("_last"),
    )
    return agg.select(
        "vehicle_id", "frame_count", "last_arrival_ms", F.col("_last.seq").alias("last_seq"), F.col("_last.timestamp_ms").alias("last_timestamp_ms")
    )


def vehicle_watermarks(frames: DataFrame) -> DataFrame:
    return frames.groupBy("vehicle_id").agg(F.timestamp_millis(F.max("timestamp_ms")).alias("max_event_time"))


def late_frames(frames: DataFrame, lateness_ms: int = 6000) -> DataFrame:
    """Frames more than ``lateness_ms`` behind the highest event time their vehicle had sent before them."""
    distinct = frames.select("vehicle_id", "seq", "timestamp_ms", "arrival_ms").dropDuplicates(["seq"])
    prior = prefix_totals(
        distinct,
        "vehicle_id",
        "arrival_ms",
        ["arrival_ms", "seq"],
        {"prior_max": (F.col("timestamp_ms"), "max")},
        inclusive=False,
    )
    return (
        prior.withColumn("behind_ms", F.col("prior_max") - F.col("timestamp_ms"))
        .filter(F.col("behind_ms") > lateness_ms)
        .select("vehicle_id", "seq", "timestamp_ms", "arrival_ms", "behind_ms")
    )


def approx_active_vehicles(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per UTC hour."""
    hour = F.date_trunc("hour", F.timestamp_millis(F.col("timestamp_ms")))
    return frames.groupBy(hour.alias("hour_start")).agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles_estimate"))


def approx_speed_percentiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each vehicle's distinct, non-null speeds."""
    speed = nan_to_null(F.col("vehicle_speed_kmh"))
    distinct = frames.select("vehicle_id", "seq", speed.alias("speed")).dropDuplicates(["seq"]).filter(F.col("speed").isNotNull())
    pct = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    return distinct.groupBy("vehicle_id").agg(pct.alias("_p")).select("vehicle_id", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def daily_trigger_report(funnel: DataFrame) -> DataFrame:
    """Per UTC day and trigger type: firing frames, distinct vehicles and occurrences of each rule code."""
    day = F.to_date(F.timestamp_millis(F.col("timestamp_ms")))
    staged = funnel.withColumn("day", day)
    base = staged.groupBy("day", "trigger_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("vehicle_id").alias("vehicles")
    )
    codes = (
        staged.select("day", "trigger_type", F.explode(F.split("rule_hit", ", ")).alias("code"))
        .groupBy("day", "trigger_type", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("day", "trigger_type")
        .agg(F.map_from_entries(F.collect_list(F.struct("code", "n"))).alias("rule_codes"))
    )
    return base.join(codes, ["day", "trigger_type"], "left").select("day", "trigger_type", "events", "vehicles", "rule_codes")


def fleet_dashboard(frames: DataFrame, trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """One row: vehicles, frames, events, alerts and windows. Built as a union of one-value rows, no joins."""
    names = ["vehicles", "frames", "events", "alerts", "windows"]

    def one(name: str, value: Column, df: DataFrame) -> DataFrame:
        return df.agg(value.cast("long").alias(name)).select(*[F.col(n) if n == name else F.lit(None).cast("long").alias(n) for n in names])

    trailing = trailing_stats(trigger_events, th)
    alerts = trailing.agg(
        (F.count_if(F.col("aeb_count") >= th.frequent_aeb) + F.count_if(F.col("risk_tag_count") >= th.high_risk_tags)).alias("alerts")
    )
    parts = [
        one("vehicles", F.count_distinct("vehicle_id"), frames),
        one("frames", F.count_distinct("seq"), frames),
        one("events", F.count_distinct("event_id"), trigger_events),
        one("alerts", F.sum("alerts"), alerts),
        one("windows", F.count(F.lit(1)), tumbling_stats(frames, th)),
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.agg(*[F.max(n).alias(n) for n in names])


def recent_alerts(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest distinct messages on the alert topic, with level and event id from the JSON value."""
    alerts = messages.filter(F.col("topic") == "fleet.alert").dropDuplicates(["partition", "offset"])
    top = alerts.orderBy(F.desc("timestamp_ms"), F.desc("partition"), F.desc("offset")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("timestamp_ms"), F.desc("partition"), F.desc("offset"))))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "partition",
        "offset",
        F.get_json_object("value", "$.event_id").alias("event_id"),
        F.get_json_object("value", "$.alert_level").alias("alert_level"),
        "timestamp_ms",
    )
