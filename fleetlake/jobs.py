"""Runnable jobs: each reads the fleet tables under ``root`` and returns one result DataFrame.

Every function takes ``(spark, root, ...)``; extra keyword parameters have
defaults. Jobs that own a sink (events, alerts, blob table, signal table,
CSV export, location table) write it when given ``out``, a folder for their
tables, and return what they wrote. Streaming jobs live in
``fleetlake.streaming``; composed pipelines in ``fleetlake.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.arrays import predictive_entropy as entropy_of
from fleetlake.operators import alignment, annotation, datasets, driving, evaluation, fusion, mining, monitoring, packaging, quality, reasons, scenes, training_labels, triggers
from fleetlake.operators.events import latest_events
from fleetlake.session import materialize, run_dir
from fleetlake.sources import messages as msg
from fleetlake.sources import sinks
from fleetlake.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return latest_events(_t(spark, root).trigger_events)


# ---- triggers and packaging -------------------------------------------------


def speed_drop(spark: SparkSession, root: str) -> DataFrame:
    return triggers.speed_drop(_t(spark, root).frames)


def rule_trigger(spark: SparkSession, root: str) -> DataFrame:
    return triggers.rule_trigger(_t(spark, root).frames)


def rule_hits(spark: SparkSession, root: str) -> DataFrame:
    return triggers.rule_hits(_t(spark, root).frames)


def model_trigger(spark: SparkSession, root: str) -> DataFrame:
    return triggers.model_trigger(_t(spark, root).frames)


def uncertainty_trigger(spark: SparkSession, root: str) -> DataFrame:
    return triggers.uncertainty_trigger(_t(spark, root).frames)


def trigger_funnel(spark: SparkSession, root: str) -> DataFrame:
    return triggers.trigger_funnel(_t(spark, root).frames)


def scenario_tags(spark: SparkSession, root: str) -> DataFrame:
    return packaging.scenario_tags(_t(spark, root).frames)


def clip_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return packaging.clip_location(t.frames, t.sensor_samples)


def clip_sensor_status(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return packaging.clip_sensor_status(t.frames, t.sensor_samples)


def package_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return packaging.package_events(t.frames, t.sensor_samples)


def frames_to_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Events of all firing frames; with ``out``, the nested packaged events are written partitioned by date.

    The flat result needs only the funnel and the clip tags, so the sensor
    summaries of the nested record are computed only when they are written.
    """
    t = _t(spark, root)
    if out:
        packaged = packaging.package_events(t.frames, t.sensor_samples)
        sinks.write_table(packaged.withColumn("event_date", F.to_date("event_time")), f"{out}/events", ["event_date"])
        return spark.read.parquet(f"{out}/events").select(
            "vehicle_id", "seq", "event_id", "event_time", "trigger_type", F.col("trigger_details.rule_hit").alias("rule_hit"), "scenario_tags"
        )
    return packaging.flat_events_of(t.frames)


def predictive_entropy(spark: SparkSession, root: str) -> DataFrame:
    mc = _t(spark, root).mc_predictions
    return mc.select("event_id", "model_name", entropy_of(F.col("predictions")).alias("entropy"))


# ---- monitoring -------------------------------------------------------------


def trailing_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.trailing_stats(_t(spark, root).trigger_events)


def frequent_aeb_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    alerts = monitoring.frequent_aeb_alerts(_t(spark, root).trigger_events)
    if out:
        sinks.write_alerts(alerts.withColumns({"alert_type": F.lit("FREQUENT_AEB"), "matches": F.col("aeb_count")}), out, "frequent_aeb_alerts")
    return alerts


def high_risk_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    alerts = monitoring.high_risk_alerts(_t(spark, root).trigger_events)
    if out:
        sinks.write_alerts(alerts.withColumns({"alert_type": F.lit("HIGH_RISK_SCENARIOS"), "matches": F.col("risk_tag_count")}), out, "high_risk_alerts")
    return alerts


def event_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.event_stats(_t(spark, root).trigger_events)


def vehicle_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.vehicle_health(_t(spark, root).trigger_events)


def running_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.running_health(_t(spark, root).trigger_events).drop("_aeb_event")


def health_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    alerts = monitoring.health_alerts(_t(spark, root).trigger_events)
    if out:
        sinks.write_alerts(alerts, out, "health_alerts")
    return alerts


def fleet_dashboard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monitoring.fleet_dashboard(t.frames, t.trigger_events)


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.recent_alerts(_t(spark, root).event_messages)


def tumbling_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.tumbling_stats(_t(spark, root).frames)


def sliding_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sliding_stats(_t(spark, root).trigger_events)


def count_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.count_window_stats(_t(spark, root).frames)


def window_history(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.window_history(_t(spark, root).frames)


def vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.vehicle_activity(_t(spark, root).frames)


def vehicle_watermarks(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.vehicle_watermarks(_t(spark, root).frames)


def late_frames(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_frames(_t(spark, root).frames)


def approx_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_active_vehicles(_t(spark, root).frames)


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.approx_speed_percentiles(_t(spark, root).frames)


def daily_trigger_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.daily_trigger_report(triggers.trigger_funnel(_t(spark, root).frames))


# ---- event index, validation and routing ---------------------------------------


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.deduplicate_events(_t(spark, root).trigger_events)


def validate_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    checked = quality.with_validation(_events(spark, root))
    if out:
        sinks.write_table(checked.filter("is_valid").drop("errors", "is_valid"), f"{out}/valid_events")
        sinks.write_table(checked.filter(~F.col("is_valid")).drop("is_valid"), f"{out}/rejected_events")
    return checked.select("event_id", "is_valid", "errors")


def etl_features(spark: SparkSession, root: str) -> DataFrame:
    return quality.etl_features(_t(spark, root).trigger_events)


def project_local(spark: SparkSession, root: str) -> DataFrame:
    return quality.project_local(_t(spark, root).trigger_events)


def priority_topic(spark: SparkSession, root: str) -> DataFrame:
    return quality.priority_topic(_t(spark, root).trigger_events)


def admit_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return quality.admit_vehicles(_t(spark, root).fleet)


def archive_blobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    blobs = quality.archive_blobs(_t(spark, root).trigger_events)
    if out:
        sinks.write_table(blobs, f"{out}/blobs")
        blobs = spark.read.parquet(f"{out}/blobs")
    return blobs


def publish_event_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    published = msg.event_messages_from_index(_events(spark, root))
    if out:
        sinks.append_table(published, f"{out}/messages")
    return published


def ingest_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upload every landed event: which of the four stores took it and whether the upload is complete.

    The stores are tables under ``out``, or in a new folder of the shared one.
    """
    from fleetlake.plans.uploads import upload_events

    status = upload_events(_t(spark, root).trigger_events, f"{out}/stores" if out else run_dir(spark, "stores"))
    if out:
        sinks.write_table(status, f"{out}/uploads")
        status = spark.read.parquet(f"{out}/uploads")
    return status


def publish_status_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A vehicle-status message after each upload, keyed by vehicle id: the event and its upload status."""
    status = ingest_events(spark, root, out).select(
        "vehicle_id",
        F.col("ingested_at").alias("timestamp"),
        F.struct(F.col("event_id").alias("last_event_id"), "upload_status").alias("status"),
    )
    published = msg.status_messages(status)
    if out:
        sinks.append_table(published, f"{out}/messages")
    return published


def publish_sensor_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sensor-raw messages: every reading of each packaged event's clip, keyed by the event id."""
    t = _t(spark, root)
    published = packaging.sensor_messages_of(t.frames, t.sensor_samples)
    if out:
        sinks.append_table(published, f"{out}/messages")
    return published


def planning_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The planning decision of every firing frame; with ``out`` written as JSON lines by date and read back nested."""
    from fleetlake.operators import records

    log = records.planning_log(_t(spark, root).frames)
    if out:
        records.write_planning_log(log, f"{out}/planning")
        log = records.read_planning_log(spark, f"{out}/planning")
    return log


def write_signals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Signal time series by UTC date, rows sorted by vehicle and time inside each file."""
    frames = _t(spark, root).frames.dropDuplicates(["seq"])
    signals = frames.select(
        "vehicle_id",
        "seq",
        "timestamp_ms",
        F.to_date(F.timestamp_millis("timestamp_ms")).alias("frame_date"),
        "vehicle_speed_kmh",
        "longitudinal_accel_mps2",
        "lateral_accel_mps2",
        "brake_pedal_pos_pct",
        "steering_angle_deg",
        "steering_angle_velocity_deg_s",
        "throttle_pos_pct",
    )
    if out:
        sinks.write_sorted_by_date(signals, f"{out}/signals", "frame_date", ["vehicle_id", "timestamp_ms", "seq"])
        signals = spark.read.parquet(f"{out}/signals").select(*signals.columns)
    return signals


def export_can_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lines = sinks.can_csv_lines(_t(spark, root).frames)
    if out:
        sinks.write_can_csv(lines, f"{out}/can_csv")
    return lines.select("vehicle_id", "seq", "line")


def write_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    locations = alignment.write_locations(_t(spark, root).sensor_samples)
    if out:
        sinks.write_table(locations, f"{out}/locations")
        locations = spark.read.parquet(f"{out}/locations")
    return locations


def upsert_event_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The event index with the metadata messages merged in; with ``out`` it is stored there as a new version."""
    from fleetlake.plans.event_index import index_from_events, merge_messages

    t = _t(spark, root)
    merged = merge_messages(index_from_events(t.trigger_events), t.event_messages)
    if out:
        sinks.write_table(merged, f"{out}/event_index")
        return spark.read.parquet(f"{out}/event_index")
    return merged


# ---- alignment ----------------------------------------------------------------


def assemble_frames(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct frame with the shadow decision in effect: its own, else the vehicle's next within 5 s."""
    assembled = alignment.assemble_frames(_t(spark, root).frames)
    return assembled.select(
        "vehicle_id",
        "seq",
        "timestamp_ms",
        "shadow_seq",
        "shadow_lag_ms",
        F.col("shadow.target_speed").alias("shadow_target_speed"),
        F.col("shadow.plan").alias("shadow_plan"),
        F.col("shadow.reason").alias("shadow_reason"),
        F.col("shadow.confidence").alias("shadow_confidence"),
    )


def align_sensors(spark: SparkSession, root: str) -> DataFrame:
    return alignment.align_sensors(_t(spark, root).sensor_samples)


def check_time_sync(spark: SparkSession, root: str) -> DataFrame:
    return alignment.check_time_sync(_t(spark, root).sensor_samples)


def extract_clips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    clips = alignment.extract_clips(latest_events(t.trigger_events), t.frames)
    if out:
        dated = clips.withColumn("clip_date", F.to_date(F.timestamp_millis("timestamp_ms")))
        sinks.write_table(dated, f"{out}/clips", ["clip_date"])
    return clips.select("event_id", "seq", "vehicle_id", "offset_ms")


def key_frames(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return alignment.key_frames(alignment.extract_clips(latest_events(t.trigger_events), t.frames)).drop("offset_ms")


def build_fused_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean sample of all sensors and signals for each usable camera frame.

    Good samples are stored in ``fused_frames`` and rejected camera readings with
    the reason in ``rejected_readings``, under ``out`` or a new folder of the shared one.
    """
    t, out = _t(spark, root), out or run_dir(spark, "fused_frames")
    readings = materialize(fusion.fuse_frames(t.sensor_samples, t.frames), "fused_readings")
    sinks.write_table(readings.filter("reason is null").drop("reason"), f"{out}/fused_frames")
    sinks.write_table(readings.filter("reason is not null").select("sample_id", "vehicle_id", "timestamp_ms", "reason"), f"{out}/rejected_readings")
    return spark.read.parquet(f"{out}/fused_frames")


def takeover_demonstrations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What drivers did after taking over, for imitation learning; stored in ``demonstrations`` under ``out`` or a new folder."""
    t, out = _t(spark, root), out or run_dir(spark, "takeover_demonstrations")
    sinks.write_table(fusion.takeover_demonstrations(t.frames, t.sensor_samples), f"{out}/demonstrations")
    return spark.read.parquet(f"{out}/demonstrations")


def lookup_road(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return alignment.lookup_road(latest_events(t.trigger_events), t.lane_map)


def calibrate(spark: SparkSession, root: str) -> DataFrame:
    from fleetlake.operators.perception import calibrate_points, decode_points, default_extrinsics

    samples = _t(spark, root).sensor_samples
    return calibrate_points(decode_points(samples), default_extrinsics(spark))


def drop_blurred(spark: SparkSession, root: str) -> DataFrame:
    from fleetlake.operators.perception import drop_blurred as drop

    return drop(_t(spark, root).sensor_samples)


def run_inference(spark: SparkSession, root: str) -> DataFrame:
    from fleetlake.operators.perception import BrightRegionDetector

    dets = annotation.run_inference(_t(spark, root).sensor_samples, BrightRegionDetector, producer="bright-region-v1")
    return dets.select("sample_id", "vehicle_id", "producer", "class_id", "class_name", "confidence", "bbox")


# ---- mining -------------------------------------------------------------------


def classify_scenario(spark: SparkSession, root: str) -> DataFrame:
    return mining.classify_scenario(_t(spark, root).trigger_events)


def mine_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return mining.mine_by_rule(_events(spark, root))


def mine_hard_cases(spark: SparkSession, root: str) -> DataFrame:
    return mining.mine_hard_cases(_events(spark, root))


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    return mining.feature_vector(_events(spark, root))


def mine_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return mining.mine_clusters(_events(spark, root), k=k, seed=seed)


def cluster_representatives(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root)
    points = mining.feature_vector(ev).join(ev.select("event_id", F.col("trigger_type").alias("cluster")), "event_id")
    return mining.cluster_representatives(points, ev)


def mine_scenarios(spark: SparkSession, root: str, method: str = "all", out: str | None = None) -> DataFrame:
    scenarios = mining.mine_scenarios(_events(spark, root), method=method)
    if out:
        sinks.write_table(scenarios, f"{out}/scenarios", ["scenario_type"])
        sinks.write_table(scenarios.select("scenario_id", "event_id"), f"{out}/scenario_members")
    return scenarios


def scenario_library(spark: SparkSession, root: str) -> DataFrame:
    return mining.scenario_library(_events(spark, root))


def long_tail(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    return mining.long_tail(_events(spark, root), threshold)


def query_scenarios(spark: SparkSession, root: str, conditions: dict | None = None) -> DataFrame:
    return mining.query_scenarios(_events(spark, root), conditions)


def hardest_cases(spark: SparkSession, root: str) -> DataFrame:
    return mining.hardest_cases(_events(spark, root))


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    return mining.density_clusters(_events(spark, root))


# ---- annotation ---------------------------------------------------------------


def pre_annotations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.pre_annotations(t.trigger_events, t.detections).drop("kinds")


def route_annotations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.route_annotations(annotation.pre_annotations(t.trigger_events, t.detections)).select("event_id", "confidence", "route")


def auto_annotations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.auto_annotations(annotation.route_annotations(annotation.pre_annotations(t.trigger_events, t.detections)))


def annotate_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    annotated = annotation.annotate_events(t.trigger_events, t.detections)
    if out:
        routed = annotation.route_annotations(annotation.pre_annotations(t.trigger_events, t.detections))
        sinks.write_table(annotation.auto_annotations(routed), f"{out}/annotation_records")
        sinks.write_table(annotation.pending_tasks(annotated), f"{out}/pending_tasks")
    return annotated


def label_iou(spark: SparkSession, root: str) -> DataFrame:
    return annotation.label_iou(_t(spark, root).detections)


def quality_status(spark: SparkSession, root: str) -> DataFrame:
    return annotation.quality_status(_t(spark, root).detections)


def assign_annotators(spark: SparkSession, root: str) -> DataFrame:
    return annotation.assign_annotators(_t(spark, root).annotations)


def normalize_detections(spark: SparkSession, root: str) -> DataFrame:
    return annotation.normalize_detections(_t(spark, root).detections)


def suppress_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return annotation.suppress_overlaps(annotation.normalize_detections(_t(spark, root).detections))


def annotation_stats(spark: SparkSession, root: str) -> DataFrame:
    return annotation.annotation_stats(_t(spark, root).annotations)


def annotator_kappa(spark: SparkSession, root: str) -> DataFrame:
    return annotation.annotator_kappa(_t(spark, root).annotations)


def attach_annotations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.attach_annotations(t.trigger_events, t.annotations)


def merge_human_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    merged = annotation.merge_human_labels(_t(spark, root).annotations)
    if out:
        sinks.write_table(annotation.tasks_without_human(merged), f"{out}/tasks_without_human")
    return merged


def audit_annotators(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.audit_annotators(t.detections, t.annotations)


def request_annotations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests to label the events that models are unsure of.

    They are published as messages in ``annotation_requests``, under ``out`` or a
    new folder; a rerun replaces them.
    """
    t, out = _t(spark, root), out or run_dir(spark, "request_annotations")
    requests = materialize(annotation.request_annotations(t.trigger_events, t.frames, t.detections), "annotation_requests")
    published = msg.envelope_messages(requests, msg.REQUEST_TOPIC, "event_id", {c: F.col(c) for c in requests.columns})
    sinks.write_table(published, f"{out}/annotation_requests")
    return requests


# ---- datasets -----------------------------------------------------------------


def _annotated_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return annotation.attach_annotations(t.trigger_events, t.annotations).select("event_id")


def plan_augmentations(spark: SparkSession, root: str, count: int = 3, seed: int = 42) -> DataFrame:
    originals = mining.long_tail(_events(spark, root)).join(mining.library_scenarios(_events(spark, root)).select("scenario_id", "event_id"), "scenario_id")
    return datasets.plan_augmentations(originals.select("event_id"), count=count, seed=seed)


def expand_augmentations(spark: SparkSession, root: str, generator: str = "nerf") -> DataFrame:
    return datasets.expand_augmentations(_annotated_items(spark, root), generator)


def scenario_variants(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return datasets.scenario_variants(mining.long_tail(_events(spark, root)), n=n, seed=seed)


def split_dataset(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return datasets.split_dataset(_annotated_items(spark, root), seed=seed)


def split_in_order(spark: SparkSession, root: str) -> DataFrame:
    return datasets.split_in_order(_annotated_items(spark, root), _events(spark, root)).select("event_id", "split")


def rebalance_corner_cases(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root)
    split = datasets.split_in_order(_annotated_items(spark, root), ev)
    return datasets.rebalance_corner_cases(split, mining.mine_hard_cases(ev)).select("event_id", "split", "moved")


def dataset_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    ev = _events(spark, root)
    split = datasets.split_in_order(_annotated_items(spark, root), ev)
    rebalanced = datasets.rebalance_corner_cases(split, mining.mine_hard_cases(ev))
    if out:
        sinks.write_table(rebalanced, f"{out}/dataset", ["split"])
        rebalanced = spark.read.parquet(f"{out}/dataset")
    return datasets.dataset_stats(rebalanced)


# ---- evaluation and release -----------------------------------------------------


def detection_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.detection_metrics(_t(spark, root).detections)


def trajectory_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.trajectory_metrics(_t(spark, root).trajectories)


def regression_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.regression_report(_t(spark, root).outcomes)


def recheck_past_failures(spark: SparkSession, root: str, candidate: str = "det-l-v5-rc1") -> DataFrame:
    return evaluation.recheck_past_failures(_t(spark, root).outcomes, candidate)


def stress_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.stress_report(_t(spark, root).outcomes)


def corner_case_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.corner_case_report(_t(spark, root).outcomes)


def release_gate(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.release_gate(_t(spark, root).outcomes)


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.training_summary(_t(spark, root).training_log)


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.best_checkpoint(_t(spark, root).training_log)


def compare_to_baseline(spark: SparkSession, root: str, baseline: str = "det-l-v3") -> DataFrame:
    t = _t(spark, root)
    return evaluation.compare_to_baseline(t.training_log, t.outcomes, baseline)


def rollout_cohorts(spark: SparkSession, root: str, current_phase: int = 1) -> DataFrame:
    return evaluation.rollout_cohorts(_t(spark, root).fleet, current_phase).select("vehicle_id", "phase", "cumulative_pct", "status")



def flat_events(spark: SparkSession, root: str) -> DataFrame:
    from fleetlake.operators.records import flat_events as flat

    return flat(_t(spark, root).frames)


def publish_alert_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trailing-window alerts as keyed JSON messages on the alert topic."""
    ev = _t(spark, root).trigger_events
    stats = monitoring.trailing_stats(ev).join(latest_events(ev).select("event_id", "trigger_time_utc"), "event_id")
    alerts = monitoring.window_alerts(stats, ["event_id", "vehicle_id", "trigger_time_utc"])
    published = msg.alert_messages(monitoring.alert_records(alerts, F.col("trigger_time_utc")))
    if out:
        sinks.append_table(published, f"{out}/messages")
    return published


def trigger_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reasons.trigger_reasons(_t(spark, root).frames)


def find_scenes(spark: SparkSession, root: str, weather: str | None = "bad_weather", object_type: str | None = "construction_zone") -> DataFrame:
    t = _t(spark, root)
    return mining.find_scenes(t.trigger_events, t.detections, weather, object_type)


def mine_model_errors(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.mine_model_errors(_t(spark, root).detections)


def shadow_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return evaluation.shadow_report(t.frames, t.fleet)


def augment_labels(spark: SparkSession, root: str) -> DataFrame:
    return datasets.augment_labels(_t(spark, root).detections)


# ---- fleet reports and the next training round -----------------------------------


def intervention_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the fleet drives itself between human takeovers, per software version."""
    t = _t(spark, root)
    return driving.intervention_report(t.frames, t.fleet)


def road_risk_map(spark: SparkSession, root: str) -> DataFrame:
    """Trigger events per hour driven on every lane of the road map."""
    t = _t(spark, root)
    return driving.road_risk_map(t.trigger_events, t.sensor_samples, t.lane_map)


def backtest_triggers(spark: SparkSession, root: str) -> DataFrame:
    """What changed trigger thresholds would fire on and upload, compared with today's."""
    return driving.backtest_triggers(_t(spark, root).frames)


def merge_scenes(spark: SparkSession, root: str) -> DataFrame:
    """The overlapping recordings of each burst of events as one scene."""
    return scenes.merge_scenes(_t(spark, root).trigger_events)


def find_missed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Objects that several models report but annotators probably overlooked."""
    return training_labels.find_missed_labels(_t(spark, root).detections)


def select_retraining_events(spark: SparkSession, root: str, candidate: str = "det-l-v5-rc1") -> DataFrame:
    """Unlabelled events of the scenario types that the candidate model handles badly, hardest first."""
    t = _t(spark, root)
    return training_labels.select_retraining_events(t.outcomes, t.trigger_events, t.detections, candidate)


def export_training_labels(spark: SparkSession, root: str, out: str | None = None, model: str = "det-l-v4") -> DataFrame:
    """The final boxes of the labelled events, stored by split in ``training_labels`` under ``out`` or a new folder."""
    t, out = _t(spark, root), out or run_dir(spark, "export_training_labels")
    labels = training_labels.export_training_labels(t.trigger_events, t.annotations, t.detections, model)
    sinks.write_table(labels, f"{out}/training_labels", ["split"])
    return spark.read.schema(labels.schema).parquet(f"{out}/training_labels").select(*labels.columns)
