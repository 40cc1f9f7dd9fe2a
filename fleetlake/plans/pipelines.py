"""Composed pipelines of the data loop.

* ``frames_to_alerts``: trigger funnel -> packaged events -> trailing window -> alerts.
* ``run_etl``: extract by time and tag -> validate -> transform -> partitioned load, with stage counts.
* ``build_training_set``: mine -> annotate -> long tail -> augment -> union -> split -> rebalance.
* ``assess_release``: best checkpoint, suite pass rates and a release decision per model.
* ``run_loop``: all of the above over one set of tables.

Each stage consumes the previous stage's DataFrame; writes happen only when
an output folder is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.functions.ids import event_id_for
from fleetlake.operators import annotation, datasets, evaluation, mining, monitoring, packaging, quality
from fleetlake.operators.events import event_measures, latest_events, with_event_time
from fleetlake.operators.sequence import trailing_sums
from fleetlake.operators.triggers import firing_frames
from fleetlake.session import run_dir
from fleetlake.sources import sinks
from fleetlake.sources.tables import Tables


def frame_alerts(fired: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Alerts over the trailing window of packaged events, ordered by (event time, seq); ``timestamp_ms`` is the event's."""
    tags = packaging.scenario_tag_list(F.col("clip_mean_speed"), F.col("plan"), F.col("ood_score"), th)
    events = fired.select("vehicle_id", "seq", "timestamp_ms", "rule_hit", tags.alias("scenario_tags"))
    m = event_measures(F.lit(None).cast("double"), F.col("rule_hit"), F.col("scenario_tags"))
    measures = {k: m[k] for k in ("event_count", "aeb_count", "risk_tag_count")}
    stats = trailing_sums(events, "vehicle_id", "timestamp_ms", "seq", measures, th.window_s * 1000)
    return monitoring.window_alerts(stats, ["vehicle_id", "seq", "timestamp_ms"], th)


def frames_to_alerts(spark: SparkSession, root: str, out: str | None = None, th: Thresholds = DEFAULT) -> DataFrame:
    """Frames to alerts. With ``out``: nested events to ``events/``, alerts to the shared alert table."""
    t = Tables(spark, root)
    fired = firing_frames(t.frames, th)
    alerts = frame_alerts(fired, th)
    if out:
        packaged = packaging.package_events(t.frames, t.sensor_samples, th)
        sinks.write_table(packaged.withColumn("event_date", F.to_date("event_time")), f"{out}/events", ["event_date"])
        matches = F.when(F.col("alert_type") == "FREQUENT_AEB", F.col("aeb_count")).otherwise(F.col("risk_tag_count"))
        event_id = event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq"))
        sinks.write_alerts(alerts.withColumns({"event_id": event_id, "matches": matches}), out, "frames_to_alerts")
    return alerts.drop("timestamp_ms")


def _extract(events: DataFrame, start: datetime | str | None, end: datetime | str | None, tag: str | None) -> DataFrame:
    timed = with_event_time(events, keep_null=True)
    cond = F.col("event_time").isNotNull()
    if start is not None:
        cond = cond & (F.col("event_time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("event_time") <= F.lit(end).cast("timestamp"))
    if tag is not None:
        cond = cond & F.coalesce(F.array_contains("scenario_tags", F.lit(tag)), F.lit(False))
    return timed.filter(cond)


def run_etl(
    spark: SparkSession,
    root: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    tag: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Extract, validate, transform and load events; one row of stage counts.

    Under ``out`` (a new folder for the run by default), loaded rows go to
    ``loaded/`` partitioned by trigger date and scenario type (only written
    partitions are replaced) and rejected rows with their errors to
    ``rejected/``; the counts are observed during those writes.
    """
    out = out or run_dir(spark, "run_etl")
    extracted = _extract(latest_events(Tables(spark, root).trigger_events), start, end, tag)
    checked = quality.with_validation(extracted)
    transformed = quality.transform_events(checked.filter("is_valid")).withColumn("scenario_type", mining.scenario_type_of()).withColumn(
        "trigger_date", F.to_date("event_time")
    )
    loaded_obs, rejected_obs = Observation("loaded"), Observation("rejected")
    loaded = transformed.drop("is_valid", "errors").observe(loaded_obs, F.count(F.lit(1)).alias("n"))
    sinks.write_table(loaded, f"{out}/loaded", ["trigger_date", "scenario_type"])
    rejected = checked.filter(~F.col("is_valid")).drop("is_valid").observe(rejected_obs, F.count(F.lit(1)).alias("n"))
    sinks.write_table(rejected, f"{out}/rejected")
    n_loaded, n_rejected = loaded_obs.get["n"], rejected_obs.get["n"]
    return spark.createDataFrame(
        [(n_loaded + n_rejected, n_loaded, n_rejected, n_loaded, n_loaded)],
        "extracted long, validated long, rejected long, transformed long, loaded long",
    )


def training_items(spark: SparkSession, root: str, th: Thresholds = DEFAULT, seed: int = 42, copies: int = 3, split: str = "random") -> DataFrame:
    """Annotated originals plus augmented copies of long-tail events, split by original event.

    Copies follow their original into its split, so no event straddles splits;
    then half of the hard cases outside test move to test with their copies.
    """
    t = Tables(spark, root)
    events = latest_events(t.trigger_events)
    originals = annotation.attach_annotations(t.trigger_events, t.annotations).select("event_id")
    tail_events = mining.long_tail(events).join(mining.library_scenarios(events).select("scenario_id", "event_id"), "scenario_id").select("event_id")
    plans = datasets.plan_augmentations(tail_events.join(originals, "event_id", "left_semi"), count=copies, seed=seed)
    if split == "time":
        ranked = datasets.split_in_order(originals, events)
    else:
        ranked = datasets.split_dataset_ranked(originals, seed=seed)
    rebalanced = datasets.rebalance_corner_cases(ranked, mining.mine_hard_cases(events))
    base = rebalanced.select("event_id", F.col("event_id").alias("original_event_id"), F.lit(False).alias("is_augmented"), "split", "is_hard", "moved")
    augmented = plans.select("event_id", "original_event_id", "methods", "parameters").join(
        rebalanced.select(F.col("event_id").alias("original_event_id"), "split", "is_hard", "moved"), "original_event_id"
    ).withColumn("is_augmented", F.lit(True))
    return base.unionByName(augmented, allowMissingColumns=True)


def build_training_set(spark: SparkSession, root: str, out: str | None = None, seed: int = 42, split: str = "random") -> DataFrame:
    """Dataset rows with their split; with ``out``, train, validation and test tables and the annotation records."""
    items = training_items(spark, root, seed=seed, split=split)
    if out:
        t = Tables(spark, root)
        annotated = annotation.annotate_events(t.trigger_events, t.detections)
        sinks.write_table(annotated, f"{out}/annotations")
        sinks.write_table(mining.mine_scenarios(latest_events(t.trigger_events)), f"{out}/scenarios", ["scenario_type"])
        for name in ("train", "validation", "test"):
            sinks.write_table(items.filter(F.col("split") == name), f"{out}/{name}")
    return items.select("event_id", "original_event_id", "is_augmented", "split", "is_hard", "moved")


def assess_release(spark: SparkSession, root: str, out: str | None = None, th: Thresholds = DEFAULT, current_phase: int = 1) -> DataFrame:
    """Release decision per model; with ``out``, decisions and the rollout cohorts of ready models."""
    t = Tables(spark, root)
    models = t.outcomes.select("model_name").unionByName(t.training_log.select("model_name")).distinct()
    best = evaluation.best_checkpoint(t.training_log).select("model_name", "best_epoch")
    rates = evaluation.suite_rates(t.outcomes)
    decisions = (
        models.join(best, "model_name", "left")
        .join(rates, "model_name", "left")
        .select(
            "model_name",
            "best_epoch",
            "regression_pass_rate",
            "stress_pass_rate",
            "corner_case_pass_rate",
            evaluation.release_status(F.col("stress_pass_rate"), th).alias("release_status"),
        )
    )
    if out:
        sinks.write_table(decisions, f"{out}/release_decisions")
        decided = spark.read.parquet(f"{out}/release_decisions")
        # The decision table has one row per model, so the ready list is small.
        ready = [r[0] for r in decided.filter(F.col("release_status") == "ready").select("model_name").collect()]
        if ready:
            cohorts = evaluation.rollout_cohorts(t.fleet, current_phase).withColumn("model_name", F.explode(F.array(*[F.lit(m) for m in ready])))
            sinks.write_table(cohorts, f"{out}/rollout_cohorts", ["model_name"])
        return decided
    return decisions


def run_loop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole loop; returns one row per stage and metric."""
    parts = [
        ("frames_to_alerts", frames_to_alerts(spark, root, f"{out}/alerts" if out else None).groupBy("alert_type").count().select(F.col("alert_type").alias("metric"), F.col("count").alias("value"))),
        ("run_etl", run_etl(spark, root, out=f"{out}/etl" if out else None).select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in ("extracted", "validated", "rejected", "transformed", "loaded")]),
            F.array("extracted", "validated", "rejected", "transformed", "loaded"),
        )).alias("metric", "value"))),
        ("build_training_set", build_training_set(spark, root, f"{out}/dataset" if out else None).groupBy("split").count().select(F.col("split").alias("metric"), F.col("count").alias("value"))),
        ("assess_release", assess_release(spark, root, f"{out}/release" if out else None).groupBy("release_status").count().select(F.col("release_status").alias("metric"), F.col("count").alias("value"))),
    ]
    result = None
    for stage, df in parts:
        df = df.select(F.lit(stage).alias("stage"), "metric", F.col("value").cast("long").alias("value"))
        result = df if result is None else result.unionByName(df)
    return result
