"""Every sink reads back what was written; partitioned rewrites replace only their partitions."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import assert_same
from fleetlake import jobs
from fleetlake.plans import event_index, pipelines
from fleetlake.sources import sinks
from fleetlake.sources.schemas import EVENT


def test_blob_table_round_trip(spark, sf, tmp_path):
    written = jobs.archive_blobs(spark, sf, out=str(tmp_path))
    assert_same(written, jobs.archive_blobs(spark, sf).toPandas(), "archive_blobs")


def test_signals_are_partitioned_by_date_and_sorted_in_files(spark, sf, tmp_path):
    got = jobs.write_signals(spark, sf, out=str(tmp_path))
    assert got.count() == spark.read.parquet(f"{sf}/frames.parquet").select("seq").distinct().count()
    folders = [d for d in os.listdir(tmp_path / "signals") if d.startswith("frame_date=")]
    assert folders
    for d in folders:
        for f in os.listdir(tmp_path / "signals" / d):
            if f.endswith(".parquet"):
                t = pq.read_table(tmp_path / "signals" / d / f, columns=["vehicle_id", "timestamp_ms", "seq"]).to_pylist()
                keys = [(r["vehicle_id"], r["timestamp_ms"], r["seq"]) for r in t]
                assert keys == sorted(keys)


def test_dynamic_overwrite_keeps_other_dates(spark, sf, tmp_path):
    out = str(tmp_path)
    jobs.write_signals(spark, sf, out=out)
    before = spark.read.parquet(f"{out}/signals").count()
    day = F.lit("2026-05-05").cast("date")
    one_day = spark.read.parquet(f"{out}/signals").filter(F.col("frame_date") == day).limit(5)
    rows = one_day.collect()
    sinks.write_sorted_by_date(spark.createDataFrame(rows, one_day.schema), f"{out}/signals", "frame_date", ["vehicle_id", "timestamp_ms", "seq"])
    after = spark.read.parquet(f"{out}/signals")
    assert after.filter(F.col("frame_date") != day).count() == before - spark.read.parquet(f"{sf}/frames.parquet").dropDuplicates(["seq"]).filter(
        F.to_date(F.timestamp_millis("timestamp_ms")) == day).count()
    assert after.filter(F.col("frame_date") == day).count() == len(rows)


def test_can_csv_round_trip(spark, sf, tmp_path):
    lines = jobs.export_can_csv(spark, sf, out=str(tmp_path))
    back = sinks.read_can_csv(spark, str(tmp_path / "can_csv"))
    assert back.count() == lines.count()
    files = [os.path.join(r, f) for r, _, fs in os.walk(tmp_path / "can_csv") for f in fs if f.endswith(".csv")]
    assert files
    for f in files:
        with open(f) as fh:
            assert fh.readline().rstrip("\n") == sinks.CAN_CSV_HEADER
    # Every (vehicle, date) folder holds exactly one file.
    per_folder = {}
    for f in files:
        per_folder.setdefault(os.path.dirname(f), 0)
        per_folder[os.path.dirname(f)] += 1
    assert set(per_folder.values()) == {1}
    src = spark.read.parquet(f"{sf}/frames.parquet").dropDuplicates(["seq"])
    for c in ("takeover_request", "vehicle_speed_kmh", "autopilot_status"):
        assert back.filter(F.col(c).isNull()).count() == src.filter(F.col(c).isNull()).count()
    assert back.filter(F.isnan("longitudinal_accel_mps2")).count() == src.filter(F.isnan("longitudinal_accel_mps2")).count()
    assert sorted(r[0] for r in back.select("autopilot_status").distinct().collect()) == sorted(
        r[0] for r in src.select("autopilot_status").distinct().collect())


def test_exact_decimal_rounding(spark):
    df = spark.createDataFrame([(1, 2.675, 0.125, 0.5, float("nan"), None, " engaged", True)],
                               "timestamp_ms long, vehicle_speed_kmh double, longitudinal_accel_mps2 double, lateral_accel_mps2 double, "
                               "brake_pedal_pos_pct double, steering_angle_deg double, autopilot_status string, takeover_request boolean")
    line = df.select(sinks.can_line(df)).first()[0]
    assert line == "1,2.7,0.12,0.50,nan,, engaged,True"


def test_published_messages_parse_back(spark, sf):
    pub = jobs.publish_event_messages(spark, sf)
    back = pub.select("key", F.from_json("value", EVENT).alias("e")).select("key", "e.*")
    from fleetlake.operators.events import latest_events

    want = latest_events(spark.read.parquet(f"{sf}/trigger_events.parquet")).drop("ingested_at")
    assert_same(back.drop("key"), want.select(*[f.name for f in EVENT.fields]).toPandas(), "publish")
    assert pub.filter(F.col("key") != F.get_json_object("value", "$.event_id")).count() == 0
    assert json.loads(pub.first()["value"]).keys() == {f.name for f in EVENT.fields}


def test_index_merge_is_idempotent(spark, sf):
    t_events = spark.read.parquet(f"{sf}/trigger_events.parquet")
    msgs = spark.read.parquet(f"{sf}/event_messages.parquet")
    once = event_index.merge_messages(event_index.index_from_events(t_events), msgs)
    twice = event_index.merge_messages(once, msgs)
    assert_same(twice, once.toPandas(), "upsert twice")


def test_etl_writes_partitions_and_counts_agree(spark, sf, tmp_path):
    counts = pipelines.run_etl(spark, sf, out=str(tmp_path)).first()
    assert counts["validated"] + counts["rejected"] == counts["extracted"]
    assert counts == pipelines.run_etl(spark, sf).first()
    loaded = spark.read.parquet(str(tmp_path / "loaded"))
    assert loaded.count() == counts["loaded"]
    assert {"trigger_date", "scenario_type"} <= set(loaded.columns)
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_alerts_and_events_are_written(spark, sf, tmp_path):
    alerts = pipelines.frames_to_alerts(spark, sf, out=str(tmp_path))
    assert sinks.read_alerts(spark, str(tmp_path)).count() == alerts.count()
    events = spark.read.parquet(str(tmp_path / "events"))
    assert events.select("event_id").distinct().count() == events.count() == jobs.trigger_funnel(spark, sf).count()
    again = jobs.frames_to_events(spark, sf).select("seq", "event_id")
    assert_same(again, events.select("seq", "event_id").toPandas(), "stable ids")


def test_all_alert_jobs_share_one_table(spark, sf, tmp_path):
    """In any order and run twice, every alert is stored once."""
    alert_jobs = [jobs.health_alerts, pipelines.frames_to_alerts, jobs.frequent_aeb_alerts, jobs.high_risk_alerts]
    expected = {f.__name__: f(spark, sf).count() for f in alert_jobs}
    for f in (*alert_jobs, *reversed(alert_jobs)):
        f(spark, sf, out=str(tmp_path))
    stored = sinks.read_alerts(spark, str(tmp_path))
    assert {r["source"]: r["count"] for r in stored.groupBy("source").count().collect()} == {k: n for k, n in expected.items() if n}
    assert stored.filter("event_id is null or vehicle_id is null or alert_type is null").count() == 0


def test_training_set_splits_do_not_leak(spark, sf, tmp_path):
    items = pipelines.build_training_set(spark, sf, out=str(tmp_path))
    per_original = items.groupBy("original_event_id").agg(F.count_distinct("split").alias("n"))
    assert per_original.filter("n > 1").count() == 0
    total = sum(spark.read.parquet(str(tmp_path / s)).count() for s in ("train", "validation", "test"))
    assert total == items.count()


def test_release_writes_cohorts_for_ready_models(spark, sf, tmp_path):
    decisions = pipelines.assess_release(spark, sf, out=str(tmp_path))
    ready = {r["model_name"] for r in decisions.filter("release_status = 'ready'").collect()}
    if ready:
        cohorts = spark.read.parquet(str(tmp_path / "rollout_cohorts"))
        assert {r["model_name"] for r in cohorts.select("model_name").distinct().collect()} == ready


def test_planning_log_round_trip(spark, sf, tmp_path):
    from fleetlake.operators.records import planning_log, read_planning_log, write_planning_log

    log = planning_log(spark.read.parquet(f"{sf}/frames.parquet"))
    write_planning_log(log, str(tmp_path / "planning"))
    back = read_planning_log(spark, str(tmp_path / "planning"))
    assert back.count() == log.count() == jobs.trigger_funnel(spark, sf).count()
    assert back.join(log.select("event_id"), "event_id").count() == log.count()


def test_alert_messages_carry_the_alerts(spark, sf):
    pub = jobs.publish_alert_messages(spark, sf)
    n = jobs.frequent_aeb_alerts(spark, sf).count() + jobs.high_risk_alerts(spark, sf).count()
    assert pub.count() == n
    assert pub.filter(F.get_json_object("value", "$.alert_level").isNull()).count() == 0


def test_status_messages_follow_upload_status(spark, sf, tmp_path):
    pub = jobs.publish_status_messages(spark, sf, out=str(tmp_path))
    status = jobs.ingest_events(spark, sf)
    back = pub.select(
        "key",
        F.get_json_object("value", "$.vehicle_id").alias("vehicle_id"),
        F.get_json_object("value", "$.status.last_event_id").alias("event_id"),
        F.get_json_object("value", "$.status.upload_status").alias("upload_status"),
    )
    assert back.filter(~F.col("key").eqNullSafe(F.col("vehicle_id"))).count() == 0
    want = status.select("vehicle_id", "event_id", "upload_status").toPandas()
    assert_same(back.drop("key"), want, "status messages")
    assert spark.read.parquet(f"{tmp_path}/messages").count() == pub.count()
    assert {r[0] for r in status.select("upload_status").distinct().collect()} <= {"complete", "partial"}


def test_every_clip_reading_is_sent_once_with_all_its_events(spark, sf):
    from pyspark.sql import types as T

    from fleetlake.functions.ids import event_id_for
    from fleetlake.operators.triggers import firing_frames

    schema = T.StructType(
        [
            T.StructField("event_ids", T.ArrayType(T.StringType())),
            T.StructField("vehicle_id", T.StringType()),
            T.StructField("sensor_type", T.StringType()),
            T.StructField("sample_id", T.LongType()),
            T.StructField("payload", T.BinaryType()),
            T.StructField("payload_bytes", T.LongType()),
        ]
    )
    back = jobs.publish_sensor_messages(spark, sf).select("key", F.from_json("value", schema).alias("m")).select("key", "m.*").cache()
    assert back.filter(F.col("key") != F.col("vehicle_id")).count() == 0
    samples = spark.read.parquet(f"{sf}/sensor_samples.parquet")
    sent = back.select("sample_id", F.col("sensor_type").alias("sensor"), "payload", "payload_bytes")
    assert sent.exceptAll(samples.select(*sent.columns)).count() == 0
    clips = firing_frames(spark.read.parquet(f"{sf}/frames.parquet")).select(
        F.col("vehicle_id").alias("v"), "clip_start_ms", F.col("timestamp_ms").alias("end_ms"), event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq")).alias("event_id")
    )
    inside = (F.col("vehicle_id") == F.col("v")) & F.col("timestamp_ms").between(F.col("clip_start_ms"), F.col("end_ms"))
    want = samples.join(clips, inside).groupBy("sample_id").agg(F.array_sort(F.collect_list("event_id")).alias("event_ids"))
    assert_same(back.select("sample_id", "event_ids"), want.toPandas(), "events of readings")
