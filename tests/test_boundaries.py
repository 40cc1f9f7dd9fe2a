"""Threshold, precedence and window boundaries on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import T0, event, events_df, frame, frames_df, iso
from fleetlake.functions.arrays import predictive_entropy
from fleetlake.operators import annotation, datasets, evaluation, monitoring, quality, triggers
from fleetlake.operators.evaluation import trajectory_metrics
from fleetlake.operators.sequence import global_rank
from fleetlake.sources.messages import parse_events, valid_events


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(cols[0]).collect()]


def test_hard_brake_needs_both_strict_thresholds(spark):
    df = frames_df(spark, [
        frame(1, T0, longitudinal_accel_mps2=-4.0, vehicle_speed_kmh=50.0),
        frame(2, T0 + 100, longitudinal_accel_mps2=-4.1, vehicle_speed_kmh=10.0),
        frame(3, T0 + 200, longitudinal_accel_mps2=-4.1, vehicle_speed_kmh=11.0),
        frame(4, T0 + 300, lateral_accel_mps2=-5.0, vehicle_speed_kmh=50.0),
    ])
    assert rows(triggers.rule_trigger(df), "seq", "rule_code") == [(3, "EMERGENCY_BRAKE")]


def test_speed_drop_uses_the_oldest_of_ten_rows(spark):
    df = frames_df(spark, [frame(1, T0, vehicle_speed_kmh=100.0), frame(2, T0 + 100, vehicle_speed_kmh=95.0), frame(3, T0 + 200, vehicle_speed_kmh=80.0)])
    assert rows(triggers.speed_drop(df), "seq", "speed_drop") == [(1, 0.0), (2, 5.0), (3, 20.0)]


def test_rapid_decel_two_is_hidden_by_one_but_listed_in_hits(spark):
    speeds = [100.0] + [90.0] * 8 + [65.0]
    fr = [frame(i + 1, T0 + i * 100, vehicle_speed_kmh=s) for i, s in enumerate(speeds)]
    fr[-1] = frame(10, T0 + 900, vehicle_speed_kmh=65.0, brake_pedal_pos_pct=50.0)
    df = frames_df(spark, fr)
    assert rows(triggers.rule_trigger(df).filter("seq = 10"), "seq", "rule_code") == [(10, "RAPID_DECEL_1")]
    assert rows(triggers.rule_hits(df).filter("seq = 10"), "seq", "rule_codes") == [(10, "RAPID_DECEL_1, RAPID_DECEL_2")]


def test_nan_never_matches(spark):
    df = frames_df(spark, [frame(1, T0, longitudinal_accel_mps2=float("nan"), vehicle_speed_kmh=80.0, max_confidence=float("nan"))])
    assert triggers.trigger_funnel(df).count() == 0


def test_model_thresholds_are_strict(spark):
    df = frames_df(spark, [frame(1, T0, max_confidence=0.4, ood_score=0.5, trajectory_error=2.0)])
    assert triggers.model_trigger(df).count() == 0


def test_shadow_speed_gap(spark):
    plan = {"current_lane": "L1", "target_speed": 80.0, "obstacle_avoidance_plan": "NONE", "reason": "x", "control_command": None}
    df = frames_df(spark, [
        frame(1, T0, planning=plan, shadow={"target_speed": 65.0, "plan": "NONE", "reason": "y", "confidence": 0.5}),
        frame(2, T0 + 100, planning=plan, shadow={"target_speed": 64.9, "plan": "NONE", "reason": "y", "confidence": 0.5}),
    ])
    assert rows(triggers.uncertainty_trigger(df), "seq", "codes") == [(2, "SHADOW_MISMATCH")]


def test_funnel_layer_order(spark):
    df = frames_df(spark, [
        frame(1, T0, longitudinal_accel_mps2=-5.0, vehicle_speed_kmh=60.0, max_confidence=0.1),
        frame(2, T0 + 100, max_confidence=0.1, uncertainty_entropy=0.9),
        frame(3, T0 + 200, uncertainty_entropy=0.9),
    ])
    got = rows(triggers.trigger_funnel(df), "seq", "trigger_type", "rule_hit")
    assert got == [(1, "RULE_BASED", "EMERGENCY_BRAKE"), (2, "MODEL_BASED", "LOW_CONFIDENCE"), (3, "UNCERTAINTY_BASED", "HIGH_UNCERTAINTY")]


def test_repeated_frames_count_once_and_ties_order_by_seq(spark):
    df = frames_df(spark, [frame(2, T0, vehicle_speed_kmh=90.0), frame(1, T0, vehicle_speed_kmh=100.0), frame(2, T0, vehicle_speed_kmh=90.0)])
    assert rows(triggers.speed_drop(df), "seq", "speed_drop") == [(1, 0.0), (2, 10.0)]


def test_history_blocks_match_one_partition(spark):
    """Speed drop and clip mean are the same with tiny blocks (many halos) and one big block."""
    fr = [frame(i, T0 + i * 37, vehicle_speed_kmh=float((i * 7) % 120), vehicle="VEH_A" if i % 3 else "VEH_B") for i in range(700)]
    base = triggers.frame_features(frames_df(spark, fr))
    small = triggers.enrich_frames(base, block_rows=301).select("seq", "speed_drop", "clip_mean_speed", "clip_start_ms")
    big = triggers.enrich_frames(base, block_rows=100_000).select("seq", "speed_drop", "clip_mean_speed", "clip_start_ms")
    assert sorted(small.collect()) == sorted(big.collect())


def _ev(i, ms, aeb=True, tags=None):
    return event(f"e{i}", time=iso(ms), rule_hit="EMERGENCY_BRAKE" if aeb else "SHARP_TURN", tags=tags)


def test_frequent_aeb_window_is_closed_at_sixty_seconds(spark):
    ok = events_df(spark, [_ev(1, T0), _ev(2, T0 + 30_000), _ev(3, T0 + 60_000)])
    assert rows(monitoring.frequent_aeb_alerts(ok), "event_id", "aeb_count") == [("e3", 3)]
    late = events_df(spark, [_ev(1, T0), _ev(2, T0 + 30_000), _ev(3, T0 + 60_001)])
    assert monitoring.frequent_aeb_alerts(late).count() == 0


def test_same_time_events_alert_once_on_the_last(spark):
    df = events_df(spark, [_ev(1, T0), _ev(2, T0), _ev(3, T0)])
    assert rows(monitoring.frequent_aeb_alerts(df), "event_id", "aeb_count") == [("e3", 3)]


def test_risk_tags_are_counted_by_occurrence(spark):
    tags = ["construction_zone", "low_visibility", "aeb_trigger"]
    df = events_df(spark, [_ev(i, T0 + i * 1000, aeb=False, tags=tags) for i in range(3)])
    assert rows(monitoring.high_risk_alerts(df), "event_id", "risk_tag_count") == [("e2", 6)]


def test_running_health_scores(spark):
    df = events_df(spark, [_ev(i, T0 + i * 100_000) for i in range(5)])
    got = rows(monitoring.running_health(df), "event_id", "score", "status")
    assert [g[1] for g in got] == [93, 86, 79, 72, 65]
    assert got[-1][2] == "critical" and got[0][2] == "warning"
    alerts = rows(monitoring.health_alerts(df), "event_id", "alert_type")
    assert alerts[0] == ("e2", "AEB_FREQUENT")


def test_gps_range_check(spark):
    def loc(lat):
        return {"latitude": lat, "longitude": 8.0, "altitude": 0.0, "heading": 0.0, "road_name": None, "lane_id": None}

    df = events_df(spark, [event("a", location=loc(90.0)), event("b", location=loc(90.1)), event("c", location=loc(None))])
    got = {r["event_id"]: r["errors"] for r in quality.with_validation(df).collect()}
    assert "gps" not in got["a"] and "gps" in got["b"] and "gps" not in got["c"]


def test_size_classes(spark):
    df = spark.createDataFrame([(102_399,), (102_400,), (524_288_000,), (None,)], "s long")
    assert [r[0] for r in df.select(quality.size_class(F.col("s"))).collect()] == ["mqtt", "http2", "quic", None]


def test_routes_and_statuses(spark):
    df = spark.createDataFrame([(0.91,), (0.9,), (0.4,)], "c double")
    assert [r[0] for r in df.select(annotation.route_of(F.col("c"))).collect()] == ["auto_accept", "manual_review", "manual_full"]
    df = spark.createDataFrame([(0.49,), (0.5,), (0.7,)], "c double")
    assert [r[0] for r in df.select(annotation.status_of(F.col("c"))).collect()] == ["needs_revision", "accepted_with_review", "accepted"]


def test_entropy_examples(spark):
    df = spark.createDataFrame([([[1.0, 0.0], [0.0, 1.0]],), ([[1.0, 0.0]],), ([[0.7, 0.2, 0.1]],), ([[0.5]],), (None,), ([],)], "p array<array<double>>")
    got = [r[0] for r in df.select(predictive_entropy(F.col("p"))).collect()]
    assert got[0] == pytest.approx(1.0, abs=1e-6)
    assert got[1] == pytest.approx(-1.4e-10, abs=1e-9)
    assert got[2] == pytest.approx(0.729847, abs=1e-6)
    assert got[3:] == [None, None, None]


@pytest.mark.parametrize("n,sizes", [(19, (13, 2, 4)), (90, (62, 13, 15)), (380, (266, 57, 57))])
def test_seeded_split_sizes(spark, n, sizes):
    items = spark.createDataFrame([(f"evt_{i:04d}",) for i in range(n)], "event_id string")
    split = datasets.split_dataset(items, seed=7)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0)) == sizes
    again = datasets.split_dataset(items, seed=7)
    assert sorted(split.collect()) == sorted(again.collect())


def test_in_order_split_of_nineteen(spark):
    evs = events_df(spark, [event(f"e{i:02d}", time=iso(T0 + i * 1000)) for i in range(19)])
    items = evs.select("event_id")
    got = datasets.split_in_order(items, evs).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in got} == {"train": 13, "validation": 3, "test": 3}


def test_five_hard_cases_move_two(spark):
    split = spark.createDataFrame([(f"e{i}", "train", i) for i in range(5)] + [("t", "test", 5)], "event_id string, split string, pos long")
    hard = spark.createDataFrame([(f"e{i}",) for i in range(5)], "event_id string")
    got = datasets.rebalance_corner_cases(split, hard).filter("moved").count()
    assert got == 2


def test_stress_threshold(spark):
    from datetime import datetime as dt

    rows_ = [("m", "stress", f"c{i}", "scn_x_1", i < 980, 0.9, 1.0, dt(2026, 5, 5)) for i in range(1000)]
    rows_ += [("n", "stress", f"c{i}", "scn_x_1", i < 979, 0.9, 1.0, dt(2026, 5, 5)) for i in range(1000)]
    schema = "model_name string, suite string, case_id string, scenario_id string, passed boolean, confidence double, handling_time double, run_at timestamp"
    got = {r["model_name"]: r["meets_threshold"] for r in evaluation.stress_report(spark.createDataFrame(rows_, schema)).collect()}
    assert got == {"m": True, "n": False}


def test_rollout_of_a_thousand(spark):
    fleet = spark.createDataFrame([(f"VEH_{i:08d}",) for i in range(1000)], "vehicle_id string")
    sizes = {r["phase"]: r["count"] for r in evaluation.rollout_cohorts(fleet).groupBy("phase").count().collect()}
    cumulative, total = [], 0
    for k in range(1, 12):
        total += sizes.get(k, 0)
        cumulative.append(total)
    assert cumulative == [50, 150, 250, 350, 450, 550, 650, 750, 850, 950, 1000]


def test_pre_annotation_confidence_is_a_mean_over_labels(spark):
    det_schema = (
        "label_id long, event_id string, producer_type string, producer string, kind string, class_id int, class_name string, confidence double, "
        "bbox array<double>, center array<double>, size array<double>, rotation array<double>, polygon array<array<int>>, image_width int, image_height int"
    )
    dets = spark.createDataFrame(
        [(i, "a", "model", "m", "box2d", 2, "car", c, [0.0, 0.0, 1.0, 1.0], None, None, None, None, 10, 10) for i, c in enumerate([0.85, 0.72, 0.91])],
        det_schema,
    )
    evs = events_df(spark, [event("a"), event("b")])
    got = {r["event_id"]: r["confidence"] for r in annotation.pre_annotations(evs, dets).collect()}
    assert got["a"] == pytest.approx(0.826667, abs=1e-6) and got["b"] == 0.8
    assert not math.isnan(got["a"])


def test_global_rank_gives_every_row_its_own_place(spark):
    n = 400_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("value"), F.lit("kept").alias("note"))
    ranked = global_rank(rows.repartition(8), None, ["value"])
    assert ranked.filter((F.col("pos") == F.col("value")) & (F.col("note") == "kept") & (F.col("_n") == n)).count() == ranked.count() == n


def test_fields_of_the_wrong_type_do_not_spoil_a_message(spark):
    # Messages made up for the test: a latitude that is text, an id of white space, a list.
    values = ['{"event_id":"e1","vehicle_id":"\\tV1 ","location":{"latitude":"north"}}', '{"event_id":"\\t","vehicle_id":"V1"}', "[1]", '{"event_id":"e2"']
    rows = [("fleet.metadata", 0, i, "k", v, 0) for i, v in enumerate(values)]
    parsed = parse_events(spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, timestamp_ms long"))
    assert [r["reason"] for r in parsed.orderBy("offset").collect()] == [None, "missing_event_id", "not_a_json_object", "not_a_json_object"]
    assert [(r["event_id"], r["vehicle_id"]) for r in valid_events(parsed).collect()] == [("e1", "V1")]


def test_a_source_without_matching_tracks_is_reported(spark):
    rows = [("t1", "truth", 0, 0.0, 0.0), ("t1", "m1", 0, 3.0, 4.0), ("t9", "m2", 0, 1.0, 1.0)]
    found = trajectory_metrics(spark.createDataFrame(rows, "track_id string, source string, step int, x double, y double")).collect()
    assert {tuple(r) for r in found} == {("m1", 1, 5.0, 5.0), ("m2", 0, None, None)}
