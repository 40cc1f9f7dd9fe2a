"""Builders of small input tables for tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from fleetlake.sources.schemas import FRAMES, SENSOR_SAMPLES, TRIGGER_EVENTS

T0 = 1_777_939_200_000  # 2026-05-05T00:00:00Z in epoch ms


def frame(seq, ts, vehicle="VEH_T1", **kw):
    row = {
        "vehicle_id": vehicle,
        "seq": seq,
        "timestamp_ms": ts,
        "arrival_ms": ts + 100,
        "vehicle_speed_kmh": 50.0,
        "longitudinal_accel_mps2": 0.0,
        "lateral_accel_mps2": 0.0,
        "brake_pedal_pos_pct": 0.0,
        "steering_angle_deg": 0.0,
        "steering_angle_velocity_deg_s": 0.0,
        "autopilot_status": "ENGAGED",
        "takeover_request": False,
        "throttle_pos_pct": 0.0,
        "objects": [],
        "max_confidence": 0.9,
        "ood_score": 0.1,
        "trajectory_error": 0.1,
        "uncertainty_entropy": 0.1,
        "planning": None,
        "shadow": None,
    }
    row.update(kw)
    return tuple(row[f.name] for f in FRAMES.fields)


def frames_df(spark, rows):
    return spark.createDataFrame(rows, FRAMES)


def event(event_id, vehicle="VEH_T1", time="2026-05-05T00:00:00.000Z", trigger_type="RULE_BASED", rule_hit=None, tags=None,
          conf=None, entropy=None, ingested=None, location=None, sensor_status=None, manifest=()):
    ingested = ingested or datetime(2026, 5, 5, 1, 0, tzinfo=timezone.utc)
    details = {"rule_hit": rule_hit, "production_model_decision": None, "shadow_model_decision": None,
               "perception_max_confidence": conf, "uncertainty_entropy": entropy, "ttc_to_obstacle": None,
               "speed_range": None, "acceleration": None}
    row = {
        "event_id": event_id, "vehicle_id": vehicle, "trigger_type": trigger_type, "trigger_time_utc": time, "ingested_at": ingested,
        "location": location, "scenario_tags": tags, "trigger_details": details, "data_window": None,
        "sensor_status": sensor_status, "file_manifest": list(manifest) if manifest is not None else None,
    }
    return tuple(row[f.name] for f in TRIGGER_EVENTS.fields)


def events_df(spark, rows):
    return spark.createDataFrame(rows, TRIGGER_EVENTS)


def iso(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def sample(sample_id, sensor, ts, vehicle="VEH_T1", gps=None):
    row = {"sample_id": sample_id, "vehicle_id": vehicle, "sensor": sensor, "timestamp_ms": ts, "payload": None,
           "payload_bytes": 100, "gps_rtk": gps, "imu_data": None}
    return tuple(row[f.name] for f in SENSOR_SAMPLES.fields)
