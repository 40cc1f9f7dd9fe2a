"""Declared schemas of the fleet tables and of event messages.

Streams and JSON parsing use these instead of inference, so a malformed file
or message can never change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("road_name", T.StringType()),
        T.StructField("lane_id", T.StringType()),
    ]
)

TRIGGER_DETAILS = T.StructType(
    [
        T.StructField("rule_hit", T.StringType()),
        T.StructField("production_model_decision", T.StringType()),
        T.StructField("shadow_model_decision", T.StringType()),
        T.StructField("perception_max_confidence", T.DoubleType()),
        T.StructField("uncertainty_entropy", T.DoubleType()),
        T.StructField("ttc_to_obstacle", T.DoubleType()),
        T.StructField("speed_range", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
    ]
)

DATA_WINDOW = T.StructType(
    [
        T.StructField("pre_trigger_seconds", T.IntegerType()),
        T.StructField("post_trigger_seconds", T.IntegerType()),
        T.StructField("total_duration_seconds", T.IntegerType()),
    ]
)

MANIFEST_ENTRY = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("s3_path", T.StringType()),
    ]
)

# An event record as carried in a metadata message: the landed event without ingested_at.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("trigger_type", T.StringType()),
        T.StructField("trigger_time_utc", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("scenario_tags", T.ArrayType(T.StringType())),
        T.StructField("trigger_details", TRIGGER_DETAILS),
        T.StructField("data_window", DATA_WINDOW),
        T.StructField("sensor_status", T.MapType(T.StringType(), T.StringType())),
        T.StructField("file_manifest", T.ArrayType(MANIFEST_ENTRY)),
    ]
)

TRIGGER_EVENTS = T.StructType(EVENT.fields[:4] + [T.StructField("ingested_at", T.TimestampType())] + EVENT.fields[4:])

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
    ]
)

DETECTED_OBJECT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("class", T.StringType()),
        T.StructField("bbox_3d", T.ArrayType(T.DoubleType())),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("velocity", T.ArrayType(T.DoubleType())),
    ]
)

PLANNING = T.StructType(
    [
        T.StructField("current_lane", T.StringType()),
        T.StructField("target_speed", T.DoubleType()),
        T.StructField("obstacle_avoidance_plan", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("control_command", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

SHADOW = T.StructType(
    [
        T.StructField("target_speed", T.DoubleType()),
        T.StructField("plan", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

# CAN signals, perception summary and planning of one telemetry frame.
FRAMES = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("vehicle_speed_kmh", T.DoubleType()),
        T.StructField("longitudinal_accel_mps2", T.DoubleType()),
        T.StructField("lateral_accel_mps2", T.DoubleType()),
        T.StructField("brake_pedal_pos_pct", T.DoubleType()),
        T.StructField("steering_angle_deg", T.DoubleType()),
        T.StructField("steering_angle_velocity_deg_s", T.DoubleType()),
        T.StructField("autopilot_status", T.StringType()),
        T.StructField("takeover_request", T.BooleanType()),
        T.StructField("throttle_pos_pct", T.DoubleType()),
        T.StructField("objects", T.ArrayType(DETECTED_OBJECT)),
        T.StructField("max_confidence", T.DoubleType()),
        T.StructField("ood_score", T.DoubleType()),
        T.StructField("trajectory_error", T.DoubleType()),
        T.StructField("uncertainty_entropy", T.DoubleType()),
        T.StructField("planning", PLANNING),
        T.StructField("shadow", SHADOW),
    ]
)

GPS = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("alt", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("fix", T.IntegerType()),
    ]
)

SENSOR_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("gps_rtk", GPS),
        T.StructField("imu_data", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

# Signal columns of a frame, in CAN export order.
SIGNALS = (
    "vehicle_speed_kmh",
    "longitudinal_accel_mps2",
    "lateral_accel_mps2",
    "brake_pedal_pos_pct",
    "steering_angle_deg",
    "steering_angle_velocity_deg_s",
    "throttle_pos_pct",
)
