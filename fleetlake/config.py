"""Threshold profiles.

Two profiles exist: the current one (``DEFAULT``) and the older single-file
rules (``LEGACY``), which differ in steering rate, OOD and entropy limits,
routing bounds and trigger-type names. Operators take a ``Thresholds`` so a
caller can run either profile or its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Thresholds:
    # vehicle dynamics rules
    hard_brake_mps2: float = -4.0
    sharp_turn_mps2: float = 3.0
    min_speed_kmh: float = 10.0
    rapid_decel_1: tuple[float, float] = (10.0, 20.0)  # (speed drop km/h, brake %)
    rapid_decel_2: tuple[float, float] = (30.0, 40.0)
    steering_rate_deg_s: float = 500.0
    aeb_brake_pct: float = 80.0
    speed_drop_rows: int = 10
    # perception model layer
    low_confidence: float = 0.4
    ood_score: float = 0.5
    trajectory_error: float = 2.0
    # uncertainty layer
    entropy: float = 0.8
    shadow_speed_gap_kmh: float = 15.0
    # clips
    clip_rows: int = 300
    pre_trigger_s: int = 10
    post_trigger_s: int = 20
    # windows and alerts
    window_s: int = 60
    slide_s: int = 10
    count_window: int = 100
    frequent_aeb: int = 3
    high_risk_tags: int = 5
    health_events: int = 5
    low_health_score: int = 60
    # annotation routing
    auto_accept: float = 0.9
    manual_review: float = 0.4
    detection_floor: float = 0.25
    nms_iou: float = 0.45
    # transfer size classes in bytes
    small_bytes: int = 100 * 1024
    large_bytes: int = 500 * 1024 * 1024
    # time sync tolerance
    sync_tolerance_ms: int = 50
    # release
    stress_pass: float = 0.98
    # report every vehicle-dynamics rule that holds, and none for a takeover
    every_rule: bool = False
    trigger_names: dict = field(
        default_factory=lambda: {
            "rule": "RULE_BASED",
            "model": "MODEL_BASED",
            "uncertainty": "UNCERTAINTY_BASED",
        }
    )


DEFAULT = Thresholds()

LEGACY = replace(
    DEFAULT,
    steering_rate_deg_s=100.0,
    ood_score=0.7,
    entropy=1.5,
    every_rule=True,
    manual_review=0.6,
    small_bytes=10 * 1024,
    large_bytes=100 * 1024 * 1024,
    trigger_names={"rule": "rule_based", "model": "model_based", "uncertainty": "shadow_mode"},
)

# Scenario tags that mark a high-risk driving situation in the alert windows.
RISK_TAGS = ("construction_zone", "low_visibility", "human_takeover", "obstacle_avoidance")

# Tags that make an event worth mining as a rule-based scenario.
HIGH_VALUE_TAGS = ("construction_zone", "low_visibility", "human_takeover", "obstacle_avoidance", "aeb_trigger")

# The five sensors of a recording rig, in reporting order.
SENSORS = ("camera_front_long", "lidar_front", "radar_front", "gps_rtk", "imu")
