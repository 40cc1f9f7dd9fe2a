"""The three-layer trigger funnel over telemetry frames.

Layer 1 checks vehicle dynamics rules, layer 2 the perception model's
anomaly scores and layer 3 shadow-model disagreement and uncertainty. A frame
fires in the first layer with a hit. The speed-drop and clip features need
each vehicle's frame history; ``enrich_frames`` computes them with bounded
row frames over skew-safe blocks (see ``sequence``), so a vehicle with a
large share of all frames is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.sequence import number_rows, row_blocks

SIGNAL_COLUMNS = (
    "vehicle_speed_kmh",
    "longitudinal_accel_mps2",
    "lateral_accel_mps2",
    "brake_pedal_pos_pct",
    "steering_angle_deg",
    "steering_angle_velocity_deg_s",
    "throttle_pos_pct",
    "max_confidence",
    "ood_score",
    "trajectory_error",
    "uncertainty_entropy",
)

ORDER = ("timestamp_ms", "seq")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def distinct_frames(frames: DataFrame) -> DataFrame:
    """Exact repeated frames once; copies share ``seq``."""
    return frames.dropDuplicates(["seq"])


def clean_signals(frames: DataFrame) -> DataFrame:
    """NaN becomes null in every numeric signal, so comparisons with it are false."""
    out = frames
    for c in SIGNAL_COLUMNS:
        if c in frames.columns:
            out = out.withColumn(c, nan_to_null(F.col(c)))
    return out


def enrich_frames(frames: DataFrame, th: Thresholds = DEFAULT, block_rows: int = 100_000) -> DataFrame:
    """Distinct, NaN-cleaned frames with their history features.

    Copies of a frame share vehicle, time and ``seq``, so they are adjacent in
    the numbering sort and dropped there without a separate shuffle.

    Adds ``rn`` (position in the vehicle's (timestamp_ms, seq) order),
    ``speed_drop`` (oldest speed among the last ``speed_drop_rows`` frames minus
    the current one), ``clip_mean_speed`` (mean non-null speed of the last
    ``clip_rows`` frames) and ``clip_start_ms`` (time of the oldest of them).

    Only offset functions (``lag``) and running sums are used: a sliding frame
    of 300 rows would re-aggregate 300 rows for every frame. The clip mean is a
    difference of running decimal sums, so it stays exact.
    """
    numbered = number_rows(clean_signals(frames), "vehicle_id", "timestamp_ms", ORDER, distinct_on="seq")
    back_drop, back_clip = th.speed_drop_rows - 1, th.clip_rows
    blocked = row_blocks(numbered, "rn", max(back_drop, back_clip), block_rows)
    w = Window.partitionBy("vehicle_id", "_block").orderBy("rn")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    speed = F.col("vehicle_speed_kmh")

    def back(col: str, n: int) -> Column:
        """Value ``n`` rows back, or the first row of the history when it is shorter."""
        return F.when(F.lag("rn", n).over(w).isNotNull(), F.lag(col, n).over(w)).otherwise(F.first(col).over(run))

    staged = blocked.withColumn("_cs", F.sum(F.coalesce(speed, F.lit(0.0)).cast("decimal(38,12)")).over(run)).withColumn(
        "_cn", F.count(speed).over(run)
    )
    clip_sum = F.col("_cs") - F.coalesce(F.lag("_cs", back_clip).over(w), F.lit(0).cast("decimal(38,12)"))
    clip_n = F.col("_cn") - F.coalesce(F.lag("_cn", back_clip).over(w), F.lit(0))
    return (
        staged.withColumn("speed_drop", back("vehicle_speed_kmh", back_drop) - speed)
        .withColumn("clip_mean_speed", F.when(clip_n > 0, (clip_sum / clip_n).cast("double")))
        .withColumn("clip_start_ms", back("timestamp_ms", back_clip - 1))
        .filter(~F.col("_halo"))
        .drop("_block", "_halo", "_cs", "_cn")
    )


def _codes(pairs: list[tuple[Column, str]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))


def rule_conditions(th: Thresholds = DEFAULT) -> list[tuple[Column, str]]:
    """Vehicle dynamics rules in precedence order (the last, takeover, is not a 'hit' rule)."""
    speed = F.col("vehicle_speed_kmh")
    lon = F.col("longitudinal_accel_mps2")
    lat = F.col("lateral_accel_mps2")
    brake = F.col("brake_pedal_pos_pct")
    drop = F.col("speed_drop")
    return [
        ((lon < th.hard_brake_mps2) & (speed > th.min_speed_kmh), "EMERGENCY_BRAKE"),
        ((lat > th.sharp_turn_mps2) & (speed > th.min_speed_kmh), "SHARP_TURN"),
        ((drop > th.rapid_decel_1[0]) & (brake > th.rapid_decel_1[1]), "RAPID_DECEL_1"),
        ((drop > th.rapid_decel_2[0]) & (brake > th.rapid_decel_2[1]), "RAPID_DECEL_2"),
        (F.abs(F.col("steering_angle_velocity_deg_s")) > th.steering_rate_deg_s, "STEERING_SPIKE"),
        (brake > th.aeb_brake_pct, "AEB_PRECURSORY"),
        (F.col("takeover_request") == F.lit(True), "HUMAN_TAKEOVER"),
    ]


def rule_code(th: Thresholds = DEFAULT) -> Column:
    """First matching rule, in the fixed order."""
    expr = F.lit(None).cast("string")
    for cond, code in reversed(rule_conditions(th)):
        expr = F.when(cond, F.lit(code)).otherwise(expr)
    return expr


def rule_hit_codes(th: Thresholds = DEFAULT) -> Column:
    """Every rule among the first six that holds, in rule order."""
    return _codes(rule_conditions(th)[:6])


def model_codes(th: Thresholds = DEFAULT) -> Column:
    return _codes(
        [
            (F.col("max_confidence") < th.low_confidence, "LOW_CONFIDENCE"),
            (F.col("ood_score") > th.ood_score, "OOD_DETECTED"),
            (F.col("trajectory_error") > th.trajectory_error, "TRAJECTORY_ERROR"),
        ]
    )


def shadow_mismatch(th: Thresholds = DEFAULT) -> Column:
    """Shadow and production plans disagree: target speeds > gap apart or different plans."""
    plan, shadow = F.col("planning"), F.col("shadow")
    speed_gap = F.abs(nan_to_null(shadow["target_speed"]) - nan_to_null(plan["target_speed"])) > th.shadow_speed_gap_kmh
    plan_differs = ~shadow["plan"].eqNullSafe(plan["obstacle_avoidance_plan"])
    return plan.isNotNull() & shadow.isNotNull() & (F.coalesce(speed_gap, F.lit(False)) | plan_differs)


def uncertainty_codes(th: Thresholds = DEFAULT) -> Column:
    return _codes(
        [
            (shadow_mismatch(th), "SHADOW_MISMATCH"),
            (F.col("uncertainty_entropy") > th.entropy, "HIGH_UNCERTAINTY"),
        ]
    )


def frame_features(frames: DataFrame, th: Thresholds = DEFAULT, **more: Column) -> DataFrame:
    """The narrow per-frame projection the funnel needs, and ``more`` columns, computed before any shuffle.

    Model and uncertainty codes need no history, so they are evaluated here and
    the wide perception and planning structs never cross a shuffle.
    """
    clean = clean_signals(frames)
    return clean.select(
        "vehicle_id",
        "seq",
        "timestamp_ms",
        "vehicle_speed_kmh",
        "longitudinal_accel_mps2",
        "lateral_accel_mps2",
        "brake_pedal_pos_pct",
        "steering_angle_velocity_deg_s",
        "takeover_request",
        "max_confidence",
        "ood_score",
        "trajectory_error",
        "uncertainty_entropy",
        F.array_join(model_codes(th), ", ").alias("_mc"),
        F.array_join(uncertainty_codes(th), ", ").alias("_uc"),
        F.col("planning.obstacle_avoidance_plan").alias("plan"),
        nan_to_null(F.col("planning.target_speed")).alias("plan_target_speed"),
        F.col("shadow.plan").alias("shadow_plan"),
        nan_to_null(F.col("shadow.target_speed")).alias("shadow_target_speed"),
        *[column.alias(name) for name, column in more.items()],
    )


def with_triggers(enriched: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Add ``trigger_type`` and ``rule_hit`` (the firing layer's codes joined by ', '), null when none fires."""
    names = th.trigger_names
    every = F.array_join(rule_hit_codes(th), ", ")
    staged = enriched.withColumn("_rc", F.when(every != "", every) if th.every_rule else rule_code(th))
    rc, mc, uc = F.col("_rc"), F.col("_mc"), F.col("_uc")
    return (
        staged.withColumn(
            "trigger_type",
            F.when(rc.isNotNull(), F.lit(names["rule"]))
            .when(mc != "", F.lit(names["model"]))
            .when(uc != "", F.lit(names["uncertainty"])),
        )
        .withColumn("rule_hit", F.when(rc.isNotNull(), rc).when(mc != "", mc).when(uc != "", uc))
        .drop("_rc", "_mc", "_uc")
    )


def firing_frames(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Every distinct frame that fires, with its features and trigger (no debounce)."""
    return with_triggers(enrich_frames(frame_features(frames, th), th), th).filter(F.col("trigger_type").isNotNull())


# Per-frame code listings that need no history stay a single narrow pass.


def speed_drop(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return enrich_frames(frames, th).select("vehicle_id", "seq", "speed_drop")


def rule_trigger(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        enrich_frames(frames, th)
        .select("vehicle_id", "seq", rule_code(th).alias("rule_code"))
        .filter(F.col("rule_code").isNotNull())
    )


def rule_hits(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        enrich_frames(frames, th)
        .select("vehicle_id", "seq", F.array_join(rule_hit_codes(th), ", ").alias("rule_codes"))
        .filter(F.col("rule_codes") != "")
    )


def _stateless(frames: DataFrame) -> DataFrame:
    return clean_signals(frames.dropDuplicates(["seq"]))


def model_trigger(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        _stateless(frames)
        .select("vehicle_id", "seq", F.array_join(model_codes(th), ", ").alias("codes"))
        .filter(F.col("codes") != "")
    )


def uncertainty_trigger(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return (
        _stateless(frames)
        .select("vehicle_id", "seq", F.array_join(uncertainty_codes(th), ", ").alias("codes"))
        .filter(F.col("codes") != "")
    )


def trigger_funnel(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return firing_frames(frames, th).select("vehicle_id", "seq", "timestamp_ms", "trigger_type", "rule_hit")
