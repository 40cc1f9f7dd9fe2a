"""Flat event records and the planning decision log of firing frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.config import LEGACY, Thresholds
from fleetlake.functions.ids import event_id_for
from fleetlake.operators.triggers import firing_frames


def flat_events(frames: DataFrame, th: Thresholds = LEGACY) -> DataFrame:
    """One flat record per firing frame: id, type, reason codes, the CAN values and nullable perception.

    Defaults to the older rule profile, whose consumers read flat records.
    """
    fired = firing_frames(frames, th)
    return fired.select(
        event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq")).alias("event_id"),
        "vehicle_id",
        "seq",
        F.timestamp_millis("timestamp_ms").alias("event_time"),
        "trigger_type",
        F.col("rule_hit").alias("reason"),
        F.struct(
            "vehicle_speed_kmh", "longitudinal_accel_mps2", "lateral_accel_mps2", "brake_pedal_pos_pct", "steering_angle_velocity_deg_s", "speed_drop"
        ).alias("can"),
        F.when(
            F.col("max_confidence").isNotNull() | F.col("ood_score").isNotNull(),
            F.struct(F.col("max_confidence").alias("confidence"), "ood_score", F.col("uncertainty_entropy").alias("entropy")),
        ).alias("perception"),
    )


PLANNING_LOG = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField(
            "decision",
            T.StructType(
                [
                    T.StructField("current_lane", T.StringType()),
                    T.StructField("target_speed", T.DoubleType()),
                    T.StructField("obstacle_avoidance_plan", T.StringType()),
                    T.StructField("reason", T.StringType()),
                    T.StructField("control_command", T.MapType(T.StringType(), T.DoubleType())),
                ]
            ),
        ),
    ]
)


def planning_log(frames: DataFrame, th: Thresholds | None = None) -> DataFrame:
    """The planning decision of every firing frame, keyed by its event id."""
    from fleetlake.config import DEFAULT

    th = th or DEFAULT
    fired = firing_frames(frames, th).select("vehicle_id", "seq", "timestamp_ms")
    decisions = frames.select("seq", "planning").dropDuplicates(["seq"])
    return fired.join(decisions, "seq").select(
        event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq")).alias("event_id"), "vehicle_id", "timestamp_ms", F.col("planning").alias("decision")
    )


def write_planning_log(log: DataFrame, path: str) -> None:
    """JSON lines, one decision per line, partitioned by UTC date."""
    log.withColumn("log_date", F.to_date(F.timestamp_millis("timestamp_ms"))).write.mode("overwrite").partitionBy("log_date").json(path)


def read_planning_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLANNING_LOG).json(path)
