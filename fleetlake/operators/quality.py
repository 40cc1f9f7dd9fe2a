"""Validation, routing and per-event transforms of the event index.

Validation rules are named nullable error columns (``VALIDATION_RULES``) run
in order; custom rules can be added by passing another mapping. Transforms
are plain ``DataFrame -> DataFrame`` steps applied in order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.functions.geo import enu_from_wgs84
from fleetlake.functions.ids import split_object_path
from fleetlake.operators.events import latest_events

HEALTHY = ("OK", "FIXED", "WARNING")
DEFAULT_ORIGIN = (47.3120, 8.4410, 0.0)  # local frame origin: latitude, longitude, height (m)


def sensor_health_fails() -> Column:
    """Some sensor status is not healthy; a missing or empty map passes."""
    bad = F.exists(F.map_values(F.col("sensor_status")), lambda v: ~F.coalesce(v.isin(*HEALTHY), F.lit(False)))
    return F.coalesce(bad, F.lit(False))


def completeness_fails() -> Column:
    required = ["event_id", "vehicle_id", "trigger_type", "location", "file_manifest"]
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def gps_fails() -> Column:
    lat = F.coalesce(F.col("location.latitude"), F.lit(0.0))
    lon = F.coalesce(F.col("location.longitude"), F.lit(0.0))
    return ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


VALIDATION_RULES: dict[str, Callable[[], Column]] = {
    "sensor_health": sensor_health_fails,
    "completeness": completeness_fails,
    "gps": gps_fails,
}


def with_validation(events: DataFrame, rules: dict[str, Callable[[], Column]] | None = None) -> DataFrame:
    """Add ``errors`` (failing rule names in rule order) and ``is_valid``."""
    rules = rules or VALIDATION_RULES
    errors = F.array_compact(F.array(*[F.when(fn(), F.lit(name)) for name, fn in rules.items()]))
    return events.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def validate_events(trigger_events: DataFrame) -> DataFrame:
    return with_validation(latest_events(trigger_events)).select("event_id", "is_valid", "errors")


def etl_feature_columns() -> dict[str, Column]:
    d = F.col("trigger_details")
    return {
        "speed_range": F.coalesce(d["speed_range"], F.lit(0.0)),
        "acceleration": F.coalesce(d["acceleration"], F.lit(0.0)),
        "confidence": F.coalesce(d["perception_max_confidence"], F.lit(0.0)),
    }


def with_etl_features(events: DataFrame) -> DataFrame:
    out = events
    for name, expr in etl_feature_columns().items():
        out = out.withColumn(name, expr)
    return out


def etl_features(trigger_events: DataFrame) -> DataFrame:
    cols = etl_feature_columns()
    return latest_events(trigger_events).select("event_id", *[v.alias(k) for k, v in cols.items()])


def with_local_projection(events: DataFrame, origin: tuple[float, float, float] = DEFAULT_ORIGIN) -> DataFrame:
    east, north, up = enu_from_wgs84(
        F.col("location.latitude"), F.col("location.longitude"), F.coalesce(F.col("location.altitude"), F.lit(0.0)), origin
    )
    return events.withColumn("east", east).withColumn("north", north).withColumn("up", up)


def project_local(trigger_events: DataFrame, origin: tuple[float, float, float] = DEFAULT_ORIGIN) -> DataFrame:
    return with_local_projection(latest_events(trigger_events), origin).select("event_id", "east", "north", "up")


ETL_TRANSFORMS: list[Callable[[DataFrame], DataFrame]] = [with_etl_features, with_local_projection]


def transform_events(events: DataFrame, steps: list[Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    out = events
    for step in steps or ETL_TRANSFORMS:
        out = out.transform(step)
    return out


def legacy_trigger_type(trigger_type: Column) -> Column:
    """Current trigger names mapped to the older ones; other values unchanged."""
    return (
        F.when(trigger_type == "RULE_BASED", F.lit("rule_based"))
        .when(trigger_type == "MODEL_BASED", F.lit("model_based"))
        .when(trigger_type == "UNCERTAINTY_BASED", F.lit("shadow_mode"))
        .otherwise(trigger_type)
    )


def priority_topic_of(trigger_type: Column) -> Column:
    t = legacy_trigger_type(trigger_type)
    return (
        F.when(t.contains("rule_based"), F.lit("topic_high_priority"))
        .when(t.contains("shadow_mode"), F.lit("topic_medium_priority"))
        .otherwise(F.lit("topic_low_priority"))
    )


def priority_topic(trigger_events: DataFrame) -> DataFrame:
    return latest_events(trigger_events).select("event_id", priority_topic_of(F.col("trigger_type")).alias("priority_topic"))


def admit_vehicles(fleet: DataFrame) -> DataFrame:
    """Format filter on the id and certificate prefixes (not authentication)."""
    ok = F.col("vehicle_id").startswith("VEH_") & F.coalesce(F.col("did_cert").startswith("DID_"), F.lit(False))
    return fleet.filter(ok).select("vehicle_id", "did_cert")


def size_class(size_bytes: Column, th: Thresholds = DEFAULT) -> Column:
    """Transfer class of a payload: mqtt below the small bound, http2 below the large one, else quic."""
    return F.when(size_bytes < th.small_bytes, F.lit("mqtt")).when(size_bytes < th.large_bytes, F.lit("http2")).when(
        size_bytes.isNotNull(), F.lit("quic")
    )


def archive_blobs(trigger_events: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """One blob-table row per manifest entry of each event's latest version."""
    ev = latest_events(trigger_events).select("event_id", "vehicle_id", F.posexplode("file_manifest").alias("entry_index", "entry"))
    bucket, key = split_object_path(F.col("entry.s3_path"))
    return ev.select(
        "event_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        "vehicle_id",
        F.col("entry.file_name").alias("file_name"),
        F.col("entry.type").alias("type"),
        F.col("entry.size_bytes").alias("size_bytes"),
        bucket.alias("bucket"),
        key.alias("object_key"),
        size_class(F.col("entry.size_bytes"), th).alias("size_class"),
    )


def deduplicate_events(trigger_events: DataFrame) -> DataFrame:
    return latest_events(trigger_events, with_versions=True).select(
        "event_id", "vehicle_id", "trigger_type", "ingested_at", "scenario_tags", "versions"
    )
