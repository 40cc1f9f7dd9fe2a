"""The landed event index: latest versions, event time and per-event measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import RISK_TAGS
from fleetlake.functions.time import parse_utc_time


def latest_events(events: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per event_id: the version with the largest ``ingested_at``.

    Rows that share event_id and ingested_at are copies, so the tie needs no
    rule. Each column gets its own ``max_by``, so columns a query does not use
    are pruned from the aggregate and from the scan.
    """
    cols = [c for c in events.columns if c != "event_id"]
    aggs = [F.max_by(c, "ingested_at").alias(c) if c != "ingested_at" else F.max("ingested_at").alias(c) for c in cols]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    return events.groupBy("event_id").agg(*aggs)


def with_event_time(events: DataFrame, keep_null: bool = False) -> DataFrame:
    """Add ``event_time`` (parsed trigger time) and ``event_ms``; drop rows without a time unless asked."""
    out = events.withColumn("event_time", parse_utc_time(F.col("trigger_time_utc"))).withColumn(
        "event_ms", F.unix_millis(F.col("event_time"))
    )
    return out if keep_null else out.filter(F.col("event_time").isNotNull())


def is_aeb(rule_hit: Column) -> Column:
    """Emergency braking: the rule codes contain 'AEB' or 'EMERGENCY_BRAKE' (case-sensitive)."""
    return F.coalesce(rule_hit.contains("AEB") | rule_hit.contains("EMERGENCY_BRAKE"), F.lit(False))


def confidence_or_default(conf: Column, default: float = 0.5) -> Column:
    return F.coalesce(conf, F.lit(default))


def risk_tag_occurrences(tags: Column) -> Column:
    """Occurrences (repeats included) of the high-risk tags in a tag list."""
    risk = F.array(*[F.lit(t) for t in RISK_TAGS])
    return F.coalesce(F.size(F.filter(tags, lambda t: F.array_contains(risk, t))), F.lit(0))


def event_measures(confidence: Column, rule_hit: Column, tags: Column) -> dict[str, Column]:
    """0/1 or count measures summed by every event window."""
    conf = confidence_or_default(confidence)
    return {
        "event_count": F.lit(1),
        "aeb_count": is_aeb(rule_hit).cast("int"),
        "high_conf_count": (conf > 0.7).cast("int"),
        "low_conf_count": (conf < 0.4).cast("int"),
        "risk_tag_count": risk_tag_occurrences(tags),
    }
