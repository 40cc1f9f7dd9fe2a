"""Name -> job lookup used by the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake import jobs
from fleetlake.plans import pipelines
from fleetlake.streaming import jobs as streams

PIPELINES = ("frames_to_alerts", "run_etl", "build_training_set", "assess_release", "run_loop")
STREAMS = ("ingest_event_messages", "ingest_frames", "trigger_stream", "trailing_stats_stream", "tumbling_stats_stream", "vehicle_health_stream", "vehicle_activity_stream", "window_alert_stream", "route_messages", "track_vehicle_status", "clip_stream", "live_event_context", "health_alert_stream", "count_window_stream")


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    if name in PIPELINES:
        return getattr(pipelines, name)
    if name in STREAMS:
        return getattr(streams, name)
    fn = getattr(jobs, name, None)
    if fn is None or not callable(fn) or name.startswith("_"):
        raise KeyError(name)
    return fn


def names() -> list[str]:
    batch = [n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__]
    return sorted(set(batch) | set(PIPELINES) | set(STREAMS))
