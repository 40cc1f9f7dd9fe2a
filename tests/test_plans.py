"""Physical plans of fact-table queries stay in the JVM and never window over all rows in one task."""

import re

import pytest

from fleetlake import jobs
from fleetlake.plans import pipelines

FACT_QUERIES = [
    "speed_drop",
    "rule_trigger",
    "trigger_funnel",
    "scenario_tags",
    "clip_sensor_status",
    "trailing_stats",
    "running_health",
    "health_alerts",
    "tumbling_stats",
    "sliding_stats",
    "count_window_stats",
    "window_history",
    "late_frames",
    "extract_clips",
    "align_sensors",
    "lookup_road",
    "event_stats",
    "vehicle_activity",
    "ingest_events",
    "publish_status_messages",
    "publish_sensor_messages",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _groups(text):
    """Top-level [...] groups of an operator description."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start + 1 : i])
    return groups


def _unpartitioned_windows(plan):
    """Window operators without a partition spec (printed with two groups, or an empty middle one)."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at >= 0:
            g = _groups(line[at + len("Window ") :])
            if len(g) < 3 or g[1].strip() == "":
                found.append(line.strip())
    return found


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_fact_queries_have_no_python_and_no_global_window(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan), name
    assert not _unpartitioned_windows(plan), name


def test_frames_to_alerts_plan(spark, sf):
    plan = _plan(pipelines.frames_to_alerts(spark, sf))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython", plan)
    assert not _unpartitioned_windows(plan)


def test_funnel_shuffles_only_narrow_rows(spark, sf):
    """The wide perception and planning structs are reduced to codes before any shuffle."""
    plan = _plan(jobs.trigger_funnel(spark, sf))
    for exchange in re.findall(r"Exchange hashpartitioning[^\n]*", plan):
        assert "objects" not in exchange and "control_command" not in exchange


def _broadcast(plan):
    """The lines of the plan that stand below a broadcast."""
    found, above = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if above is not None and depth > above:
            found.append(line)
        else:
            above = depth if "BroadcastExchange" in line else None
    return found


def test_event_lists_of_readings_are_not_broadcast(spark, sf):
    """They take far more room than the tables they come from, so even small tables would fill the driver's memory."""
    plan = _plan(jobs.publish_sensor_messages(spark, sf))
    assert "collect_list" in plan
    assert not [line for line in _broadcast(plan) if "collect_list" in line]
