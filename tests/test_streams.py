"""Streams equal their batch forms after processing input in several files, with a stop and restart."""

import json
import os
import re
import shutil
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from fleetlake import jobs
from fleetlake.operators.events import event_measures
from fleetlake.operators.sequence import trailing_sums
from fleetlake.sources import messages as msg
from fleetlake.streaming import triggers as stream_triggers


def _split(src_file, dest_dir, parts, sort_col):
    """Write a table as ``parts`` files in stored order (sorted by ``sort_col``) under ``dest_dir``."""
    return _split_table(pq.read_table(src_file).sort_by(sort_col), dest_dir, parts)


def _split_table(t, dest_dir, parts):
    os.makedirs(dest_dir, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = f"{dest_dir}/part-{i:03d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def _two_phase(tmp_path, sf, table, sort_col, run):
    """Run a stream over the first half of the files, stop, add the rest and resume from the checkpoint."""
    staging = tmp_path / "staging"
    paths = _split(f"{sf}/{table}.parquet", str(staging), 4, sort_col)
    root = tmp_path / "tables"
    target = root / f"{table}.parquet"
    target.mkdir(parents=True)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for p in paths[:2]:
        shutil.copy(p, target)
    run(str(root), out, ck)
    for p in paths[2:]:
        shutil.copy(p, target)
    return run(str(root), out, ck)


def _trailing_stats_of_messages(spark, root):
    parsed = msg.parse_events(msg.distinct_messages(spark.read.parquet(f"{root}/event_messages.parquet")))
    valid = msg.valid_events(parsed)
    latest = valid.groupBy("event_id").agg(F.max_by(F.struct("*"), F.struct("timestamp_ms", "partition", "offset")).alias("_r")).select("_r.*")
    timed = latest.filter(F.col("trigger_time").isNotNull()).withColumn("event_ms", F.unix_millis("trigger_time"))
    m = event_measures(F.col("event.trigger_details.perception_max_confidence"), F.col("rule_hit"), F.col("scenario_tags"))
    return trailing_sums(timed, "vehicle_id", "event_ms", "event_id", m, 60_000)


def test_trigger_stream_keeps_history_over_long_gaps(spark, sf, tmp_path):
    """Gaps of 13 hours after every 7 frames; the frames arrive once in order and once with the newest first."""
    t = pq.read_table(f"{sf}/frames.parquet").sort_by([("vehicle_id", "ascending"), ("timestamp_ms", "ascending"), ("seq", "ascending")]).slice(0, 1500)
    frames = t.to_pandas()[["seq", "timestamp_ms"]].drop_duplicates("seq")
    shift = dict(zip(frames["seq"], (frames.reset_index().index // 7) * 13 * 3_600_000))
    times = [ms + shift[seq] for ms, seq in zip(t["timestamp_ms"].to_pylist(), t["seq"].to_pylist())]
    t = t.set_column(t.schema.get_field_index("timestamp_ms"), "timestamp_ms", pa.array(times, pa.int64()))
    for name, order in (("in-order", "ascending"), ("newest-first", "descending")):
        root = tmp_path / name
        _split_table(t.sort_by([("timestamp_ms", order)]), str(root / "frames.parquet"), 4)
        out, ck = str(root / "out"), str(root / "ck")
        stream_triggers.trigger_stream(spark, str(root), out, ck, max_files_per_trigger=1)
        got = stream_triggers.current_events(spark, out).select("vehicle_id", "seq", "trigger_type", "rule_hit")
        want = jobs.trigger_funnel(spark, str(root)).select(*got.columns)
        assert_same(got, want.toPandas(), name)


def _status_by_hand(path):
    """The latest report of each vehicle, counted in Python."""
    latest, updates = {}, {}
    rows = {(m["partition"], m["offset"]): m for m in pq.read_table(path).to_pylist() if m["topic"] == "fleet.vehicle.status"}
    for m in rows.values():
        try:
            value = json.loads(m["value"])
        except ValueError:
            continue
        vehicle = value.get("vehicle_id") if isinstance(value, dict) else None
        if not isinstance(vehicle, str) or not vehicle.strip():
            continue
        try:
            time = datetime.fromisoformat(value["timestamp"])
            time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
        except (KeyError, TypeError, ValueError):
            time = datetime.fromtimestamp(m["timestamp_ms"] / 1000, tz=timezone.utc)
        status = value.get("status") if isinstance(value.get("status"), dict) else {}
        mode, battery = status.get("mode"), status.get("battery_pct")
        battery = float(battery) if isinstance(battery, (int, float)) and not isinstance(battery, bool) else None
        report = (time, m["timestamp_ms"], m["partition"], m["offset"], mode if isinstance(mode, str) else None, battery)
        vehicle = vehicle.strip()
        updates[vehicle] = updates.get(vehicle, 0) + 1
        latest[vehicle] = max(latest.get(vehicle, report), report, key=lambda r: r[:4])
    return {v: (r[4], r[5], r[0].replace(tzinfo=None), updates[v]) for v, r in latest.items()}


def test_trigger_stream_one_file_per_batch(spark, sf, tmp_path):
    root = tmp_path / "tables"
    _split(f"{sf}/frames.parquet", str(root / "frames.parquet"), 12, "arrival_ms")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_triggers.trigger_stream(spark, str(root), out, ck, max_files_per_trigger=1)
    assert len(os.listdir(tmp_path / "out" / "judgements")) >= 12
    got = stream_triggers.current_events(spark, out).select("vehicle_id", "seq", "trigger_type", "rule_hit")
    want = jobs.trigger_funnel(spark, sf).select("vehicle_id", "seq", "trigger_type", "rule_hit")
    assert_same(got, want.toPandas(), "trigger_stream per file")
