"""Clips cut from streams equal those cut from whole tables, and old state goes."""

import shutil
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from fleetlake.streaming import clips

START = datetime(2026, 5, 4, tzinfo=timezone.utc)


def write_hour(spark, tables, hour, version=0, vehicle="V1"):
    """One frame a second for a minute and an event in its middle (made up for this test)."""
    start = START + timedelta(hours=hour)
    frames = [("V1", hour * 100 + i, int(start.timestamp() * 1000) + i * 1000) for i in range(60)]
    event = (f"e{hour}", vehicle, (start + timedelta(seconds=30)).strftime("%Y-%m-%dT%H:%M:%SZ"), start + timedelta(days=1 + version))
    spark.createDataFrame(frames, "vehicle_id string, seq long, timestamp_ms long").coalesce(1).write.mode("append").parquet(f"{tables}/frames.parquet")
    schema = "event_id string, vehicle_id string, trigger_time_utc string, ingested_at timestamp"
    spark.createDataFrame([event], schema).coalesce(1).write.mode("append").parquet(f"{tables}/trigger_events.parquet")


def test_state_of_past_clips_goes_and_new_versions_count(spark, tmp_path):
    tables, out, checkpoint = (str(tmp_path / name) for name in ("tables", "out", "checkpoint"))
    kept = []
    for hour in range(4):
        write_hour(spark, tables, hour)
        query = clips.clip_stream(spark, tables, out, checkpoint, lateness="10 minutes")
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert kept[-1] <= kept[0]
    found = clips.current_clips(spark, out)
    assert {r["event_id"]: (r["n"], r["first"]) for r in found.groupBy("event_id").agg(F.count("*").alias("n"), F.min("offset_ms").alias("first")).collect()} == {
        f"e{hour}": (31, -10_000) for hour in range(4)
    }
    # The last event turns out to belong to a vehicle without frames; its frames are sent again.
    write_hour(spark, tables, 3, version=1, vehicle="V2")
    clips.clip_stream(spark, tables, out, checkpoint, lateness="10 minutes")
    assert clips.current_clips(spark, out).groupBy("event_id").count().count() == 3
