"""Upload events to the stores that serve them, and report what each store really holds.

Metadata goes to the message table, manifest entries to the blob table, the
event's signals to a table by UTC date, and the event itself to the index.
Rows that a store can't file are left out of it. The status comes from reading
the stores back, so an upload counts only if its rows are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import parse_utc_time
from fleetlake.operators.events import latest_events
from fleetlake.operators.quality import archive_blobs
from fleetlake.session import materialize
from fleetlake.sources.messages import event_messages_from_index
from fleetlake.sources.sinks import write_table


def _present(name: str) -> Column:
    return F.coalesce(F.length(F.trim(name)) > 0, F.lit(False))


def upload_events(trigger_events: DataFrame, out: str) -> DataFrame:
    """Write the latest version of every event to four tables under ``out`` and return one status row each.

    ``published``: its message has a key. ``blobs_stored``: every manifest
    entry has a bucket and an object key and is in the blob table; an empty or
    missing manifest has nothing to store. ``signals_stored``: its signals are
    filed under the date of its trigger time. ``indexed``: it has a vehicle id
    and is in the index. ``upload_status`` is ``complete`` if all four hold,
    else ``partial``.
    """
    latest = latest_events(trigger_events).withColumn("event_date", F.to_date(parse_utc_time(F.col("trigger_time_utc"))))
    events = materialize(latest, "events-to-upload")
    details = F.col("trigger_details")
    signals = events.filter("event_date is not null").select(
        "event_id", "vehicle_id", details["speed_range"].alias("speed_range"), details["acceleration"].alias("acceleration"), "event_date"
    )
    stores = {
        "published": ("messages", event_messages_from_index(events).filter(_present("key")), None),
        "blobs": ("blobs", archive_blobs(events).filter(_present("bucket") & _present("object_key")), None),
        "signals_stored": ("signals", signals, ["event_date"]),
        "indexed": ("event_index", events.filter(_present("vehicle_id")), None),
    }
    status = events.select("event_id", "vehicle_id", "ingested_at", "event_date", F.greatest(F.size("file_manifest"), F.lit(0)).alias("entries"))
    for name, (table, rows, dates) in stores.items():
        write_table(rows, f"{out}/{table}", dates)
        held = events.sparkSession.read.schema(rows.schema).parquet(f"{out}/{table}").withColumnRenamed("key", "event_id")
        keys = ["event_id", *(dates or [])]
        status = status.join(held.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), keys, "left")
    checks = {
        "published": F.col("published").isNotNull(),
        "blobs_stored": F.coalesce("blobs", F.lit(0)) == F.col("entries"),
        "signals_stored": F.col("signals_stored").isNotNull(),
        "indexed": F.col("indexed").isNotNull(),
    }
    checked = status.select("event_id", "vehicle_id", "ingested_at", *[check.alias(name) for name, check in checks.items()])
    return checked.withColumn("upload_status", F.when(F.expr(" and ".join(checks)), "complete").otherwise("partial"))
