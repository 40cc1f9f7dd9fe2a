"""Trailing 60-second event statistics maintained over the metadata message stream.

Two chained streaming queries, linked by an append-only change table:

1. Keyed by ``event_id``, state holds the newest version seen (message time,
   partition, offset). A newer version emits a retraction of the old position
   (vehicle, time) and an upsert of the new one.
2. Keyed by vehicle and hour, state holds the vehicle's current events of that
   hour and of the window before it (time, id, measures). Each change updates
   the buffer, and every event whose trailing window contains a changed time is
   recomputed and written as a versioned row; retracted events get a deletion
   marker. Nothing is forgotten, however late an event comes, and a batch
   touches only the hours that its events fall into.

The current result is, per event, the row of its newest version (live rows
beating deletion markers of the same version, later batches beating earlier).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.events import event_measures
from fleetlake.operators.monitoring import alert_records, window_alerts
from fleetlake.sources import messages as msg
from fleetlake.sources.schemas import MESSAGES
from fleetlake.streaming.io import fan_out, read_versions, run_to_completion, stream_table, write_batch_version

#: Span of event time that one buffer holds.
BUFFER_MS = 3_600_000
STATS = ("event_count", "aeb_count", "high_conf_count", "low_conf_count", "risk_tag_count")

VERSION = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("v_ts", T.LongType()),
        T.StructField("v_part", T.IntegerType()),
        T.StructField("v_off", T.LongType()),
    ]
    + [T.StructField(f"m_{s}", T.LongType()) for s in STATS]
)

CHANGE = T.StructType(VERSION.fields + [T.StructField("op", T.StringType())])

LATEST_STATE = T.StructType([T.StructField(f.name, f.dataType) for f in VERSION.fields if not f.name.startswith("m_")])


def _version_rows(messages: DataFrame) -> DataFrame:
    """Good metadata messages as versions with their window measures."""
    parsed = msg.valid_events(msg.parse_events(messages))
    e = F.col("event")
    m = event_measures(e["trigger_details"]["perception_max_confidence"], F.col("rule_hit"), F.col("scenario_tags"))
    return parsed.select(
        "event_id",
        "vehicle_id",
        F.unix_millis("trigger_time").alias("event_ms"),
        F.col("timestamp_ms").alias("v_ts"),
        F.col("partition").alias("v_part"),
        F.col("offset").alias("v_off"),
        *[m[s].cast("long").alias(f"m_{s}") for s in STATS],
    )


def _newest_version(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["v_ts", "v_part", "v_off"], kind="mergesort")
    top = rows.iloc[-1]
    new_key = (int(top["v_ts"]), int(top["v_part"]), int(top["v_off"]))
    changes = []
    if state.exists:
        old = state.get
        old_key = (old[3], old[4], old[5])
        if new_key <= old_key:
            return
        if old[2] is not None:
            retract = {f.name: None for f in CHANGE.fields}
            retract.update(event_id=old[0], vehicle_id=old[1], event_ms=old[2], v_ts=new_key[0], v_part=new_key[1], v_off=new_key[2], op="retract")
            changes.append(retract)
    up = {f.name: top[f.name] for f in VERSION.fields}
    up["op"] = "upsert"
    if pd.notna(up["event_ms"]):
        changes.append(up)
    state.update((top["event_id"], top["vehicle_id"], None if pd.isna(top["event_ms"]) else int(top["event_ms"]), *new_key))
    if changes:
        yield pd.DataFrame(changes, columns=[f.name for f in CHANGE.fields])


BUFFER_COLS = ["event_id", "event_ms", "v_ts", "v_part", "v_off"] + [f"m_{s}" for s in STATS]
BUFFER_STATE = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in VERSION.fields if f.name in BUFFER_COLS])
STAT_ROW = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("v_ts", T.LongType()),
        T.StructField("v_part", T.IntegerType()),
        T.StructField("v_off", T.LongType()),
        T.StructField("live", T.BooleanType()),
    ]
    + [T.StructField(s, T.LongType()) for s in STATS]
)


def _with_buffers(changes: DataFrame, width_ms: int) -> DataFrame:
    """Each change once for every buffer whose events' windows may hold it: its own hour's and, near the end, the next."""
    hours = [F.floor((F.col("event_ms") + ahead) / BUFFER_MS) for ahead in (0, width_ms)]
    return changes.withColumn("hour", F.explode(F.array_distinct(F.array(*hours))))


def _hour_buffer(width_ms: int):
    names = [f.name for f in BUFFER_STATE.fields]

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        changes = pd.concat(list(batches), ignore_index=True).sort_values(["v_ts", "v_part", "v_off"], kind="mergesort")
        buf = pd.DataFrame({c: list(v) for c, v in zip(names, state.get)}) if state.exists else pd.DataFrame(columns=names)
        current = {r.event_id: r._asdict() for r in buf.itertuples(index=False)}
        touched_times, markers = [], []
        for ch in changes.itertuples(index=False):
            held = current.get(ch.event_id)
            ch_key = (ch.v_ts, ch.v_part, ch.v_off)
            if ch.op == "retract":
                if held is not None and (held["v_ts"], held["v_part"], held["v_off"]) < ch_key:
                    touched_times.append(held["event_ms"])
                    del current[ch.event_id]
                if ch.event_ms // BUFFER_MS == key[1]:
                    markers.append((ch.event_id, key[0], ch.v_ts, ch.v_part, ch.v_off, False) + (None,) * len(STATS))
            else:
                if held is None or (held["v_ts"], held["v_part"], held["v_off"]) < ch_key:
                    if held is not None:
                        touched_times.append(held["event_ms"])
                    current[ch.event_id] = {c: getattr(ch, c) for c in names}
                    touched_times.append(ch.event_ms)
        buf = pd.DataFrame(list(current.values()), columns=names)
        out = pd.DataFrame(markers, columns=[f.name for f in STAT_ROW.fields])
        if len(buf):
            buf = buf.sort_values(["event_ms", "event_id"], kind="mergesort").reset_index(drop=True)
            t = buf["event_ms"].to_numpy(dtype="int64")
            lo = np.searchsorted(t, t - width_ms, side="left")
            hit = np.zeros(len(buf), dtype=bool)
            for c in touched_times:
                hit |= (t >= c) & (t <= c + width_ms)
            idx = np.nonzero(hit & (t // BUFFER_MS == key[1]))[0]
            if len(idx):
                res = {"event_id": buf["event_id"].to_numpy()[idx], "vehicle_id": key[0]}
                for c in ("v_ts", "v_part", "v_off"):
                    res[c] = buf[c].to_numpy()[idx]
                res["live"] = True
                for s in STATS:
                    csum = np.concatenate([[0], np.cumsum(buf[f"m_{s}"].to_numpy(dtype="int64"))])
                    res[s] = csum[idx + 1] - csum[lo[idx]]
                out = pd.concat([out, pd.DataFrame(res)], ignore_index=True) if len(out) else pd.DataFrame(res)
        state.update(tuple(buf[c].tolist() for c in names))
        if len(out):
            yield out[[f.name for f in STAT_ROW.fields]]

    return step


def trailing_stats_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    th: Thresholds = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    alert_handlers=(),
):
    """Run both stages; each resumes from its own checkpoint folder.

    Every micro-batch's stats rows are written as one version, then the alerts
    they raise go as bus messages to the alert log under ``out`` and then to each
    alert handler (``(batch, batch_id)`` functions). A batch that cannot be
    logged is retried as a whole; a failing handler does not stop the others.
    """
    raw = stream_table(spark, source_root, "event_messages", MESSAGES, max_files_per_trigger)
    versions = _version_rows(raw.filter(F.col("topic") == msg.METADATA_TOPIC))
    changes = versions.groupBy("event_id").applyInPandasWithState(_newest_version, CHANGE, LATEST_STATE, "append", GroupStateTimeout.NoTimeout)
    run_to_completion(
        changes.writeStream.format("parquet").option("path", f"{out}/changes").option("checkpointLocation", f"{checkpoint}/changes"), available_now
    )
    change_stream = spark.readStream.schema(CHANGE).parquet(f"{out}/changes")
    width_ms = th.window_s * 1000
    stats = _with_buffers(change_stream, width_ms).groupBy("vehicle_id", "hour").applyInPandasWithState(
        _hour_buffer(width_ms), STAT_ROW, BUFFER_STATE, "append", GroupStateTimeout.NoTimeout
    )

    deliver = fan_out(alert_handlers)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_version(batch, f"{out}/stats", batch_id)
        alerts = raised_alerts(batch, th)
        write_batch_version(alerts, f"{out}/alert_log", batch_id)
        deliver(alerts, batch_id)
        batch.unpersist()

    return run_to_completion(stats.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stats"), available_now)


def raised_alerts(stats: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Alert messages of live stats rows whose trailing window meets an alert rule, timed by the version's message."""
    alerts = window_alerts(stats.filter(F.col("live")), ["event_id", "vehicle_id", "v_ts"], th)
    return msg.alert_messages(alert_records(alerts, F.timestamp_millis(F.col("v_ts"))))


def current_stats(spark: SparkSession, out: str) -> DataFrame:
    rows = read_versions(spark, f"{out}/stats")
    order = F.struct("v_ts", "v_part", "v_off", "live", "batch_id")
    latest = rows.groupBy("event_id").agg(F.max_by(F.struct("vehicle_id", "live", *STATS), order).alias("_r"))
    return latest.filter(F.col("_r.live")).select("event_id", "_r.vehicle_id", *[F.col(f"_r.{s}").alias(s) for s in STATS])


def current_alerts(spark: SparkSession, out: str, th: Thresholds = DEFAULT) -> DataFrame:
    """Alerts that hold over the current stats: one row per event and alert type."""
    return window_alerts(current_stats(spark, out), ["event_id", "vehicle_id"], th)


def alert_log(spark: SparkSession, out: str) -> DataFrame:
    """Every alert message raised so far, with the batch that raised it."""
    return read_versions(spark, f"{out}/alert_log")
