"""The trigger funnel on a frame stream, with per-vehicle frame history as state.

Stateless parts (model and uncertainty codes, NaN cleaning) run as plain
expressions. The speed drop needs each vehicle's previous frames in event-time
order, so a per-vehicle map state keeps the recent history in one-minute
buckets, and a micro-batch reads and rewrites only the buckets around its new
frames. A frame that arrives late is inserted where its timestamp puts it, and
the frames after it whose ten-frame window it joins are judged again; every
judgement is written as a versioned row, and the current events are the
latest judgement per frame.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.operators.triggers import frame_features, nan_to_null, with_triggers
from fleetlake.sources.schemas import FRAMES
from fleetlake.streaming.io import read_latest, run_to_completion, stream_table, write_batch_version

HISTORY = T.StructType(
    [
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("vehicle_speed_kmh", T.DoubleType()),
        T.StructField("longitudinal_accel_mps2", T.DoubleType()),
        T.StructField("lateral_accel_mps2", T.DoubleType()),
        T.StructField("brake_pedal_pos_pct", T.DoubleType()),
        T.StructField("steering_angle_velocity_deg_s", T.DoubleType()),
        T.StructField("takeover_request", T.BooleanType()),
        T.StructField("mc", T.StringType()),
        T.StructField("uc", T.StringType()),
    ]
)
JUDGED = T.StructType(
    [T.StructField("vehicle_id", T.StringType())] + HISTORY.fields + [T.StructField("speed_drop", T.DoubleType()), T.StructField("part", T.IntegerType())]
)


BUCKET_MS, DAY_MS = 60_000, 86_400_000
#: New frames of one vehicle that are judged at once.
ROWS_AT_ONCE = 200_000
BUCKET_VALUE = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in HISTORY.fields])


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= ROWS_AT_ONCE:
            yield pd.concat(waiting, ignore_index=True)
            waiting, held = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


class FrameHistory(StatefulProcessor):
    """Per-vehicle frame history in one-minute buckets (map state), with the non-empty buckets listed by day.

    A micro-batch loads only the buckets holding its new frames and enough
    neighbouring buckets for ``window - 1`` frames before and after them, judges
    the new frames and the frames whose window they join, and writes back the
    buckets it changed. The history is kept whole, so a frame is judged with the
    right neighbours however late it or they arrive.
    """

    def __init__(self, window: int):
        self.window = window
        self.cols = [f.name for f in HISTORY.fields]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.frames = handle.getMapState("frames", "bucket long", BUCKET_VALUE)
        self.buckets = handle.getMapState("buckets", "day long", "ids array<long>")
        self.days = handle.getValueState("days", "ids array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for part, new in enumerate(_in_parts(rows)):
            judged = self._judge(new[self.cols].drop_duplicates("seq"))
            if judged is not None:
                judged.insert(0, "vehicle_id", key[0])
                judged["part"] = part
                yield judged

    def _judge(self, new: pd.DataFrame) -> pd.DataFrame | None:
        days = list(self.days.get()[0]) if self.days.exists() else []
        listed: dict[int, list[int]] = {}
        loaded: dict[int, pd.DataFrame] = {}

        def buckets_of(day: int) -> list[int]:
            if day not in listed:
                listed[day] = list(self.buckets.getValue((day,))[0]) if day in known_days else []
            return listed[day]

        def load(bucket: int) -> pd.DataFrame:
            if bucket not in loaded:
                loaded[bucket] = pd.DataFrame({c: list(v) for c, v in zip(self.cols, self.frames.getValue((bucket,)))})
            return loaded[bucket]

        def beside(bucket: int, ahead: bool) -> Iterator[int]:
            """Non-empty buckets after (or before) this one, nearest first."""
            day = bucket * BUCKET_MS // DAY_MS
            for d in days[bisect_left(days, day) :] if ahead else reversed(days[: bisect_right(days, day)]):
                ids = buckets_of(d)
                yield from ids[bisect_right(ids, bucket) :] if ahead else reversed(ids[: bisect_left(ids, bucket)])

        known_days, need = set(days), self.window - 1
        touched = sorted({int(b) for b in new["timestamp_ms"] // BUCKET_MS})
        for bucket in touched:
            if bucket in buckets_of(bucket * BUCKET_MS // DAY_MS):
                load(bucket)
            for ahead in (False, True):
                got = 0
                for other in beside(bucket, ahead):
                    got += len(load(other))
                    if got >= need:
                        break
        old = pd.concat(loaded.values(), ignore_index=True) if loaded else new.iloc[:0]
        new = new[~new["seq"].isin(old["seq"])]
        if new.empty:
            return None
        merged = pd.concat([old, new], ignore_index=True) if len(old) else new
        merged = merged.sort_values(["timestamp_ms", "seq"], kind="mergesort").reset_index(drop=True)
        is_new = merged["seq"].isin(new["seq"]).to_numpy()
        joined = np.convolve(is_new.astype(int), np.ones(self.window, dtype=int))[: len(merged)] > 0
        speed = pd.to_numeric(merged["vehicle_speed_kmh"], errors="coerce").to_numpy(dtype="float64")
        # A judged row lacks loaded predecessors only where the vehicle's history itself starts.
        drop = speed[np.maximum(np.arange(len(merged)) - need, 0)] - speed
        self._store(merged, {int(b) for b in new["timestamp_ms"] // BUCKET_MS}, days, buckets_of)
        judged = merged[joined].copy()
        judged["speed_drop"] = drop[joined]
        return judged

    def _store(self, merged: pd.DataFrame, changed: set[int], days: list[int], buckets_of) -> None:
        bucket = merged["timestamp_ms"] // BUCKET_MS
        for b, rows in merged[bucket.isin(changed)].groupby(bucket):
            self.frames.updateValue((int(b),), tuple(rows[c].tolist() for c in self.cols))
        by_day: dict[int, set[int]] = {}
        for b in changed:
            by_day.setdefault(b * BUCKET_MS // DAY_MS, set()).add(b)
        for day, ids in by_day.items():
            if not ids <= set(buckets_of(day)):
                self.buckets.updateValue((day,), (sorted(ids | set(buckets_of(day))),))
        if not by_day.keys() <= set(days):
            self.days.update((sorted(by_day.keys() | set(days)),))

    def close(self) -> None:
        pass


def judged_frames(frames: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Stream of (re)judged frames with trigger_type / rule_hit (null when the frame does not fire)."""
    feats = (
        frame_features(frames, th)
        .withColumnRenamed("_mc", "mc")
        .withColumnRenamed("_uc", "uc")
        .select("vehicle_id", *[f.name for f in HISTORY.fields])
    )
    judged = feats.groupBy("vehicle_id").transformWithStateInPandas(FrameHistory(th.speed_drop_rows), JUDGED, "Append", "None")
    judged = judged.withColumn("speed_drop", nan_to_null(F.col("speed_drop"))).withColumnRenamed("mc", "_mc").withColumnRenamed("uc", "_uc")
    return with_triggers(judged, th).select("vehicle_id", "seq", "timestamp_ms", "part", "trigger_type", "rule_hit")


def trigger_stream(
    spark: SparkSession,
    source_root: str,
    out: str,
    checkpoint: str,
    th: Thresholds = DEFAULT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Run the funnel on the frame stream; judgements are appended per batch to ``<out>/judgements``."""
    frames = stream_table(spark, source_root, "frames", FRAMES, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, f"{out}/judgements", batch_id)

    writer = judged_frames(frames, th).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return run_to_completion(writer, available_now)


def current_events(spark: SparkSession, out: str) -> DataFrame:
    """Firing frames by their latest judgement."""
    latest = read_latest(spark, f"{out}/judgements", ["vehicle_id", "seq"], ["batch_id", "part"])
    return latest.filter(F.col("trigger_type").isNotNull())
