"""Matching readings in time: fused camera samples and driving demonstrations against direct Python versions."""

import random

from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.operators import fusion
from fleetlake.operators.alignment import OTHER_SENSORS
from fleetlake.sources.schemas import SENSOR_SAMPLES
from fleetlake.sources.tables import Tables
from helpers import T0, frame, frames_df


def _reading(rng, number, vehicle):
    """A made-up reading at one of few times around an hour's border, so that there are many ties."""
    sensor = rng.choice(["camera_front_long", *OTHER_SENSORS])
    row = {
        "sample_id": number,
        "vehicle_id": vehicle,
        "sensor": sensor,
        "timestamp_ms": T0 + 3_600_000 + rng.randrange(-40, 40) * 10,
        "payload": rng.choice([b"x", b"x", b"x", b"x", b"x", b"", None]),
        "payload_bytes": 1,
        "gps_rtk": {"lat": rng.choice([1.5, 1.5, None]), "lon": 2.0, "alt": 0.0, "heading": 0.0, "fix": rng.choice([4, 4, 4, 0, None])} if sensor == "gps_rtk" else None,
        "imu_data": {"roll": 0.1} if sensor == "imu" and rng.random() < 0.9 else None,
    }
    return {f.name: row[f.name] for f in SENSOR_SAMPLES.fields}


def _tables(spark, seed):
    rng = random.Random(seed)
    readings = [_reading(rng, i, rng.choice(["VEH_A", "VEH_B"])) for i in range(300)]
    frames = [
        frame(i, T0 + 3_600_000 + rng.randrange(-40, 40) * 10, rng.choice(["VEH_A", "VEH_B"]), takeover_request=rng.choice([True, False, None]), vehicle_speed_kmh=rng.choice([float("nan"), 30.0, None]))
        for i in range(60)
    ]
    frames += frames[:20]
    return readings, frames, spark.createDataFrame([tuple(r.values()) for r in readings], SENSOR_SAMPLES), frames_df(spark, frames)


def _nearest(candidates, ts, tolerance=50):
    near = [(abs(t - ts), t, i) for t, i in candidates if abs(t - ts) <= tolerance]
    return min(near)[2] if near else None


def _frame_fields(frames, names):
    from fleetlake.sources.schemas import FRAMES

    at = [f.name for f in FRAMES.fields]
    return {r[at.index("seq")]: {n: r[at.index(n)] for n in names} for r in frames}


def test_fused_frames_equal_a_direct_version(spark):
    for seed in range(3):
        readings, frames, samples, frames_table = _tables(spark, seed)
        by_seq = _frame_fields(frames, ["vehicle_id", "timestamp_ms", "vehicle_speed_kmh"])
        by_id = {r["sample_id"]: r for r in readings}
        want = {}
        for cam in (r for r in readings if r["sensor"] == "camera_front_long"):
            ts, vehicle = cam["timestamp_ms"], cam["vehicle_id"]
            taken = {s: _nearest([(r["timestamp_ms"], r["sample_id"]) for r in readings if r["sensor"] == s and r["vehicle_id"] == vehicle], ts) for s in OTHER_SENSORS}
            seq = _nearest([(f["timestamp_ms"], s) for s, f in by_seq.items() if f["vehicle_id"] == vehicle], ts)
            reason = None
            if seq is None or None in taken.values():
                reason = "unsynced"
            elif (
                not all(by_id[i]["payload"] for i in (cam["sample_id"], taken["lidar_front"], taken["radar_front"]))
                or by_id[taken["imu"]]["imu_data"] is None
                or not (by_id[taken["gps_rtk"]]["gps_rtk"]["fix"] or 0) > 0
            ):
                reason = "sensor_fault"
            want[cam["sample_id"]] = (seq, *[taken[s] for s in OTHER_SENSORS], reason)
        got = fusion.fuse_frames(samples, frames_table).collect()
        ids = [f"{n}_sample_id" for n in ("lidar", "radar", "gps", "imu")]
        assert {"unsynced", "sensor_fault", None} == {w[-1] for w in want.values()}
        assert len(got) == len(want)
        order = [dict(lidar_front="lidar", radar_front="radar", gps_rtk="gps", imu="imu")[s] + "_sample_id" for s in OTHER_SENSORS]
        assert sorted(order) == sorted(ids)
        assert {r["sample_id"]: (r["seq"], *[r[c] for c in order], r["reason"]) for r in got} == want


def test_demonstrations_equal_a_direct_version(spark):
    """Takeovers of 300 ms that overlap one another, with ties, gaps and repeated frames."""
    for seed in range(3):
        readings, frames, samples, frames_table = _tables(spark, seed)
        by_seq = _frame_fields(frames, ["vehicle_id", "timestamp_ms", "takeover_request", "vehicle_speed_kmh"])
        want = set()
        for r in readings:
            gps = r["gps_rtk"]
            if not gps or not (gps["fix"] or 0) > 0 or gps["lat"] is None:
                continue
            own = {s: f for s, f in by_seq.items() if f["vehicle_id"] == r["vehicle_id"]}
            seq = _nearest([(f["timestamp_ms"], s) for s, f in own.items()], r["timestamp_ms"], 10)
            speed = own[seq]["vehicle_speed_kmh"] if seq is not None else None
            for s, f in own.items():
                offset = r["timestamp_ms"] - f["timestamp_ms"]
                if f["takeover_request"] and 0 <= offset <= 300:
                    want.add((s, r["sample_id"], offset, 30.0 if speed == 30.0 else None))
        got = fusion.takeover_demonstrations(frames_table, samples, length_ms=300, tolerance_ms=10).collect()
        assert len(got) == len(want) > 20
        assert {(r["takeover_seq"], r["sample_id"], r["offset_ms"], r["vehicle_speed_kmh"]) for r in got} == want


def test_kept_and_rejected_readings_are_all_camera_readings(spark, sf, tmp_path):
    kept = jobs.build_fused_frames(spark, sf, str(tmp_path)).select("sample_id")
    rejected = spark.read.parquet(str(tmp_path / "rejected_readings")).select("sample_id")
    cameras = spark.read.parquet(f"{sf}/sensor_samples.parquet").filter("sensor = 'camera_front_long'").select("sample_id")
    assert kept.count() + rejected.count() == cameras.count()
    assert kept.unionByName(rejected).exceptAll(cameras).count() == 0


def test_empty_tables_give_no_rows(spark):
    samples, frames = spark.createDataFrame([], SENSOR_SAMPLES), frames_df(spark, [])
    assert fusion.fuse_frames(samples, frames).count() == 0
    assert fusion.takeover_demonstrations(frames, samples).filter(F.lit(True)).count() == 0


def test_points_are_spread_over_all_shuffle_partitions(spark, sf):
    """Partitions joined by their compressed size would need gigabytes for one task's sort."""
    t = Tables(spark, sf)
    tasks = fusion.fuse_frames(t.sensor_samples, t.frames).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
