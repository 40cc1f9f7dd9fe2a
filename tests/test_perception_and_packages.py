"""Sensor payloads are read to the last byte; packaged events and flat events agree with the trigger funnel."""

import struct
import time

import numpy as np
import pytest
from helpers import T0, frame, frames_df
from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.operators import perception
from fleetlake.operators.annotation import run_inference
from fleetlake.operators.records import flat_events
from fleetlake.plans import pipelines
from fleetlake.plans.uploads import upload_events

SAMPLE = "sample_id long, vehicle_id string, sensor string, timestamp_ms long, payload binary"


def samples(spark, sensor, payloads):
    return spark.createDataFrame([(i, "VEH_T1", sensor, T0 + i, p) for i, p in enumerate(payloads)], SAMPLE)


def test_points_are_decoded_and_moved_into_the_vehicle_frame(spark):
    whole, cut = struct.pack("<6f", 1, 2, 3, 4, 5, 6), struct.pack("<4f", 7, 8, 9, 10)
    points = perception.decode_points(samples(spark, "lidar_front", [whole, cut, b"", None]))
    got = {(r.sample_id, r.point_index): (r.x, r.y, r.z) for r in points.collect()}
    assert got == {(0, 0): (1, 2, 3), (0, 1): (4, 5, 6), (1, 0): (7, 8, 9), (1, 1): (10, None, None)}
    quarter_turn = perception.default_extrinsics(spark, {"lidar_front": (90.0, 0.0, 0.0, 1.0, 0.0, 2.0)})
    moved = perception.calibrate_points(points, quarter_turn).filter("sample_id = 0 and point_index = 0").first()
    assert (moved.vx, moved.vy, moved.vz) == pytest.approx((-1, 1, 5))


def test_blurred_frames_go_and_frames_without_payload_stay(spark):
    sharp, flat = bytes([0, 255] * 10), bytes([100] * 23)
    kept = perception.drop_blurred(samples(spark, "camera_front_long", [sharp, flat, None])).collect()
    assert {r.sample_id: r.sharpness is None for r in kept} == {0: False, 2: True}


def test_the_last_bytes_of_an_image_count():
    image = np.full(22, 10, np.uint8)
    assert perception.laplacian_variance(image.tobytes()) == 0
    image[-1] = 250
    assert perception.laplacian_variance(image.tobytes()) > 0


def test_a_bright_spot_in_the_last_bytes_is_detected(spark):
    frames = samples(spark, "camera_front_long", [bytes([10] * 21 + [250]), None])
    found = run_inference(frames, perception.BrightRegionDetector, "test").collect()
    assert [(r.sample_id, r.bbox) for r in found] == [(0, [1.0, 5.0, 2.0, 6.0])]


def test_a_model_is_loaded_once_and_gets_batches(spark, tmp_path):
    def load():
        (tmp_path / f"loaded-{time.time_ns()}").touch()

        def model(payloads):
            assert len(payloads) <= 4
            return [[(i, f"size {len(p)}", 0.5, [i, 0, len(p), 1]) for i in range(len(p) % 3)] for p in payloads]

        return model

    payloads = [bytes(n) for n in range(10)] + [None]
    found = run_inference(samples(spark, "camera_front_long", payloads).coalesce(1), load, "made-up", batch_size=4)
    got = sorted((r.sample_id, r.class_id, r.class_name, r.confidence, r.bbox) for r in found.collect())
    assert got == [(n, i, f"size {n}", 0.5, [i, 0, n, 1]) for n in range(10) for i in range(n % 3)]
    assert len(list(tmp_path.iterdir())) == 1


def test_packaged_events_match_the_funnel(spark, sf):
    funnel = jobs.trigger_funnel(spark, sf).select("vehicle_id", "seq")
    packaged = jobs.package_events(spark, sf)
    assert packaged.join(funnel, ["vehicle_id", "seq"]).count() == packaged.count() == funnel.count()
    assert packaged.filter(F.size("file_manifest") < 2).count() == packaged.filter("location is null").count() == 0


def test_flat_events_list_every_rule_but_no_takeover(spark):
    braking = frame(1, T0, longitudinal_accel_mps2=-9.0, lateral_accel_mps2=9.0, takeover_request=True)
    taken_over = frame(2, T0, vehicle="VEH_T2", takeover_request=True)
    calm = frame(3, T0, vehicle="VEH_T3")
    found = flat_events(frames_df(spark, [braking, taken_over, calm])).collect()
    assert [(r.seq, r.trigger_type, r.reason) for r in found] == [(1, "rule_based", "EMERGENCY_BRAKE, SHARP_TURN")]


def test_mined_scenarios_name_landed_events(spark, sf):
    mined = jobs.mine_scenarios(spark, sf)
    events = spark.read.parquet(f"{sf}/trigger_events.parquet")
    assert mined.count() > 0
    assert mined.join(events, "event_id", "left_anti").count() == 0


def test_the_whole_loop_runs(spark, sf):
    assert pipelines.run_loop(spark, sf).count() > 0


def test_an_upload_counts_only_what_the_stores_hold(spark, sf, tmp_path):
    events = spark.read.parquet(f"{sf}/trigger_events.parquet")
    status = upload_events(events, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "event_index"))
    assert stored.count() == status.filter("indexed").count()
    assert spark.read.parquet(str(tmp_path / "messages")).count() == status.filter("published").count()
    assert spark.read.parquet(str(tmp_path / "signals")).count() == status.filter("signals_stored").count()
