"""Sensor payload processing: point-cloud calibration, blur filtering and a reference detector.

Payloads are opaque binary blobs. Point clouds are read as little-endian
float32 (x, y, z) triples and images as 8-bit grayscale rasters; decoding runs
in Arrow batches with NumPy, while joins and arithmetic stay in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("sensor", T.StringType()),
        T.StructField("point_index", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

POINT_SENSORS = ("lidar_front", "radar_front")


def decode_points(samples: DataFrame, sensors: tuple[str, ...] = POINT_SENSORS) -> DataFrame:
    """One row per point of each point-cloud payload.

    If a payload ends within a point, that point's missing coordinates are null.
    """
    src = samples.filter(F.col("sensor").isin(*sensors) & F.col("payload").isNotNull()).select("sample_id", "vehicle_id", "sensor", "payload")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            given = np.array([len(p) // 4 for p in payloads], dtype="int64")
            points = -(-given // 3)
            owner = np.repeat(np.arange(len(payloads)), points)
            index = np.arange(len(owner)) - np.repeat(np.cumsum(points) - points, points)
            raw = b"".join(p[: 4 * g].ljust(12 * n, b"\0") for p, g, n in zip(payloads, given.tolist(), points.tolist()))
            xyz = np.frombuffer(raw, dtype="<f4").reshape(-1, 3).astype("float64")
            columns = [batch.column(name).take(pa.array(owner)) for name in ("sample_id", "vehicle_id", "sensor")]
            columns.append(pa.array(index, pa.int32()))
            columns += [pa.array(xyz[:, i], mask=3 * index + i >= given[owner]) for i in range(3)]
            yield pa.RecordBatch.from_arrays(columns, POINT_SCHEMA.fieldNames())

    return src.mapInArrow(decode, POINT_SCHEMA)


def rotation_from_ypr(yaw_deg: float, pitch_deg: float, roll_deg: float) -> list[float]:
    """Row-major 3x3 rotation of intrinsic yaw-pitch-roll angles."""
    y, p, r = (math.radians(a) for a in (yaw_deg, pitch_deg, roll_deg))
    cy, sy, cp, sp, cr, sr = math.cos(y), math.sin(y), math.cos(p), math.sin(p), math.cos(r), math.sin(r)
    return [
        cy * cp, cy * sp * sr - sy * cr, cy * sp * cr + sy * sr,
        sy * cp, sy * sp * sr + cy * cr, sy * sp * cr - cy * sr,
        -sp, cp * sr, cp * cr,
    ]


# Mounting pose of each sensor on the reference rig: yaw, pitch, roll (degrees), x, y, z (metres).
RIG_POSES = {
    "lidar_front": (0.0, 0.0, 0.0, 1.5, 0.0, 1.8),
    "radar_front": (0.0, 2.0, 0.0, 3.7, 0.0, 0.5),
}


def default_extrinsics(spark: SparkSession, poses: dict | None = None) -> DataFrame:
    """Extrinsics table (sensor, rotation, translation) of a rig, one row per sensor."""
    rows = [(s, rotation_from_ypr(*p[:3]), list(p[3:])) for s, p in (poses or RIG_POSES).items()]
    return spark.createDataFrame(rows, "sensor string, rotation array<double>, translation array<double>")


def calibrate_points(points: DataFrame, extrinsics: DataFrame) -> DataFrame:
    """Points in the vehicle frame: R * p + t per sensor.

    The extrinsics table has one row per sensor of the rig, so it is broadcast.
    """
    r, t = F.col("rotation"), F.col("translation")
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    joined = points.join(F.broadcast(extrinsics), "sensor")
    return joined.select(
        "sample_id",
        "vehicle_id",
        "sensor",
        "point_index",
        (r[0] * x + r[1] * y + r[2] * z + t[0]).alias("vx"),
        (r[3] * x + r[4] * y + r[5] * z + t[1]).alias("vy"),
        (r[6] * x + r[7] * y + r[8] * z + t[2]).alias("vz"),
    )


def laplacian_variance(raw: bytes, width: int | None = None) -> float:
    """Variance of the 4-neighbour Laplacian of an 8-bit grayscale raster.

    Without a width the raster is taken as nearly square. A last row that is
    not full is completed from the row above. Rasters under 3 x 3 use the 1D
    second difference.
    """
    a = np.frombuffer(raw, dtype=np.uint8).astype("float64")
    if a.size < 3:
        return 0.0
    w = width or int(math.isqrt(a.size))
    h = -(-a.size // w)
    if w >= 3 and h >= 3:
        img = np.concatenate([a, a[a.size - w : w * (h - 1)]]).reshape(h, w)
        lap = img[1:-1, :-2] + img[1:-1, 2:] + img[:-2, 1:-1] + img[2:, 1:-1] - 4 * img[1:-1, 1:-1]
    else:
        lap = a[:-2] - 2 * a[1:-1] + a[2:]
    return float(lap.var())


def sharpness(samples: DataFrame, camera: str = "camera_front_long", width: int | None = None) -> DataFrame:
    """Laplacian variance of every frame of ``camera``; null for frames without a payload."""
    src = samples.filter(F.col("sensor") == camera).select("sample_id", "vehicle_id", "timestamp_ms", "payload")
    schema = "sample_id long, vehicle_id string, timestamp_ms long, sharpness double"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame(
                {
                    "sample_id": b["sample_id"],
                    "vehicle_id": b["vehicle_id"],
                    "timestamp_ms": b["timestamp_ms"],
                    "sharpness": [None if p is None else laplacian_variance(bytes(p), width) for p in b["payload"]],
                }
            )

    return src.mapInPandas(score, schema)


def drop_blurred(samples: DataFrame, threshold: float = 100.0, camera: str = "camera_front_long", width: int | None = None) -> DataFrame:
    """Camera frames without the blurred ones, whose Laplacian variance is below ``threshold``.

    Frames without a payload can't be judged; they stay, with a null ``sharpness``.
    """
    return sharpness(samples, camera, width).filter(F.col("sharpness").isNull() | (F.col("sharpness") >= threshold))


class BrightRegionDetector:
    """A small NumPy reference model for ``run_inference``.

    It reads each payload as a nearly square 8-bit raster and reports the bounding
    box of pixels brighter than the mean plus one standard deviation, as class
    0 with a confidence from the region's contrast. Real deployments pass their
    own model factory instead.
    """

    def __call__(self, payloads: Sequence[bytes]) -> list[list[tuple]]:
        return [self.detect(raw) for raw in payloads]

    def detect(self, raw: bytes) -> list[tuple]:
        a = np.frombuffer(raw, dtype=np.uint8).astype("float64")
        if a.size < 4:
            return []
        w = int(math.isqrt(a.size))
        mask = a > a.mean() + a.std()
        if not mask.any():
            return []
        ys, xs = np.divmod(np.flatnonzero(mask), w)
        conf = float(min(1.0, (a[mask].mean() - a.mean()) / 255.0 + 0.5))
        return [(0, "person", conf, [float(xs.min()), float(ys.min()), float(xs.max() + 1), float(ys.max() + 1)])]
