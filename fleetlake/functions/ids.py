"""Deterministic ids, object paths and seeded random draws.

Ids never use the clock or a random generator: an event id is a hash of the
vehicle, frame time and sequence number, so reruns give the same ids. Random
draws are pure functions of a seed, a row key and a parameter name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def event_id_for(vehicle_id: Column, timestamp_ms: Column, seq: Column) -> Column:
    """``evt_<yyyyMMdd_HHmmss>_<md5 hex>`` of one frame, stable across reruns."""
    stamp = F.date_format(F.timestamp_millis(timestamp_ms), "yyyyMMdd_HHmmss")
    digest = F.md5(F.concat_ws("|", vehicle_id, timestamp_ms.cast("string"), seq.cast("string")))
    return F.concat(F.lit("evt_"), stamp, F.lit("_"), digest)


def object_path(bucket: str, vehicle_id: Column, event_id: Column, event_time: Column, file_name: Column) -> Column:
    """``s3://<bucket>/yyyy/MM/dd/<vehicle>/<event id>/<file>``; the full event id keeps paths unique."""
    return F.concat_ws(
        "/",
        F.lit(f"s3://{bucket}"),
        F.date_format(event_time, "yyyy/MM/dd"),
        vehicle_id,
        event_id,
        file_name,
    )


def split_object_path(path: Column) -> tuple[Column, Column]:
    """(bucket, object key) of a path: strip ``s3://`` and split at the first ``/``; the key may be ''."""
    bare = F.regexp_replace(path, r"^s3://", "")
    slash = F.instr(bare, "/")
    bucket = F.when(slash > 0, F.substring_index(bare, "/", 1)).otherwise(bare)
    key = F.when(slash > 0, bare.substr(slash + 1, F.length(bare))).otherwise(F.lit(""))
    return bucket, key


def _hash(seed: int | Column, parts: Sequence[Column | str], name: str) -> Column:
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    return F.xxhash64(seed_col, F.lit(name), *[F.col(p) if isinstance(p, str) else p for p in parts])


def seeded_uniform(seed: int | Column, parts: Sequence[Column | str], name: str, low: float = 0.0, high: float = 1.0) -> Column:
    """A draw in [low, high) that depends only on seed, the row key parts and the parameter name."""
    unit = _hash(seed, parts, name).bitwiseAND(F.lit(_MASK53)) / F.lit(float(1 << 53))
    return F.lit(float(low)) + unit * F.lit(float(high - low))


def seeded_int(seed: int | Column, parts: Sequence[Column | str], name: str, low: int, high: int) -> Column:
    """An integer in [low, high] inclusive."""
    return F.floor(seeded_uniform(seed, parts, name, float(low), float(high + 1))).cast("int")


def seeded_choice(seed: int | Column, parts: Sequence[Column | str], name: str, options: Sequence) -> Column:
    idx = seeded_int(seed, parts, name, 0, len(options) - 1)
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx + 1)
