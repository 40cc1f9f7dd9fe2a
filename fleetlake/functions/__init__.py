"""Column-level helpers: time parsing, ids, seeded draws, geometry and array math.

All of them build JVM-side expressions, so they stay inside whole-stage codegen.
"""

from fleetlake.functions.arrays import predictive_entropy
from fleetlake.functions.geo import enu_from_wgs84, haversine_m, usable_position
from fleetlake.functions.ids import event_id_for, object_path, seeded_choice, seeded_int, seeded_uniform, split_object_path
from fleetlake.functions.time import epoch_ms, parse_utc_time

__all__ = [
    "enu_from_wgs84",
    "epoch_ms",
    "event_id_for",
    "haversine_m",
    "object_path",
    "parse_utc_time",
    "predictive_entropy",
    "seeded_choice",
    "seeded_int",
    "seeded_uniform",
    "split_object_path",
    "usable_position",
]
