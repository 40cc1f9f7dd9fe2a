"""Training-set building: augmentation plans, variants and reproducible splits.

Random draws are seeded hashes of (seed, row key, parameter), so a rerun
gives the same plans and splits. Splits rank items with ``global_rank``
(ranked within monotone buckets, shifted by bucket offsets), never with a
window over the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.ids import seeded_choice, seeded_int, seeded_uniform
from fleetlake.functions.time import parse_utc_time
from fleetlake.operators.sequence import global_rank

AUGMENTATION_METHODS = (
    "geometric_transform",
    "color_jitter",
    "noise_injection",
    "weather_simulation",
    "nerf",
    "diffusion",
    "simulation",
)
TRADITIONAL_VARIANTS = ("rotate", "scale", "brightness", "noise", "weather")
GENERATIVE_CONDITIONS = {"nerf": ("changed_viewpoint", "night", "rain"), "diffusion": ("overturned_car", "animals")}


def _method_params(seed: int, key: list[Column]) -> dict[str, Column]:
    """Parameter draws of each augmentation method for one copy."""

    def u(name: str, lo: float, hi: float) -> Column:
        return seeded_uniform(seed, key, name, lo, hi)

    def pick(name: str, options) -> Column:
        return seeded_choice(seed, key, name, options)

    return {
        "geometric_transform": F.struct(
            u("rotation", -15, 15).alias("rotation"),
            u("translate_x", -5, 5).alias("translate_x"),
            u("translate_y", -5, 5).alias("translate_y"),
            u("scale", 0.9, 1.1).alias("scale"),
        ),
        "color_jitter": F.struct(
            u("brightness", 0.8, 1.2).alias("brightness"),
            u("contrast", 0.8, 1.2).alias("contrast"),
            u("saturation", 0.8, 1.2).alias("saturation"),
        ),
        "noise_injection": F.struct(u("noise_level", 0.01, 0.1).alias("level"), pick("noise_type", ("gaussian", "speckle")).alias("type")),
        "weather_simulation": F.struct(pick("weather", ("rain", "snow", "fog")).alias("weather"), u("intensity", 0.3, 0.9).alias("intensity")),
        "nerf": F.struct(
            F.lit(10000).alias("iterations"),
            u("viewpoint", -45, 45).alias("viewpoint"),
            pick("hour_shift", (-6, -3, 3, 6)).alias("hour_shift"),
            pick("time", ("day", "night", "dawn", "dusk")).alias("time"),
        ),
        "diffusion": F.struct(
            F.lit(50).alias("steps"),
            pick("object", ("overturned_truck", "animal_group", "debris")).alias("object"),
            u("location", 0, 1).alias("location"),
        ),
        "simulation": F.struct(seeded_int(seed, key, "variants", 10, 100).alias("variants")),
    }


def plan_augmentations(originals: DataFrame, count: int = 3, seed: int = 42) -> DataFrame:
    """``count`` planned copies per original event: 1-3 methods per event, seeded parameters per copy."""
    ev = originals.select("event_id").distinct().withColumnRenamed("event_id", "original_event_id")
    if count <= 0:
        return ev.select("original_event_id", F.lit(0).alias("copy_index"), F.lit("").alias("event_id"),
                         F.array().cast("array<string>").alias("methods"), F.lit("").alias("parameters")).limit(0)
    orig = F.col("original_event_id")
    n_methods = seeded_int(seed, [orig], "n_methods", 1, 3)
    ranked = F.array_sort(
        F.array(*[F.struct(seeded_uniform(seed, [orig], f"pick:{m}").alias("r"), F.lit(m).alias("m")) for m in AUGMENTATION_METHODS])
    )
    chosen = F.array_sort(F.transform(F.slice(ranked, 1, n_methods), lambda s: s["m"]))
    copies = ev.withColumn("methods", chosen).withColumn("copy_index", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    key = [orig, F.col("copy_index")]
    params = _method_params(seed, key)
    fragments = [
        F.when(F.array_contains("methods", m), F.concat(F.lit(f'"{m}":'), F.to_json(p))) for m, p in params.items()
    ]
    parameters = F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}"))
    return copies.select(
        "original_event_id",
        F.col("copy_index").cast("int").alias("copy_index"),
        F.concat(orig, F.lit("_aug_"), F.col("copy_index").cast("string")).alias("event_id"),
        "methods",
        parameters.alias("parameters"),
    )


def expand_augmentations(originals: DataFrame, generator: str = "nerf") -> DataFrame:
    """Five traditional copies per original plus one generative copy (or a pass-through row)."""
    rows = [F.struct(F.lit(v).alias("variant"), F.array(F.lit(v)).alias("conditions")) for v in TRADITIONAL_VARIANTS]
    if generator in GENERATIVE_CONDITIONS:
        rows.append(F.struct(F.lit(generator).alias("variant"), F.array(*[F.lit(c) for c in GENERATIVE_CONDITIONS[generator]]).alias("conditions")))
    else:
        rows.append(F.struct(F.lit("none").alias("variant"), F.array().cast("array<string>").alias("conditions")))
    return originals.select(F.col("event_id").alias("original_event_id"), F.explode(F.array(*rows)).alias("_v")).select(
        "original_event_id", "_v.variant", "_v.conditions"
    )


def scenario_variants(scenarios: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` seeded simulation parameter rows per scenario."""
    if n <= 0:
        return scenarios.select("scenario_id").limit(0).select(
            "scenario_id", F.lit("").alias("variant_id"), F.lit("").alias("time_of_day"), F.lit("").alias("weather"),
            F.lit(0).alias("traffic_density"), F.lit(0).alias("lighting"))
    rows = scenarios.select("scenario_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    key = [F.col("scenario_id"), F.col("i")]
    return rows.select(
        "scenario_id",
        F.concat(F.lit("VAR_"), F.col("i").cast("string")).alias("variant_id"),
        seeded_choice(seed, key, "time_of_day", ("day", "night", "dawn", "dusk")).alias("time_of_day"),
        seeded_choice(seed, key, "weather", ("clear", "rain", "snow", "fog")).alias("weather"),
        seeded_int(seed, key, "traffic_density", 0, 100).alias("traffic_density"),
        seeded_int(seed, key, "lighting", 0, 100).alias("lighting"),
    )


def _split_by_position(ranked: DataFrame, cuts: tuple[Column, Column]) -> Column:
    pos = F.col("pos")
    return F.when(pos < cuts[0], F.lit("train")).when(pos < cuts[1], F.lit("validation")).otherwise(F.lit("test"))


def split_dataset(items: DataFrame, seed: int = 42, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Split by position in seeded-hash order: floor(train*n) train, floor(validation*n) validation, the rest test."""
    return split_dataset_ranked(items, seed, train, validation).select("event_id", "split")


def split_dataset_ranked(items: DataFrame, seed: int = 42, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """``split_dataset`` with each item's position ``pos`` in the seeded order."""
    h = F.xxhash64(F.lit(seed), F.col("event_id"))
    ranked = global_rank(items.select("event_id").withColumn("_h", h), F.shiftright(F.col("_h"), 54), ["_h", "event_id"])
    n = F.col("_n").cast("double")
    n_train = F.floor(F.lit(float(train)) * n)
    n_val = F.floor(F.lit(float(validation)) * n)
    return ranked.select("event_id", "pos", _split_by_position(ranked, (n_train, n_train + n_val)).alias("split"))


def ordered_items(items: DataFrame, events: DataFrame) -> DataFrame:
    """Items with their trigger time (latest event row), ranked by time (nulls last), then event_id."""
    t = parse_utc_time(F.col("trigger_time_utc"))
    timed = items.select("event_id").join(events.select("event_id", t.alias("_t")), "event_id", "left")
    return global_rank(timed, None, [F.col("_t").asc_nulls_last(), "event_id"])


def split_in_order(items: DataFrame, events: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    ranked = ordered_items(items, events)
    n = F.col("_n").cast("double")
    cuts = (F.floor(F.lit(float(train)) * n), F.floor(F.lit(float(train + validation)) * n))
    return ranked.select("event_id", "pos", _split_by_position(ranked, cuts).alias("split"))


def rebalance_corner_cases(split: DataFrame, hard: DataFrame) -> DataFrame:
    """Move the first half of the hard items outside test (train first, then validation, in split order) to test.

    ``split`` has event_id, split and pos; ``hard`` the hard-case event ids.
    """
    flagged = split.join(hard.select("event_id").distinct().withColumn("_hard", F.lit(True)), "event_id", "left")
    movable = flagged.filter(F.col("_hard") & (F.col("split") != "test"))
    phase = F.when(F.col("split") == "train", F.lit(0)).otherwise(F.lit(1))
    ranked = global_rank(movable.select("event_id", "split", "pos").withColumn("_phase", phase), None, ["_phase", "pos"], out="_hpos")
    moved = ranked.filter(F.col("_hpos") < F.floor(F.col("_n") / 2)).select("event_id", F.lit(True).alias("moved"))
    out = flagged.join(moved, "event_id", "left")
    return out.select(
        "event_id",
        F.when(F.col("moved"), F.lit("test")).otherwise(F.col("split")).alias("split"),
        F.coalesce("moved", F.lit(False)).alias("moved"),
        F.coalesce("_hard", F.lit(False)).alias("is_hard"),
    )


def dataset_stats(rebalanced: DataFrame) -> DataFrame:
    s = F.col("split")
    return rebalanced.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "train").alias("train"),
        F.count_if(s == "validation").alias("validation"),
        F.count_if(s == "test").alias("test"),
        F.count_if((s == "test") & F.col("is_hard")).alias("hard_in_test"),
    )


def mirror(bbox: Column, image_width: Column) -> Column:
    """The box after the image is flipped left to right."""
    return F.array(image_width - bbox[2], bbox[1], image_width - bbox[0], bbox[3])


#: Augmentation methods that come with the library: (bbox, image width) to the new bbox.
LABEL_METHODS: dict[str, Callable[[Column, Column], Column]] = {"mirror": mirror}


def augment_labels(
    detections: DataFrame, names: Sequence[str] = ("mirror",), methods: dict[str, Callable[[Column, Column], Column]] = LABEL_METHODS
) -> DataFrame:
    """Human 2D labels as each named method changes them, one row per label and method.

    ``methods`` maps names to functions that build the new box as a Column, so
    users can add their own. A name without a method is an error.
    """
    if unknown := [name for name in names if name not in methods]:
        raise KeyError(f"no augmentation method named {', '.join(unknown)}")
    whole = (F.size("bbox") == 4) & F.forall("bbox", lambda x: x.isNotNull())
    labels = detections.filter((F.col("producer_type") == "human") & (F.col("kind") == "box2d") & whole)
    changed = [
        F.struct(F.lit(name).alias("method"), methods[name](F.col("bbox"), F.col("image_width")).cast("array<double>").alias("bbox")) for name in names
    ]
    return labels.withColumn("new", F.explode(F.array(*changed))).select(
        "label_id",
        "new.method",
        "event_id",
        F.concat("event_id", F.lit("_aug_"), "new.method").alias("augmented_event_id"),
        "class_name",
        "new.bbox",
    )
