"""Labels for training: the final boxes of the labelled events, objects that people overlooked, and what to label next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.functions.boxes import box_iou, ordered_box
from fleetlake.operators import annotation
from fleetlake.operators.datasets import split_dataset
from fleetlake.operators.events import latest_events
from fleetlake.operators.mining import scenario_type_of
from fleetlake.operators.sequence import global_rank
from fleetlake.operators.triggers import nan_to_null
from fleetlake.session import materialize


def _overlap(a: str, b: str) -> Column:
    """Intersection over union, 0 for boxes with missing corners."""
    return F.coalesce(nan_to_null(box_iou(F.col(a), F.col(b))), F.lit(0.0))


def find_missed_labels(detections: DataFrame, same_object: float = 0.5) -> DataFrame:
    """Model boxes that another model confirms and no human box covers, on events that people labelled.

    Boxes show the same object from an overlap of ``same_object``. Another model
    confirms a box only with the same class; a human box of any class covers it.
    """
    kept = materialize(annotation.kept_boxes(annotation.normalize_detections(detections)), "kept_boxes")
    drawn = annotation.boxes(detections).filter("producer_type = 'human'").select("event_id", F.col("box").alias("drawn"))
    box = ["label_id", "event_id", "producer", "class_id", "confidence"]
    uncovered = kept.join(drawn, "event_id").groupBy(*box, "box").agg(F.max(_overlap("box", "drawn")).alias("best_human_iou"))
    others = kept.select("event_id", "class_id", F.col("producer").alias("other"), F.col("box").alias("other_box"))
    confirmed = uncovered.filter(F.col("best_human_iou") < same_object).join(others, ["event_id", "class_id"])
    return (
        confirmed.filter((F.col("producer") != F.col("other")) & (_overlap("box", "other_box") >= same_object))
        .groupBy(*box, "best_human_iou")
        .agg(F.count_distinct("other").alias("confirming_models"))
        .select("label_id", "event_id", F.col("producer").alias("model"), "class_id", "confidence", "confirming_models", "best_human_iou")
    )


def export_training_labels(trigger_events: DataFrame, annotations: DataFrame, detections: DataFrame, model: str, seed: int = 42) -> DataFrame:
    """The final boxes of every annotated event, with class and split, cut to the image.

    Where people drew boxes, those of the first annotator by name are final. Other
    events have the boxes of ``model`` if their models are sure enough to be
    accepted without people, else none. Boxes with missing corners or without
    area inside the image are left out.
    """
    splits = split_dataset(annotation.attach_annotations(trigger_events, annotations), seed)
    whole = (F.col("kind") == "box2d") & (F.size("bbox") == 4) & ~F.exists("bbox", lambda x: x.isNull() | F.isnan(x))
    usable = detections.filter(whole)
    people = usable.filter("producer_type = 'human'")
    first = people.groupBy("event_id").agg(F.min("producer").alias("producer"))
    routed = annotation.route_annotations(annotation.pre_annotations(trigger_events, detections)).filter("route = 'auto_accept'")
    kept = annotation.suppress_overlaps(annotation.normalize_detections(detections.filter(F.col("producer") == model)))
    accepted = (
        usable.join(kept.select("label_id"), "label_id", "left_semi")
        .join(routed, "event_id", "left_semi")
        .join(first, "event_id", "left_anti")
        .withColumn("class_name", annotation.driving_class(F.col("class_id"), F.col("class_name")))
    )
    final = people.join(first, ["event_id", "producer"], "left_semi").unionByName(accepted).join(splits, "event_id")
    corners = final.withColumn("box", ordered_box(F.col("bbox")))

    def inside(corner: int, size: str) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.col("box")[corner], F.col(size).cast("double")))

    cut = {"x1": inside(0, "image_width"), "y1": inside(1, "image_height"), "x2": inside(2, "image_width"), "y2": inside(3, "image_height")}
    return corners.select("label_id", "event_id", "split", "class_name", *[c.alias(n) for n, c in cut.items()]).filter("x1 < x2 and y1 < y2")


def select_retraining_events(
    outcomes: DataFrame, trigger_events: DataFrame, detections: DataFrame, candidate: str, th: Thresholds = DEFAULT
) -> DataFrame:
    """Events without human labels of the scenario types that ``candidate`` handles badly, hardest first in each type.

    A test case counts with its latest run, and its scenario id names the type. A
    type is weak when fewer of its cases pass than a release needs.
    """
    runs = outcomes.filter(F.col("model_name") == candidate).groupBy("case_id")
    results = runs.agg(F.max_by(F.struct("scenario_id", "passed"), "run_at").alias("r")).select(
        F.regexp_extract("r.scenario_id", r"(?s)\Ascn_(.+)_[^_]*\z", 1).alias("scenario_type"), F.coalesce("r.passed", F.lit(False)).alias("passed")
    )
    rates = results.groupBy("scenario_type").agg((F.count_if("passed") / F.count(F.lit(1))).alias("pass_rate"))
    weak = rates.filter((F.col("pass_rate") < th.stress_pass) & ~F.col("scenario_type").isin("", "unknown"))
    difficulty = F.coalesce(nan_to_null(F.col("trigger_details.uncertainty_entropy")), F.lit(0.0))
    events = latest_events(trigger_events).select("event_id", scenario_type_of().alias("scenario_type"), difficulty.alias("difficulty"))
    selected = events.join(detections.filter("producer_type = 'human'"), "event_id", "left_anti").join(weak, "scenario_type")
    # Ranked over all types at once, so that a frequent type is spread over many tasks.
    ranked = global_rank(selected, None, ["scenario_type", F.desc("difficulty"), "event_id"])
    ranked = materialize(ranked, "retraining_events")
    starts = ranked.groupBy("scenario_type").agg(F.min("pos").alias("start"))
    return ranked.join(starts, "scenario_type").select(
        "event_id", "scenario_type", "pass_rate", "difficulty", (F.col("pos") - F.col("start") + 1).alias("priority")
    )
