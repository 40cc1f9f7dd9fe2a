"""Annotation: pre-annotation routing, label agreement, review status and task merges.

Box comparisons only ever pair boxes of the same event and class, and
non-maximum suppression runs as a higher-order ``aggregate`` over each small
(event, model, class) group, so everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.functions.boxes import box_iou, ordered_box
from fleetlake.operators.alignment import extract_clips, key_frames
from fleetlake.operators.events import latest_events
from fleetlake.operators.sequence import global_rank

MODEL_KINDS = ("box2d", "box3d", "segmentation")

# Detector class ids that map to driving classes; other ids below 80 keep
# their own name and ids of 80 and above are unknown.
DRIVING_CLASSES = {0: "pedestrian", 2: "car", 3: "motorcycle", 5: "bus", 7: "truck"}


def event_ids(trigger_events: DataFrame) -> DataFrame:
    return trigger_events.select("event_id").distinct()


def model_labels(detections: DataFrame) -> DataFrame:
    return detections.filter((F.col("producer_type") == "model") & F.col("kind").isin(*MODEL_KINDS))


def pre_annotations(trigger_events: DataFrame, detections: DataFrame) -> DataFrame:
    """Per event: number of model labels and their mean confidence (0.8 with none)."""
    agg = model_labels(detections).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("label_count"), F.avg("confidence").alias("_conf"), F.array_sort(F.collect_set("kind")).alias("kinds")
    )
    return event_ids(trigger_events).join(agg, "event_id", "left").select(
        "event_id",
        F.coalesce("label_count", F.lit(0)).cast("long").alias("label_count"),
        F.coalesce("_conf", F.lit(0.8)).alias("confidence"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds"),
    )


def route_of(confidence: Column, th: Thresholds = DEFAULT) -> Column:
    return (
        F.when(confidence > th.auto_accept, F.lit("auto_accept"))
        .when(confidence > th.manual_review, F.lit("manual_review"))
        .otherwise(F.lit("manual_full"))
    )


def route_annotations(pre: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return pre.withColumn("route", route_of(F.col("confidence"), th))


def auto_annotations(routed: DataFrame) -> DataFrame:
    """Accepted annotation records for confidently pre-annotated events."""
    return routed.filter((F.col("route") == "auto_accept") & (F.col("label_count") > 0)).select(
        F.concat(F.lit("ann_auto_"), F.col("event_id")).alias("annotation_id"),
        "event_id",
        F.array_join("kinds", ",").alias("annotation_type"),
        "confidence",
        F.lit("accepted").alias("review_status"),
    )


def boxes(detections: DataFrame) -> DataFrame:
    """2D boxes with four coordinates, corners reordered."""
    return detections.filter(
        (F.col("kind") == "box2d") & F.col("bbox").isNotNull() & (F.size("bbox") == 4)
    ).withColumn("box", ordered_box(F.col("bbox")))


def mean_best_iou(a: DataFrame, b: DataFrame, among: bool = False) -> DataFrame:
    """Agreement of every (event, side-a key ``ka``, side-b key ``kb``) pair with boxes on both sides.

    Inputs hold event_id, the side key, label_id, class_id and box. For each box
    of either side: its best same-class IoU on the other side (0 if none); the
    result is the mean over all boxes of both sides, so swapping sides keeps it.
    With ``among``, both sides hold the same producers, and each pair of
    different ones is compared once, the smaller key on side a.
    """
    ka = a.select("event_id", "ka").distinct()
    kb = b.select("event_id", "kb").distinct()
    pairs = ka.join(kb, "event_id")
    if among:
        pairs = pairs.filter("ka < kb")

    def best(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
        mine = side.select("event_id", key, "label_id", "class_id", "box").join(pairs, ["event_id", key])
        theirs = other.select("event_id", other_key, "class_id", F.col("box").alias("_obox"))
        scored = mine.join(theirs, ["event_id", other_key, "class_id"], "left").withColumn(
            "_iou", F.when(F.col("_obox").isNotNull(), box_iou(F.col("box"), F.col("_obox"))).otherwise(F.lit(0.0))
        )
        return scored.groupBy("event_id", "ka", "kb", "label_id").agg(F.max("_iou").alias("_best"))

    both = best(a, "ka", b, "kb").unionByName(best(b, "kb", a, "ka"))
    return both.groupBy("event_id", "ka", "kb").agg(F.avg("_best").alias("iou"))


def label_iou(detections: DataFrame) -> DataFrame:
    """Agreement between each model producer and each human producer on every event where both drew boxes."""
    bx = boxes(detections)
    m = bx.filter(F.col("producer_type") == "model").withColumn("ka", F.col("producer"))
    h = bx.filter(F.col("producer_type") == "human").withColumn("kb", F.col("producer"))
    return mean_best_iou(m, h).select("event_id", F.col("ka").alias("model"), F.col("kb").alias("annotator"), "iou")


def status_of(iou: Column) -> Column:
    return F.when(iou < 0.5, F.lit("needs_revision")).when(iou < 0.7, F.lit("accepted_with_review")).otherwise(F.lit("accepted"))


def quality_status(detections: DataFrame) -> DataFrame:
    return label_iou(detections).withColumn("status", status_of(F.col("iou")))


def annotate_events(trigger_events: DataFrame, detections: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Route each event, accept confident ones and review the rest against human boxes.

    Events with model labels but no human boxes stay 'pending'; their manual
    tasks are listed by ``pending_tasks``.
    """
    routed = route_annotations(pre_annotations(trigger_events, detections), th)
    bx = boxes(detections)
    model_side = bx.filter(F.col("producer_type") == "model").withColumn("ka", F.lit("model"))
    human_side = bx.filter(F.col("producer_type") == "human").withColumn("kb", F.col("producer"))
    humans = human_side.select("event_id", "kb").distinct()
    # Events whose model labels include no 2D box still get a score of 0 per human box.
    scored = mean_best_iou(model_side, human_side).select("event_id", "kb", "iou")
    per_human = humans.join(scored, ["event_id", "kb"], "left").select("event_id", F.coalesce("iou", F.lit(0.0)).alias("iou"))
    mean_iou = per_human.groupBy("event_id").agg(F.avg("iou").alias("mean_iou"))
    out = routed.join(mean_iou, "event_id", "left")
    status = (
        F.when((F.col("route") == "auto_accept") & (F.col("label_count") > 0), F.lit("accepted"))
        .when(F.col("label_count") == 0, F.lit("needs_revision"))
        .when(F.col("mean_iou").isNull(), F.lit("pending"))
        .otherwise(status_of(F.col("mean_iou")))
    )
    return out.select(
        "event_id",
        "confidence",
        "route",
        status.alias("status"),
        F.when((F.col("route") == "auto_accept") & (F.col("label_count") > 0), F.concat(F.lit("ann_auto_"), F.col("event_id"))).alias(
            "annotation_id"
        ),
    )


def pending_tasks(annotated: DataFrame) -> DataFrame:
    return annotated.filter(F.col("status") == "pending").select("event_id", "route", "confidence")


def annotator_pool(annotations: DataFrame, prefix: str = "ANN_") -> DataFrame:
    """Distinct human annotators as ``assigned_to``, with their position ``pos`` in id order."""
    humans = annotations.filter(F.col("annotator_id").startswith(prefix)).select(F.col("annotator_id").alias("assigned_to")).distinct()
    return global_rank(humans, None, ["assigned_to"]).select("assigned_to", F.col("pos").cast("long").alias("pos"))


def assign_annotators(annotations: DataFrame) -> DataFrame:
    """Round robin of pending tasks over the pool by ten-second slots of the task time; null if there is no pool."""
    pool = annotator_pool(annotations)
    slot = F.floor(F.unix_seconds(F.col("created_at")) / 10)
    pending = annotations.filter(F.col("review_status") == "pending").select(
        "annotation_id", "event_id", F.pmod(slot, F.lit(max(pool.count(), 1))).cast("long").alias("pos")
    )
    return pending.join(pool, "pos", "left").select("annotation_id", "event_id", "assigned_to")


def driving_class(class_id: Column, class_name: Column) -> Column:
    expr = F.when(class_id >= 80, F.lit("unknown")).otherwise(class_name)
    for cid, name in sorted(DRIVING_CLASSES.items(), reverse=True):
        expr = F.when(class_id == cid, F.lit(name)).otherwise(expr)
    return expr


def normalize_detections(detections: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return detections.filter(
        (F.col("producer_type") == "model") & (F.col("kind") == "box2d") & (F.col("confidence") > th.detection_floor)
    ).select(
        "label_id", "event_id", "producer", "class_id", driving_class(F.col("class_id"), F.col("class_name")).alias("ad_class"), "confidence", "bbox"
    )


def suppress_overlaps(normalized: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    return kept_boxes(normalized, th).drop("box")


def kept_boxes(normalized: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """Greedy non-maximum suppression per (event, model, class), best confidence first."""
    cands = normalized.filter(F.col("bbox").isNotNull() & (F.size("bbox") == 4)).withColumn("box", ordered_box(F.col("bbox")))
    grouped = cands.groupBy("event_id", "producer", "class_id").agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("confidence")).alias("neg_conf"), F.col("label_id"), F.col("confidence"), F.col("box")))
        ).alias("_c")
    )
    empty = F.array().cast("array<struct<neg_conf:double,label_id:bigint,confidence:double,box:array<double>>>")
    kept = F.aggregate(
        F.col("_c"),
        empty,
        lambda acc, c: F.when(
            F.exists(acc, lambda k: box_iou(k["box"], c["box"]) > th.nms_iou), acc
        ).otherwise(F.concat(acc, F.array(c))),
    )
    return grouped.select("event_id", "producer", "class_id", F.explode(kept).alias("_k")).select(
        F.col("_k.label_id").alias("label_id"), "event_id", "producer", "class_id", F.col("_k.confidence").alias("confidence"), F.col("_k.box").alias("box")
    )


def annotation_stats(annotations: DataFrame) -> DataFrame:
    """One row: total, status histogram, mean confidence, automatic acceptances and models used."""
    is_model = F.col("annotator_id").startswith("model:")
    per_status = annotations.groupBy("review_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("confidence").alias("conf_sum"),
        F.count("confidence").alias("conf_n"),
        F.count_if(is_model & (F.col("review_status") == "accepted")).alias("auto"),
        F.collect_set(F.when(is_model, F.col("annotator_id"))).alias("models"),
    )
    return per_status.agg(
        F.sum("n").cast("long").alias("total"),
        F.map_from_entries(F.collect_list(F.when(F.col("review_status").isNotNull(), F.struct("review_status", "n")))).alias(
            "status_histogram"
        ),
        (F.sum("conf_sum") / F.sum("conf_n")).alias("mean_confidence"),
        F.sum("auto").cast("long").alias("auto_accepted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("models")))).alias("models_used"),
    )


def annotator_kappa(annotations: DataFrame) -> DataFrame:
    """Cohen's kappa of scene labels for every annotator pair sharing events."""
    items = (
        annotations.filter(F.col("scene_class").isNotNull())
        .groupBy("annotator_id", "event_id")
        .agg(F.max_by("scene_class", F.struct("created_at", "annotation_id")).alias("label"))
    )
    a = items.select(F.col("annotator_id").alias("annotator_a"), "event_id", F.col("label").alias("la"))
    b = items.select(F.col("annotator_id").alias("annotator_b"), "event_id", F.col("label").alias("lb"))
    shared = a.join(b, "event_id").filter(F.col("annotator_a") < F.col("annotator_b"))
    obs = shared.groupBy("annotator_a", "annotator_b").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(F.col("la") == F.col("lb")).alias("_eq")
    )
    marg = (
        shared.select(
            "annotator_a",
            "annotator_b",
            F.explode(F.array(F.struct(F.col("la").alias("label"), F.lit(1).alias("sa"), F.lit(0).alias("sb")),
                              F.struct(F.col("lb").alias("label"), F.lit(0).alias("sa"), F.lit(1).alias("sb")))).alias("_m"),
        )
        .groupBy("annotator_a", "annotator_b", F.col("_m.label").alias("label"))
        .agg(F.sum("_m.sa").alias("ca"), F.sum("_m.sb").alias("cb"))
        .groupBy("annotator_a", "annotator_b")
        .agg(F.sum(F.col("ca") * F.col("cb")).alias("_cross"))
    )
    out = obs.join(marg, ["annotator_a", "annotator_b"])
    n = F.col("n_items").cast("double")
    expected = F.col("_cross") / (n * n)
    observed = F.col("_eq") / n
    return out.select(
        "annotator_a",
        "annotator_b",
        "n_items",
        observed.alias("observed"),
        expected.alias("expected"),
        F.when(expected != 1.0, (observed - expected) / (1 - expected)).alias("kappa"),
    )


def audit_annotators(detections: DataFrame, annotations: DataFrame) -> DataFrame:
    """How well each human annotator's boxes and scene labels agree with those of the others.

    Annotators without a common event with another one have no row. A mean over
    nothing is null, and so is the status of an annotator without compared boxes.
    """
    drawn = boxes(detections).filter(F.col("producer_type") == "human")
    overlap = mean_best_iou(drawn.withColumn("ka", F.col("producer")), drawn.withColumn("kb", F.col("producer")), among=True)
    kappa = annotator_kappa(annotations.filter(~F.col("annotator_id").startswith("model:"))).filter(F.col("kappa").isNotNull())
    scores = overlap.select(F.explode(F.array("ka", "kb")).alias("annotator"), "iou").unionByName(
        kappa.select(F.explode(F.array("annotator_a", "annotator_b")).alias("annotator"), "kappa"), allowMissingColumns=True
    )
    return scores.groupBy("annotator").agg(
        F.count("iou").alias("box_pairs"),
        F.avg("iou").alias("mean_iou"),
        F.count("kappa").alias("scene_pairs"),
        F.avg("kappa").alias("mean_kappa"),
        F.when(F.avg("iou").isNotNull(), status_of(F.avg("iou"))).alias("status"),
    )


def request_annotations(trigger_events: DataFrame, frames: DataFrame, detections: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """A request for each event that people must label, with the key frames of its clip in order of time.

    Only those events' clips are cut. An event without clip frames has an empty list.
    """
    routed = route_annotations(pre_annotations(trigger_events, detections), th).filter("route <> 'auto_accept'").select("event_id", "confidence", "route")
    events = latest_events(trigger_events).join(routed, "event_id")
    chosen = key_frames(extract_clips(events, frames))
    keys = chosen.groupBy("event_id").agg(F.array_sort(F.collect_list(F.struct("offset_ms", "seq")))["seq"].alias("key_frames"))
    return events.join(keys, "event_id", "left").select(
        "event_id", "vehicle_id", "confidence", "route", F.coalesce("key_frames", F.array().cast("array<long>")).alias("key_frames")
    )


def attach_annotations(trigger_events: DataFrame, annotations: DataFrame) -> DataFrame:
    """Each annotated event with its latest annotation (larger annotation_id on a tie)."""
    last = annotations.groupBy("event_id").agg(
        F.max_by(F.struct("annotation_id", "annotator_id", "annotation_type", "review_status"), F.struct("created_at", "annotation_id")).alias("_a")
    )
    return last.join(event_ids(trigger_events), "event_id", "left_semi").select("event_id", "_a.*")


def merge_human_labels(annotations: DataFrame) -> DataFrame:
    """Per (event, annotation type): the latest human row if any, else the latest model row."""
    human = ~F.col("annotator_id").startswith("model:")
    picked = annotations.groupBy("event_id", "annotation_type").agg(
        F.max_by(F.struct("annotation_id", human.alias("human_verified"), "confidence", "review_status"), F.struct(human, "created_at", "annotation_id")).alias("_r")
    )
    return picked.select("event_id", "annotation_type", "_r.annotation_id", "_r.human_verified", "_r.confidence", "_r.review_status")


def tasks_without_human(merged: DataFrame) -> DataFrame:
    return merged.filter(~F.col("human_verified")).select("event_id", "annotation_type", "annotation_id")


#: What a model finds in one image: parallel lists, with the four corners of all boxes in one list.
FOUND = T.StructType(
    [
        T.StructField("class_id", T.ArrayType(T.IntegerType())),
        T.StructField("class_name", T.ArrayType(T.StringType())),
        T.StructField("confidence", T.ArrayType(T.DoubleType())),
        T.StructField("corners", T.ArrayType(T.DoubleType())),
    ]
)


def run_inference(
    samples: DataFrame,
    make_model: Callable[[], Callable[[Sequence[bytes]], Sequence[list[tuple]]]],
    producer: str,
    camera: str = "camera_front_long",
    batch_size: int = 64,
) -> DataFrame:
    """Apply a perception model to batches of camera payloads.

    ``make_model`` loads the model, once per Python worker. The model takes up to
    ``batch_size`` image payloads (empty where there is none) and returns for each a
    list of detections ``(class_id, class_name, confidence, [x1, y1, x2, y2])``.
    The output has the columns that ``normalize_detections`` and
    ``suppress_overlaps`` read (with producer_type 'model' and kind 'box2d').
    """

    def load() -> Callable[[np.ndarray], list[dict]]:
        model = make_model()

        def predict(payloads: np.ndarray) -> list[dict]:
            rows = []
            for found in model([bytes(p) for p in payloads]):
                ids, names, confidences, boxes = zip(*found) if found else ((), (), (), ())
                rows.append(
                    {
                        "class_id": np.array(ids, np.int32),
                        "class_name": np.array(names, object),
                        "confidence": np.array(confidences, float),
                        "corners": np.array(boxes, float).ravel(),
                    }
                )
            return rows

        return predict

    infer = predict_batch_udf(load, return_type=FOUND, batch_size=batch_size)
    frames = samples.filter(F.col("sensor") == camera).select("sample_id", "vehicle_id", infer(F.coalesce("payload", F.lit(b""))).alias("found"))
    each = frames.select("sample_id", "vehicle_id", "found", F.posexplode("found.class_id").alias("i", "class_id"))
    return each.select(
        "sample_id",
        "vehicle_id",
        F.lit(producer).alias("producer"),
        "class_id",
        F.col("found.class_name")[F.col("i")].alias("class_name"),
        F.col("found.confidence")[F.col("i")].alias("confidence"),
        F.slice("found.corners", F.col("i") * 4 + 1, 4).alias("bbox"),
        F.lit("model").alias("producer_type"),
        F.lit("box2d").alias("kind"),
    )
