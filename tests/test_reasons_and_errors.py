"""Reason texts and model errors against direct versions, and new label methods."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.operators import datasets, evaluation


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_firing_frame_has_a_reason_for_each_code(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    reasons = {r["seq"]: r for r in jobs.trigger_reasons(spark, root).collect()}
    fired = jobs.trigger_funnel(spark, root).collect()
    assert len(reasons) == len(fired) > 0
    frames = {r["seq"]: r for r in spark.read.parquet(f"{root}/frames.parquet").collect()}
    for f in fired:
        got, frame = reasons[f["seq"]], frames[f["seq"]]
        if "SHADOW_MISMATCH" not in f["rule_hit"]:
            assert [part.split(":")[0] for part in got["reason"].split(" | ")] == f["rule_hit"].split(", ")
        if f["rule_hit"] == "AEB_PRECURSORY":
            assert got["reason"] == f"AEB_PRECURSORY: brake={frame['brake_pedal_pos_pct']!r}%"
        if f["rule_hit"] == "LOW_CONFIDENCE":
            assert got["reason"] == f"LOW_CONFIDENCE: max_conf={frame['max_confidence']:.3f}"


def _box(label, event, producer, kind, box, confidence=0.9, cls=2):
    return (label, event, producer, kind, "box2d", cls, "car", confidence, box, 100.0)


LABELS = "label_id long, event_id string, producer string, producer_type string, kind string, class_id int, class_name string, confidence double, bbox array<double>, image_width double"


def test_model_errors_count_misses_and_false_boxes(spark):
    rows = [
        _box(1, "e1", "h", "human", [0.0, 0.0, 10.0, 10.0]),
        _box(2, "e1", "h", "human", [50.0, 50.0, 60.0, 60.0]),
        _box(3, "e2", "h", "human", [0.0, 0.0, 10.0, 10.0]),
        _box(4, "e1", "m1", "model", [0.0, 0.0, 10.0, 10.0]),
        _box(5, "e1", "m1", "model", [0.0, 0.0, 10.0, 9.0], 0.8),
        _box(6, "e2", "m1", "model", [0.0, 0.0, 10.0, 10.0]),
        _box(7, "e3", "m2", "model", [0.0, 0.0, 10.0, 10.0]),
        _box(8, "e1", "m1", "model", [0.0, None, 10.0, 10.0]),
    ]
    df = spark.createDataFrame(rows, LABELS)
    got = {(r["model"], r["event_id"]): (r["truth_boxes"], r["missed"], r["false_detections"]) for r in evaluation.mine_model_errors(df).collect()}
    assert got == {("m1", "e1"): (2, 1, 2), ("m2", "e1"): (2, 2, 0), ("m2", "e2"): (1, 1, 0)}
    # A model that says nothing about the labelled events is rated as well.
    rated = {r["model"]: r for r in evaluation.detection_metrics(df.filter("label_id != 8")).collect()}
    assert rated["m2"]["map"] == rated["m2"]["recall"] == 0.0


def test_users_add_label_methods(spark):
    df = spark.createDataFrame([_box(1, "e1", "h", "human", [10.0, 0.0, 30.0, 10.0])], LABELS)
    methods = {**datasets.LABEL_METHODS, "double": lambda box, width: F.transform(box, lambda x: x * 2)}
    got = {r["method"]: r["bbox"] for r in datasets.augment_labels(df, ["mirror", "double"], methods).collect()}
    assert got == {"mirror": [70.0, 0.0, 90.0, 10.0], "double": [20.0, 0.0, 60.0, 20.0]}
    with pytest.raises(KeyError):
        datasets.augment_labels(df, ["unknown"])
