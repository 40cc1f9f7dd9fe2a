"""Exported and overlooked labels against direct Python versions."""

import math

import pytest

from fleetlake import jobs


def _boxes(spark, root):
    """Usable 2D boxes by label id, with their corners in order."""
    found = {}
    for r in spark.read.parquet(f"{root}/detections.parquet").filter("kind = 'box2d'").collect():
        b = r["bbox"]
        if b is not None and len(b) == 4 and not any(x is None or math.isnan(x) for x in b):
            found[r["label_id"]] = (r, (min(b[0], b[2]), min(b[1], b[3]), max(b[0], b[2]), max(b[1], b[3])))
    return found


def _iou(a, b):
    width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    shared = max(width, 0) * max(height, 0)
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - shared
    return shared / union if union > 0 else 0.0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_missed_labels_are_confirmed_by_models_and_not_covered(tables, spark, data_root):
    root = f"{data_root}/{tables}"
    boxes = _boxes(spark, root)
    kept, people = {}, {}
    for r in jobs.suppress_overlaps(spark, root).collect():
        if r["label_id"] in boxes:
            kept.setdefault(r["event_id"], []).append(boxes[r["label_id"]])
    for row, box in boxes.values():
        if row["producer_type"] == "human":
            people.setdefault(row["event_id"], []).append(box)
    want = {}
    for event in kept.keys() & people.keys():
        for row, box in kept[event]:
            best = max(_iou(box, p) for p in people[event])
            same = {o["producer"] for o, b in kept[event] if o["producer"] != row["producer"] and o["class_id"] == row["class_id"] and _iou(box, b) >= 0.5}
            if best < 0.5 and same:
                want[row["label_id"]] = (event, row["producer"], row["class_id"], row["confidence"], len(same), pytest.approx(best))
    got = {r[0]: tuple(r[1:]) for r in jobs.find_missed_labels(spark, root).collect()}
    assert got == want and (want or tables == "odd")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exported_labels_are_the_final_boxes_inside_the_image(tables, spark, data_root, tmp_path):
    root = f"{data_root}/{tables}"
    boxes = _boxes(spark, root)
    splits = {r["event_id"]: r["split"] for r in jobs.split_dataset(spark, root).collect()}
    accepted = {r["event_id"] for r in jobs.route_annotations(spark, root).filter("route = 'auto_accept'").collect()}
    classes = {r["label_id"]: r["ad_class"] for r in jobs.normalize_detections(spark, root).collect()}
    kept = {r["label_id"] for r in jobs.suppress_overlaps(spark, root).filter("producer = 'det-l-v4'").collect()}
    first = {}
    for row, _ in boxes.values():
        if row["producer_type"] == "human":
            first[row["event_id"]] = min(row["producer"], first.get(row["event_id"], row["producer"]))
    want = {}
    for label, (row, box) in boxes.items():
        event = row["event_id"]
        if event in first:
            final, name = row["producer_type"] == "human" and row["producer"] == first[event], row["class_name"]
        else:
            final, name = event in accepted and label in kept, classes.get(label)
        width, height = row["image_width"], row["image_height"]
        cut = tuple(min(max(x, 0), size) for x, size in zip(box, (width, height, width, height)))
        if final and event in splits and cut[0] < cut[2] and cut[1] < cut[3]:
            want[label] = (event, splits[event], name, *cut)
    got = {r[0]: tuple(r[1:]) for r in jobs.export_training_labels(spark, root, str(tmp_path)).collect()}
    assert got == want and len(want) > 0
    stored = {p.name for p in (tmp_path / "training_labels").glob("split=*")}
    assert stored == {f"split={w[1]}" for w in want.values()}
