"""Requests to annotators and the audit of annotators, by the routing, key frames and agreement they rest on."""

import json

from pyspark.sql import functions as F

from fleetlake import jobs
from fleetlake.operators import annotation


def test_requests_name_the_key_frames_in_order(spark, sf, tmp_path):
    routes = {r["event_id"]: r for r in jobs.route_annotations(spark, sf).filter("route <> 'auto_accept'").collect()}
    times = {r["seq"]: r["timestamp_ms"] for r in spark.read.parquet(f"{sf}/frames.parquet").select("seq", "timestamp_ms").collect()}
    keys = {}
    for r in jobs.key_frames(spark, sf).collect():
        keys.setdefault(r["event_id"], []).append(r["seq"])
    requests = jobs.request_annotations(spark, sf, str(tmp_path)).collect()
    assert {r["event_id"] for r in requests} == set(routes) and len(requests) == len(routes)
    for r in requests:
        assert (r["confidence"], r["route"]) == (routes[r["event_id"]]["confidence"], routes[r["event_id"]]["route"])
        assert r["key_frames"] == sorted(keys.get(r["event_id"], []), key=lambda s: (times[s], s))
    assert any(r["key_frames"] for r in requests)
    jobs.request_annotations(spark, sf, str(tmp_path))
    sent = spark.read.parquet(str(tmp_path / "annotation_requests")).collect()
    assert {m["topic"] for m in sent} == {"fleet.annotation.request"}
    assert sorted((m["key"], json.loads(m["value"])["key_frames"]) for m in sent) == sorted((r["event_id"], r["key_frames"]) for r in requests)


def test_audit_averages_the_agreement_with_every_other_annotator(spark, data_root):
    for tables in ("sf0.01", "odd"):
        root = f"{data_root}/{tables}"
        detections = spark.read.parquet(f"{root}/detections.parquet")
        people = [r[0] for r in detections.filter("producer_type = 'human'").select("producer").distinct().collect()]
        boxes, scenes = {}, {}
        for person in people:
            # One annotator takes the place of the model.
            humans = detections.filter("producer_type = 'human'").withColumn("producer_type", F.when(F.col("producer") == person, "model").otherwise("human"))
            boxes[person] = [r["iou"] for r in annotation.label_iou(humans).collect()]
        for r in jobs.annotator_kappa(spark, root).collect():
            pair = (r["annotator_a"], r["annotator_b"])
            if r["kappa"] is not None and not any(a.startswith("model:") for a in pair):
                for a in pair:
                    scenes.setdefault(a, []).append(r["kappa"])
        got = {r["annotator"]: r for r in jobs.audit_annotators(spark, root).collect()}
        assert set(got) == {a for a in {*boxes, *scenes} if boxes.get(a) or scenes.get(a)}
        for a, r in got.items():
            for values, n, mean in ((boxes.get(a, []), r["box_pairs"], r["mean_iou"]), (scenes.get(a, []), r["scene_pairs"], r["mean_kappa"])):
                assert n == len(values)
                assert mean is None if not values else abs(mean - sum(values) / len(values)) < 1e-9
            want = None if r["mean_iou"] is None else "needs_revision" if r["mean_iou"] < 0.5 else "accepted_with_review" if r["mean_iou"] < 0.7 else "accepted"
            assert r["status"] == want


def test_models_with_only_unsure_boxes_are_rated(spark, sf):
    from fleetlake.operators import evaluation

    detections = spark.read.parquet(f"{sf}/detections.parquet")
    box = detections.filter("producer_type = 'model' and kind = 'box2d'").limit(1)
    unsure = box.withColumns({"producer": F.lit("unsure"), "confidence": F.lit(0.01), "label_id": F.lit(-1).cast("long")})
    rated = evaluation.detection_metrics(detections.unionByName(unsure)).filter("model = 'unsure'").collect()
    assert [(r["map"], r["recall"]) for r in rated] == [(0.0, 0.0)]
