"""Queries without reference SQL checked against direct Python implementations or properties."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fleetlake import jobs

R = 6371008.8


def _iou(a, b):
    a = [min(a[0], a[2]), min(a[1], a[3]), max(a[0], a[2]), max(a[1], a[3])]
    b = [min(b[0], b[2]), min(b[1], b[3]), max(b[0], b[2]), max(b[1], b[3])]
    iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
    ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
    inter = iw * ih
    union = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter
    return inter / union if union > 0 else 0.0


@pytest.fixture(scope="module")
def detections(sf):
    d = pd.read_parquet(f"{sf}/detections.parquet")
    d["ok_box"] = d["bbox"].apply(lambda b: b is not None and len(b) == 4)
    return d


def test_detection_metrics_match_direct_voc(spark, sf, detections):
    d = detections
    human = d[(d.producer_type == "human") & (d.kind == "box2d") & d.ok_box]
    first = human.groupby("event_id").producer.min()
    truth = human[human.producer == human.event_id.map(first)]
    preds = d[(d.producer_type == "model") & (d.kind == "box2d") & (d.confidence > 0.25) & d.ok_box & d.event_id.isin(truth.event_id)]
    classes = sorted(truth.class_id.unique())
    tgroups = {k: list(g.itertuples()) for k, g in truth.groupby(["event_id", "class_id"])}
    expected = {}
    for model, mp in preds.groupby("producer"):
        maps, prf = [], None
        for t in [0.5 + 0.05 * i for i in range(10)]:
            aps, tp_all = [], 0
            for c in classes:
                n_truth = int((truth.class_id == c).sum())
                p = mp[mp.class_id == c].sort_values(["confidence", "label_id"], ascending=[False, True])
                used, flags = set(), []
                for r in p.itertuples():
                    best = None
                    for g in tgroups.get((r.event_id, c), []):
                        if g.label_id in used:
                            continue
                        v = _iou(r.bbox, g.bbox)
                        if v >= t - 1e-12 and (best is None or v > best[0] or (v == best[0] and g.label_id < best[1])):
                            best = (v, g.label_id)
                    if best:
                        used.add(best[1])
                    flags.append(best is not None)
                tp_all += sum(flags)
                cum = np.cumsum(flags)
                prec = cum / np.arange(1, len(flags) + 1) if flags else np.array([])
                env = np.maximum.accumulate(prec[::-1])[::-1] if len(prec) else prec
                aps.append(float(sum(env[i] for i, f in enumerate(flags) if f)) / n_truth)
            maps.append(float(np.mean(aps)))
            if abs(t - 0.5) < 1e-9:
                precision = tp_all / len(mp) if len(mp) else None
                recall = tp_all / len(truth)
                f1 = 2 * precision * recall / (precision + recall) if precision and recall else None
                prf = (precision, recall, f1)
        expected[model] = (float(np.mean(maps)), maps[0], maps[5]) + prf
    got = {r["model"]: (r["map"], r["map50"], r["map75"], r["precision"], r["recall"], r["f1"]) for r in jobs.detection_metrics(spark, sf).collect()}
    assert set(got) == set(expected)
    for m in got:
        assert got[m] == pytest.approx(expected[m], rel=1e-9, abs=1e-12)


def test_suppress_overlaps_matches_greedy_nms(spark, sf, detections):
    d = detections
    c = d[(d.producer_type == "model") & (d.kind == "box2d") & (d.confidence > 0.25) & d.ok_box]
    keep = set()
    for _, g in c.groupby(["event_id", "producer", "class_id"]):
        kept = []
        for r in g.sort_values(["confidence", "label_id"], ascending=[False, True]).itertuples():
            if all(_iou(r.bbox, k.bbox) <= 0.45 for k in kept):
                kept.append(r)
        keep.update(k.label_id for k in kept)
    got = {r["label_id"] for r in jobs.suppress_overlaps(spark, sf).collect()}
    assert got == keep


def _latest_events(sf):
    e = pd.read_parquet(f"{sf}/trigger_events.parquet")
    return e.sort_values("ingested_at").groupby("event_id").tail(1)


def _dbscan(pts, eps=30.0, min_points=5):
    """Direct DBSCAN over (event_id, lat, lon) with great-circle distance."""
    pts = sorted(pts)
    ids = [p[0] for p in pts]
    la = np.radians([p[1] for p in pts])[:, None]
    lo = np.radians([p[2] for p in pts])[:, None]
    a = np.sin((la.T - la) / 2) ** 2 + np.cos(la) * np.cos(la.T) * np.sin((lo.T - lo) / 2) ** 2
    dist = 2 * R * np.arcsin(np.minimum(1.0, np.sqrt(a)))
    near = dist <= eps
    core = near.sum(axis=1) >= min_points
    label = {}
    for i in range(len(ids)):
        if core[i] and ids[i] not in label:
            stack, comp, seen = [i], [], {i}
            while stack:
                j = stack.pop()
                comp.append(j)
                for k in np.nonzero(near[j] & core)[0]:
                    if k not in seen:
                        seen.add(k)
                        stack.append(k)
            name = min(ids[j] for j in comp)
            for j in comp:
                label[ids[j]] = name
    out = {}
    for i, eid in enumerate(ids):
        if core[i]:
            out[eid] = (label[eid], True)
        else:
            cands = [(dist[i, k], ids[k]) for k in np.nonzero(near[i] & core)[0]]
            out[eid] = (label[min(cands)[1]] if cands else None, False)
    return out


def test_density_clusters_match_direct_dbscan(spark, sf):
    e = _latest_events(sf)
    pts = []
    for r in e.itertuples():
        loc = r.location
        if loc is None or loc["latitude"] is None or loc["longitude"] is None:
            continue
        lat, lon = loc["latitude"], loc["longitude"]
        if -90 <= lat <= 90 and -180 <= lon <= 180 and not (lat == 0 and lon == 0):
            pts.append((r.event_id, lat, lon))
    got = {r["event_id"]: (r["cluster_id"], r["is_core"]) for r in jobs.density_clusters(spark, sf).collect()}
    assert got == _dbscan(pts)


def test_density_clusters_hot_spot_chain_and_gap(spark):
    """Made-up positions: a dense spot, a chain along a road, two groups 20 m apart, borders and noise."""
    from helpers import event, events_df

    rng = np.random.default_rng(7)
    m_per_deg = 111_195.0
    pts = []
    for i in range(300):  # one busy spot, a few metres across
        pts.append((f"h{i:04d}", 47.30 + rng.normal(0, 3) / m_per_deg, 8.40 + rng.normal(0, 3) / (m_per_deg * 0.68)))
    for i in range(200):  # a road: a point every 12 m
        pts.append((f"r{i:04d}", 47.32 + i * 12 / m_per_deg, 8.45))
    for g, base in (("a", 47.34), ("b", 47.34 + 20 / m_per_deg)):  # two tight groups 20 m apart
        for i in range(6):
            pts.append((f"{g}{i:02d}", base + rng.normal(0, 0.3) / m_per_deg, 8.50 + rng.normal(0, 0.3) / (m_per_deg * 0.68)))
    pts.append(("border1", 47.30 + 25 / m_per_deg, 8.40))  # near the busy spot
    pts.append(("noise1", 47.36, 8.55))
    pts.append(("noise2", 47.36 + 40 / m_per_deg, 8.55))
    def loc(la, lo):
        return {"latitude": la, "longitude": lo, "altitude": 0.0, "heading": 0.0, "road_name": None, "lane_id": None}

    df = events_df(spark, [event(eid, location=loc(la, lo)) for eid, la, lo in pts])
    from fleetlake.operators.density import density_clusters

    got = {r["event_id"]: (r["cluster_id"], r["is_core"]) for r in density_clusters(df).collect()}
    want = _dbscan(pts)
    assert got == want
    assert want["r0199"][0] == want["r0000"][0]


def test_mine_clusters_is_a_kmeans_fixed_point(spark, sf):
    got = {r["event_id"]: r["cluster"] for r in jobs.mine_clusters(spark, sf).collect()}
    feats = {r["event_id"]: np.array(r["features"]) for r in jobs.feature_vector(spark, sf).collect()}
    assert set(got) == set(feats)
    clusters = sorted(set(got.values()))
    assert len(clusters) <= 5 and clusters == list(range(len(clusters)))
    firsts = [min(e for e, c in got.items() if c == k) for k in clusters]
    assert firsts == sorted(firsts)
    cent = {k: np.mean([feats[e] for e, c in got.items() if c == k], axis=0) for k in clusters}
    for e, c in got.items():
        own = float(np.sum((feats[e] - cent[c]) ** 2))
        best = min(float(np.sum((feats[e] - cent[k]) ** 2)) for k in clusters)
        assert own <= best * (1 + 1e-9) + 1e-9


def test_approx_active_vehicles_within_five_percent(spark, sf):
    f = pd.read_parquet(f"{sf}/frames.parquet", columns=["vehicle_id", "timestamp_ms"])
    f["hour"] = pd.to_datetime(f.timestamp_ms // 3_600_000 * 3_600_000, unit="ms")
    exact = f.groupby("hour").vehicle_id.nunique()
    got = {pd.Timestamp(r["hour_start"]).tz_localize(None) if pd.Timestamp(r["hour_start"]).tzinfo else pd.Timestamp(r["hour_start"]): r["vehicles_estimate"]
           for r in jobs.approx_active_vehicles(spark, sf).collect()}
    assert len(got) == len(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def test_approx_percentiles_rank_bounds(spark, sf):
    f = pd.read_parquet(f"{sf}/frames.parquet", columns=["vehicle_id", "seq", "vehicle_speed_kmh"]).drop_duplicates("seq")
    f = f[f.vehicle_speed_kmh.notna()]
    got = {r["vehicle_id"]: (r["p50"], r["p95"]) for r in jobs.approx_speed_percentiles(spark, sf).collect()}
    for vid, g in f.groupby("vehicle_id"):
        s = np.sort(g.vehicle_speed_kmh.to_numpy())
        n = len(s)
        tol = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.95), got[vid]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_augmentation_plans_are_seeded_and_in_range(spark, sf):
    a = jobs.plan_augmentations(spark, sf, count=3, seed=5).collect()
    b = jobs.plan_augmentations(spark, sf, count=3, seed=5).collect()
    assert sorted(a) == sorted(b) and len(a) > 0
    import json

    per_original = defaultdict(set)
    for r in a:
        assert 1 <= len(r["methods"]) <= 3 and len(set(r["methods"])) == len(r["methods"])
        per_original[r["original_event_id"]].add(tuple(r["methods"]))
        p = json.loads(r["parameters"])
        assert sorted(p) == sorted(r["methods"])
        if "geometric_transform" in p:
            assert -15 <= p["geometric_transform"]["rotation"] <= 15
        if "nerf" in p:
            assert p["nerf"]["hour_shift"] in (-6, -3, 3, 6) and p["nerf"]["iterations"] == 10000
    assert all(len(v) == 1 for v in per_original.values())
    assert len({r["event_id"] for r in a}) == len(a)
    assert jobs.plan_augmentations(spark, sf, count=0).count() == 0


def test_scenario_variants_are_seeded_and_in_range(spark, sf):
    v = jobs.scenario_variants(spark, sf, n=50, seed=3)
    rows = v.collect()
    assert rows and all(0 <= r["traffic_density"] <= 100 and 0 <= r["lighting"] <= 100 for r in rows)
    assert {r["time_of_day"] for r in rows} <= {"day", "night", "dawn", "dusk"}
    assert sorted(rows) == sorted(jobs.scenario_variants(spark, sf, n=50, seed=3).collect())
    assert v.groupBy("scenario_id").count().filter("count != 50").count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clip_readings_equal_a_direct_range_join(spark, data_root, tables):
    import duckdb

    from pyspark.sql import functions as F

    from fleetlake.functions.ids import event_id_for
    from fleetlake.operators.packaging import with_event_ids
    from fleetlake.operators.triggers import firing_frames

    folder = f"{data_root}/{tables}"
    fired = firing_frames(spark.read.parquet(f"{folder}/frames.parquet")).select("vehicle_id", "seq", "timestamp_ms", "clip_start_ms")
    # Blocks of few readings, so that most clips reach across their borders.
    needed = with_event_ids(fired, spark.read.parquet(f"{folder}/sensor_samples.parquet"), block_readings=7).select("sample_id", F.explode("event_ids").alias("event_id"))
    named = fired.withColumn("event_id", event_id_for(F.col("vehicle_id"), F.col("timestamp_ms"), F.col("seq")))
    got = needed.join(named, "event_id", "left").groupBy("vehicle_id", "seq", "sample_id").count().toPandas()
    con = duckdb.connect()
    con.register("fired", fired.toPandas())
    expected = con.sql(
        f"""SELECT f.vehicle_id, f.seq, s.sample_id, count(*) AS count
            FROM fired f JOIN read_parquet('{folder}/sensor_samples.parquet') s
              ON s.vehicle_id = f.vehicle_id AND s.timestamp_ms BETWEEN f.clip_start_ms AND f.timestamp_ms
            GROUP BY ALL"""
    ).df()
    key = ["vehicle_id", "seq", "sample_id"]
    a = got.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) > 0
    assert (a[key + ["count"]].astype(str).values == b[key + ["count"]].astype(str).values).all()


def _assembled_directly(rows, window_ms):
    """Own shadow, else the first later frame of the vehicle in (timestamp, seq) order within the window."""
    distinct = {r["seq"]: r for r in rows}
    out = {}
    for r in distinct.values():
        if r["shadow"] is not None:
            out[r["seq"]] = (r["seq"], 0)
            continue
        if r["vehicle_id"] is None or r["timestamp_ms"] is None:
            out[r["seq"]] = (None, None)
            continue
        later = [
            o for o in distinct.values()
            if o["vehicle_id"] == r["vehicle_id"] and o["shadow"] is not None and o["timestamp_ms"] is not None
            and (o["timestamp_ms"], o["seq"]) > (r["timestamp_ms"], r["seq"]) and o["timestamp_ms"] - r["timestamp_ms"] <= window_ms
        ]
        best = min(later, key=lambda o: (o["timestamp_ms"], o["seq"]), default=None)
        out[r["seq"]] = (best["seq"], best["timestamp_ms"] - r["timestamp_ms"]) if best else (None, None)
    return out


@pytest.mark.parametrize("bucket_ms", [7_000, 3_600_000])
def test_assemble_frames_takes_the_next_shadow_within_the_window(spark, bucket_ms):
    from pyspark.sql import functions as F

    from fleetlake.operators.alignment import assemble_frames
    from helpers import T0, frame, frames_df

    sh = {"target_speed": 40.0, "plan": "keep", "reason": "made up", "confidence": 0.7}
    spec = [
        # vehicle, seq, ts offset, has shadow
        ("VEH_A", 1, 0, False), ("VEH_A", 2, 0, True),        # tie: the later seq carries it
        ("VEH_A", 3, 100, True), ("VEH_A", 3, 100, True),     # repeated row
        ("VEH_A", 4, 6_900, False), ("VEH_A", 5, 11_900, True),  # exactly 5 s later, across a bucket edge
        ("VEH_A", 6, 12_000, False), ("VEH_A", 7, 17_001, True),  # 5.001 s later: too late
        ("VEH_A", 8, 20_000, False),                           # nothing later
        ("VEH_B", 9, 6_999, False), ("VEH_B", 10, 7_000, True),  # next bucket, other vehicle
        ("VEH_B", 11, 7_000, False),                           # same time, smaller seq has it: not later
        (None, 12, 7_100, False), (None, 13, 7_200, True),     # no vehicle: own decision only
        ("VEH_B", 14, None, False), ("VEH_B", 15, None, True),  # no timestamp: own decision only
    ]
    rows = [
        {"vehicle_id": v, "seq": s, "timestamp_ms": None if dt is None else T0 + dt, "shadow": sh if has else None}
        for v, s, dt, has in spec
    ]
    df = frames_df(spark, [frame(r["seq"], r["timestamp_ms"] or 0, vehicle=r["vehicle_id"], shadow=r["shadow"]) for r in rows])
    df = df.withColumn("timestamp_ms", F.when(F.col("seq").isin(14, 15), F.lit(None).cast("long")).otherwise(F.col("timestamp_ms")))
    got = {r.seq: (r.shadow_seq, r.shadow_lag_ms) for r in assemble_frames(df, 5000, bucket_ms).collect()}
    assert got == _assembled_directly(rows, 5000)
    assert got[4] == (5, 5000) and got[6] == (None, None) and got[1] == (2, 0)
