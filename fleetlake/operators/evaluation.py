"""Model evaluation and release: test reports, detection and trajectory metrics, checkpoints, cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import DEFAULT, Thresholds
from fleetlake.functions.boxes import box_iou, ordered_box
from fleetlake.operators.annotation import normalize_detections
from fleetlake.operators.sequence import global_rank, prefix_totals
from fleetlake.operators.triggers import nan_to_null, shadow_mismatch
from fleetlake.session import materialize

ROLLOUT_PCTS = (5, 15, 25, 35, 45, 55, 65, 75, 85, 95, 100)
IOU_THRESHOLDS = tuple(round(0.5 + 0.05 * i, 2) for i in range(10))


def case_results(outcomes: DataFrame) -> DataFrame:
    """Latest run per (model_name, case_id); a crashed run (null passed) counts as failed."""
    latest = outcomes.groupBy("model_name", "case_id").agg(
        F.max_by(F.struct("suite", "scenario_id", "passed", "confidence", "handling_time"), "run_at").alias("_r")
    )
    return latest.select(
        "model_name",
        "case_id",
        "_r.suite",
        "_r.scenario_id",
        F.coalesce("_r.passed", F.lit(False)).alias("passed"),
        "_r.confidence",
        "_r.handling_time",
    )


def _rate(passed: Column, total: Column) -> Column:
    return F.try_divide(passed.cast("double"), total.cast("double"))


def regression_report(outcomes: DataFrame) -> DataFrame:
    cases = case_results(outcomes).filter(F.col("suite") == "regression")
    agg = cases.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("passed").alias("passed"),
        F.array_sort(F.collect_list(F.when(~F.col("passed"), F.col("case_id")))).alias("failed_cases"),
    )
    return agg.select(
        "model_name", "total", "passed", (F.col("total") - F.col("passed")).alias("failed"), _rate(F.col("passed"), F.col("total")).alias("pass_rate"), "failed_cases"
    )


def recheck_past_failures(outcomes: DataFrame, candidate: str) -> DataFrame:
    """Every scenario that another model ever failed, and whether ``candidate`` passes it now.

    A crashed run (null ``passed``) is a failure. The candidate is judged by the
    latest run of each of its cases: ``not_rerun`` without any, ``still_failing``
    if one of them failed, else ``fixed``.
    """
    runs = outcomes.dropDuplicates(["case_id", "run_at"]).withColumn("passed", F.coalesce("passed", F.lit(False)))
    own = F.col("model_name") == candidate
    failed = (
        runs.filter(~own & ~F.col("passed"))
        .groupBy("scenario_id")
        .agg(
            F.count(F.lit(1)).alias("failed_runs"),
            F.array_sort(F.collect_set("model_name")).alias("failed_models"),
            F.max("run_at").alias("last_failed_at"),
        )
    )
    cases = runs.filter(own).groupBy("scenario_id", "case_id").agg(F.max_by("passed", "run_at").alias("passed"))
    judged = cases.groupBy("scenario_id").agg(F.every("passed").alias("_fixed"))
    status = F.when(F.col("_fixed").isNull(), "not_rerun").when(F.col("_fixed"), "fixed").otherwise("still_failing")
    return failed.join(judged, "scenario_id", "left").withColumn("status", status).drop("_fixed")


def stress_report(outcomes: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    cases = case_results(outcomes).filter(F.col("suite") == "stress")
    agg = cases.groupBy("model_name").agg(F.count(F.lit(1)).alias("total"), F.count_if("passed").alias("passed"))
    rate = _rate(F.col("passed"), F.col("total"))
    return agg.select("model_name", "total", "passed", rate.alias("pass_rate"), (rate >= th.stress_pass).alias("meets_threshold"))


def corner_case_report(outcomes: DataFrame) -> DataFrame:
    cases = case_results(outcomes).filter(F.col("suite") == "corner_case")
    agg = cases.rollup("model_name", "scenario_id").agg(
        F.grouping("model_name").alias("_gm"),
        F.count(F.lit(1)).alias("cases"),
        F.count_if("passed").alias("_passed"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("handling_time").alias("mean_handling_time"),
    )
    return agg.filter(F.col("_gm") == 0).select(
        "model_name", "scenario_id", "cases", _rate(F.col("_passed"), F.col("cases")).alias("pass_rate"), "mean_confidence", "mean_handling_time"
    )


def suite_rates(outcomes: DataFrame) -> DataFrame:
    """Per model: pass rates of the regression, stress and corner-case suites (null without cases)."""
    cases = case_results(outcomes)

    def rate(suite: str) -> Column:
        s = F.col("suite") == suite
        return _rate(F.count_if(s & F.col("passed")), F.count_if(s)).alias(f"{suite}_pass_rate")

    return cases.groupBy("model_name").agg(rate("regression"), rate("stress"), rate("corner_case"))


def release_status(stress_rate: Column, th: Thresholds = DEFAULT) -> Column:
    return F.when(F.coalesce(stress_rate >= th.stress_pass, F.lit(False)), F.lit("ready")).otherwise(F.lit("failed_simulation"))


def release_gate(outcomes: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    r = suite_rates(outcomes)
    legacy = F.coalesce((F.col("regression_pass_rate") > 0.95) & (F.col("stress_pass_rate") > 0.9), F.lit(False))
    return r.select("model_name", release_status(F.col("stress_pass_rate"), th).alias("status"), legacy.alias("legacy_pass"))


def training_summary(training_log: DataFrame) -> DataFrame:
    return training_log.groupBy("model_name").agg(
        F.count_distinct("epoch").alias("epochs"),
        F.max_by(F.struct(F.col("loss"), F.col("mAP")), "step").alias("_f"),
    ).select("model_name", "epochs", F.col("_f.loss").alias("final_loss"), F.col("_f.mAP").alias("final_map"))


def best_checkpoint(training_log: DataFrame, keep: int = 5) -> DataFrame:
    """Highest-mAP epoch among the last ``keep`` periodic checkpoints (every max(1, E div keep) epochs)."""
    per_epoch = training_log.groupBy("model_name", "epoch").agg(F.max_by("mAP", "step").alias("map"))
    m = Window.partitionBy("model_name")
    staged = per_epoch.withColumn("_e", F.count(F.lit(1)).over(m))
    interval = F.greatest(F.lit(1), F.floor(F.col("_e") / keep))
    ckpt = staged.filter(F.pmod(F.col("epoch"), interval) == 0)
    kept = ckpt.withColumn("_r", F.row_number().over(m.orderBy(F.desc("epoch")))).filter(F.col("_r") <= keep)
    return kept.groupBy("model_name").agg(
        F.max_by(F.when(F.col("map").isNotNull(), F.col("epoch")), F.when(F.col("map").isNotNull(), F.struct("map", (-F.col("epoch")).alias("e")))).alias("best_epoch"),
        F.max("map").alias("best_map"),
        F.array_sort(F.collect_list("epoch")).alias("checkpoint_epochs"),
    ).select("model_name", F.col("best_epoch").cast("int").alias("best_epoch"), "best_map", "checkpoint_epochs")


COMPARED_METRICS = ("map", "recall", "precision", "f1", "stress_pass_rate", "corner_case_pass_rate")


def model_metrics(training_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per model: final training metrics and stress / corner-case pass rates, in long form (model, metric, value)."""
    final = training_log.groupBy("model_name").agg(F.max_by(F.struct("mAP", "recall", "precision", "f1"), "step").alias("_f"))
    train = final.select(
        "model_name",
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("metric"), F.col(f"_f.{c}").alias("value")) for n, c in (("map", "mAP"), ("recall", "recall"), ("precision", "precision"), ("f1", "f1"))]
            )
        ).alias("_m"),
    )
    rates = suite_rates(outcomes).select(
        "model_name",
        F.explode(
            F.array(
                F.struct(F.lit("stress_pass_rate").alias("metric"), F.col("stress_pass_rate").alias("value")),
                F.struct(F.lit("corner_case_pass_rate").alias("metric"), F.col("corner_case_pass_rate").alias("value")),
            )
        ).alias("_m"),
    )
    long = train.unionByName(rates).select("model_name", "_m.metric", "_m.value")
    models = training_log.select("model_name").unionByName(outcomes.select("model_name")).distinct()
    grid = models.select("model_name", F.explode(F.array(*[F.lit(m) for m in COMPARED_METRICS])).alias("metric"))
    return grid.join(long, ["model_name", "metric"], "left")


def compare_to_baseline(training_log: DataFrame, outcomes: DataFrame, baseline: str = "det-l-v3") -> DataFrame:
    """Percent change of each model's metrics against the baseline model's (null if either is null or base is 0)."""
    metrics = model_metrics(training_log, outcomes)
    base = metrics.filter(F.col("model_name") == baseline).select("metric", F.col("value").alias("baseline_value"))
    cur = metrics.filter(F.col("model_name") != baseline).withColumnRenamed("value", "current")
    # ``base`` holds one row per compared metric: six rows.
    out = cur.join(F.broadcast(base), "metric", "left")
    change = F.when(F.col("baseline_value") != 0, (F.col("current") - F.col("baseline_value")) / F.col("baseline_value") * 100)
    return out.select("model_name", "metric", "current", "baseline_value", change.alias("change_pct"))


def trajectory_metrics(trajectories: DataFrame) -> DataFrame:
    """Average and final displacement error of each predicting source against the truth tracks; 0 tracks if none match."""
    t = trajectories.dropDuplicates(["source", "track_id", "step"])
    truth = t.filter(F.col("source") == "truth").select("track_id", "step", F.col("x").alias("tx"), F.col("y").alias("ty"))
    pred = t.filter(F.col("source") != "truth")
    pairs = pred.join(truth, ["track_id", "step"]).withColumn("_d", F.hypot(F.col("x") - F.col("tx"), F.col("y") - F.col("ty")))
    per_track = pairs.groupBy("source", "track_id").agg(F.sum("_d").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max_by("_d", "step").alias("_final"))
    errors = per_track.groupBy("source").agg(
        F.count(F.lit(1)).alias("tracks"),
        (F.sum("_sum") / F.sum("_n")).alias("ade"),
        F.avg("_final").alias("fde"),
    )
    models = pred.select("source").distinct().join(errors, "source", "left")
    return models.select(F.col("source").alias("model"), F.coalesce("tracks", F.lit(0)).alias("tracks"), "ade", "fde")


def truth_boxes(detections: DataFrame) -> DataFrame:
    """2D boxes of each event's human producer with the smallest id."""
    human = detections.filter((F.col("producer_type") == "human") & (F.col("kind") == "box2d") & F.col("bbox").isNotNull() & (F.size("bbox") == 4))
    first = human.groupBy("event_id").agg(F.min("producer").alias("producer"))
    return human.join(first, ["event_id", "producer"], "left_semi").select("event_id", "label_id", "class_id", ordered_box(F.col("bbox")).alias("box"))


def _match(th_iou: Column) -> Column:
    """Greedy matching of one (model, event, class) group: predictions in order take the best free truth box."""
    init = F.struct(F.array().cast("array<bigint>").alias("used"), F.array().cast("array<struct<label_id:bigint,tp:boolean>>").alias("res"))

    def step(acc, p):
        free = F.filter(F.col("_truth"), lambda g: ~F.array_contains(acc["used"], g["label_id"]))
        scored = F.transform(free, lambda g: F.struct(box_iou(p["box"], g["box"]).alias("iou"), (-g["label_id"]).alias("neg_id"), g["label_id"].alias("label_id")))
        best = F.array_max(F.filter(scored, lambda s: s["iou"] >= th_iou))
        hit = best.isNotNull()
        return F.struct(
            F.when(hit, F.concat(acc["used"], F.array(best["label_id"]))).otherwise(acc["used"]).alias("used"),
            F.concat(acc["res"], F.array(F.struct(p["label_id"].alias("label_id"), hit.alias("tp")))).alias("res"),
        )

    return F.aggregate(F.col("_preds"), init, step)["res"]


def _side_by_side(preds: DataFrame, truth: DataFrame) -> DataFrame:
    """Predictions of each model, event and class, best first, with the truth boxes of that event and class."""
    groups = preds.groupBy("model", "event_id", "class_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("confidence")).alias("neg_conf"), "label_id", "box"))).alias("_preds")
    )
    tgroups = truth.groupBy("event_id", "class_id").agg(F.collect_list(F.struct("label_id", "box")).alias("_truth"))
    return groups.join(tgroups, ["event_id", "class_id"], "left").withColumn(
        "_truth", F.coalesce("_truth", F.array().cast("array<struct<label_id:bigint,box:array<double>>>"))
    )


def mine_model_errors(detections: DataFrame, th: Thresholds = DEFAULT, iou: float = 0.5) -> DataFrame:
    """Events on which a model missed truth boxes or reported boxes that match none, with the counts of both."""
    truth = truth_boxes(detections)
    labelled = truth.groupBy("event_id").agg(F.count(F.lit(1)).alias("truth_boxes"))
    preds = normalize_detections(detections, th).withColumnRenamed("producer", "model").join(labelled.select("event_id"), "event_id", "left_semi")
    whole = preds.filter((F.size("bbox") == 4) & F.forall("bbox", lambda x: x.isNotNull())).withColumn("box", ordered_box(F.col("bbox")))
    hits = F.size(F.filter(_match(F.lit(iou)), lambda r: r["tp"]))
    matched = _side_by_side(whole, truth).groupBy("model", "event_id").agg(F.sum(hits).alias("_hits"))
    reported = preds.groupBy("model", "event_id").agg(F.count(F.lit(1)).alias("_reported"))
    # The models under comparison are few; each is set against every labelled event.
    models = [r[0] for r in detections.filter("producer_type = 'model' and producer is not null").select("producer").distinct().collect()]
    every = labelled.withColumn("model", F.explode(F.lit(models) if models else F.array().cast("array<string>")))
    keys = ["model", "event_id"]
    n = {c: F.coalesce(c, F.lit(0)) for c in ("_hits", "_reported")}
    counted = every.join(reported, keys, "left").join(matched, keys, "left").select(
        *keys, "truth_boxes", (F.col("truth_boxes") - n["_hits"]).alias("missed"), (n["_reported"] - n["_hits"]).alias("false_detections")
    )
    return counted.filter("missed > 0 or false_detections > 0")


def shadow_report(frames: DataFrame, fleet: DataFrame, th: Thresholds = DEFAULT) -> DataFrame:
    """How often the shadow model decides differently from production, per software version and hardware platform.

    Counts are made per vehicle first, so only one row per vehicle meets the fleet table.
    """
    compared = frames.dropDuplicates(["seq"]).filter(F.col("planning").isNotNull() & F.col("shadow").isNotNull())
    gap = F.abs(nan_to_null(F.col("shadow.target_speed")) - nan_to_null(F.col("planning.target_speed")))
    vehicles = compared.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(shadow_mismatch(th)).alias("differ"), F.sum(gap).alias("gap"), F.count(gap).alias("gaps")
    )
    versions = fleet.dropDuplicates(["vehicle_id"]).select("vehicle_id", "sw_version", "hw_platform")
    return (
        vehicles.join(versions, "vehicle_id", "left")
        .groupBy("sw_version", "hw_platform")
        .agg(
            F.count("vehicle_id").alias("vehicles"),
            F.sum("n").alias("compared"),
            F.sum("differ").alias("mismatches"),
            (F.sum("differ") / F.sum("n")).alias("mismatch_rate"),
            F.try_divide(F.sum("gap"), F.sum("gaps")).alias("mean_speed_gap"),
        )
    )


def detection_metrics(detections: DataFrame, th: Thresholds = DEFAULT, thresholds: tuple[float, ...] = IOU_THRESHOLDS) -> DataFrame:
    """mAP (0.50:0.95), mAP50, mAP75 and precision / recall / F1 at 0.5 of each model against human truth boxes."""
    truth = truth_boxes(detections)
    normalized = normalize_detections(detections, th)
    preds = (
        normalized.filter(F.size("bbox") == 4)
        .join(truth.select("event_id").distinct(), "event_id", "left_semi")
        .select(F.col("producer").alias("model"), "event_id", "class_id", "label_id", "confidence", ordered_box(F.col("bbox")).alias("box"))
    )
    per_t = (
        _side_by_side(preds, truth).withColumn("t", F.explode(F.array(*[F.lit(t) for t in thresholds])))
        .select("model", "class_id", "t", F.explode(_match(F.col("t"))).alias("_r"))
    )
    # The greedy matching is the expensive step and every metric reads its
    # result, so the match table is written once to the shared folder.
    matches = materialize(
        per_t.select("model", "class_id", "t", F.col("_r.label_id").alias("label_id"), F.col("_r.tp").alias("tp")).join(
            preds.select("model", "label_id", "confidence"), ["model", "label_id"]
        ),
        "detection_matches",
    )
    n_truth = truth.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_truth"))
    curve = prefix_totals(
        matches.withColumn("_key", F.concat_ws("|", "model", F.col("class_id").cast("string"), F.col("t").cast("string"))).withColumn("_ord", -F.col("confidence")),
        "_key",
        "_ord",
        ["_ord", "label_id"],
        {"cum_tp": (F.col("tp").cast("long"), "sum"), "rank": (F.lit(1).cast("long"), "sum")},
        chunk_ms=0.01,
    ).withColumn("prec", F.col("cum_tp") / F.col("rank"))
    interp = prefix_totals(
        curve.withColumn("_rord", F.col("confidence")),
        "_key",
        "_rord",
        ["_rord", F.col("label_id").desc()],
        {"p_interp": (F.col("prec"), "max")},
        chunk_ms=0.01,
    )
    # Classes with no true positive add an AP of 0, so the mean AP over the truth
    # classes is the sum of the per-class APs divided by their number.
    sizes = truth.agg(F.count_distinct("class_id").alias("c"), F.count(F.lit(1)).alias("n")).first()
    n_classes, n_truth_boxes = sizes["c"], sizes["n"]
    ap = interp.filter("tp").groupBy("model", "class_id", "t").agg(F.sum("p_interp").alias("_s")).join(n_truth, "class_id")
    ap_by_t = ap.groupBy("model", "t").agg((F.sum(F.col("_s") / F.col("n_truth")) / F.lit(max(n_classes, 1))).alias("_map_t"))
    # Models without a confident prediction on the labelled events are rated too.
    models = detections.filter("producer_type = 'model' and kind = 'box2d'").select(F.col("producer").alias("model")).distinct()
    grid = models.select("model", F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("t"))
    per_t_map = grid.join(ap_by_t, ["model", "t"], "left").withColumn(
        "map_t", F.when(F.lit(n_classes) > 0, F.coalesce("_map_t", F.lit(0.0)))
    )
    maps = per_t_map.groupBy("model").agg(
        F.avg("map_t").alias("map"),
        F.max(F.when(F.col("t") == 0.5, F.col("map_t"))).alias("map50"),
        F.max(F.when(F.col("t") == 0.75, F.col("map_t"))).alias("map75"),
    )
    at50 = (
        models.join(matches.filter(F.col("t") == 0.5), "model", "left")
        .groupBy("model")
        .agg(F.count_if(F.coalesce("tp", F.lit(False))).alias("_tp"), F.count("tp").alias("_np"))
    )
    prf = at50.select(
        "model",
        _rate(F.col("_tp"), F.col("_np")).alias("precision"),
        _rate(F.col("_tp"), F.lit(n_truth_boxes)).alias("recall"),
    ).withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return maps.join(prf, "model", "left").select("model", "map", "map50", "map75", "precision", "recall", "f1")


def rollout_cohorts(fleet: DataFrame, current_phase: int = 1, pcts: tuple[int, ...] = ROLLOUT_PCTS, phase_hours: int = 24) -> DataFrame:
    """Staged rollout: vehicles by id into phases of cumulative size floor(N * pct / 100)."""
    ranked = global_rank(fleet.select("vehicle_id"), None, ["vehicle_id"])
    r = F.col("pos") + 1
    n = F.col("_n")
    phase = F.lit(None).cast("int")
    for k in range(len(pcts), 0, -1):
        phase = F.when(r <= F.floor(n * pcts[k - 1] / 100), F.lit(k)).otherwise(phase)
    pct_of = F.element_at(F.array(*[F.lit(p) for p in pcts]), phase)
    status = F.when(phase < current_phase, F.lit("completed")).when(phase == current_phase, F.lit("in_progress")).otherwise(F.lit("pending"))
    return ranked.select(
        "vehicle_id",
        phase.alias("phase"),
        pct_of.alias("cumulative_pct"),
        status.alias("status"),
        ((phase - 1) * phase_hours).alias("starts_after_hours"),
    )
