"""Scenario mining over the event index.

Rule mining keeps events with high-value tags, hard-case mining keeps low
confidence or high uncertainty events, and cluster mining runs k-means on a
nine-value feature vector and names each cluster by its most central member.
Density clustering (in ``density``) marks isolated event locations as the
long tail.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.config import HIGH_VALUE_TAGS
from fleetlake.operators.annotation import normalize_detections
from fleetlake.operators.events import latest_events
from fleetlake.session import materialize
from fleetlake.sources.messages import trimmed

FEATURES = 9



def scenario_type_of(tags_col: str = "scenario_tags", rule_hit: Column | None = None) -> Column:
    """First matching branch over tags and rule codes; 'unknown' when none holds."""
    rh = rule_hit if rule_hit is not None else F.col("trigger_details.rule_hit")
    low = F.lower(rh)

    def has(t: str) -> Column:
        return F.coalesce(F.array_contains(F.col(tags_col), F.lit(t)), F.lit(False))

    def true(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(has("construction_zone"), F.lit("construction_zone"))
        .when(has("bad_weather"), F.lit("bad_weather"))
        .when(has("pedestrian") | true(rh == "PEDESTRIAN"), F.lit("pedestrian_interaction"))
        .when(has("cyclist") | true(rh == "CYCLIST"), F.lit("cyclist_interaction"))
        .when(has("animal"), F.lit("animal_crossing"))
        .when(has("lane_change") | true(low.contains("change_lane")), F.lit("lane_change"))
        .when(true(rh.contains("emergency_brake")) | true(low.contains("aeb")), F.lit("emergency_brake"))
        .when(has("highway"), F.lit("highway"))
        .when(has("urban") | has("intersection"), F.lit("urban_road"))
        .otherwise(F.lit("unknown"))
    )


def classify_scenario(trigger_events: DataFrame) -> DataFrame:
    return latest_events(trigger_events).select("event_id", scenario_type_of().alias("scenario_type"))


def mine_by_rule(events: DataFrame) -> DataFrame:
    """Events (latest versions) carrying any high-value tag."""
    hv = F.array(*[F.lit(t) for t in HIGH_VALUE_TAGS])
    hit = F.coalesce(F.exists(F.col("scenario_tags"), lambda t: F.array_contains(hv, t)), F.lit(False))
    return events.filter(hit).select(
        F.concat(F.lit("scn_rule_"), F.col("event_id")).alias("scenario_id"),
        "event_id",
        scenario_type_of().alias("scenario_type"),
        F.lit(0.8).alias("confidence"),
        F.col("scenario_tags").alias("tags"),
    )


def mine_hard_cases(events: DataFrame, low_conf: float = 0.4, high_entropy: float = 0.8) -> DataFrame:
    c = F.coalesce(F.col("trigger_details.perception_max_confidence"), F.lit(1.0))
    e = F.coalesce(F.col("trigger_details.uncertainty_entropy"), F.lit(0.0))
    return events.filter((c < low_conf) | (e > high_entropy)).select(
        F.concat(F.lit("scn_hard_"), F.col("event_id")).alias("scenario_id"),
        "event_id",
        scenario_type_of().alias("scenario_type"),
        c.alias("confidence"),
        F.when(c < low_conf, F.array(F.lit("hard_case"), F.lit("low_confidence")))
        .otherwise(F.array(F.lit("hard_case"), F.lit("high_uncertainty")))
        .alias("tags"),
    )


def feature_columns() -> Column:
    loc, d, t = F.col("location"), F.col("trigger_details"), F.col("trigger_type")
    return F.array(
        F.coalesce(loc["latitude"], F.lit(0.0)),
        F.coalesce(loc["longitude"], F.lit(0.0)),
        F.coalesce(loc["altitude"], F.lit(0.0)),
        F.coalesce(loc["heading"], F.lit(0.0)),
        F.coalesce(d["perception_max_confidence"], F.lit(0.5)),
        F.coalesce(d["uncertainty_entropy"], F.lit(0.0)),
        F.coalesce((t == "RULE_BASED").cast("double"), F.lit(0.0)),
        F.coalesce((t == "MODEL_BASED").cast("double"), F.lit(0.0)),
        F.coalesce((t == "UNCERTAINTY_BASED").cast("double"), F.lit(0.0)),
    )


def feature_vector(events: DataFrame) -> DataFrame:
    return events.select("event_id", feature_columns().alias("features"))


def _sq_dist(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def _centroids(points: DataFrame, cluster: str) -> DataFrame:
    return points.groupBy(cluster).agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(FEATURES)]).alias("centroid"),
        F.count(F.lit(1)).alias("size"),
    )


def _reassign(points: DataFrame, centers: list[tuple[int, list[float]]]) -> DataFrame:
    """Nearest of the k centres per point (smallest cluster id on a tie).

    The k centres are literals in the expression: their size is bounded by k,
    not by the data.
    """
    best = None
    best_d = None
    for cid, c in sorted(centers):
        d = _sq_dist(F.col("features"), F.array(*[F.lit(float(v)) for v in c]))
        if best is None:
            best, best_d = F.lit(int(cid)), d
        else:
            best = F.when(d < best_d, F.lit(int(cid))).otherwise(best)
            best_d = F.least(best_d, d)
    return points.withColumn("cluster", best.cast("int"))


def mine_clusters(events: DataFrame, k: int = 5, seed: int = 42, starts: int = 10, max_iter: int = 100) -> DataFrame:
    """k-means on unscaled feature vectors; the best of ``starts`` seeds, refined to a fixed point.

    Clusters are renumbered by their smallest member event_id. Fewer than ``k``
    points give no rows.
    """
    spark = events.sparkSession
    points = materialize(feature_vector(events), "kmeans_points").withColumn("vec", array_to_vector("features"))
    if points.limit(k).count() < k:
        return spark.createDataFrame([], "event_id string, cluster int")

    def fit(s: int):
        model = KMeans(k=k, seed=s, featuresCol="vec", maxIter=max_iter, tol=1e-9).fit(points)
        return model.summary.trainingCost, s, model

    # The starts are independent jobs; the scheduler runs them side by side.
    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        fits = list(pool.map(fit, range(seed, seed + starts)))
    best = min(fits, key=lambda f: (f[0], f[1]))
    centers = [(i, c.tolist()) for i, c in enumerate(best[2].clusterCenters())]
    # Lloyd steps until no point changes cluster, so the result is an exact fixed point.
    # Only the k centres pass from step to step; the points are written once.
    points, moved = points.select("event_id", "features"), True
    while moved:
        before = _reassign(points, centers)
        centers = [(r["cluster"], r["centroid"]) for r in _centroids(before, "cluster").collect()]
        after = _reassign(before.withColumnRenamed("cluster", "_old"), centers)
        moved = not after.filter("cluster <> _old").isEmpty()
    assigned = materialize(after.select("event_id", "cluster"), "kmeans_assignment")
    order = assigned.groupBy("cluster").agg(F.min("event_id").alias("_first"))
    renum = order.select("cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias("_new"))
    return assigned.join(F.broadcast(renum), "cluster").select("event_id", F.col("_new").alias("cluster"))


def cluster_representatives(points: DataFrame, events: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Size, centroid and the member nearest the centroid (smallest event_id on a tie) of each cluster."""
    cents = _centroids(points, cluster)
    scored = points.join(cents, cluster).withColumn("_d", _sq_dist(F.col("features"), F.col("centroid")))
    reps = scored.groupBy(cluster).agg(F.min_by("event_id", F.struct("_d", "event_id")).alias("representative"))
    types = classify_scenario_from_events(events)
    return (
        cents.join(reps, cluster)
        .join(types, F.col("representative") == types["event_id"], "left")
        .select(F.col(cluster).cast("string").alias("cluster"), "size", "centroid", "representative", "scenario_type")
    )


def classify_scenario_from_events(events: DataFrame) -> DataFrame:
    return events.select("event_id", scenario_type_of().alias("scenario_type"))


def cluster_scenarios(events: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    clusters = mine_clusters(events, k=k, seed=seed)
    points = feature_vector(events).join(clusters, "event_id")
    reps = cluster_representatives(points, events)
    return reps.select(
        F.concat(F.lit("scn_cluster_"), F.col("cluster")).alias("scenario_id"),
        F.col("representative").alias("event_id"),
        "scenario_type",
        F.lit(0.6).alias("confidence"),
        F.array(F.lit("cluster_mining"), F.concat(F.lit("cluster_"), F.col("cluster"))).alias("tags"),
    )


def mine_scenarios(events: DataFrame, method: str = "all", k: int = 5, seed: int = 42) -> DataFrame:
    """UNION ALL of the chosen miners, with the branch in ``method``; an unknown method gives no rows."""
    branches = []
    if method in ("rule", "all"):
        branches.append(mine_by_rule(events).withColumn("method", F.lit("rule")))
    if method in ("cluster", "all"):
        branches.append(cluster_scenarios(events, k, seed).withColumn("method", F.lit("cluster")))
    if method in ("hard", "all"):
        branches.append(mine_hard_cases(events).withColumn("method", F.lit("hard")))
    cols = ["scenario_id", "method", "event_id", "scenario_type", "confidence", "tags"]
    if not branches:
        return events.sparkSession.createDataFrame([], "scenario_id string, method string, event_id string, scenario_type string, confidence double, tags array<string>")
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out.select(*cols)


def library_scenarios(events: DataFrame) -> DataFrame:
    """Rule-mined and hard-case scenarios together (an event can be in both)."""
    return mine_by_rule(events).unionByName(mine_hard_cases(events))


def scenario_library(events: DataFrame) -> DataFrame:
    return library_scenarios(events).groupBy("scenario_type").agg(
        F.count(F.lit(1)).alias("scenarios"), F.count_distinct("event_id").alias("events")
    )


def long_tail(events: DataFrame, threshold: int = 5) -> DataFrame:
    """Scenarios whose type has fewer than ``threshold`` scenarios.

    Scenario types come from a fixed list of ten names, so the per-type count
    table is bounded and safe to broadcast.
    """
    sc = library_scenarios(events)
    counts = sc.groupBy("scenario_type").agg(F.count(F.lit(1)).alias("type_count")).filter(F.col("type_count") < threshold)
    return sc.join(F.broadcast(counts), "scenario_type").select("scenario_id", "scenario_type", "type_count")


EVENT_FIELDS = ("vehicle_id", "trigger_type", "trigger_time_utc")
SCENARIO_FIELDS = ("scenario_id", "event_id", "confidence")


def query_scenarios(events: DataFrame, conditions: dict | None = None) -> DataFrame:
    """Scenarios matching every ``name == value`` condition, names resolved type, event field, scenario field."""
    if conditions is None:
        conditions = {"scenario_type": "emergency_brake", "trigger_type": "RULE_BASED"}
    sc = library_scenarios(events).alias("s").join(
        events.select("event_id", *[F.col(c).alias(f"_e_{c}") for c in EVENT_FIELDS]).alias("e"), "event_id", "left"
    )
    cond = F.lit(True)
    for name, value in conditions.items():
        if name == "scenario_type":
            col = F.col("scenario_type")
        elif name in EVENT_FIELDS:
            col = F.col(f"_e_{name}")
        elif name in SCENARIO_FIELDS:
            col = F.col(name)
        else:
            cond = cond & F.lit(False)
            continue
        cond = cond & F.coalesce(col == F.lit(value), F.lit(False))
    return sc.filter(cond).select("scenario_id", "scenario_type", "event_id")


def hardest_cases(events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` events by model uncertainty (0 when missing), event_id breaking ties."""
    diff = F.coalesce(F.col("trigger_details.uncertainty_entropy"), F.lit(0.0))
    top = events.select("event_id", diff.alias("difficulty")).orderBy(F.desc("difficulty"), "event_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("difficulty"), "event_id")).cast("int").alias("rank"), "event_id", "difficulty"
    )


def density_clusters(events: DataFrame, eps_m: float = 30.0, min_points: int = 5) -> DataFrame:
    """DBSCAN over event positions; see ``fleetlake.operators.density``."""
    from fleetlake.operators.density import density_clusters as dbscan

    return dbscan(events, eps_m, min_points)


def find_scenes(trigger_events: DataFrame, detections: DataFrame, weather: str | None = None, object_type: str | None = None) -> DataFrame:
    """Events with the given weather tag and object type; None does not restrict.

    An object counts if a tag, a human label or a confident detection of the
    event names it. Case and surrounding white space do not matter.
    """

    def same(text: Column, wanted: str) -> Column:
        return F.coalesce(F.lower(trimmed(text)) == wanted.strip().lower(), F.lit(False))

    events = latest_events(trigger_events.select("event_id", "vehicle_id", "trigger_type", "scenario_tags", "ingested_at"))

    def tagged(wanted: str) -> Column:
        return F.coalesce(F.exists("scenario_tags", lambda tag: same(tag, wanted)), F.lit(False))

    if weather is not None:
        events = events.filter(tagged(weather))
    if object_type is not None:
        labelled = detections.filter((F.col("producer_type") == "human") & same(F.col("class_name"), object_type)).select("event_id")
        detected = normalize_detections(detections).filter(same(F.col("ad_class"), object_type)).select("event_id")
        seen = labelled.union(detected).distinct().withColumn("seen", F.lit(True))
        events = events.join(seen, "event_id", "left").filter(F.col("seen").isNotNull() | tagged(object_type))
    return events.select("event_id", "vehicle_id", "trigger_type")
