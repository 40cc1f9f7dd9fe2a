"""Density-based clustering (DBSCAN) of event positions, without pairwise work in dense places.

Distances are great-circle metres. Two grids on the earth sphere (earth-centred
coordinates; a chord never exceeds its arc) carry the work:

* A fine grid with side eps / (2 * sqrt(3)): any two points in the same or in
  adjacent fine cells are within eps. A point whose 27 surrounding fine cells
  hold at least ``min_points`` points is therefore core without comparing any
  pair, and core points of adjacent fine cells are linked without comparing
  pairs either. A busy spot, however many events it holds, costs no pairs.
* A coarse grid with side eps: every neighbour of a point lies in the 27
  coarse cells around it. Exact distances are computed only for points in
  sparse neighbourhoods (to count their neighbours, or to attach border
  points) and for core points where two components may or may not touch.

Connected components merge the nodes of the graph of fine cells round by round
with pointer jumping, so long chains (events along a road) take a logarithmic
number of steps; every step is written to the shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_M, haversine_m, usable_position
from fleetlake.session import materialize

def _xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo) * EARTH_RADIUS_M, F.cos(la) * F.sin(lo) * EARTH_RADIUS_M, F.sin(la) * EARTH_RADIUS_M


def _pack(cx: Column, cy: Column, cz: Column) -> Column:
    """One long per cell: a hash, as small cells are too many for 21 bits an axis."""
    return F.xxhash64(cx, cy, cz)


def _around(df: DataFrame, prefix: str, reach: int, out: str, skip_centre: bool = False) -> DataFrame:
    """Rows repeated for every cell within ``reach`` of their cell on each axis, packed into ``out``."""
    steps = F.array(*[F.lit(o) for o in range(-reach, reach + 1)])
    rep = df.withColumn("_dx", F.explode(steps)).withColumn("_dy", F.explode(steps)).withColumn("_dz", F.explode(steps))
    if skip_centre:
        rep = rep.filter((F.col("_dx") != 0) | (F.col("_dy") != 0) | (F.col("_dz") != 0))
    return rep.withColumn(
        out, _pack(F.col(f"{prefix}x") + F.col("_dx"), F.col(f"{prefix}y") + F.col("_dy"), F.col(f"{prefix}z") + F.col("_dz"))
    ).drop("_dx", "_dy", "_dz")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, comp): the smallest id of each node's component; ``edges`` holds (src, dst) in any direction.

    Every node follows its smallest neighbour to the end of the chain, and the
    nodes that meet there become one; what is left of the edges between them
    goes into the next round, until nothing is left.
    """
    ends = F.least("src", "dst").alias("dst"), F.greatest("src", "dst").alias("src")
    edges = materialize(edges.select(*ends).filter("src != dst").distinct(), "component_edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        leads = both.groupBy("src").agg(F.min("dst").alias("least")).select(F.col("src").alias("id"), F.least("src", "least").alias("lead"), F.lit(True).alias("moved"))
        leads = materialize(leads, "component_leads")
        while not leads.filter("moved").isEmpty():
            further = leads.select(F.col("id").alias("lead"), F.col("lead").alias("next"))
            leads = materialize(leads.join(further, "lead").select("id", F.col("next").alias("lead"), (F.col("next") != F.col("lead")).alias("moved")), "component_leads")
        leads = leads.select("id", "lead")
        rounds.append(leads)
        edges = edges.join(leads.toDF("src", "new_src"), "src").join(leads.toDF("dst", "new_dst"), "dst")
        edges = materialize(edges.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst")).select(*ends).filter("src != dst").distinct(), "component_edges")
    labels = nodes.select("id", F.col("id").alias("comp"))
    for leads in rounds:
        labels = labels.join(leads.toDF("comp", "lead"), "comp", "left").select("id", F.coalesce("lead", "comp").alias("comp"))
    return materialize(labels, "component_labels")


def component_links(core: DataFrame, eps_m: float) -> DataFrame:
    """Pairs (src, dst) of different components that have core points within ``eps_m`` of each other.

    The boxes around the points of fine cells are compared first, and only those of
    different components: boxes that are near as a whole link their components, and
    those that are far apart don't. Points are compared only for components still
    without a link, between cells whose boxes leave it open.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(min(eps_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    slack = 1e-6  # metres, far above the rounding errors of earth-centred coordinates
    placed = core.select("comp", "cell", "coarse", "cx", "cy", "cz", *[c.alias(n) for n, c in zip("xyz", _xyz(F.col("lat"), F.col("lon")))])
    sides = [end(axis).alias(f"{name}_{axis}") for axis in "xyz" for name, end in (("lo", F.min), ("hi", F.max))]
    boxes = placed.groupBy("comp", "cell", "coarse", "cx", "cy", "cz").agg(*sides)
    theirs = boxes.select("coarse", *[F.col(c).alias(f"b_{c}") for c in boxes.columns if c == "comp" or c == "cell" or "_" in c])
    facing = _around(boxes.drop("coarse"), "c", 1, "coarse").join(theirs, "coarse").filter(F.col("comp") < F.col("b_comp"))
    gaps = [F.greatest(F.lit(0.0), F.col(f"lo_{x}") - F.col(f"b_hi_{x}"), F.col(f"b_lo_{x}") - F.col(f"hi_{x}")) for x in "xyz"]
    spans = [F.greatest(F.col(f"hi_{x}") - F.col(f"b_lo_{x}"), F.col(f"b_hi_{x}") - F.col(f"lo_{x}")) for x in "xyz"]
    nearest, farthest = (F.sqrt(sum((d * d for d in ds[1:]), ds[0] * ds[0])) for ds in (gaps, spans))
    facing = facing.filter(nearest <= chord + slack).select(
        F.col("comp").alias("src"), F.col("b_comp").alias("dst"), F.col("cell").alias("a_cell"), F.col("b_cell"), (farthest <= chord - slack).alias("sure")
    )
    facing = materialize(facing.distinct(), "facing_cells")
    sure = facing.filter("sure").select("src", "dst").distinct()
    unsure = facing.filter("not sure").join(sure, ["src", "dst"], "left_anti").select("src", "dst", "a_cell", "b_cell").distinct()
    # Copies of a position tell nothing new.
    spots = core.select("cell", "lat", "lon").distinct()
    compared = unsure.join(spots.toDF("a_cell", "a_lat", "a_lon"), "a_cell").join(spots.toDF("b_cell", "b_lat", "b_lon"), "b_cell")
    found = compared.filter(haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= eps_m)
    return materialize(sure.unionByName(found.select("src", "dst").distinct()), "density_links")


def density_clusters(events: DataFrame, eps_m: float = 30.0, min_points: int = 5) -> DataFrame:
    """One row per usable event position: its cluster (smallest core event_id) or null for noise, and is_core."""
    fine = eps_m / (2 * math.sqrt(3)) * (1 - 1e-9)
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    x, y, z = _xyz(F.col("lat"), F.col("lon"))
    pts = events.filter(usable_position(lat, lon)).select("event_id", lat.alias("lat"), lon.alias("lon"))
    for axis, c in zip("xyz", (x, y, z)):
        pts = pts.withColumn(f"f{axis}", F.floor(c / fine).cast("long")).withColumn(f"c{axis}", F.floor(c / eps_m).cast("long"))
    pts = materialize(pts.withColumn("cell", _pack(F.col("fx"), F.col("fy"), F.col("fz"))).withColumn("coarse", _pack(F.col("cx"), F.col("cy"), F.col("cz"))), "density_points")

    # Points in the 27 fine cells around each cell: all within eps of any point of the cell.
    cells = pts.groupBy("cell", "fx", "fy", "fz").agg(F.count(F.lit(1)).alias("n"))
    near_counts = _around(cells, "f", 1, "_target").groupBy("_target").agg(F.sum("n").alias("n27"))
    staged = pts.join(near_counts.withColumnRenamed("_target", "cell"), "cell")

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        """Pairs within eps between ``a`` and ``b`` found through the 27 coarse cells around each ``a`` point."""
        probes = _around(a.select("event_id", "lat", "lon", "cx", "cy", "cz", *[c for c in a.columns if c.startswith("a_")]), "c", 1, "coarse")
        probes = probes.select(F.col("event_id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"), "coarse", *[c for c in probes.columns if c.startswith("a_")])
        other = b.select(F.col("event_id").alias("b"), F.col("lat").alias("blat"), F.col("lon").alias("blon"), "coarse", *[c for c in b.columns if c.startswith("b_")])
        return (
            probes.join(other, "coarse")
            .filter(F.col("a") != F.col("b"))
            .withColumn("d", haversine_m(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon")))
            .filter(F.col("d") <= eps_m)
        )

    # Exact neighbour counts only where the fine neighbourhood is sparse.
    sparse = staged.filter(F.col("n27") < min_points)
    sparse_counts = pairs(sparse, pts).groupBy("a").agg(F.count(F.lit(1)).alias("_k"))
    flagged = staged.join(sparse_counts.withColumnRenamed("a", "event_id"), "event_id", "left").withColumn(
        "is_core", (F.col("n27") >= min_points) | ((F.coalesce("_k", F.lit(0)) + 1) >= min_points)
    )
    flagged = materialize(flagged.drop("_k"), "density_flags")
    core = flagged.filter("is_core")

    # Components of core cells linked by adjacency (no pairs needed).
    core_cells = core.select("cell", "fx", "fy", "fz").distinct()
    adjacency = _around(core_cells, "f", 1, "_nb", skip_centre=True).join(core_cells.select(F.col("cell").alias("_nb")), "_nb").select(
        F.col("cell").alias("src"), F.col("_nb").alias("dst")
    )
    first = connected_components(core_cells.select(F.col("cell").alias("id")), adjacency)
    core_comp = core.join(first.withColumnRenamed("id", "cell"), "cell")

    # Core points whose coarse neighbourhood meets another component may link across a gap; only they are paired.
    present = core_comp.select("coarse", "cx", "cy", "cz", "comp").distinct()
    mixed = (
        _around(present, "c", 1, "_target").groupBy("_target").agg(F.count_distinct("comp").alias("_k")).filter(F.col("_k") > 1)
        .select(F.col("_target").alias("coarse"))
    )
    links = component_links(core_comp.join(mixed, "coarse", "left_semi"), eps_m)
    comps = first.select(F.col("comp").alias("id")).distinct()
    if links.limit(1).count() == 0:
        merged = comps.select("id", F.col("id").alias("comp"))
    else:
        merged = connected_components(comps, links)
    final = core_comp.join(merged.select(F.col("id").alias("comp"), F.col("comp").alias("group")), "comp")
    names = final.groupBy("group").agg(F.min("event_id").alias("cluster_id"))
    core_labels = materialize(final.join(names, "group").select("event_id", "lat", "lon", "cx", "cy", "cz", "coarse", "cluster_id"), "density_core")

    # Border points join the cluster of their nearest core point (smaller event_id on a tie).
    border = (
        pairs(flagged.filter(~F.col("is_core")), core_labels.withColumn("b_cluster", F.col("cluster_id")))
        .groupBy("a")
        .agg(F.min_by("b_cluster", F.struct("d", "b")).alias("border_cluster"))
    )
    return (
        flagged.select("event_id", "is_core")
        .join(core_labels.select("event_id", "cluster_id"), "event_id", "left")
        .join(border.withColumnRenamed("a", "event_id"), "event_id", "left")
        .select("event_id", F.coalesce("cluster_id", "border_cluster").alias("cluster_id"), "is_core")
    )
