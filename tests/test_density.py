"""Clusters that face each other across a gap."""

import random

import pytest

from fleetlake.functions.geo import EARTH_RADIUS_M
from fleetlake.operators import density
from helpers import event, events_df

METRE = 360 / (2 * 3.141592653589793 * EARTH_RADIUS_M)


def _cluster(rng, name, count, north, size):
    """Made-up events in a square of ``size`` metres on the equator, beginning ``north`` metres from it, one on its lower edge and one on its upper."""
    spots = [(0, 0), (size, 0)] + [(rng.uniform(0, size), rng.uniform(0, size)) for _ in range(count - 2)]
    return [event(f"{name}{i:05}", location={"latitude": (north + y) * METRE, "longitude": 10 + x * METRE}) for i, (y, x) in enumerate(spots)]


@pytest.mark.parametrize("gap, clusters", [(12, 1), (25, 1), (29.99, 1), (30.01, 2), (45, 2)])
def test_clusters_join_when_their_nearest_points_are_close(spark, gap, clusters):
    rng = random.Random(1)
    rows = _cluster(rng, "depot", 3000, 100, 15) + _cluster(rng, "street", 8, 115 + gap, 5)
    found = density.density_clusters(events_df(spark, rows)).collect()
    assert len(found) == 3008
    assert len({r["cluster_id"] for r in found}) == clusters and all(r["cluster_id"] for r in found)
