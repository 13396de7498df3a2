"""Reports over a fixed assignment of invented neighbourhoods, and the dashboard filters."""

from __future__ import annotations

import pytest

from platewise.operators import clustering
from platewise.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def assignments(spark):
    rows = [(0, "A", "North", 4.0, 10.0), (0, "B", "North", 4.25, 30.0), (0, "C", "South", 3.0, 30.0),
            (1, "D", "South", 2.125, 5.0), (1, "E", "South", 2.0, 7.0)]
    ddl = "cluster int, neighbourhood string, zone string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame([(*r, 100.0, 0.5, 0.0, 3.0) for r in rows], ddl)


def test_profiles_average_unscaled_features(spark, assignments):
    names = spark.createDataFrame([(0, "Busy")], "cluster int, cluster_name string")
    rest = (100.0, 0.5, 0.0, 3.0)
    assert [tuple(r) for r in clustering.cluster_profiles(assignments, names).collect()] == [
        (0, "Busy", 3, 3.75, 23.33, *rest), (1, None, 2, 2.06, 6.0, *rest)]


def test_top_members_have_most_votes(assignments):
    assert [tuple(r) for r in clustering.top_cluster_members(assignments, 2).collect()] == [
        (0, 1, "B"), (0, 2, "C"), (1, 1, "E"), (1, 2, "D")]
