"""Rows set aside by the warehouse's rules, and members spelt in several ways."""

from __future__ import annotations

import pytest

from platewise.operators import members
from platewise.schemas import CLEANED_SCHEMA


@pytest.fixture()
def cleaned(spark):
    """Cleaned rows from (name, location, cuisine, type, rate, cost); the rest is null. All are made up."""

    def build(*rows):
        columns = ["name", "location", "primary_cuisine", "rest_type", "rate", "approx_cost_for_two"]
        values = [dict(zip(columns, row), zone="Other") for row in rows]
        return spark.createDataFrame([tuple(v.get(c) for c in CLEANED_SCHEMA.names) for v in values], CLEANED_SCHEMA)

    return build


def test_every_fault_is_named(cleaned):
    rows = cleaned(
        ("fine", "A" * 100, None, None, 99.94, 2147483647.4), (None, "A" * 101, "C", "D", 4.0, 1.0),
        ("N" * 256, None, "C" * 101, "T" * 101, 99.95, 2147483647.5), ("N" * 255, None, "", None, -100.0, None))
    found = [r.faults for r in members.with_faults(rows).collect()]
    assert found == [[], ["name", "location"], ["name", "primary_cuisine", "rest_type", "rate", "approx_cost_for_two"], ["rate"]]
    counts = dict(tuple(r) for r in members.fault_counts(members.with_faults(rows).filter("size(faults) > 0")).collect())
    assert (counts["all"], counts["name"], counts["rate"], counts["zone"]) == (3, 2, 2, 0)


def test_spellings_become_one_member(spark, cleaned):
    lookup = spark.createDataFrame([("Old Town", "North")], "location string, zone string")
    rows = cleaned(("Caf\u00e9 X", "old  town", "Thai", "Bar"), ("caf\u00e9\u00a0x ", "old  town", "thai", None),
                   ("Cafe X", "OLD TOWN", "thai", "Bar"), (None, None, "", "bar"))
    spellings = members.double_spellings(rows, lookup)
    assert {tuple(r) for r in spellings.collect()} == {
        ("dim_location", "old  town", "Old Town", 2), ("dim_location", "OLD TOWN", "Old Town", 1),
        ("dim_restaurant", "caf\u00e9\u00a0x ", "Caf\u00e9 X", 1), ("dim_cuisine", "Thai", "thai", 1),
        ("dim_restaurant_type", "bar", "Bar", 1)}
    kept = members.respelt(rows, spellings, lookup).select("name", "location", "zone", "primary_cuisine", "rest_type")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        ("Caf\u00e9 X", "Old Town", "North", "thai", "Bar"), ("Caf\u00e9 X", "Old Town", "North", "thai", None),
        ("Cafe X", "Old Town", "North", "thai", "Bar"), (None, None, "Other", "", "Bar")]))
