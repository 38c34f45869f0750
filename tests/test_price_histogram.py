"""A price histogram kept by differences gives the same band counts and bands as a recount."""

from __future__ import annotations

import random

import pytest

from leaseline.operators import bands, price_histogram
from leaseline.plans import jobs
from leaseline.sources.tables import read_table
from tests.builders import store

BANDS = "bed_class string, lower_price int, upper_price int"


def random_rows(rng: random.Random) -> dict[str, list]:
    """Listings of forty addresses, some shared, with open and closed spells."""
    return {
        "address": [(i, f"{i} A St", None, None) for i in range(40)],
        "address_history": [(i, rng.randrange(8), 1, 1, 0) for i in range(40)],
        "listing": [(f"l{i}", rng.randrange(40)) for i in range(90)],
        "listing_history": [(f"l{i}", rng.randrange(1, 60) * 10, 0, rng.choice([None, None, 5])) for i in range(90)],
    }


def counts(df, column="stored_count"):
    return sorted((repr((r.bed_class, r.lower_price, r.upper_price)), r[column]) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_differences_equal_a_recount(spark, seed):
    rng = random.Random(seed)
    rows = random_rows(rng)
    before = store(spark, **rows)
    touched = {f"l{i}" for i in rng.sample(range(90), 12)} | {"new1", "new2", "gone"}
    spells = [(l, rng.randrange(1, 60) * 10 if l in touched else p, f, rng.choice([None, 7]) if l in touched else u) for l, p, f, u in rows["listing_history"]]
    homes = {a for l, a in rows["listing"] if l in touched}
    after = store(
        spark,
        rows["address"],
        rows["address_history"] + [(a, rng.randrange(8), 1, 1, 3) for a in homes],
        rows["listing"] + [("new1", 3), ("new2", 4)],
        spells + [("new1", 205, 1, None), ("new2", 305, 1, None)],
    )
    ids = spark.createDataFrame([(l,) for l in touched] * 2, "listing_id string")
    old, changes = price_histogram.price_histogram(before), price_histogram.histogram_changes(before, after, ids)
    ranges = spark.createDataFrame(
        [("2", 0, 301), ("2", 0, 301), ("3", 100, 500), ("5-any", 0, 999), ("6", 0, 999), (None, 0, 9), ("1", None, 5)], BANDS
    )
    report = price_histogram.band_count_changes(old, changes, ranges)
    assert counts(report) == counts(bands.band_counts(after, ranges))
    assert counts(report, "count_before") == counts(bands.band_counts(before, ranges))
    merged = price_histogram.merge_histograms(old, changes)
    cells = sorted(map(tuple, merged.collect()))
    assert cells == sorted(map(tuple, price_histogram.price_histogram(after).collect()))
    assert len(cells) > 20
    adaptive = bands.adaptive_bands_from_histogram(merged, cap=4)
    assert sorted(map(tuple, adaptive.collect())) == sorted(map(tuple, bands.adaptive_price_bands(after, cap=4).collect()))


def test_refreshing_reports_the_new_counts(spark, odd_dir):
    report = jobs.band_count_changes(spark, odd_dir).collect()
    before = bands.band_counts(jobs._store(spark, odd_dir), read_table(spark, odd_dir, "bands"))
    assert sorted((repr(r[:3]), r.count_before) for r in report) == counts(before)
    assert any(r.change for r in report)
    assert all(r.stored_count == r.count_before + r.change >= 0 for r in report)
