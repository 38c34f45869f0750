"""Band membership, counts, reconciliation, adaptive splitting and quantiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from leaseline.operators import bands
from leaseline.plans import jobs
from leaseline.sources.store import store_from_tables
from tests.builders import priced_store


def test_band_membership_is_strict(spark):
    st = priced_store(
        spark,
        [
            ("a", 5, 401, True),
            ("b", 7, 599, True),
            ("c", 5, 400, True),
            ("d", 5, 600, True),
            ("e", 4, 500, True),
            ("f", 6, 500, False),
        ],
    )
    got = {r.listing_id for r in bands.available_in_band(st, "5-any", 400, 600).collect()}
    assert got == {"a", "b"}
    half = {r.listing_id for r in bands.available_in_band(st, "5-any", 400, 600, "half_open").collect()}
    assert half == {"a", "b", "c"}


def test_counts_keep_every_band_row(spark):
    st = priced_store(spark, [("a", 2, 450, True), ("b", 2, 500, True), ("c", 2, 550, True)])
    band_rows = spark.createDataFrame(
        [("2", 400, 500), ("2", 500, 600), ("", 0, 1000), (None, None, None), ("3", 0, 1000)],
        "bed_class string, lower_price int, upper_price int",
    )
    got = {(r.bed_class, r.lower_price): r.stored_count for r in bands.band_counts(st, band_rows).collect()}
    assert got == {("2", 400): 1, ("2", 500): 1, ("", 0): 0, (None, None): 0, ("3", 0): 0}
    reported = spark.createDataFrame(
        [("2", 400, 500, 1), ("2", 500, 600, 3), ("3", 0, 1000, None)],
        "bed_class string, lower_price int, upper_price int, reported_count int",
    )
    status = {
        (r.bed_class, r.lower_price): (r.status, r.gap)
        for r in bands.reconcile_counts(bands.band_counts(st, band_rows), reported).collect()
    }
    assert status[("2", 400)] == ("complete", 0)
    assert status[("2", 500)] == ("missing", 2)
    assert status[("3", 0)] == ("unknown", None)
    assert status[("", 0)] == ("unknown", None)


def test_surplus_is_reported_per_band(spark):
    st = priced_store(spark, [("a", 2, 450, True), ("b", 2, 460, True)])
    band_rows = spark.createDataFrame([("2", 400, 500)], "bed_class string, lower_price int, upper_price int")
    reported = spark.createDataFrame([("2", 400, 500, 1)], "bed_class string, lower_price int, upper_price int, reported_count int")
    row = bands.reconcile_counts(bands.band_counts(st, band_rows), reported).first()
    assert (row.status, row.gap) == ("surplus", -1)


def test_bucketed_join_matches_broadcast(spark):
    st = priced_store(spark, [(str(i), i % 6, 100 + 37 * i, True) for i in range(60)])
    band_rows = spark.createDataFrame(
        [(c, lo, lo + 300) for c in ["0", "1", "2", "5-any"] for lo in range(0, 3000, 250)],
        "bed_class string, lower_price int, upper_price int",
    )
    small = sorted(bands.assign_bands(st, band_rows).collect())
    large = sorted(bands.assign_bands(st, band_rows, max_broadcast_rows=0).collect())
    assert small == large and small


def test_adaptive_bands_small_example(spark):
    prices = [1, 2, 3, 5, 5, 5, 6]
    st = priced_store(spark, [(f"l{i}", 2, p, True) for i, p in enumerate(prices)])
    got = bands.adaptive_price_bands(st, cap=2, lower=0, upper=16).where("bed_class = '2'").collect()
    assert sorted((r.lower_price, r.upper_price, r.listing_count, r.overfull) for r in got) == [
        (0, 2, 1, False),
        (2, 4, 2, False),
        (4, 5, 0, False),
        (5, 6, 3, True),
        (6, 8, 1, False),
        (8, 16, 0, False),
    ]
    others = bands.adaptive_price_bands(st, cap=2, lower=0, upper=16).where("bed_class <> '2'").collect()
    assert sorted(r.bed_class for r in others) == ["0", "1", "3", "4", "5-any"]


def test_adaptive_bands_tile_the_range(spark, sf001):
    st = store_from_tables(spark, sf001)
    cap = 50
    got = bands.adaptive_price_bands(st, cap=cap).collect()
    population = bands.classed_listings(st).where((F.col("price") >= 0) & (F.col("price") < 50000))
    total = population.count()
    assert sum(r.listing_count for r in got) == total
    for bed_class in bands.BED_CLASSES:
        ranges = sorted((r.lower_price, r.upper_price) for r in got if r.bed_class == bed_class)
        assert ranges[0][0] == 0 and ranges[-1][1] == 50000
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    assert all(r.listing_count <= cap or (r.overfull and r.upper_price - r.lower_price == 1) for r in got)


def test_quantiles_are_within_one_percent(spark, sf001):
    st = store_from_tables(spark, sf001)
    quantiles = jobs.price_quantiles_by_bed_class(spark, sf001).collect()
    population = bands.classed_listings(st).groupBy("bed_class").agg(F.collect_list("price").alias("p")).collect()
    prices = {r.bed_class: r.p for r in population}
    assert {r.bed_class for r in quantiles} == set(prices)
    for r in quantiles:
        values = prices[r.bed_class]
        n = len(values)
        below = sum(v < r.price for v in values)
        at_or_below = sum(v <= r.price for v in values)
        assert below <= r.quantile * n + 0.01 * n
        assert at_or_below >= r.quantile * n - 0.01 * n
