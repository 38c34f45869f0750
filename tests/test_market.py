"""Rent reports, band splitting and paging requests on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaseline.operators import bands, comparables, maintenance, market
from leaseline.plans import cycle
from tests.builders import hours, observations, store

BANDS = "bed_class string, lower_price int, upper_price int"
DAY = 24


def test_bands_split_where_the_site_reports_too_many(spark):
    ranges = spark.createDataFrame(
        [("2", 0, 101), ("2", 0, 101), ("3", 7, 8), ("1", 0, 10), ("4", None, 9), (None, 0, 4)], BANDS
    )
    reported = spark.createDataFrame(
        [
            ("2", 0, 101, 5000), ("2", 0, 50, 1001), ("2", 50, 101, 1000), ("2", 25, 50, 3),
            ("3", 7, 8, 2000), ("4", None, 9, 3000), (None, 0, 4, 1001),
        ],
        f"{BANDS}, reported_count int",
    )
    rows = bands.split_bands_by_reported_count(ranges, reported).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [
            ("2", 0, 25, None, "uncounted"), ("2", 25, 50, 3, "ok"), ("2", 50, 101, 1000, "ok"),
            ("3", 7, 8, 2000, "overfull"), ("1", 0, 10, None, "uncounted"), ("4", None, 9, 3000, "overfull"),
            (None, 0, 2, None, "uncounted"), (None, 2, 4, None, "uncounted"),
        ],
        key=repr,
    )


def test_monthly_rents(spark):
    tables = store(
        spark,
        address=[(1, "1 A St 3000  ", None, None), (2, "2 B St", None, None), (3, "3 C St 3000", None, None)],
        address_history=[(1, 2, 1, 1, 0), (1, 5, 1, 1, 1), (3, 7, 1, 1, 0)],
        listing=[("a", 1), ("b", 2), ("c", 3)],
        listing_history=[
            ("a", 400, 0, 31 * DAY),  # ends as February begins
            ("a", 450, 31 * DAY, None),
            ("a", 999, 5, 5),  # no length
            ("b", 100, 0, None),  # its address has no version
            ("c", 501, 40 * DAY, 60 * DAY),
            ("c", 501, 40 * DAY, 60 * DAY),
        ],
    )
    rows = market.monthly_rents_by_postcode(tables).collect()
    assert sorted(map(tuple, rows)) == [
        (dt.date(2026, 1, 1), "3000", "5-any", 1, 400.0),
        (dt.date(2026, 2, 1), "3000", "5-any", 2, 475.5),
        (dt.date(2026, 3, 1), "3000", "5-any", 2, 475.5),
    ]


def test_rent_changes_between_lets(spark):
    tables = store(
        spark,
        address=[(1, "Same", None, None), (2, "Same", None, None), (3, "Other", None, None)],
        listing=[("a", 1), ("b", 2), ("c", 1), ("d", 1), ("e", 3), ("z", 2)],
        listing_history=[
            ("a", 300, 0, 10), ("a", 320, 10, 50),
            ("b", 350, 20, 50),  # overlaps a, ends with it
            ("c", 400, 50, 50),  # no length: must not be its own previous let
            ("d", 380, 200, None),
            ("e", 100, 0, 1),
            ("z", 500, 90, 95),
        ],
    )
    rows = market.rent_changes_between_lets(tables).collect()
    got = {r.listing_id: (r.previous_listing_id, hours(r.ended_at), r.previous_price, r.price, r.change) for r in rows}
    assert got == {
        "c": ("b", 50, 350, 400, 50),
        "z": ("c", 50, 400, 500, 100),
        "d": ("z", 95, 500, 380, -120),
    }


def test_price_moves_count_in_the_band_of_the_old_price(spark):
    feed = observations(
        spark,
        [
            ("a", 0, 1, True, 400, 2), ("a", 1, 2, True, 420, 2), ("a", 2, 3, True, 410, 2),
            ("a", 3, 4, False, None, 2), ("a", 4, 5, True, 300, 2),  # back on the market: no move
            ("b", 0, 6, True, 405, 6), ("b", 1, 7, True, 500, None),
            ("b", 2, 8, True, 490, 6), ("b", 2, 8, True, 490, 6),
        ],
    )
    rows = market.price_moves_by_band(
        feed, spark.createDataFrame([("2", 399, 500), ("2", 399, 500), ("5-any", 400, 501)], BANDS)
    ).collect()
    monday = dt.date(2025, 12, 29)
    assert sorted(map(tuple, rows)) == [
        ("2", 399, 500, monday, 1, 1, 1, 5.0),
        ("5-any", 400, 501, monday, 1, 0, 1, -10.0),
    ]


class _Captures(cycle.Captures):
    """Captures whose cards are given, not parsed."""

    def cards(self):
        return self.page_fields


def test_next_paging_requests(spark):
    key = ("2", 0, 100)
    pages = spark.createDataFrame(
        [(*key, 0, None), (*key, 1, "timeout"), ("3", 0, 9, 0, "complete")], f"{BANDS}, page int, stop_reason string"
    )
    newest = spark.createDataFrame(
        [(*key, 1, 11, False), (*key, 2, 12, True), (*key, 3, 13, False)],
        f"{BANDS}, page int, snapshot_id long, timed_out boolean",
    )
    cards = spark.createDataFrame(
        [
            (10, *key, 1, "replaced"), (11, *key, 1, "new"), (11, *key, 1, "new"), (11, *key, 1, ""),
            (11, *key, 1, "stored"), (11, *key, 1, "captured"), (11, *key, 1, "late"), (13, *key, 3, "unread"),
        ],
        f"snapshot_id long, {BANDS}, page int, listing_id string",
    )
    site = "https://www.rentals.example/"
    snapshots = spark.createDataFrame(
        [("detail", site + "captured", False), ("detail", site + "late", True)],
        "kind string, url string, timed_out boolean",
    )
    tables = store(spark, listing=[("stored", 1)], listing_history=[("stored", 1, 0, None)])
    replay = cycle.Paging(None, None, newest, None, pages)
    rows = cycle.next_paging_requests(tables, _Captures(snapshots, cards), replay).collect()
    assert {(r.kind, r.key) for r in rows} == {("search", "2|0|100"), ("detail", "new"), ("detail", "late")}
    assert len(rows) == 3
    search = next(r.url for r in rows if r.kind == "search")
    assert search == (
        site + "rent/?price=0-100&bedrooms=2&page=2&excludedeposittaken=1&ssubs=0&sort=dateupdated-desc"
    )


def test_rent_index_equals_least_squares(spark):
    rng = np.random.default_rng(5)
    listings, spells = [], []
    for i in range(120):  # several listings share a dwelling; most have a few months
        listings.append((f"l{i}", int(rng.integers(1, 40))))
        start = int(rng.integers(0, 300)) * DAY
        spells.append((f"l{i}", int(rng.integers(300, 900)), start, start + int(rng.integers(1, 90)) * DAY))
    spells += [("l0", 0, 500 * DAY, 501 * DAY), ("l1", 70, 900 * DAY, 901 * DAY), ("alone", 80, 960 * DAY, 1000 * DAY)]
    tables = store(
        spark,
        address=[(i, f"{i % 30} A St", None, None) for i in range(1, 41)] + [(99, "99 Far St", None, None)],
        address_history=[(i, 2, 1, 1, 0) for i in range(1, 41)] + [(99, 2, 1, 1, 0)],
        listing=[*listings, ("alone", 99)],
        listing_history=spells + spells[:9],
    )
    rents = [r for r in market._monthly_rents(tables).collect() if r.rent > 0]
    homes, months = sorted({r.address for r in rents}), sorted({r.month for r in rents})
    design = np.zeros((len(rents), len(homes) + len(months)))
    for k, r in enumerate(rents):
        design[k, homes.index(r.address)] = design[k, len(homes) + months.index(r.month)] = 1
    level = np.linalg.lstsq(design, np.log([r.rent for r in rents]), rcond=None)[0][len(homes):]
    got = {r.month: r for r in market.like_for_like_rent_index(tables).collect()}
    assert sorted(got) == months
    assert sum(r.rents for r in got.values()) == len(rents)
    # Only the far dwelling has rents in the last months, so nothing links them to the first.
    apart = [m for m in months if {r.address for r in rents if r.month == m} == {"99 Far St"}]
    assert apart
    for month, own in zip(months, level):
        if month in apart:
            assert got[month].rent_index is None
        else:
            assert got[month].rent_index == pytest.approx(100 * np.exp(own - level[0]))


def test_comparables_in_busy_and_empty_country(spark):
    rng = np.random.default_rng(3)
    places = [(-33.9, 151.2)] * 60  # one building, one point
    places += [(-33.9 + a, 151.2 + b) for a, b in rng.normal(0, 0.0004, (150, 2))]
    places += [(-33.9 + a, 151.2 + b) for a, b in rng.normal(0, 0.04, (80, 2))]
    places += [(-44.99, 110.0), (-44.99, 110.06), (-10.0, 155.0), (-50.0, 150.0)]
    texts = [f"{i if i % 3 else 7} High St" for i in range(len(places))]  # a third share one text
    prices = rng.integers(200, 900, len(places)).tolist()
    tables = store(
        spark,
        address=[(i, texts[i], *map(float, p)) for i, p in enumerate(places)],
        address_history=[(i, 2, 1, 1, 0) for i in range(len(places))],
        listing=[(f"l{i:03}", i) for i in range(len(places))],
        listing_history=[(f"l{i:03}", p, 0, None) for i, p in enumerate(prices)],
    )
    lat, lon = np.radians(np.array(places)).T

    def nearest(i):
        half = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(half))
        others = sorted((km[j], j) for j in range(len(places) - 1) if km[j] <= 5 and texts[j] != texts[i])
        return [prices[j] for _, j in others[:10]]

    got = {r.listing_id: (r.comparables, r.median_rent) for r in comparables.rents_against_comparables(tables).collect()}
    want = {f"l{i:03}": nearest(i) for i in range(len(places) - 1)}
    assert got == {k: (len(v), float(np.median(v)) if v else None) for k, v in want.items()}


def test_spellings_of_one_dwelling(spark):
    stored = spark.createDataFrame(
        [(5, "4 / 39  Long Street , Rater QLD 7725"), (3, "Unit 4, 39 long st, rater qld 7725"), (1, "12 1st Ave, Rater QLD 7725"), (9, None)],
        "address_id long, address string",
    )
    seen = ["4 39 LONG ST, Rater QLD 7725", "4/39 Long Street, Rater QLD", "12/1st Ave, Rater QLD 7725", "12 1ST Avenue, Rater QLD 7725", None, ""]
    rows = maintenance.link_address_spellings(stored, spark.createDataFrame([(s,) for s in seen], "address string")).collect()
    assert {r.address: r.address_id for r in rows} == {
        "4 / 39  Long Street , Rater QLD 7725": 3, "Unit 4, 39 long st, rater qld 7725": 3, seen[0]: 3,
        seen[1]: None, "12 1st Ave, Rater QLD 7725": 1, seen[2]: None, seen[3]: 1, "": None,
    }
    assert len(rows) == 8


def test_comparables_of_a_dense_town_pair_few_listings(spark):
    # A made-up town of 900 dwellings, 22 metres apart.
    homes = [(f"l{i}", f"{i} Test St", "2", 500, -33.8 + i // 30 * 2e-4, 151.0 + i % 30 * 2e-4) for i in range(900)]
    listings = spark.createDataFrame(
        homes, "listing_id string, address string, bed_class string, price int, latitude double, longitude double"
    )
    found = comparables._nearby(listings).groupBy("address").count().agg(F.min("count"), F.max("count")).first()
    assert comparables.NEAREST <= found[0] and found[1] <= 3 * comparables.NEAREST
