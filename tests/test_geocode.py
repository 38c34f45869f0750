"""Lookup keys, coordinate checks and geocoder candidate choice.

Addresses and geocoder answers are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.functions import fields
from leaseline.operators import geocode


@pytest.mark.parametrize(
    "address,key",
    [
        ("3/12 Elm St", "12 Elm St"),
        ("3 12 Elm St", "12 Elm St"),
        ("12 Elm St", "12 Elm St"),
        ("1/2/12 Elm St", "2/12 Elm St"),
        ("12 1st Ave", "1st Ave"),
        ("3 / 12 Elm St", " 12 Elm St"),
    ],
)
def test_api_keys(spark, address, key):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(fields.geocode_key_api(F.col("a"))).first()[0] == key


@pytest.mark.parametrize(
    "address,key",
    [("3/12 Elm St", "12+Elm+St"), ("3 12 Elm St", "3+12+Elm+St"), ("3 / 12 Elm St", "+12+Elm+St")],
)
def test_map_keys(spark, address, key):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(fields.geocode_key_map(F.col("a"))).first()[0] == key


@pytest.mark.parametrize(
    "address,complete",
    [
        ("12 Elm St, Northvale QLD 4000", True),
        ("Elm St, Northvale QLD 4000", False),
        ("12 Elm St, Northvale QLD", False),
        ("12 Elm St, Northvale QLD 4000 ", False),
    ],
)
def test_complete_addresses(spark, address, complete):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(fields.is_complete_address(F.col("a"))).first()[0] is complete


def test_box(spark):
    rows = [(1, "a", -45.0, 110.0), (2, "b", -10.0, 155.0), (3, "c", -36.8, 174.7), (4, "d", None, 174.7)]
    df = spark.createDataFrame(rows, schemas.ADDRESS)
    got = {r.address_id: (r.latitude, r.longitude) for r in geocode.validate_coordinates(df).collect()}
    assert got == {1: (-45.0, 110.0), 2: (-10.0, 155.0), 3: (None, None), 4: (None, 174.7)}


def _responses(spark, rows):
    cand = "array<struct<lat:string,lon:string,address:struct<suburb:string,town:string>>>"
    return spark.createDataFrame(
        [(i, None, key, outcome, c) for i, (key, outcome, c) in enumerate(rows)],
        f"snapshot_id long, fetched_at timestamp, geocode_key string, outcome string, candidates {cand}",
    )


def _cand(lat, suburb=None, town=None):
    return (str(lat), "153.0", (suburb, town))


def test_candidate_choice(spark):
    key = "12 Elm St, Northvale"
    rows = [
        (key, "ok", [_cand(-27.1, suburb="Eastvale"), _cand(-27.2, town="NORTHVALE"), _cand(-27.3, suburb="Northvale")]),
        ("one", "ok", [_cand(-27.4, suburb="Eastvale")]),
        ("none", "ok", [_cand(-27.5, suburb="Eastvale"), _cand(-27.6, suburb="Westvale")]),
        ("empty", "ok", []),
        ("bad", "ok", [("north", "153.0", (None, None))]),
    ]
    got = {r.geocode_key: r.latitude for r in geocode.resolve_geocode_candidates(_responses(spark, rows)).collect()}
    assert got == {key: -27.2, "one": -27.4, "none": None, "empty": None, "bad": None}


def test_failed_lookups(spark):
    rows = [
        ("retry-only", "retry", []),
        ("unauthorised", "failed", []),
        ("empty", "ok", []),
        ("good", "ok", [_cand(-27.4)]),
    ]
    cache = spark.createDataFrame([("old",), ("old",)], schemas.GEOCODE_FAILURES)
    got = sorted(r.geocode_key for r in geocode.record_failed_lookups(cache, _responses(spark, rows)).collect())
    assert got == ["empty", "old", "unauthorised"]


def test_geocoder_outcomes(spark):
    targets = spark.createDataFrame(
        [
            (1, "10 Good St, Northvale"),
            (2, "20 Far St, Northvale"),
            (3, "30 Fail St, Northvale"),
            (4, "40 Wait St, Northvale"),
            (5, "50 Known St, Northvale"),
            (6, "60 None St, Northvale"),
        ],
        "address_id long, address string",
    )
    failures = spark.createDataFrame([("50 Known St, Northvale",)], schemas.GEOCODE_FAILURES)
    rows = [
        ("10 Good St, Northvale", "ok", [_cand(-27.4)]),
        ("20 Far St, Northvale", "ok", [("-36.8", "174.7", (None, None))]),
        ("30 Fail St, Northvale", "failed", []),
        ("40 Wait St, Northvale", "retry", []),
        ("50 Known St, Northvale", "ok", [_cand(-27.5)]),
    ]
    got = {
        r.address_id: (r.outcome, r.latitude)
        for r in geocode.geocode_addresses_api(targets, failures, _responses(spark, rows)).collect()
    }
    assert got == {
        1: ("resolved", -27.4),
        2: ("failed", None),
        3: ("failed", None),
        4: ("pending", None),
        6: ("pending", None),
    }


def test_cycle_geocodes_the_addresses_of_all_seen_listings(spark, sf0001):
    from leaseline.plans import jobs
    from leaseline.sources.tables import read_table

    found = {r.address_id for r in jobs.geocode_cycle_listings(spark, sf0001).collect()}
    seen = {r.listing_id for r in jobs.union_seen_listings(spark, sf0001).collect()}
    stored = {r.address_id: r.latitude for r in read_table(spark, sf0001, "address").collect()}
    owners = read_table(spark, sf0001, "listing").collect()
    owners += jobs.discover_listings(spark, sf0001).collect()
    missing = {r.address_id for r in owners if r.listing_id in seen and stored.get(r.address_id, 0) is None}
    assert missing and missing == found & set(stored)


@pytest.mark.parametrize(
    "address,location",
    [
        ("3/12 Elm St, Mont Vale NSW 2000 ", "mont-vale-nsw"),
        ("1 Elm St, Unit 2,  Élan  Bay  qld", "élan-bay-qld"),
        ("1 Elm St, NSW 2000", None),
        ("1 Elm St Mont Vale NSW 2000", None),
        ("1 Elm St, Mont Vale NSW 200", None),
        (None, None),
    ],
)
def test_location_of_an_address(spark, address, location):
    row = spark.createDataFrame([(address,)], "address string").select(fields.address_location(F.col("address"))).first()
    assert row[0] == location


@pytest.mark.parametrize(
    "captures,waits",
    [
        ([], [None] * 3),
        ([("a", 200)], [0, 0]),
        ([("a", 503)], [5, 5, 5]),
        ([("a", 429)], [1.5, 3, 4.5]),
        ([("a", 429), ("b", 502)], [5, 6.5, 8]),
        ([("b", 401), ("a", None)], [0, 0]),
    ],
)
def test_when_to_ask_the_geocoder_again(spark, captures, waits):
    import datetime as dt

    from leaseline.plans.cycle import next_geocode_requests
    from tests.builders import at, hours

    address = spark.createDataFrame([(i, key, None, None) for i, key in enumerate("cabbx")], schemas.ADDRESS)
    failures = spark.createDataFrame([("x",)], schemas.GEOCODE_FAILURES)
    rows = [(i, "geocode", f"https://geocode.example/search?q={key}", None, at(1), status, status is None, "[]") for i, (key, status) in enumerate(captures)]
    out = next_geocode_requests(spark, address, failures, spark.createDataFrame(rows, schemas.SNAPSHOTS)).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, len(waits) + 1))
    assert [None if r.ask_at is None else round((hours(r.ask_at) - 1) * 3600, 3) for r in out] == waits
    asked = {key for key, _ in captures}
    assert [r.geocode_key for r in out] == sorted((r.geocode_key for r in out), key=lambda k: (k not in asked, k))
