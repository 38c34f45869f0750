"""Page fields, prices, counts, features and availability from hand-written pages.

All pages and addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.functions import fields
from leaseline.functions.html import PAGES_AT_ONCE, parse_batches, parse_page
from leaseline.operators import extract

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

DETAIL = """<html><head><title>12 Elm St Northvale - For rent</title></head><body>
<h1>12 Elm St,
Northvale</h1>
<div data-testid="listing-details__listing-summary-title-name">$650 per week</div>
<div data-testid="property-features-wrapper">
<span data-testid="property-features-feature">3<span> Beds</span></span>
<span data-testid="property-features-feature">2<span> Baths</span></span>
<span data-testid="property-features-feature">−<span> Parking</span></span>
<span data-testid="property-features-feature">450<span>m²</span></span>
</div>
<div data-testid="property-features-wrapper">
<span data-testid="property-features-feature">9<span> Beds</span></span>
</div>
</body></html>"""

SEARCH = """<html><body><h1 data-testid="summary">1,234 Properties</h1><ul>
<li data-testid="listing-2100000001"><div data-testid="listing-card-wrapper-standard">a</div></li>
<li data-testid="listing-2100000002"><div data-testid="listing-card-wrapper-premiumplus">b</div></li>
<li data-testid="short"><div data-testid="listing-card-wrapper-standard">c</div></li>
<li><div data-testid="listing-card-wrapper-standard">d</div></li>
<li data-testid="listing-2100000001"><div data-testid="listing-card-wrapper-standard">a</div></li>
</ul></body></html>"""


def test_parse_detail_page():
    got = parse_page(DETAIL)
    assert got["title"] == "12 Elm St Northvale - For rent"
    assert got["h1s"] == ["12 Elm St, Northvale"]
    assert got["price_text"] == "$650 per week"
    assert got["features"] == ["3\nBeds", "2\nBaths", "−\nParking", "450\nm²"]
    assert got["wrappers"] == 2
    assert got["has_tag"] is False
    assert got["has_summary"] is False


def test_parse_search_page():
    got = parse_page(SEARCH)
    assert got["summary_text"] == "1,234 Properties"
    assert got["has_summary"] is True
    assert got["card_keys"] == [
        "listing-2100000001",
        "listing-2100000002",
        "short",
        None,
        "listing-2100000001",
    ]


def test_parse_missing_and_broken_pages():
    assert parse_page(None)["features"] is None
    broken = parse_page("<html><h1>Unclosed <b>bold</h1><div data-testid='summary'>x")
    assert broken["h1s"] == ["Unclosed bold"]
    assert broken["has_summary"] is True
    assert broken["summary_text"] is None


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,price",
    [
        ("$650 per week", 650),
        ("$1,200 pw", 1200),
        ("$1200", 1200),
        ("$12,500", 12500),
        ("$500 - $550", 500),
        ("$550.50", 550),
        ("$120,000", 120),
        ("$1,200,000", 1200),
        ("$1.2k", 1),
        ("Bond $2,600, rent $650", 2600),
        ("$ 650", None),
        ("Contact agent", None),
        ("$99999999999", None),
        (None, None),
    ],
)
def test_prices(spark, text, price):
    assert _one(spark, fields.price_from_text, text) == price


@pytest.mark.parametrize(
    "heading,count",
    [("842 Properties for rent", 842), ("0 Properties", 0), ("1,234 Properties", 1), ("No exact matches", None), (None, None)],
)
def test_reported_counts(spark, heading, count):
    assert _one(spark, fields.leading_count, heading) == count


@pytest.mark.parametrize(
    "tokens,expected",
    [
        (["3\nBeds", "2\nBaths", "1\nParking"], (3, 2, 1)),
        (["2\nBeds", "−\nParking", "450\nm²"], (2, 0, 0)),
        (["2\nBeds", "4\nBeds"], (4, 0, 0)),
        (["1\nBed", "1\nShared bath"], (1, 0, 0)),
        (["2\nBaths", "1.5\nBaths"], (0, 2, 0)),
        (["3 Beds"], (0, 0, 0)),
        (["2\nGarage"], (0, 0, 0)),
        (["1\nCarport"], (0, 0, 1)),
        ([], (0, 0, 0)),
        (None, (None, None, None)),
    ],
)
def test_features(spark, tokens, expected):
    df = spark.createDataFrame([(tokens,)], "f array<string>")
    beds, baths, cars = fields.feature_counts(F.col("f"))
    row = df.select(beds, baths, cars).first()
    assert tuple(row) == expected


BASE_TITLE = "12 Elm St Northvale - For rent"


@pytest.mark.parametrize(
    "h1s,title,final_url,tag,reason",
    [
        (["12 Elm St, Northvale"], BASE_TITLE, "https://x.example/1", False, None),
        ([""], BASE_TITLE, "https://x.example/1", False, None),
        ([], BASE_TITLE, "https://x.example/1", False, "h1_count"),
        (["12 Elm St, Northvale", "x"], BASE_TITLE, "https://x.example/1", False, "h1_count"),
        (["12 Elm St, Northvale"], BASE_TITLE.upper(), "https://x.example/1", False, "title_mismatch"),
        (["12 Elm St, Northvale"], BASE_TITLE, "https://x.example/property-profile/1", False, "property_profile"),
        (["12 Elm St, Northvale"], BASE_TITLE, "https://x.example/1", True, "listing_tag"),
    ],
)
def test_availability(spark, h1s, title, final_url, tag, reason):
    df = spark.createDataFrame([(h1s, title, final_url, tag)], "h array<string>, t string, u string, g boolean")
    got = df.select(fields.availability_reason(F.col("h"), F.col("t"), F.col("u"), F.col("g"))).first()[0]
    assert got == reason


def _snapshots(spark, rows):
    full = [
        (sid, kind, url, final or url, T0 + dt.timedelta(minutes=sid), status, timed_out, body)
        for sid, kind, url, final, status, timed_out, body in rows
    ]
    return spark.createDataFrame(full, schemas.SNAPSHOTS)


def test_observations_from_pages(spark):
    no_wrapper = DETAIL.replace("property-features-wrapper", "other")
    snaps = _snapshots(
        spark,
        [
            (1, "detail", "https://www.rentals.example/2100000001", None, 200, False, DETAIL),
            (1, "detail", "https://www.rentals.example/2100000001", None, 200, False, DETAIL),
            (2, "detail", "https://www.rentals.example/2100000002", None, 200, False, no_wrapper),
            (3, "detail", "https://www.rentals.example/2100000003", None, 200, False,
             DETAIL.replace("$650 per week", "Contact agent")),
            (4, "detail", "https://www.rentals.example/2100000004", None, None, True, None),
            (5, "search", "https://www.rentals.example/rent/?price=0-100&bedrooms=2&page=1", None, 200, False, SEARCH),
        ],
    )
    obs = extract.extract_observations(extract.extract_page_fields(snaps)).orderBy("seq").collect()
    assert [r.seq for r in obs] == [1, 2, 3]
    first, rejected, unpriced = obs
    assert (first.listing_id, first.price, first.beds, first.baths, first.cars) == ("2100000001", 650, 3, 2, 0)
    assert first.address == "12 Elm St, Northvale" and first.available
    assert rejected.reject_reason == "no_features_wrapper" and rejected.price == 650 and rejected.beds is None
    assert unpriced.price is None and unpriced.reject_reason is None and unpriced.address is None


def test_cards_and_counts(spark):
    empty = "<html><body><h1 data-testid='summary'>No exact matches</h1></body></html>"
    snaps = _snapshots(
        spark,
        [
            (1, "search", "https://www.rentals.example/rent/?price=0-100&bedrooms=2&page=1", None, 200, False, SEARCH),
            (2, "search", "https://www.rentals.example/rent/?price=0-100&bedrooms=2&page=2", None, 200, False, empty),
            (3, "search", "https://www.rentals.example/rent/?page=1", None, 200, False, SEARCH),
            (4, "search", "https://www.rentals.example/rent/northvale-qld/?page=1", None, 200, False, empty),
        ],
    )
    page_fields = extract.extract_page_fields(snaps)
    cards = extract.extract_listing_cards(page_fields).orderBy("snapshot_id", "position").collect()
    first_page = [(r.position, r.listing_id) for r in cards if r.snapshot_id == 1]
    assert first_page == [(1, "2100000001"), (2, "2100000002"), (3, ""), (4, None), (5, "2100000001")]
    assert [(r.position, r.listing_id) for r in cards if r.snapshot_id == 2] == [(0, None)]
    unbanded = [r for r in cards if r.snapshot_id == 3][0]
    assert unbanded.bed_class is None and unbanded.lower_price is None
    assert 4 not in {r.snapshot_id for r in cards}
    counts = {(r.bed_class, r.lower_price): r.reported_count for r in extract.extract_reported_counts(page_fields).collect()}
    assert counts == {("2", 0): 1, (None, None): 1}
    locations = extract.check_locations(page_fields).collect()
    assert [(r.location, r.page_exists) for r in locations] == [("northvale-qld", True)]


def test_map_coordinates(spark):
    snaps = _snapshots(
        spark,
        [
            (1, "map", "https://maps.example/place/12+Elm+St", "https://maps.example/place/x/@-27.47,153.02,17z", None, False, None),
            (2, "map", "https://maps.example/place/13+Elm+St", "https://maps.example/place//@-27.47,153.02,17z", None, False, None),
            (3, "map", "https://maps.example/place/14+Elm+St", "https://maps.example/place/x/@-9.47,153.02,17z", None, False, None),
            (4, "map", "https://maps.example/place/15+Elm+St", "https://maps.example/place/x/@-36.8485,174.7633,17z", None, False, None),
            (5, "map", "https://maps.example/place/16+Elm+St", "https://maps.example/place/x/@-27.47,153.02,17z", None, True, None),
        ],
    )
    got = {r.snapshot_id: (r.geocode_key, r.latitude, r.longitude) for r in extract.extract_url_coordinates(snaps).collect()}
    assert got[1] == ("12+Elm+St", -27.47, 153.02)
    assert got[2][1:] == (None, None)
    assert got[3][1:] == (None, None)
    assert got[4][1:] == (-36.8485, 174.7633)
    assert got[5][1:] == (None, None)


def test_geocode_responses(spark):
    body = '[{"lat": "-27.4", "lon": "153.0", "address": {"suburb": "Eastvale"}, "extra": 1}]'
    snaps = _snapshots(
        spark,
        [
            (1, "geocode", "https://geocode.example/search?q=12 Elm St", None, 200, False, body),
            (2, "geocode", "https://geocode.example/search?q=13 Elm St", None, 429, False, "slow down"),
            (3, "geocode", "https://geocode.example/search?q=14 Elm St", None, 401, False, "no"),
            (4, "geocode", "https://geocode.example/search?q=15 Elm St", None, 200, False, "[]"),
            (5, "geocode", "https://geocode.example/search?q=16 Elm St", None, 200, False, '{"error": 1}'),
            (6, "geocode", "https://geocode.example/search?q=17 Elm St", None, None, True, None),
        ],
    )
    got = {r.snapshot_id: r for r in extract.parse_geocode_responses(snaps).collect()}
    assert got[1].outcome == "ok" and got[1].geocode_key == "12 Elm St"
    assert got[1].candidates[0].lat == "-27.4" and got[1].candidates[0].address.suburb == "Eastvale"
    assert got[1].candidates[0].address.town is None
    assert [got[i].outcome for i in (2, 3, 4, 5, 6)] == ["retry", "failed", "ok", "failed", "retry"]
    assert got[4].candidates == [] and got[2].candidates == []


def test_unknown_kinds_and_bad_urls_are_quarantined(spark):
    from leaseline.sources.snapshots import split_snapshots

    snaps = _snapshots(
        spark,
        [
            (1, "detail", "https://www.rentals.example/2100000001", None, 200, False, None),
            (2, "detail", "not a url", None, 200, False, None),
            (3, "video", "https://www.rentals.example/x", None, 200, False, None),
            (4, "search", "https://www.rentals.example/about/", None, 200, False, None),
            (5, "map", "https://maps.example/search/x", None, None, False, None),
            (6, "search", "https://www.rentals.example/rent/?price=1-2&page=3", None, 200, True, None),
            (6, "search", "https://www.rentals.example/rent/?price=1-2&page=3", None, 200, True, None),
        ],
    )
    good, bad = split_snapshots(snaps)
    assert sorted(r.snapshot_id for r in good.collect()) == [1, 6]
    assert {r.snapshot_id: r.problem for r in bad.collect()} == {
        2: "unparsable_url",
        3: "unknown_kind",
        4: "unparsable_url",
        5: "unparsable_url",
    }
    row = good.where("snapshot_id = 6").first()
    assert (row.lower_price, row.upper_price, row.page, row.bed_class) == (1, 2, 3, None)
    assert good.where("snapshot_id = 1").first().listing_id == "2100000001"


def test_fast_tokeniser_matches_the_standard_parser(sf0001, odd_dir):
    import pyarrow.parquet as pq

    from leaseline.functions.html import fast_parse_page

    tricky = [
        "<p>a < b &amp; c</p><h1 data-testid='summary'>3 <!-- x > y --> Homes</h1>",
        "<script>var s = '<h1>no</h1>';</script><h1>yes</h1><style>h1 {}</style>",
        '<div title="a>b" data-testid="listing-details__listing-summary-title-name">$5&nbsp;pw</div>',
        "<div data-testid=property-features-wrapper><span data-testid=property-features-feature>2<br/>Beds</span>",
        "<H1>Upper</H1><br><img src=x><li data-testid='listing-1234'><div data-testid='listing-card-wrapper'/>",
        "",
    ]
    bodies = list(tricky)
    for folder in (sf0001, odd_dir):
        table = pq.read_table(f"{folder}/snapshots.parquet", columns=["body"])
        bodies += [b for b in table.column("body").to_pylist() if b is not None]
    mismatched = [b[:80] for b in bodies if fast_parse_page(b) != parse_page(b)]
    assert not mismatched


def test_captures_read_from_json_lines(spark, sf0001, scratch):
    import os

    from leaseline.sources.snapshots import load_snapshots

    parquet = load_snapshots(spark, sf0001)
    folder = os.path.join(scratch, "tables")
    parquet.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(
        os.path.join(folder, "snapshots.json")
    )
    from_json = load_snapshots(spark, folder, fmt="json")
    assert sorted(from_json.collect()) == sorted(parquet.collect())


def test_other_site_profile(spark):
    from leaseline.profile import SiteProfile

    other = SiteProfile(price_id="rent-amount", card_prefix="result-card", site_host="https://homes.example")
    page = (
        "<ul><li data-testid='item-77'><div data-testid='result-card'>x</div></li></ul>"
        "<div data-testid='rent-amount'>$410 weekly</div>"
    )
    got = parse_page(page, other)
    assert got["price_text"] == "$410 weekly" and got["card_keys"] == ["item-77"]
    assert parse_page(page)["price_text"] is None


def test_large_batches_are_parsed_in_small_parts():
    n = 5 * PAGES_AT_ONCE + 1
    pages = pa.record_batch({"url": [str(i) for i in range(n)], "body": [f"<title>Page {i}</title>" for i in range(n)]})
    parts = list(parse_batches([pages], ["url"]))
    assert max(part.num_rows for part in parts) <= PAGES_AT_ONCE
    rows = [row for part in parts for row in part.to_pylist()]
    assert [(row["url"], row["title"]) for row in rows] == [(str(i), f"Page {i}") for i in range(n)]
