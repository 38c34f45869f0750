"""Composite jobs checked against plain-Python step-by-step versions.

The Python versions follow the rules one capture, page or observation at a
time, the way a crawler would, and run on collected sample rows.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leaseline.functions import fields
from leaseline.operators import extract, history, views
from leaseline.plans import cycle
from leaseline.sources.snapshots import load_snapshots
from leaseline.sources.store import store_from_tables
from leaseline.sources.tables import read_table

KEY = ("bed_class", "lower_price", "upper_price")


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001):
    path = os.path.join(os.path.dirname(sf001), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _key(row):
    return tuple(row[k] for k in KEY)


def test_paging_replay_matches_a_page_by_page_crawl(spark, tables):
    sf001 = tables
    store = store_from_tables(spark, sf001)
    bands = read_table(spark, sf001, "bands")
    captures = cycle.Captures.parse(spark, load_snapshots(spark, sf001))
    replay = cycle.replay_paging(store, bands, captures, spark)

    reconciled = {_key(r): r for r in replay.reconciled.collect()}
    members = defaultdict(set)
    for r in replay.stored_members.collect():
        members[_key(r)].add(r.listing_id)
    newest = {}
    for r in captures.band_captures().collect():
        k = (_key(r), r.page)
        if r.page is not None and (k not in newest or (r.fetched_at, r.snapshot_id) > newest[k][:2]):
            newest[k] = (r.fetched_at, r.snapshot_id, r.timed_out)
    cards = defaultdict(list)
    for r in captures.cards().collect():
        cards[r.snapshot_id].append(r.listing_id)
    known = {r.listing_id for r in views.current_listings(store.listing, store.listing_history).collect()}
    latest_detail = {}
    for r in extract.detail_fields(captures.page_fields).select(
        fields.detail_listing_id(F.col("url")).alias("listing_id"),
        "fetched_at",
        "snapshot_id",
        fields.price_from_text(F.col("price_text")).alias("price"),
    ).collect():
        if r.listing_id not in latest_detail or (r.fetched_at, r.snapshot_id) > latest_detail[r.listing_id][:2]:
            latest_detail[r.listing_id] = (r.fetched_at, r.snapshot_id, r.price)
    priced = {lid for lid, (_, _, price) in latest_detail.items() if price is not None}

    expected = set()
    for band, rec in reconciled.items():
        if rec.status not in ("missing", "complete"):
            continue
        seen = set(members[band])
        rows = [[0, len(seen), None]]
        if len(seen) == rec.reported_count:
            rows[-1][2] = "complete"
        page = 1
        while rows[-1][2] is None:
            capture = newest.get((band, page))
            if capture is None or capture[2]:
                rows[-1][2] = "timeout"
                break
            on_page = {c for c in cards[capture[1]] if c and (c in known or c in priced)}
            seen |= on_page
            rows.append([page, len(seen), None])
            if not on_page:
                rows[-1][2] = "empty_page"
            elif len(seen) == rec.reported_count:
                rows[-1][2] = "complete"
            page += 1
        expected |= {(band, p, n, reason) for p, n, reason in rows}

    got = {(_key(r), r.page, r.running_count, r.stop_reason) for r in replay.pages.collect()}
    assert got == expected

    last = {}
    for band, page, count, reason in expected:
        if reason is not None:
            last[band] = (page, count, reason)
    seen_expected = set()
    for band, (page, _, _) in last.items():
        seen_expected |= {(band, lid) for lid in members[band]}
        for p in range(1, page + 1):
            capture = newest[(band, p)]
            seen_expected |= {
                (band, c) for c in cards[capture[1]] if c and (c in known or c in priced)
            }
    seen = {(_key(r), r.listing_id) for r in cycle.union_seen_listings(replay).collect()}
    assert seen == seen_expected

    report = {_key(r): r for r in cycle.band_coverage_report(replay).collect()}
    assert set(report) == set(reconciled)
    for band, row in report.items():
        if band in last:
            assert (row.pages_read, row.final_count, row.stop_reason) == last[band]
        else:
            assert (row.pages_read, row.final_count, row.stop_reason) == (None, None, None)
    assert got
    if os.path.basename(tables) == "sf0.01":
        assert {reason for *_, reason in got} >= {"complete", "empty_page"}


def _spell_order(s):
    return (s[1], s[2] is None, s[2] or s[1], s[0])


def _fold_refresh(spells, observations, relist=False):
    """Apply observations to one live listing's spells, one at a time."""
    spells = [list(s) for s in spells]
    newest = max(spells, key=lambda s: (s[1], s[2] is None, s[0]))
    cutoff = max(max(s[1], s[2]) if s[2] is not None else s[1] for s in spells)
    rows = sorted((o for o in observations if o.observed_at > newest[1]), key=lambda o: (o.observed_at, o.seq))
    if not relist:
        stops = [(o.observed_at, o.seq) for o in rows if not o.available]
        if stops:
            rows = [o for o in rows if (o.observed_at, o.seq) <= min(stops)]
    by_instant = {}
    for o in rows:
        if not o.available or (o.reject_reason is None and o.price is not None):
            by_instant[o.observed_at] = o
    # Exact repeats of the open spell are the same spell and close together.
    open_spells = [s for s in spells if s == newest]
    state = newest[0]
    for t in sorted(by_instant):
        if t <= cutoff:
            continue
        o = by_instant[t]
        new_state = o.price if o.available else None
        if new_state == state:
            continue
        if state is not None:
            for s in open_spells:
                s[2] = t
        if new_state is not None:
            open_spells = [[new_state, t, None]]
            spells.extend(open_spells)
        state = new_state
    return sorted((tuple(s) for s in spells), key=_spell_order)


def test_refresh_matches_a_sequential_fold(spark, tables):
    sf001 = tables
    store = store_from_tables(spark, sf001)
    obs = read_table(spark, sf001, "observations")
    merged, _ = history.refresh_listings(store, obs)
    spells = defaultdict(list)
    for r in store.listing_history.collect():
        spells[r.listing_id].append((r.price, r.valid_from, r.valid_until))
    live = {
        r.listing_id
        for r in views.current_listings(store.listing, store.listing_history).where("available").collect()
    }
    feed = defaultdict(list)
    for r in obs.collect():
        if r.listing_id in live:
            feed[r.listing_id].append(r)
    expected = {lid: _fold_refresh(spells[lid], feed[lid]) for lid in live}
    got = defaultdict(list)
    for r in merged.collect():
        got[r.listing_id].append((r.price, r.valid_from, r.valid_until))
    mismatched = [lid for lid in live if sorted(got[lid], key=_spell_order) != expected[lid]]
    assert not mismatched, mismatched[:5]


def test_discovery_creates_the_unknown_priced_cards(spark, tables):
    store = store_from_tables(spark, tables)
    bands = read_table(spark, tables, "bands")
    captures = cycle.Captures.parse(spark, load_snapshots(spark, tables))
    replay = cycle.replay_paging(store, bands, captures, spark)
    created, updated = cycle.discover_listings(store, bands, captures, spark, replay)

    last = {}
    for r in replay.pages.collect():
        if r.stop_reason is not None:
            last[_key(r)] = r.page
    read_ids = {r.listing_id for r in replay.usable.collect() if _key(r) in last and r.page <= last[_key(r)]}
    known = {r.listing_id for r in views.current_listings(store.listing, store.listing_history).collect()}
    stored = {r.listing_id for r in store.listing.collect()}
    candidates = read_ids - known - stored
    usable_obs = {
        r.listing_id
        for r in captures.observations().collect()
        if r.listing_id in candidates and r.price is not None and r.reject_reason is None
    }
    assert {r.listing_id for r in created.collect()} == usable_obs
    new_listing_rows = {r.listing_id for r in updated.listing.collect()} - stored
    with_address = {r.listing_id for r in created.collect() if r.address_id is not None}
    assert new_listing_rows == with_address


def test_refresh_from_pages_matches_a_sequential_fold(spark, tables):
    store = store_from_tables(spark, tables)
    captures = cycle.Captures.parse(spark, load_snapshots(spark, tables))
    merged, _ = cycle.refresh_from_snapshots(store, captures)
    spells = defaultdict(list)
    for r in store.listing_history.collect():
        spells[r.listing_id].append((r.price, r.valid_from, r.valid_until))
    live = {
        r.listing_id
        for r in views.current_listings(store.listing, store.listing_history).where("available").collect()
    }
    feed = defaultdict(list)
    for r in captures.observations().collect():
        if r.listing_id in live:
            feed[r.listing_id].append(r)
    got = defaultdict(list)
    for r in merged.collect():
        got[r.listing_id].append((r.price, r.valid_from, r.valid_until))
    mismatched = [
        lid for lid in live if sorted(got[lid], key=_spell_order) != _fold_refresh(spells[lid], feed[lid])
    ]
    assert not mismatched, mismatched[:5]


def _pick_candidate(key, entries):
    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    if not entries:
        return None, None
    if len(entries) == 1:
        return number(entries[0].get("lat")), number(entries[0].get("lon"))
    for entry in entries:
        place = entry.get("address") or {}
        for field in ("suburb", "town"):
            name = place.get(field)
            if name is not None and name.lower() in key.lower():
                return number(entry.get("lat")), number(entry.get("lon"))
    return None, None


def test_candidates_match_a_json_module_version(spark, tables):
    import json

    from leaseline.operators import geocode

    snaps = load_snapshots(spark, tables)
    newest = {}
    for r in snaps.where("kind = 'geocode'").dropDuplicates(["snapshot_id"]).collect():
        if r.timed_out or r.status != 200:
            continue
        try:
            entries = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if not isinstance(entries, list):
            continue
        key = r.url.split("q=", 1)[1].split("&", 1)[0]
        if key not in newest or (r.fetched_at, r.snapshot_id) > newest[key][:2]:
            newest[key] = (r.fetched_at, r.snapshot_id, entries)
    expected = {key: _pick_candidate(key, v[2]) for key, v in newest.items()}
    got = {
        r.geocode_key: (r.latitude, r.longitude)
        for r in geocode.resolve_geocode_candidates(extract.parse_geocode_responses(snaps)).collect()
    }
    assert got == expected


def test_reported_counts_and_locations_match_python(spark, tables):
    import re
    from urllib.parse import parse_qs, urlsplit

    fields_df = extract.extract_page_fields(extract.live_pages(load_snapshots(spark, tables), "search"))
    newest_band, newest_location = {}, {}
    for r in fields_df.collect():
        parts = urlsplit(r.url)
        order = (r.fetched_at, r.snapshot_id)
        if parts.path == "/rent/":
            q = parse_qs(parts.query, keep_blank_values=True)
            if q.get("page") != ["1"]:
                continue
            price = re.fullmatch(r"(\d+)-(\d+)", q["price"][0]) if "price" in q else None
            band = (
                q["bedrooms"][0] if "bedrooms" in q else None,
                int(price.group(1)) if price else None,
                int(price.group(2)) if price else None,
            )
            if band not in newest_band or order > newest_band[band][0]:
                newest_band[band] = (order, r.summary_text)
        else:
            m = re.fullmatch(r"/rent/([^/]+)/", parts.path)
            if m and (m.group(1) not in newest_location or order > newest_location[m.group(1)][0]):
                newest_location[m.group(1)] = (order, r.has_summary)

    def count(text):
        m = re.match(r"[0-9]+", text or "")
        return int(m.group(0)) if m and int(m.group(0)) <= 2**31 - 1 else None

    expected = {band: count(text) for band, (_, text) in newest_band.items()}
    got = {_key(r): r.reported_count for r in extract.extract_reported_counts(fields_df).collect()}
    assert got == expected
    locations = {r.location: r.page_exists for r in extract.check_locations(fields_df).collect()}
    assert locations == {loc: exists for loc, (_, exists) in newest_location.items()}


def _py_price(text):
    import re

    m = re.search(r"\$\d{0,2},?\d+", text or "")
    if not m:
        return None
    value = int(m.group(0).replace("$", "").replace(",", ""))
    return value if value <= 2**31 - 1 else None


def _py_features(tokens):
    if tokens is None:
        return None, None, None
    found = {"beds": 0, "baths": 0, "cars": 0}
    for token in tokens:
        low = token.lower()
        if "m²" in low or "ha" in low:
            continue
        head = low.split("\n", 1)[0]
        if head == "−":
            n = 0
        elif head.isascii() and head.isdigit():
            n = int(head)
        else:
            continue
        if "bed" in low:
            found["beds"] = n
        elif "bath" in low:
            found["baths"] = n
        elif "car" in low or "park" in low:
            found["cars"] = n
    return found["beds"], found["baths"], found["cars"]


def _py_reason(f, final_url):
    if len(f["h1s"]) != 1:
        return "h1_count"
    if f["h1s"][0].replace(",", "") not in (f["title"] or "").replace(",", ""):
        return "title_mismatch"
    if "property-profile" in final_url:
        return "property_profile"
    if f["has_tag"]:
        return "listing_tag"
    return None


def test_observations_match_python_rules(spark, tables):
    from leaseline.functions.html import parse_page

    snaps = load_snapshots(spark, tables)
    expected = {}
    for r in snaps.where("kind = 'detail' AND NOT timed_out").dropDuplicates(["snapshot_id"]).collect():
        f = parse_page(r.body)
        price = _py_price(f["price_text"])
        reason = _py_reason(f, r.final_url)
        beds = baths = cars = address = reject = None
        if price is not None:
            if f["features"] is None:
                reject = "no_features_wrapper"
            elif len(f["h1s"]) != 1:
                reject = "h1_count"
            else:
                beds, baths, cars = _py_features(f["features"])
                address = f["h1s"][0]
        listing_id = r.url.split("://", 1)[1].split("/", 1)[1]
        expected[r.snapshot_id] = (listing_id, reason is None, price, beds, baths, cars, address, reject)
    got = {
        r.seq: (r.listing_id, r.available, r.price, r.beds, r.baths, r.cars, r.address, r.reject_reason)
        for r in extract.extract_observations(extract.extract_page_fields(snaps)).collect()
    }
    assert got == expected
