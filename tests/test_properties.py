"""Randomised feeds: the Spark history equals a one-observation-at-a-time fold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaseline import schemas
from leaseline.operators import history
from tests.builders import T0

observation = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(min_value=0, max_value=40),
    st.booleans(),
    st.one_of(st.none(), st.sampled_from([500, 520, 540])),
    st.sampled_from([None, None, None, "h1_count"]),
)


def fold(rows):
    """Spells and events per listing, applying one observation at a time."""
    by_key = {}
    for seq, (listing, minute, available, price, reject) in enumerate(rows):
        if reject is not None or (available and price is None):
            continue
        key = (listing, minute)
        if key not in by_key or seq > by_key[key][0]:
            by_key[key] = (seq, available, price)
    spells, events = [], []
    for listing in sorted({k[0] for k in by_key}):
        state, ever, current = None, False, None
        for (lid, minute) in sorted(k for k in by_key if k[0] == listing):
            _, available, price = by_key[(lid, minute)]
            new = price if available else None
            if new == state:
                continue
            if current is not None:
                current[3] = minute
            if new is None:
                events.append((listing, minute, "delisted", None))
                current = None
            else:
                kind = "price_changed" if state is not None else ("relisted" if ever else "listed")
                events.append((listing, minute, kind, new))
                current = [listing, new, minute, None]
                spells.append(current)
                ever = True
            state = new
    return sorted(tuple(s) for s in spells), sorted(events, key=repr)


def minutes(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds() // 60)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=25))
def test_history_equals_sequential_fold(spark, rows):
    data = [
        (listing, T0 + dt.timedelta(minutes=minute), seq, available, price, None, None, None, None, reject)
        for seq, (listing, minute, available, price, reject) in enumerate(rows)
    ]
    obs = spark.createDataFrame(data, schemas.OBSERVATIONS)
    expected_spells, expected_events = fold(rows)
    spells = sorted(
        (r.listing_id, r.price, minutes(r.valid_from), minutes(r.valid_until))
        for r in history.rebuild_listing_history(obs, chunk_seconds=600).collect()
    )
    events = sorted(
        ((r.listing_id, minutes(r.event_time), r.event, r.price)
         for r in history.listing_change_events(obs, chunk_seconds=600).collect()),
        key=repr,
    )
    assert spells == expected_spells
    assert events == expected_events


room_observation = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(min_value=0, max_value=30),
    st.booleans(),
    st.sampled_from([(2, 1, 1), (3, 1, 1), (3, 2, 1)]),
    st.sampled_from([None, None, "no_features_wrapper"]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(room_observation, min_size=1, max_size=25))
def test_address_versions_equal_sequential_fold(spark, rows):
    # Listings A and B share address 1; C has address 2.
    address_of = {"A": 1, "B": 1, "C": 2}
    latest = {}
    for seq, (listing, minute, available, rooms, reject) in enumerate(rows):
        if not available or reject is not None:
            continue
        key = (address_of[listing], minute)
        if key not in latest or seq > latest[key][0]:
            latest[key] = (seq, rooms)
    expected = []
    for address in sorted({k[0] for k in latest}):
        previous = None
        for _, minute in sorted(k for k in latest if k[0] == address):
            rooms = latest[(address, minute)][1]
            if rooms != previous:
                expected.append((address, *rooms, minute))
            previous = rooms
    data = [
        (listing, T0 + dt.timedelta(minutes=minute), seq, available, 500, *rooms, None, reject)
        for seq, (listing, minute, available, rooms, reject) in enumerate(rows)
    ]
    obs = spark.createDataFrame(data, schemas.OBSERVATIONS)
    listing = spark.createDataFrame(list(address_of.items()), schemas.LISTING)
    got = sorted(
        (r.address_id, r.beds, r.baths, r.cars, minutes(r.valid_from))
        for r in history.rebuild_address_history(obs, listing, chunk_seconds=600).collect()
    )
    assert got == sorted(expected)
