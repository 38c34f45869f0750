"""Small stores and feeds built in the tests; all values are made up."""

from __future__ import annotations

import datetime as dt

from leaseline import schemas
from leaseline.sources.store import Store

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def hours(ts: dt.datetime | None) -> float | None:
    """Hours after ``T0`` of a collected timestamp (naive ones are UTC)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - T0).total_seconds() / 3600


def observations(spark, rows):
    """rows: (listing_id, hour, seq, available, price[, beds, baths, cars, address, reject])."""
    full = []
    for row in rows:
        listing_id, hour, seq, available, price, *rest = row
        rest = list(rest) + [None] * (5 - len(rest))
        full.append((listing_id, at(hour), seq, available, price, *rest))
    return spark.createDataFrame(full, schemas.OBSERVATIONS)


def store(spark, address=(), address_history=(), listing=(), listing_history=()) -> Store:
    return Store(
        address=spark.createDataFrame(list(address), schemas.ADDRESS),
        address_history=spark.createDataFrame(
            [(a, b, ba, c, at(h)) for a, b, ba, c, h in address_history], schemas.ADDRESS_HISTORY
        ),
        listing=spark.createDataFrame(list(listing), schemas.LISTING),
        listing_history=spark.createDataFrame(
            [(l, p, at(f), None if u is None else at(u)) for l, p, f, u in listing_history],
            schemas.LISTING_HISTORY,
        ),
    )


def priced_store(spark, listings):
    """listings: (listing_id, beds, price, open) with one address each."""
    address, versions, listing, spells = [], [], [], []
    for i, (listing_id, beds, price, open_) in enumerate(listings, start=1):
        address.append((i, f"{i} Test St", None, None))
        versions.append((i, beds, 1, 1, 0))
        listing.append((listing_id, i))
        spells.append((listing_id, price, 0, None if open_ else 1))
    return store(spark, address, versions, listing, spells)
