"""Latest-state views of the store and point-in-time lookups.

The newest row per key is taken with a grouped ``max`` over a struct whose
first field is the timestamp, which Spark computes with map-side partial
aggregation: a key with many history rows never lands whole in one task, and
the shuffle carries at most one row per key and input partition.  Ties on the
timestamp are broken by the remaining struct fields so results are
deterministic (open spells before closed ones, then larger values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.sources.store import Store


def latest_spells(listing_history: DataFrame) -> DataFrame:
    """Newest spell per listing: listing_id, price, valid_from, valid_until, available."""
    newest = listing_history.groupBy("listing_id").agg(
        F.max(
            F.struct(
                F.col("valid_from"),
                F.col("valid_until").isNull().alias("open"),
                F.col("valid_until"),
                F.col("price"),
            )
        ).alias("s")
    )
    return newest.select(
        "listing_id",
        F.col("s.price").alias("price"),
        F.col("s.valid_from").alias("valid_from"),
        F.col("s.valid_until").alias("valid_until"),
        F.col("s.open").alias("available"),
    )


def latest_versions(address_history: DataFrame) -> DataFrame:
    """Newest room-count version per address: address_id, beds, baths, cars, valid_from."""
    newest = address_history.groupBy("address_id").agg(
        F.max(F.struct("valid_from", "beds", "baths", "cars")).alias("s")
    )
    return newest.select(
        "address_id",
        F.col("s.beds").alias("beds"),
        F.col("s.baths").alias("baths"),
        F.col("s.cars").alias("cars"),
        F.col("s.valid_from").alias("valid_from"),
    )


def current_listings(listing: DataFrame, listing_history: DataFrame) -> DataFrame:
    """Each stored listing that has history, at its newest spell's price.

    ``available`` is true exactly when that spell is still open.
    """
    spells = latest_spells(listing_history)
    return listing.join(spells, "listing_id", "inner").select(
        "listing_id", "address_id", "price", "available"
    )


def current_addresses(address: DataFrame, address_history: DataFrame) -> DataFrame:
    """Each stored address that has history, with its newest room counts."""
    versions = latest_versions(address_history)
    return address.join(versions, "address_id", "inner").select(
        "address_id", "address", "beds", "baths", "cars"
    )


def current_listing_details(store: Store) -> DataFrame:
    """Current listings with their address's current rooms and stored coordinates."""
    listings = current_listings(store.listing, store.listing_history)
    versions = latest_versions(store.address_history)
    addresses = store.address.join(versions, "address_id", "inner")
    return listings.join(addresses, "address_id", "inner").select(
        "listing_id",
        "address_id",
        "address",
        "price",
        "available",
        "beds",
        "baths",
        "cars",
        "latitude",
        "longitude",
    )


def listings_as_of(store: Store, as_of) -> DataFrame:
    """Listings on the market at ``as_of`` with their price and rooms then.

    A spell covers the instant when ``valid_from <= as_of`` and it is open or
    ends after it; with several, the newest start wins.  Room counts come from
    the address's newest version starting at or before the instant.
    """
    instant = F.lit(as_of).cast("timestamp")
    covering = store.listing_history.where(
        (F.col("valid_from") <= instant)
        & (F.col("valid_until").isNull() | (instant < F.col("valid_until")))
    )
    spells = covering.groupBy("listing_id").agg(
        F.max(F.struct("valid_from", "price")).alias("s")
    )
    versions = (
        store.address_history.where(F.col("valid_from") <= instant)
        .groupBy("address_id")
        .agg(F.max(F.struct("valid_from", "beds", "baths", "cars")).alias("v"))
    )
    return (
        store.listing.join(spells, "listing_id", "inner")
        .join(versions, "address_id", "left")
        .select(
            "listing_id",
            "address_id",
            F.col("s.price").alias("price"),
            F.col("v.beds").alias("beds"),
            F.col("v.baths").alias("baths"),
            F.col("v.cars").alias("cars"),
        )
    )
