"""Bringing new listings and addresses into the store.

New addresses get a deterministic id (the first 15 hex digits of the MD5 of
the text) so that parallel tasks, replays and other engines all derive the
same id without a sequence.  Existing ids are reused when the exact text is
already stored (the lowest id when several share it).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.functions.fields import md5_id
from leaseline.operators.views import current_addresses, current_listings
from leaseline.sources.store import Store


def split_known_listings(cards: DataFrame, listing: DataFrame, listing_history: DataFrame) -> DataFrame:
    """Distinct card listing ids, marked known when in the current listings view."""
    ids = cards.where(F.col("listing_id").isNotNull() & (F.col("listing_id") != "")).select(
        "listing_id"
    ).distinct()
    known = current_listings(listing, listing_history).select("listing_id", F.lit(True).alias("_k"))
    return ids.join(known, "listing_id", "left").select(
        "listing_id", F.coalesce("_k", F.lit(False)).alias("is_known")
    )


def resolve_address_texts(texts: DataFrame, address: DataFrame) -> DataFrame:
    """Add address_id and is_new to rows with an address text; exact text match, lowest stored id."""
    stored = address.groupBy("address").agg(F.min("address_id").alias("_stored"))
    return texts.join(stored, "address", "left").select(
        *texts.columns,
        F.coalesce(F.col("_stored"), md5_id(F.col("address"))).alias("address_id"),
        F.col("_stored").isNull().alias("is_new"),
    )


def resolve_addresses(observations: DataFrame, address: DataFrame) -> DataFrame:
    """Get-or-create an id for every distinct observed address text."""
    texts = observations.where(F.col("address").isNotNull()).select("address").distinct()
    return resolve_address_texts(texts, address)


def diff_observations(observations: DataFrame, store: Store) -> DataFrame:
    """Which of price, beds, baths and cars each usable observation changes."""
    usable = observations.where(
        F.col("available") & F.col("price").isNotNull() & F.col("reject_reason").isNull()
    ).dropDuplicates(["seq"])
    listings = current_listings(store.listing, store.listing_history).select(
        "listing_id", "address_id", F.col("price").alias("cur_price")
    )
    addresses = current_addresses(store.address, store.address_history).select(
        "address_id",
        F.col("beds").alias("cur_beds"),
        F.col("baths").alias("cur_baths"),
        F.col("cars").alias("cur_cars"),
    )
    joined = usable.join(listings, "listing_id", "inner").join(addresses, "address_id", "inner")
    return joined.select(
        "seq",
        "listing_id",
        (~F.col("price").eqNullSafe(F.col("cur_price"))).alias("price_changed"),
        (~F.col("beds").eqNullSafe(F.col("cur_beds"))).alias("beds_changed"),
        (~F.col("baths").eqNullSafe(F.col("cur_baths"))).alias("baths_changed"),
        (~F.col("cars").eqNullSafe(F.col("cur_cars"))).alias("cars_changed"),
    )


def ingest_new_listings(
    observations: DataFrame, store: Store, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> tuple[DataFrame, Store]:
    """Create listings first seen in ``observations``: (created rows, new store).

    Rows with a price and no reject reason count, available or not.  A new
    listing starts at the first of them, with its price.  Its address is the
    first one that any of them shows.  New listings sharing a text share one
    address; a new text gets an address row without coordinates, and a first
    room-count version from the first row of its listings that knows all
    counts.  A listing that never shows an address is returned with a null one
    and not stored, because the store requires an address.

    The created rows and all four tables come from one table of new listings.
    ``keep`` may write it and return what it reads back, so that it is computed once.
    """
    at = ("observed_at", "seq")
    rooms = F.col("beds").isNotNull() & F.col("baths").isNotNull() & F.col("cars").isNotNull()
    first = (
        observations.where(F.col("price").isNotNull() & F.col("reject_reason").isNull())
        .groupBy("listing_id")
        .agg(
            F.min(F.struct(*at, "price")).alias("f"),
            F.min(F.when(F.col("address").isNotNull(), F.struct(*at, "address"))).alias("a"),
            F.min(F.when(rooms, F.struct(*at, "beds", "baths", "cars"))).alias("v"),
        )
        .join(store.listing.select("listing_id"), "listing_id", "left_anti")
        .select("listing_id", "f.observed_at", "f.price", F.col("a.address").alias("address"), "v")
    )
    has_address = F.col("address").isNotNull()
    created = keep(resolve_address_texts(first, store.address).withColumn("is_new", F.when(has_address, F.col("is_new"))))
    result = created.select(
        "listing_id",
        "address_id",
        "address",
        "price",
        F.col("observed_at").alias("valid_from"),
        F.col("is_new").alias("new_address"),
    )
    stored = created.where(F.col("address_id").isNotNull())
    new_listing = stored.select("listing_id", "address_id")
    new_spells = stored.select(
        "listing_id",
        "price",
        F.col("observed_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_until"),
    )
    new_texts = stored.where("is_new").groupBy("address_id", "address").agg(F.min("v").alias("v"))
    new_address = new_texts.select(
        "address_id",
        "address",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    )
    first_versions = new_texts.where(F.col("v").isNotNull()).select(
        "address_id",
        F.col("v.beds").alias("beds"),
        F.col("v.baths").alias("baths"),
        F.col("v.cars").alias("cars"),
        F.col("v.observed_at").alias("valid_from"),
    )
    updated = Store(
        address=store.address.unionByName(new_address),
        address_history=store.address_history.unionByName(first_versions),
        listing=store.listing.unionByName(new_listing),
        listing_history=store.listing_history.unionByName(new_spells),
    )
    return result, updated
