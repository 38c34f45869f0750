"""Counts of available listings per bedrooms and price, kept up to date by differences.

The histogram has at most one row for each number of bedrooms and whole-dollar
price, so it stays small however many listings there are.  After a batch only
the listings that it touched are counted, once as they were and once as they
are; the differences are added to the stored histogram.  Band counts and
adaptive bands then come from the histogram alone.  It can be stored with the
version it belongs to, as one of the reports of ``write_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.operators.bands import available_listings, match_bands, place_in_bands
from leaseline.schemas import BAND_KEY
from leaseline.sources.store import Store

CELL = ["beds", "price"]


def price_histogram(store: Store) -> DataFrame:
    """Available listings per ``beds`` and ``price``, in ``listings``."""
    return available_listings(store).groupBy(*CELL).agg(F.count(F.lit(1)).alias("listings"))


def merge_histograms(*parts: DataFrame) -> DataFrame:
    """The sum of histograms and differences; cells that come to nothing are dropped."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*CELL).agg(F.sum("listings").alias("listings")).where(F.col("listings") != 0)


def histogram_changes(before: Store, after: Store, listing_ids: DataFrame) -> DataFrame:
    """What to add to the histogram of ``before`` to get that of ``after``.

    ``listing_ids`` holds at least the listings whose rows, or whose address's
    rows, may differ; listings that share an address with them are counted too,
    since room counts belong to addresses.
    """
    ids = listing_ids.select("listing_id")
    listings = before.listing.union(after.listing.select(*before.listing.columns))
    addresses = listings.join(ids, "listing_id", "left_semi").select("address_id").distinct()

    def touched(store: Store) -> DataFrame:
        listing = store.listing.join(addresses, "address_id", "left_semi")
        return price_histogram(
            Store(
                address=store.address.join(addresses, "address_id", "left_semi"),
                address_history=store.address_history.join(addresses, "address_id", "left_semi"),
                listing=listing,
                listing_history=store.listing_history.join(listing, "listing_id", "left_semi"),
            )
        )

    return merge_histograms(touched(after), touched(before).withColumn("listings", -F.col("listings")))


def band_count_changes(histogram: DataFrame, changes: DataFrame, bands: DataFrame) -> DataFrame:
    """Per band: listings before a batch, the difference it made, and listings now.

    One row per row of ``bands``, like ``band_counts``; unusable bands have zeros.
    """
    parts = histogram.withColumn("change", F.lit(0).cast("long")).unionByName(
        changes.select(*CELL, F.lit(0).cast("long").alias("listings"), F.col("listings").alias("change"))
    )
    sums = place_in_bands(parts, bands).groupBy(*BAND_KEY).agg(F.sum("listings").alias("before"), F.sum("change").alias("change"))
    b, s = bands.alias("b"), sums.alias("s")
    before, change = F.coalesce(F.col("s.before"), F.lit(0)), F.coalesce(F.col("s.change"), F.lit(0))
    return b.join(s, match_bands(b, s), "left").select(
        *[F.col(f"b.{k}").alias(k) for k in BAND_KEY],
        before.alias("count_before"),
        change.alias("change"),
        (before + change).alias("stored_count"),
    )
