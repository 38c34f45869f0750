"""Coordinates for stored addresses.

Two lookup paths exist.  The map path reads the pair a map search redirected
to; the geocoder path picks one candidate from a geocoder's answer and keeps
a negative cache of keys that failed.  Both validate against the national
bounding box and leave failures null so they are tried again next cycle.
Keys always compare exactly as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.functions import fields


def geocode_keys_map(address: DataFrame) -> DataFrame:
    return address.select("address_id", fields.geocode_key_map(F.col("address")).alias("geocode_key"))


def geocode_keys_api(address: DataFrame) -> DataFrame:
    return address.select("address_id", fields.geocode_key_api(F.col("address")).alias("geocode_key"))


def flag_incomplete_addresses(address: DataFrame) -> DataFrame:
    return address.select(
        "address_id", "address", fields.is_complete_address(F.col("address")).alias("is_complete")
    )


def validate_coordinates(address: DataFrame) -> DataFrame:
    lat, lon = fields.validated(F.col("latitude"), F.col("longitude"))
    return address.select("address_id", lat.alias("latitude"), lon.alias("longitude"))


def addresses_missing_coordinates(
    address: DataFrame, listing: DataFrame, observations: DataFrame
) -> DataFrame:
    """Addresses without coordinates that have a listing seen in the feed."""
    seen = observations.select("listing_id").distinct()
    seen_addresses = listing.join(seen, "listing_id", "left_semi").select("address_id")
    return (
        address.where(F.col("latitude").isNull())
        .join(seen_addresses, "address_id", "left_semi")
        .select("address_id", "address")
    )


def skip_failed_lookups(address: DataFrame, geocode_failures: DataFrame) -> DataFrame:
    """Null-latitude addresses whose geocoder key has not failed before."""
    candidates = geocode_keys_api(address.where(F.col("latitude").isNull()))
    failed = geocode_failures.select("geocode_key").distinct()
    return candidates.join(failed, "geocode_key", "left_anti").select("address_id", "geocode_key")


def newest_url_coordinates(url_coordinates: DataFrame) -> DataFrame:
    """The newest map capture per key: geocode_key, latitude, longitude."""
    agg = url_coordinates.groupBy("geocode_key").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "latitude", "longitude")).alias("_n")
    )
    return agg.select(
        "geocode_key", F.col("_n.latitude").alias("latitude"), F.col("_n.longitude").alias("longitude")
    )


def geocode_addresses(targets: DataFrame, url_coordinates: DataFrame) -> DataFrame:
    """Validated map coordinates for target addresses (address_id, address)."""
    keyed = targets.select("address_id", fields.geocode_key_map(F.col("address")).alias("geocode_key"))
    newest = newest_url_coordinates(url_coordinates).withColumn("_captured", F.lit(True))
    joined = keyed.join(newest, "geocode_key", "left")
    lat, lon = fields.validated(F.col("latitude"), F.col("longitude"))
    return joined.select(
        "address_id",
        "geocode_key",
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.coalesce("_captured", F.lit(False)).alias("captured"),
    )


def apply_coordinates(address: DataFrame, url_coordinates: DataFrame) -> DataFrame:
    """Fill null coordinates from the newest matching map capture, validated."""
    newest = newest_url_coordinates(url_coordinates).select(
        "geocode_key", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        F.lit(True).alias("_hit"),
    )
    keyed = address.withColumn("_key", fields.geocode_key_map(F.col("address")))
    joined = keyed.join(newest, keyed["_key"] == newest["geocode_key"], "left")
    lat, lon = fields.validated(F.col("_lat"), F.col("_lon"))
    fill = F.col("latitude").isNull() & F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "address_id",
        "address",
        F.when(fill, lat).otherwise(F.col("latitude")).alias("latitude"),
        F.when(fill, lon).otherwise(F.col("longitude")).alias("longitude"),
    )


def resolve_geocode_candidates(responses: DataFrame) -> DataFrame:
    """One coordinate pair per key from its newest successful response.

    None: nulls.  One candidate: taken unchecked.  Several: the first whose
    suburb or town, lower-cased, occurs in the lower-cased key; else nulls.
    """
    ok = responses.where(F.col("outcome") == "ok")
    newest = ok.groupBy("geocode_key").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "candidates")).alias("_n")
    ).select("geocode_key", F.col("_n.candidates").alias("candidates"))
    key = F.lower(F.col("geocode_key"))

    def matches(c):
        suburb = c["address"]["suburb"]
        town = c["address"]["town"]
        return F.coalesce(
            F.coalesce(suburb.isNotNull() & F.contains(key, F.lower(suburb)), F.lit(False))
            | F.coalesce(town.isNotNull() & F.contains(key, F.lower(town)), F.lit(False)),
            F.lit(False),
        )

    n = F.size("candidates")
    pick = (
        F.when(n == 1, F.try_element_at("candidates", F.lit(1)))
        .when(n > 1, F.try_element_at(F.filter("candidates", matches), F.lit(1)))
    )
    picked = newest.select("geocode_key", pick.alias("c"))
    return picked.select(
        "geocode_key",
        F.col("c.lat").try_cast("double").alias("latitude"),
        F.col("c.lon").try_cast("double").alias("longitude"),
    )


def key_outcomes(responses: DataFrame) -> DataFrame:
    """Per key: its newest non-retry outcome and the resolved pair (unvalidated)."""
    final = responses.where(F.col("outcome") != "retry").groupBy("geocode_key").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "outcome")).alias("_n")
    ).select("geocode_key", F.col("_n.outcome").alias("final_outcome"))
    resolved = resolve_geocode_candidates(responses)
    return final.join(resolved, "geocode_key", "left")


def record_failed_lookups(geocode_failures: DataFrame, responses: DataFrame) -> DataFrame:
    """Existing failure keys plus keys whose newest non-retry lookup failed."""
    outcomes = key_outcomes(responses)
    failed = outcomes.where(
        (F.col("final_outcome") == "failed")
        | ((F.col("final_outcome") == "ok") & (F.col("latitude").isNull() | F.col("longitude").isNull()))
    ).select("geocode_key")
    return geocode_failures.select("geocode_key").unionByName(failed).distinct()


def geocode_addresses_api(
    targets: DataFrame, geocode_failures: DataFrame, responses: DataFrame
) -> DataFrame:
    """Geocoder coordinates for target addresses not already known to fail.

    ``outcome`` is 'resolved' when validated coordinates exist, 'failed' when
    the newest non-retry response failed or resolved to nothing usable, and
    'pending' when only retries or no response exist.
    """
    keyed = skip_failed_lookups(
        targets.withColumn("latitude", F.lit(None).cast("double")), geocode_failures
    )
    outcomes = key_outcomes(responses)
    resolved = resolve_geocode_candidates(responses)
    joined = keyed.join(resolved, "geocode_key", "left").join(
        outcomes.select("geocode_key", "final_outcome"), "geocode_key", "left"
    )
    lat, lon = fields.validated(F.col("latitude"), F.col("longitude"))
    lat = F.when(lat.isNotNull() & lon.isNotNull(), lat)
    lon = F.when(lat.isNotNull() & lon.isNotNull(), lon)
    outcome = (
        F.when(lat.isNotNull(), F.lit("resolved"))
        .when(F.col("final_outcome").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "address_id", "geocode_key", lat.alias("latitude"), lon.alias("longitude"), outcome.alias("outcome")
    )
