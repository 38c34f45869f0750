"""Explicit schemas for every table the engine reads or writes.

Reading with a fixed schema keeps scans free of inference passes and makes a
missing or drifting column fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("timed_out", T.BooleanType()),
        T.StructField("body", T.StringType()),
    ]
)

OBSERVATIONS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("available", T.BooleanType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("baths", T.IntegerType()),
        T.StructField("cars", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

ADDRESS_HISTORY = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("baths", T.IntegerType()),
        T.StructField("cars", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("address_id", T.LongType()),
    ]
)

LISTING_HISTORY = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_until", T.TimestampType()),
    ]
)

BANDS = T.StructType(
    [
        T.StructField("bed_class", T.StringType()),
        T.StructField("lower_price", T.IntegerType()),
        T.StructField("upper_price", T.IntegerType()),
    ]
)

GEOCODE_FAILURES = T.StructType([T.StructField("geocode_key", T.StringType())])

GEOCODE_CANDIDATE = T.StructType(
    [
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField("suburb", T.StringType()),
                    T.StructField("town", T.StringType()),
                ]
            ),
        ),
    ]
)
GEOCODE_CANDIDATES = T.ArrayType(GEOCODE_CANDIDATE)

TABLES: dict[str, T.StructType] = {
    "snapshots": SNAPSHOTS,
    "observations": OBSERVATIONS,
    "address": ADDRESS,
    "address_history": ADDRESS_HISTORY,
    "listing": LISTING,
    "listing_history": LISTING_HISTORY,
    "bands": BANDS,
    "geocode_failures": GEOCODE_FAILURES,
}

STORE_TABLES = ("address", "address_history", "listing", "listing_history")

BAND_KEY = ("bed_class", "lower_price", "upper_price")
