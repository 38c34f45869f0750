"""Captured responses: typed load and URL decoding.

A snapshot is one captured search, detail, map or geocoder response.  The
URL tells what was asked for, so the band and page of a search, the location
of a location page, the listing id of a detail page and the lookup key of a
map or geocoder request are recovered from it with built-in regular
expressions.  Copies of a capture share ``snapshot_id`` and are identical, so
one copy is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.functions import fields
from leaseline.functions.joins import fits_broadcast
from leaseline.sources.tables import read_table

KINDS = ("search", "detail", "map", "geocode")

URL_COLUMNS = (
    "listing_id",
    "bed_class",
    "lower_price",
    "upper_price",
    "page",
    "location",
    "geocode_key",
)


def load_snapshots(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw captures with the fixed schema, copies included.

    ``fmt`` is ``parquet`` (``snapshots.parquet``) or ``json`` (JSON lines in
    ``snapshots.json``, timestamps as ISO-8601 text).
    """
    if fmt == "parquet":
        return read_table(spark, data_dir, "snapshots")
    if fmt == "json":
        return spark.read.schema(schemas.SNAPSHOTS).json(f"{data_dir.rstrip('/')}/snapshots.json")
    raise ValueError("fmt must be 'parquet' or 'json'")


def with_url_fields(snapshots: DataFrame) -> DataFrame:
    """Add the URL-derived columns; each is null unless it applies to the kind."""
    url = F.col("url")
    kind = F.col("kind")
    band = (kind == "search") & fields.is_band_search(url)
    lower, upper = fields.band_bounds(url)
    return snapshots.select(
        "*",
        F.when(kind == "detail", fields.detail_listing_id(url)).alias("listing_id"),
        F.when(band, fields.band_bed_class(url)).alias("bed_class"),
        F.when(band, lower).alias("lower_price"),
        F.when(band, upper).alias("upper_price"),
        F.when(band, fields.band_page(url)).alias("page"),
        F.when(kind == "search", fields.search_location(url)).alias("location"),
        F.when(kind == "map", fields.map_geocode_key(url))
        .when(kind == "geocode", fields.geocoder_key(url))
        .alias("geocode_key"),
    )


def _parsable(df: DataFrame) -> F.Column:
    kind = F.col("kind")
    return (
        F.when(kind == "detail", F.coalesce(F.col("listing_id") != "", F.lit(False)))
        .when(
            kind == "search",
            fields.is_band_search(F.col("url")) | F.col("location").isNotNull(),
        )
        .when(kind.isin("map", "geocode"), F.col("geocode_key").isNotNull())
        .otherwise(F.lit(False))
    )


def one_of_each(snapshots: DataFrame) -> DataFrame:
    """Captures without their copies.

    Few captures are delivered twice, so only those are shuffled with their
    bodies: their ids, found without reading a body, go to every task.  If there
    are too many for that, all rows are de-duplicated in one shuffle.
    """
    ids = snapshots.groupBy("snapshot_id").count().where("count > 1").select("snapshot_id")
    if not fits_broadcast(ids):
        return snapshots.dropDuplicates(["snapshot_id"])
    repeated = F.broadcast(ids)
    copies = snapshots.join(repeated, "snapshot_id", "left_semi").dropDuplicates(["snapshot_id"])
    return snapshots.join(repeated, "snapshot_id", "left_anti").unionByName(copies)


def split_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(captures with URL fields, quarantined captures with a ``problem``).

    A capture is quarantined when its kind is unknown or its URL does not
    have the shape of its kind.  Copies are removed first.
    """
    decoded = with_url_fields(one_of_each(snapshots))
    ok = _parsable(decoded)
    good = decoded.where(ok)
    bad = decoded.where(~ok).withColumn(
        "problem",
        F.when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(), F.lit("unknown_kind"))
        .otherwise(F.lit("unparsable_url")),
    )
    return good, bad


def read_snapshots(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Captures, one per ``snapshot_id``, with URL fields; bad rows set aside.

    When ``quarantine_dir`` is given, quarantined rows are written there as
    Parquet (without their bodies) so they can be inspected later.
    """
    good, bad = split_snapshots(load_snapshots(spark, data_dir, fmt))
    if quarantine_dir is not None:
        bad.drop("body").write.mode("errorifexists").parquet(quarantine_dir)
    return good
