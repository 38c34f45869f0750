"""Extraction jobs: captured pages in, typed facts out.

Only :func:`extract_page_fields` runs Python (the HTML parser, once per page
inside ``mapInArrow``).  Catalyst cannot see through that step, so callers
filter by kind and prune columns *before* it, and everything after it is
built-in expressions.  Copies of a capture are dropped after parsing, when
rows no longer carry the page body, so the de-duplication shuffle moves only
the small extracted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseline import schemas
from leaseline.functions import fields
from leaseline.functions.html import parse_batches
from leaseline.profile import DEFAULT_PROFILE, SiteProfile
from leaseline.schemas import BAND_KEY

PASSTHROUGH = ["snapshot_id", "kind", "url", "final_url", "fetched_at", "status", "timed_out"]

PAGE_FIELDS = T.StructType(
    [f for f in schemas.SNAPSHOTS.fields if f.name in PASSTHROUGH]
    + [
        T.StructField("title", T.StringType()),
        T.StructField("h1s", T.ArrayType(T.StringType())),
        T.StructField("has_summary", T.BooleanType()),
        T.StructField("summary_text", T.StringType()),
        T.StructField("card_keys", T.ArrayType(T.StringType())),
        T.StructField("price_text", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("wrappers", T.IntegerType()),
        T.StructField("has_tag", T.BooleanType()),
    ]
)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python step at least one partition per core.

    A scan yields one partition per file split, so a few large files feed the
    parser through a few tasks only.  When the scan has fewer partitions than
    the cluster has cores, rows are dealt round-robin across that many
    partitions; inputs of many files are left as they are, with no shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def extract_page_fields(snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per capture with the raw text fields of its page."""
    passthrough = list(PASSTHROUGH)
    pages = spread_for_python(snapshots.select(*passthrough, "body"))
    parsed = pages.mapInArrow(
        lambda batches: parse_batches(batches, passthrough, profile), PAGE_FIELDS
    )
    return parsed.dropDuplicates(["snapshot_id"])


def live_pages(snapshots: DataFrame, kind: str) -> DataFrame:
    """Captures of one kind that did not time out."""
    return snapshots.where((F.col("kind") == kind) & ~F.col("timed_out"))


def band_search_fields(page_fields: DataFrame) -> DataFrame:
    """Band search pages (path exactly ``/rent/``) with their band key and page."""
    url = F.col("url")
    lower, upper = fields.band_bounds(url)
    return page_fields.where(
        (F.col("kind") == "search") & ~F.col("timed_out") & fields.is_band_search(url)
    ).select(
        "*",
        fields.band_bed_class(url).alias("bed_class"),
        lower.alias("lower_price"),
        upper.alias("upper_price"),
        fields.band_page(url).alias("page"),
    )


def extract_listing_cards(page_fields: DataFrame) -> DataFrame:
    """One row per card on every band search page; an empty page gives one
    row with position 0 and a null listing id."""
    pages = band_search_fields(page_fields)
    keyed = pages.select(
        "snapshot_id",
        "fetched_at",
        *BAND_KEY,
        "page",
        F.posexplode_outer("card_keys").alias("pos", "parent_key"),
    )
    listing_id = F.when(
        F.col("parent_key").isNotNull(),
        F.when(F.length("parent_key") > 8, F.substring("parent_key", 9, 1 << 30)).otherwise(
            F.lit("")
        ),
    )
    return keyed.select(
        "snapshot_id",
        "fetched_at",
        *BAND_KEY,
        "page",
        F.when(F.col("pos").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).alias("position"),
        listing_id.alias("listing_id"),
    )


def _newest_per(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Newest capture (``fetched_at``, then ``snapshot_id``) per key, null keys equal.

    A grouped ``max`` over a struct aggregates partially before the shuffle.
    """
    agg = df.groupBy(*keys).agg(
        F.max(F.struct("fetched_at", "snapshot_id", *payload)).alias("_n")
    )
    return agg.select(*keys, *[F.col(f"_n.{c}").alias(c) for c in ["fetched_at", "snapshot_id", *payload]])


def extract_reported_counts(page_fields: DataFrame) -> DataFrame:
    """The site's reported count per band, from the newest first page."""
    first = band_search_fields(page_fields).where(F.col("page") == 1)
    newest = _newest_per(first, list(BAND_KEY), ["summary_text"])
    return newest.select(
        *BAND_KEY,
        "snapshot_id",
        "fetched_at",
        fields.leading_count(F.col("summary_text")).alias("reported_count"),
    )


def check_locations(page_fields: DataFrame) -> DataFrame:
    """Whether each searched location page exists, from its newest capture."""
    pages = page_fields.where((F.col("kind") == "search") & ~F.col("timed_out")).withColumn(
        "location", fields.search_location(F.col("url"))
    )
    pages = pages.where(F.col("location").isNotNull() & (F.col("location") != ""))
    newest = _newest_per(pages, ["location"], ["has_summary"])
    return newest.select("location", F.col("has_summary").alias("page_exists"))


def detail_fields(page_fields: DataFrame) -> DataFrame:
    return page_fields.where((F.col("kind") == "detail") & ~F.col("timed_out"))


def extract_prices(page_fields: DataFrame) -> DataFrame:
    return detail_fields(page_fields).select(
        "snapshot_id", fields.price_from_text(F.col("price_text")).alias("price")
    )


def extract_features(page_fields: DataFrame) -> DataFrame:
    beds, baths, cars = fields.feature_counts(F.col("features"))
    return detail_fields(page_fields).select(
        "snapshot_id", beds.alias("beds"), baths.alias("baths"), cars.alias("cars")
    )


def classify_availability(page_fields: DataFrame) -> DataFrame:
    reason = fields.availability_reason(
        F.col("h1s"), F.col("title"), F.col("final_url"), F.col("has_tag")
    )
    return detail_fields(page_fields).select(
        "snapshot_id", reason.isNull().alias("available"), reason.alias("reason")
    )


def extract_observations(page_fields: DataFrame) -> DataFrame:
    """Detail pages as listing observations; rejected pages keep their price
    and availability but have void details and a ``reject_reason``."""
    pages = detail_fields(page_fields)
    price = fields.price_from_text(F.col("price_text"))
    reason = fields.availability_reason(
        F.col("h1s"), F.col("title"), F.col("final_url"), F.col("has_tag")
    )
    beds, baths, cars = fields.feature_counts(F.col("features"))
    reject = (
        F.when(price.isNull(), F.lit(None).cast("string"))
        .when(F.col("features").isNull(), F.lit("no_features_wrapper"))
        .when(F.size("h1s") != 1, F.lit("h1_count"))
    )
    usable = price.isNotNull() & reject.isNull()
    return pages.select(
        fields.detail_listing_id(F.col("url")).alias("listing_id"),
        F.col("fetched_at").alias("observed_at"),
        F.col("snapshot_id").alias("seq"),
        reason.isNull().alias("available"),
        price.alias("price"),
        F.when(usable, beds).alias("beds"),
        F.when(usable, baths).alias("baths"),
        F.when(usable, cars).alias("cars"),
        F.when(usable, F.try_element_at("h1s", F.lit(1))).alias("address"),
        reject.alias("reject_reason"),
    )


def extract_url_coordinates(snapshots: DataFrame) -> DataFrame:
    """Coordinates from redirected map URLs, one row per map capture."""
    maps = snapshots.where(F.col("kind") == "map").select(
        "snapshot_id", "fetched_at", "url", "final_url", "timed_out"
    ).dropDuplicates(["snapshot_id"])
    lat, lon = fields.map_coordinates(F.col("final_url"), F.col("timed_out"))
    return maps.select(
        "snapshot_id",
        "fetched_at",
        fields.map_geocode_key(F.col("url")).alias("geocode_key"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def parse_geocode_responses(snapshots: DataFrame) -> DataFrame:
    """Geocoder responses as candidate lists with an ok, retry or failed outcome."""
    resp = snapshots.where(F.col("kind") == "geocode").select(
        "snapshot_id", "fetched_at", "url", "status", "timed_out", "body"
    ).dropDuplicates(["snapshot_id"])
    retry = F.col("timed_out") | F.col("status").isin(429, 502, 503)
    is_array = F.ltrim(F.col("body")).startswith("[") & F.json_array_length("body").isNotNull()
    ok = ~retry & (F.col("status") == 200) & F.coalesce(is_array, F.lit(False))
    outcome = F.when(retry, F.lit("retry")).when(ok, F.lit("ok")).otherwise(F.lit("failed"))
    empty = F.array().cast(schemas.GEOCODE_CANDIDATES)
    parsed = F.from_json(F.col("body"), schemas.GEOCODE_CANDIDATES)
    return resp.select(
        "snapshot_id",
        "fetched_at",
        fields.geocoder_key(F.col("url")).alias("geocode_key"),
        outcome.alias("outcome"),
        F.when(ok, F.coalesce(parsed, empty)).otherwise(empty).alias("candidates"),
    )


def latest_capture_per_url(snapshots: DataFrame) -> DataFrame:
    """Per URL: captures, timed-out captures and the newest usable capture."""
    caps = snapshots.select("snapshot_id", "kind", "url", "fetched_at", "timed_out").dropDuplicates(
        ["snapshot_id"]
    )
    usable = F.when(~F.col("timed_out"), F.struct("fetched_at", "snapshot_id"))
    agg = caps.groupBy("url").agg(
        F.max("kind").alias("kind"),
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("timed_out")).alias("timed_out_captures"),
        F.max(usable).alias("_n"),
    )
    return agg.select(
        "url",
        "kind",
        "captures",
        "timed_out_captures",
        F.col("_n.snapshot_id").alias("latest_snapshot_id"),
        F.col("_n.fetched_at").alias("latest_fetched_at"),
    )
