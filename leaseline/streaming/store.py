"""Keep the store current as captured pages arrive.

The newest store is always what one tracking cycle over all captures so far
gives, in whatever order and batches they came, but a micro-batch does only its
own part of that cycle:

- its pages are parsed, and their observations added to a feed in buckets;
- listings it observed, and others at the same addresses, are refreshed again
  from the store that the stream started with and all their observations, read
  from their buckets only.  So late captures find their place in the history;
- bands are paged on the newest capture of each URL and the first observations
  of each listing, which are kept up to date from batch to batch and grow with
  the market, not with the number of captures;
- only rows that differ are written.

A version holds the mark of its micro-batch and the kept captures before it
counts as complete, so a batch replayed after a crash changes nothing.  One
stream writes to a store at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseline import schemas
from leaseline.operators.extract import PAGE_FIELDS
from leaseline.operators.history import refresh_listings
from leaseline.plans.cycle import Captures, grow_refreshed, materialize
from leaseline.sources import store as store_io
from leaseline.sources.tables import read_parquet_or_empty

BATCH_MARKER_PREFIX = "_BATCH="
REPORT_NAME = "band_report"
#: Under the store's folder: every observation, and the store with refreshed histories, whose first version is the stream's start.
FEED, REFRESHED = "feed", "refreshed"
FEED_BUCKETS = 64
#: Captures kept from batch to batch, by their names in a version.
KEPT = {"latest_requests": schemas.SNAPSHOTS, "latest_pages": PAGE_FIELDS, "first_observations": schemas.OBSERVATIONS}


def _batch_done(spark: SparkSession, root: str, batch_id: int) -> bool:
    for number, complete in reversed(store_io._versions(spark, root)):
        if complete and store_io.path_exists(
            spark, f"{store_io.version_dir(root, number)}/{BATCH_MARKER_PREFIX}{batch_id}"
        ):
            return True
    return False


def _bucket(listing_id: str) -> Column:
    return F.pmod(F.xxhash64(listing_id), F.lit(FEED_BUCKETS)).cast("int")


def newest_per_url(captures: DataFrame) -> DataFrame:
    """The newest capture of each URL.  What paging and geocoding read of a page depends on its URL's newest capture only."""
    newest = captures.groupBy("kind", "url").agg(
        F.max_by(F.struct(*captures.columns), F.struct("fetched_at", "snapshot_id")).alias("row")
    )
    return newest.select("row.*")


def first_observations(observations: DataFrame) -> DataFrame:
    """Of each listing the observations that could create it: the first of all, the
    first usable one, and the first usable ones with an address and with all room counts."""
    row = F.struct("observed_at", "seq", *[c for c in observations.columns if c not in ("observed_at", "seq")])
    usable = F.col("price").isNotNull() & F.col("reject_reason").isNull()
    rooms = F.col("beds").isNotNull() & F.col("baths").isNotNull() & F.col("cars").isNotNull()
    tests = (F.lit(True), usable, usable & F.col("address").isNotNull(), usable & rooms)
    firsts = observations.groupBy(F.col("listing_id").alias("_id")).agg(
        F.array(*[F.min(F.when(test, row)) for test in tests]).alias("rows")
    )
    rows = firsts.select(F.explode(F.array_distinct(F.array_compact("rows"))).alias("row"))
    return rows.select("row.*").select(*observations.columns)


def refresh_touched(spark: SparkSession, root: str, observed: DataFrame) -> None:
    """Fold new observations into the refreshed histories under ``root``.

    Only the observed listings and others at their addresses are refreshed, from
    their stored start over all their observations.
    """
    feed = f"{root}/{FEED}"
    # One file for each bucket, more only where a hot listing fills one.
    dealt = observed.withColumn("bucket", _bucket("listing_id")).hint("rebalance", "bucket")
    dealt.write.partitionBy("bucket").mode("append").parquet(feed)
    refreshed = f"{root}/{REFRESHED}"
    start = store_io.store_from_tables(spark, store_io.version_dir(refreshed, 1))
    listed = start.listing.join(observed.select("listing_id").distinct(), "listing_id", "left_semi")
    homes = materialize(spark, listed.select("address_id").distinct(), "touched-addresses")
    listing = start.listing.join(homes, "address_id", "left_semi").select(*start.listing.columns)
    ids = materialize(spark, listing.select("listing_id").distinct(), "touched-listings")
    buckets = [row.bucket for row in ids.select(_bucket("listing_id").alias("bucket")).distinct().collect()]
    kept = spark.read.schema(T.StructType([*schemas.OBSERVATIONS, T.StructField("bucket", T.IntegerType())])).parquet(feed)
    # A replayed batch adds its observations twice.
    rows = kept.where(F.col("bucket").isin(buckets)).join(ids, "listing_id", "left_semi").dropDuplicates(["seq"])
    touched = store_io.Store(
        address=start.address,
        address_history=start.address_history.join(homes, "address_id", "left_semi"),
        listing=listing,
        listing_history=start.listing_history.join(ids, "listing_id", "left_semi"),
    )
    _, updated = refresh_listings(touched, rows.select(*observed.columns))
    store_io.merge_changes(spark, refreshed)
    store_io.replace_rows(
        spark,
        refreshed,
        {"listing_history": (ids, updated.listing_history), "address_history": (homes, updated.address_history)},
    )


def _kept_captures(spark: SparkSession, root: str, snapshots: DataFrame, new: Captures) -> dict[str, DataFrame]:
    """The captures that paging, discovery and geocoding need, with those of a new batch."""
    latest = store_io.latest_complete_version(spark, root) or root
    requests = snapshots.withColumn("body", F.lit(None).cast("string"))
    added = {"latest_requests": requests, "latest_pages": new.page_fields, "first_observations": new.observations()}
    kept = {}
    for name, rows in added.items():
        before = read_parquet_or_empty(spark, f"{latest}/{name}.parquet", KEPT[name])
        reduce = first_observations if name == "first_observations" else newest_per_url
        kept[name] = materialize(spark, reduce(before.unionByName(rows)), name.replace("_", "-"))
    return kept


def apply_batch(
    spark: SparkSession,
    snapshots: DataFrame,
    bands: DataFrame,
    root: str,
    batch_id: int,
    initial: store_io.Store | None = None,
) -> None:
    """Bring the store under ``root`` up to date with a batch of captures.

    ``initial`` is the store to start from if ``root`` holds no version of its own.
    """
    if _batch_done(spark, root, batch_id):
        return
    refreshed = f"{root}/{REFRESHED}"
    if store_io.latest_complete_version(spark, refreshed) is None:
        own = store_io.latest_complete_version(spark, root) is not None or initial is None
        store_io.write_store(spark, store_io.read_store(spark, root) if own else initial, refreshed)
    new = Captures.parse(spark, snapshots)
    refresh_touched(spark, root, new.observations())
    kept = _kept_captures(spark, root, snapshots, new)
    captures = Captures(kept["latest_requests"], kept["latest_pages"], kept["first_observations"])
    updated, report = grow_refreshed(spark, store_io.read_store(spark, refreshed), bands, captures)
    store_io.write_store_changes(
        spark, updated, root, {REPORT_NAME: report, **kept}, f"{BATCH_MARKER_PREFIX}{batch_id}"
    )


def stream_into_store(
    spark: SparkSession,
    source: str,
    bands: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    source_options: dict[str, str] | None = None,
    initial: store_io.Store | None = None,
):
    """Start the query folding snapshot files under ``source`` into the store.

    ``initial`` is the store to start from while ``root`` holds no version yet.
    """
    reader = spark.readStream.schema(schemas.SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.options(**(source_options or {}))
    snapshots = reader.parquet(source)
    writer = (
        snapshots.writeStream.foreachBatch(
            lambda df, bid: apply_batch(spark, df, bands, root, bid, initial)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table of the newest complete version."""
    current = store_io.read_store(spark, root)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in current.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
