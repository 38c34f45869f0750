"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name (``snapshots``, ``observations``,
``address``, ``address_history``, ``listing``, ``listing_history``, ``bands``,
``geocode_failures``).  Every job reads what it needs with fixed schemas and
returns a DataFrame; jobs that also write (new store versions, caches,
quarantine output, streaming checkpoints) write under a fresh folder in the
session's shared work root (``spark.checkpoint.dir``) and never touch their
inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.operators import bands as band_ops
from leaseline.operators import comparables, extract, geocode, history, ingest, maintenance, market, paging, price_histogram, views
from leaseline.plans import cycle
from leaseline.session import new_work_dir
from leaseline.sources import bands_cache
from leaseline.sources import snapshots as snap_io
from leaseline.sources import store as store_io
from leaseline.sources.tables import read_table, table_path
from leaseline.streaming import changes as stream_changes
from leaseline.streaming import observations as stream_obs
from leaseline.streaming import store as stream_store

# Parameters of the parameterised jobs.
BAND_QUERY = ("2", 400, 600)
AS_OF = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, data_dir: str) -> store_io.Store:
    return store_io.store_from_tables(spark, data_dir)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_io.load_snapshots(spark, data_dir)


def _captures(spark: SparkSession, data_dir: str) -> cycle.Captures:
    return cycle.Captures.parse(spark, _snapshots(spark, data_dir))


def _fields_of(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Page fields of one kind's live captures, parsed without a written copy."""
    return extract.extract_page_fields(extract.live_pages(_snapshots(spark, data_dir), kind))


def _write_version(spark: SparkSession, store: store_io.Store, purpose: str) -> str:
    version, _ = store_io.write_store(spark, store, new_work_dir(spark, purpose))
    return version


# Sources and sinks


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap_io.read_snapshots(spark, data_dir, new_work_dir(spark, "snapshot-quarantine"))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four stored tables and both latest-state views."""
    store = store_io.read_store(spark, data_dir)
    parts = dict(store.tables())
    parts["current_addresses"] = views.current_addresses(store.address, store.address_history)
    parts["current_listings"] = views.current_listings(store.listing, store.listing_history)
    out = None
    for name, df in parts.items():
        df.createOrReplaceTempView(name)
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def write_store(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "store")
    _, counts = store_io.write_store(spark, _store(spark, data_dir), root)
    return counts


def cached_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bands table of ``data_dir`` is the cache; it is built only if missing."""
    return bands_cache.cached_bands(
        spark,
        table_path(data_dir, "bands"),
        lambda: band_ops.adaptive_price_bands(_store(spark, data_dir)),
    )


def latest_capture_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.latest_capture_per_url(_snapshots(spark, data_dir))


# Extraction


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = extract.extract_page_fields(_snapshots(spark, data_dir))
    return cycle.materialize(spark, fields, "page-fields")


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_listing_cards(_fields_of(spark, data_dir, "search"))


def extract_reported_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_reported_counts(_fields_of(spark, data_dir, "search"))


def check_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.check_locations(_fields_of(spark, data_dir, "search"))


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_prices(_fields_of(spark, data_dir, "detail"))


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_features(_fields_of(spark, data_dir, "detail"))


def classify_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.classify_availability(_fields_of(spark, data_dir, "detail"))


def extract_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = cycle.materialize(
        spark, extract.extract_observations(_fields_of(spark, data_dir, "detail")), "observations"
    )
    obs.where(F.col("reject_reason").isNotNull()).write.parquet(
        new_work_dir(spark, "observation-quarantine")
    )
    return obs


def extract_url_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_url_coordinates(_snapshots(spark, data_dir))


def parse_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.parse_geocode_responses(_snapshots(spark, data_dir))


# Filters, keys and coordinates


def available_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    bed_class, lower, upper = BAND_QUERY
    return band_ops.available_in_band(_store(spark, data_dir), bed_class, lower, upper)


def build_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle.build_fetch_requests(read_table(spark, data_dir, "bands"), _store(spark, data_dir))


def geocode_keys_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.geocode_keys_map(read_table(spark, data_dir, "address"))


def geocode_keys_api(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.geocode_keys_api(read_table(spark, data_dir, "address"))


def flag_incomplete_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.flag_incomplete_addresses(read_table(spark, data_dir, "address"))


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.validate_coordinates(read_table(spark, data_dir, "address"))


# Joins


def assign_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_ops.assign_bands(_store(spark, data_dir), read_table(spark, data_dir, "bands"))


def split_known_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    cards = extract.extract_listing_cards(_fields_of(spark, data_dir, "search"))
    return ingest.split_known_listings(cards, store.listing, store.listing_history)


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.resolve_addresses(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "address")
    )


def diff_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.diff_observations(read_table(spark, data_dir, "observations"), _store(spark, data_dir))


def addresses_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.addresses_missing_coordinates(
        read_table(spark, data_dir, "address"),
        read_table(spark, data_dir, "listing"),
        read_table(spark, data_dir, "observations"),
    )


def skip_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.skip_failed_lookups(
        read_table(spark, data_dir, "address"), read_table(spark, data_dir, "geocode_failures")
    )


# Aggregations and views


def current_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.current_addresses(
        read_table(spark, data_dir, "address"), read_table(spark, data_dir, "address_history")
    )


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.current_listings(
        read_table(spark, data_dir, "listing"), read_table(spark, data_dir, "listing_history")
    )


def current_listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.current_listing_details(_store(spark, data_dir))


def listings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.listings_as_of(_store(spark, data_dir), AS_OF)


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_ops.band_counts(_store(spark, data_dir), read_table(spark, data_dir, "bands"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = band_counts(spark, data_dir)
    reported = extract.extract_reported_counts(_fields_of(spark, data_dir, "search"))
    return band_ops.reconcile_counts(stored, reported)


def adaptive_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_ops.adaptive_price_bands(_store(spark, data_dir))


def price_quantiles_by_bed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_ops.price_quantiles_by_bed_class(_store(spark, data_dir))


# Paging


def _replay(spark: SparkSession, data_dir: str) -> cycle.Paging:
    return cycle.replay_paging(
        _store(spark, data_dir),
        read_table(spark, data_dir, "bands"),
        _captures(spark, data_dir),
        spark,
    )


def pages_until_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay(spark, data_dir).pages


def union_seen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle.union_seen_listings(_replay(spark, data_dir))


def band_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle.band_coverage_report(_replay(spark, data_dir))


def next_paging_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    store, captures = _store(spark, data_dir), _captures(spark, data_dir)
    replay = cycle.replay_paging(store, read_table(spark, data_dir, "bands"), captures, spark)
    return cycle.next_paging_requests(store, captures, replay)


def location_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle.location_page_requests(read_table(spark, data_dir, "address"), _snapshots(spark, data_dir))


def next_geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycle.next_geocode_requests(
        spark,
        read_table(spark, data_dir, "address"),
        read_table(spark, data_dir, "geocode_failures"),
        _snapshots(spark, data_dir),
    )


def split_bands_by_reported_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the final ranges as a band cache in the work folder."""
    reported = cycle.materialize(spark, extract_reported_counts(spark, data_dir), "reported-counts")
    ranges = band_ops.split_bands_by_reported_count(read_table(spark, data_dir, "bands"), reported)
    ranges = cycle.materialize(spark, ranges, "split-bands")
    bands_cache.cached_bands(spark, new_work_dir(spark, "band-cache"), lambda: ranges)
    return ranges


def pages_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    return paging.pages_until_empty(extract.extract_listing_cards(_fields_of(spark, data_dir, "search")))


# Geocoding


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.parse_geocode_responses(_snapshots(spark, data_dir))


def resolve_geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode.resolve_geocode_candidates(_responses(spark, data_dir))


def record_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    updated = geocode.record_failed_lookups(
        read_table(spark, data_dir, "geocode_failures"), _responses(spark, data_dir)
    )
    return cycle.materialize(spark, updated, "geocode-failures")


def apply_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    updated = geocode.apply_coordinates(store.address, extract.extract_url_coordinates(_snapshots(spark, data_dir)))
    version = _write_version(spark, store.replace(address=updated), "store-coordinates")
    return store_io.read_store(spark, version.rsplit("/", 1)[0]).address


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    found, located = cycle.geocode_from_maps(
        store, read_table(spark, data_dir, "observations"), _snapshots(spark, data_dir)
    )
    found = cycle.materialize(spark, found, "geocoded")
    _write_version(spark, located, "store-geocoded")
    return found


def geocode_cycle_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    found, located = cycle.geocode_cycle_listings(
        spark, _store(spark, data_dir), read_table(spark, data_dir, "bands"), _captures(spark, data_dir)
    )
    found = cycle.materialize(spark, found, "geocoded-cycle")
    _write_version(spark, located, "store-geocoded-cycle")
    return found


def geocode_addresses_api(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    targets = geocode.addresses_missing_coordinates(
        store.address, store.listing, read_table(spark, data_dir, "observations")
    )
    failures = read_table(spark, data_dir, "geocode_failures")
    responses = _responses(spark, data_dir)
    result = cycle.materialize(
        spark, geocode.geocode_addresses_api(targets, failures, responses), "geocoded-api"
    )
    fill = result.where(F.col("outcome") == "resolved").select(
        "address_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    address = store.address.join(fill, "address_id", "left").select(
        "address_id",
        "address",
        F.coalesce("_lat", "latitude").alias("latitude"),
        F.coalesce("_lon", "longitude").alias("longitude"),
    )
    _write_version(spark, store.replace(address=address), "store-geocoded-api")
    newly_failed = result.where(F.col("outcome") == "failed").select("geocode_key")
    failures.unionByName(newly_failed).distinct().write.parquet(new_work_dir(spark, "geocode-failures"))
    return result


# History


def _with_table(spark: SparkSession, data_dir: str, name: str, table: DataFrame, purpose: str) -> DataFrame:
    """Write a new store version with ``name`` replaced; return that table as written."""
    version = _write_version(spark, _store(spark, data_dir).replace(**{name: table}), purpose)
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{version}/{name}.parquet")


def apply_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = history.apply_address_changes(
        read_table(spark, data_dir, "address_history"),
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "listing"),
    )
    return _with_table(spark, data_dir, "address_history", merged, "store-address-changes")


def apply_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = history.apply_listing_changes(
        read_table(spark, data_dir, "listing_history"), read_table(spark, data_dir, "observations")
    )
    return _with_table(spark, data_dir, "listing_history", merged, "store-listing-changes")


def splice_late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    spliced = history.splice_late_observations(
        read_table(spark, data_dir, "listing_history"), read_table(spark, data_dir, "observations")
    )
    return _with_table(spark, data_dir, "listing_history", spliced, "store-listing-spliced")


def rebuild_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rebuilt = history.rebuild_listing_history(read_table(spark, data_dir, "observations"))
    return _with_table(spark, data_dir, "listing_history", rebuilt, "store-listing-rebuilt")


def rebuild_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rebuilt = history.rebuild_address_history(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "listing")
    )
    return _with_table(spark, data_dir, "address_history", rebuilt, "store-address-rebuilt")


def listing_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listing_change_events(read_table(spark, data_dir, "observations"))


def refresh_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    _, updated = history.refresh_listings(store, read_table(spark, data_dir, "observations"))
    return _refreshed_rows(spark, store, _write_version(spark, updated, "store-refreshed"))


def _refreshed_rows(spark: SparkSession, before: store_io.Store, version: str) -> DataFrame:
    """Spells, as written, of every listing that was live before the refresh."""
    live = views.current_listings(before.listing, before.listing_history).where("available")
    written = spark.read.schema(schemas.LISTING_HISTORY).parquet(f"{version}/listing_history.parquet")
    return written.join(live.select("listing_id"), "listing_id", "left_semi")


def band_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How refreshing the listings changes every band's count, from a price histogram kept by differences."""
    store, feed = _store(spark, data_dir), read_table(spark, data_dir, "observations")
    _, updated = history.refresh_listings(store, feed)
    refreshed = _store(spark, _write_version(spark, updated, "store-refreshed"))
    changes = price_histogram.histogram_changes(store, refreshed, feed)
    return price_histogram.band_count_changes(
        price_histogram.price_histogram(store), changes, read_table(spark, data_dir, "bands")
    )


def refresh_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    _, updated = cycle.refresh_from_snapshots(store, _captures(spark, data_dir))
    return _refreshed_rows(spark, store, _write_version(spark, updated, "store-refreshed"))


def ingest_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    created, updated = ingest.ingest_new_listings(
        read_table(spark, data_dir, "observations"),
        _store(spark, data_dir),
        keep=lambda rows: cycle.materialize(spark, rows, "new-listings"),
    )
    without_address = created.where(F.col("address_id").isNull())
    without_address.write.parquet(new_work_dir(spark, "new-listings-quarantine"))
    _write_version(spark, updated, "store-ingested")
    return created


def discover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    created, updated = cycle.discover_listings(
        store, read_table(spark, data_dir, "bands"), _captures(spark, data_dir), spark
    )
    created = cycle.materialize(spark, created, "discovered")
    _write_version(spark, updated, "store-discovered")
    return created


def run_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    store, report = cycle.run_cycle(
        spark, _store(spark, data_dir), read_table(spark, data_dir, "bands"), _snapshots(spark, data_dir)
    )
    report = cycle.materialize(spark, report, "cycle-report")
    _write_version(spark, store, "store-cycle")
    return report


# Market and capture reports


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.days_on_market(read_table(spark, data_dir, "listing_history"))


def monthly_rents_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_rents_by_postcode(_store(spark, data_dir))


def like_for_like_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.like_for_like_rent_index(_store(spark, data_dir))


def rents_against_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables.rents_against_comparables(_store(spark, data_dir))


def price_moves_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_moves_by_band(
        read_table(spark, data_dir, "observations"), read_table(spark, data_dir, "bands")
    )


def rent_changes_between_lets(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.rent_changes_between_lets(_store(spark, data_dir))


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.capture_health(_snapshots(spark, data_dir))


# Maintenance


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.check_integrity(_store(spark, data_dir))


def dedupe_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping, updated = maintenance.dedupe_addresses(_store(spark, data_dir))
    mapping = cycle.materialize(spark, mapping, "address-duplicates")
    _write_version(spark, updated, "store-deduped")
    return mapping


def link_address_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.link_address_spellings(
        read_table(spark, data_dir, "address"), read_table(spark, data_dir, "observations")
    )


def delete_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir)
    counts, kept = maintenance.delete_addresses(
        store, maintenance.incomplete_address_ids(store.address)
    )
    counts = cycle.materialize(spark, counts, "deleted-counts")
    _write_version(spark, kept, "store-pruned")
    return counts


# Streaming


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-observations")
    source, options = _stream_source(spark, data_dir, "snapshots")
    stream_obs.stream_observations(
        spark,
        source,
        f"{work}/observations",
        f"{work}/quarantine",
        f"{work}/checkpoints",
        source_options=options,
    )
    return spark.read.schema(schemas.OBSERVATIONS).parquet(f"{work}/observations")


def stream_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-changes")
    source, options = _stream_source(spark, data_dir, "observations")
    stream_changes.stream_listing_changes(
        spark, source, f"{work}/events", f"{work}/checkpoint", source_options=options
    )
    return stream_changes.read_events(spark, f"{work}/events")


def stream_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream-store")
    root = f"{work}/store"
    source, options = _stream_source(spark, data_dir, "snapshots")
    stream_store.stream_into_store(
        spark,
        source,
        read_table(spark, data_dir, "bands"),
        root,
        f"{work}/checkpoint",
        source_options=options,
        initial=_store(spark, data_dir),
    )
    return stream_store.store_summary(spark, root)


def _stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Where a file stream finds a table: its folder, or the folder holding it
    with a file-name filter when the table is a single file."""
    path = table_path(data_dir, name)
    fs, jpath = store_io._fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return path, {}
    return data_dir, {"pathGlobFilter": f"{name}.parquet"}
