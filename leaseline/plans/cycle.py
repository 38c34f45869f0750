"""Composite plans: the tracking cycle and its larger steps.

A cycle refreshes every live listing from its captured detail pages, counts
and reconciles every band at once, replays band paging to find listings the
store lacks, creates them from their detail pages, and fills coordinates.
Pages are parsed once (:class:`Captures`) and the parsed fields are written
to the shared work folder, which both cuts lineage and lets every later step
reuse them without parsing HTML again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.functions import fields
from leaseline.functions.ordered import with_positions
from leaseline.operators import bands as band_ops
from leaseline.operators import extract, geocode, history, ingest, paging
from leaseline.operators.views import current_listings
from leaseline.profile import DEFAULT_PROFILE, SiteProfile
from leaseline.schemas import BAND_KEY
from leaseline.session import new_work_dir
from leaseline.sources.snapshots import with_url_fields
from leaseline.sources.store import Store

KEY = list(BAND_KEY)
#: The geocoder's limits: seconds to wait when it is overloaded, hours a refusal lasts, and seconds between requests then.
OVERLOAD_WAIT, LIMIT_HOURS, LIMITED_PACE = 5.0, 12, 1.5


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and read it back.

    The written copy survives lost executors and ends the lineage, unlike a
    cache, so later steps never re-run the work that produced it.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class Captures:
    """Captured pages, parsed once."""

    snapshots: DataFrame
    page_fields: DataFrame
    _observations: DataFrame | None = None

    @classmethod
    def parse(
        cls,
        spark: SparkSession,
        snapshots: DataFrame,
        persist: bool = True,
        profile: SiteProfile = DEFAULT_PROFILE,
    ) -> Captures:
        """Parse search and detail pages (the only kinds with HTML to read)."""
        pages = snapshots.where(F.col("kind").isin("search", "detail") & ~F.col("timed_out"))
        fields_df = extract.extract_page_fields(pages, profile)
        if persist:
            fields_df = materialize(spark, fields_df, "page-fields")
        return cls(snapshots=snapshots, page_fields=fields_df)

    def observations(self) -> DataFrame:
        """Observations of the detail pages, written once for all steps that read them."""
        if self._observations is None:
            found = extract.extract_observations(self.page_fields)
            self._observations = materialize(found.sparkSession, found, "observations")
        return self._observations

    def cards(self) -> DataFrame:
        return extract.extract_listing_cards(self.page_fields)

    def reported_counts(self) -> DataFrame:
        return extract.extract_reported_counts(self.page_fields)

    def band_captures(self) -> DataFrame:
        """Every band search capture, timed-out ones included, once each."""
        searches = self.snapshots.where(F.col("kind") == "search").select(
            "snapshot_id", "kind", "url", "fetched_at", "timed_out"
        ).dropDuplicates(["snapshot_id"])
        decoded = with_url_fields(searches)
        return decoded.where(fields.is_band_search(F.col("url"))).select(
            "snapshot_id", "fetched_at", "timed_out", *KEY, "page"
        )

    def priced_ids(self) -> DataFrame:
        """Listing ids whose newest detail capture has a readable price."""
        prices = extract.detail_fields(self.page_fields).select(
            fields.detail_listing_id(F.col("url")).alias("listing_id"),
            "fetched_at",
            "snapshot_id",
            fields.price_from_text(F.col("price_text")).alias("price"),
        )
        newest = prices.groupBy("listing_id").agg(
            F.max(F.struct("fetched_at", "snapshot_id", "price")).alias("_n")
        )
        return newest.where(F.col("_n.price").isNotNull()).select("listing_id")


@dataclass
class Paging:
    """Everything the paging replay of one store and one set of bands needs."""

    reconciled: DataFrame
    stored_members: DataFrame
    newest: DataFrame
    usable: DataFrame
    pages: DataFrame


def replay_paging(
    store: Store, bands: DataFrame, captures: Captures, spark: SparkSession | None = None
) -> Paging:
    """Reconcile every band and replay its paging.

    The inputs of the replay (band members, reconciled counts, newest page
    captures and usable cards) are small and each is read several times by
    the replay, so with a session they are written once to the work folder
    rather than recomputed from the store and the pages each time.
    """

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        return materialize(spark, df, purpose) if spark is not None else df

    members = keep(
        band_ops.assign_bands(store, bands).select(*KEY, "listing_id"), "paging-members"
    )
    stored = band_ops.band_counts(store, bands, members=members)
    reconciled = keep(
        band_ops.reconcile_counts(stored, captures.reported_counts()), "paging-reconciled"
    )
    targets = reconciled.where(F.col("status").isin("missing", "complete")).select(
        *KEY, "stored_count", "reported_count"
    )
    newest = keep(paging.newest_page_captures(captures.band_captures()), "paging-newest")
    known = current_listings(store.listing, store.listing_history).select("listing_id")
    usable = keep(
        paging.usable_cards(captures.cards(), newest, known, captures.priced_ids()),
        "paging-usable",
    )
    pages = keep(paging.pages_until_complete(targets, members, newest, usable), "paging-pages")
    return Paging(reconciled, members, newest, usable, pages)


def cards_read(cards: DataFrame, replay: Paging) -> DataFrame:
    """The cards on the pages that the replay read before it stopped."""
    last = replay.pages.groupBy(*KEY).agg(F.max("page").alias("last_page"))
    return paging.band_join(cards, last, "inner").where(F.col("page") <= F.col("last_page"))


def union_seen_listings(replay: Paging) -> DataFrame:
    """Per paged band: stored available listings plus usable cards of the pages read."""
    members = paging.band_join(replay.stored_members, replay.pages.select(*KEY), "left_semi")
    read = cards_read(replay.usable, replay)
    return (
        members.select(*KEY, "listing_id")
        .unionByName(read.select(*KEY, "listing_id"))
        .dropDuplicates([*KEY, "listing_id"])
    )


def band_coverage_report(replay: Paging) -> DataFrame:
    """Per bands row: counts, status and how far paging got."""
    summary = replay.pages.groupBy(*KEY).agg(
        F.max(F.struct("page", "running_count", "stop_reason")).alias("_l")
    ).select(
        *KEY,
        F.col("_l.page").alias("pages_read"),
        F.col("_l.running_count").alias("final_count"),
        F.col("_l.stop_reason").alias("stop_reason"),
    )
    joined = paging.band_join(replay.reconciled, summary, "left")
    return joined.select(
        *KEY,
        "stored_count",
        "reported_count",
        "status",
        F.col("pages_read").cast("int").alias("pages_read"),
        F.col("final_count").cast("long").alias("final_count"),
        "stop_reason",
    )


def _search_requests(bands: DataFrame, page: Column, profile: SiteProfile) -> DataFrame:
    """Requests for one result page of every band."""

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    price_part = F.when(
        F.col("lower_price").isNotNull() & F.col("upper_price").isNotNull(),
        F.concat(F.lit("price="), F.col("lower_price"), F.lit("-"), F.col("upper_price"), F.lit("&")),
    ).otherwise(F.lit(""))
    beds_part = F.when(
        F.coalesce(F.col("bed_class"), F.lit("")) != "",
        F.concat(F.lit("bedrooms="), F.col("bed_class"), F.lit("&")),
    ).otherwise(F.lit(""))
    return bands.select(
        F.lit("search").alias("kind"),
        F.concat_ws("|", text("bed_class"), text("lower_price"), text("upper_price")).alias("key"),
        F.concat(
            F.lit(profile.site_host + "/rent/?"),
            price_part,
            beds_part,
            F.lit("page="),
            page.cast("string"),
            F.lit("&" + profile.search_tail),
        ).alias("url"),
    )


def _detail_requests(listings: DataFrame, profile: SiteProfile) -> DataFrame:
    return listings.select(
        F.lit("detail").alias("kind"),
        F.col("listing_id").alias("key"),
        F.concat(F.lit(profile.site_host + "/"), F.col("listing_id")).alias("url"),
    )


def next_paging_requests(
    store: Store,
    captures: Captures,
    replay: Paging,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """What to capture for paging to go on: the page at which each unfinished
    band stopped, and the detail page of every card on the pages read whose
    listing is neither stored nor captured."""
    waiting = replay.pages.where(F.col("stop_reason") == "timeout").dropDuplicates(KEY)
    search = _search_requests(waiting, F.col("page") + 1, profile)
    cards = cards_read(paging.current_cards(captures.cards(), replay.newest), replay)
    known = current_listings(store.listing, store.listing_history).select("listing_id")
    captured = captures.snapshots.where((F.col("kind") == "detail") & ~F.col("timed_out")).select(
        fields.detail_listing_id(F.col("url")).alias("listing_id")
    )
    unknown = (
        cards.select("listing_id")
        .distinct()
        .join(known.unionByName(captured), "listing_id", "left_anti")
    )
    return search.unionByName(_detail_requests(unknown, profile))


def build_fetch_requests(
    bands: DataFrame, store: Store, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """What an outside fetcher should capture next: band first pages, live
    listing pages and map lookups for addresses without coordinates."""
    search = _search_requests(bands, F.lit(1), profile)
    live = current_listings(store.listing, store.listing_history).where("available")
    detail = _detail_requests(live, profile)
    maps = geocode.geocode_keys_map(store.address.where(F.col("latitude").isNull())).select(
        F.lit("map").alias("kind"),
        F.col("address_id").cast("string").alias("key"),
        F.concat(F.lit(profile.maps_host + "/place/"), F.col("geocode_key")).alias("url"),
    )
    return search.unionByName(detail).unionByName(maps).dropDuplicates(["kind", "key"])


def location_page_requests(
    address: DataFrame, snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Location pages that were never captured, for suburbs with stored addresses.

    A capture that timed out doesn't count; one that shows a missing page does.
    """
    pages = extract.live_pages(snapshots, "search").select(fields.search_location(F.col("url")).alias("location"))
    wanted = address.select(fields.address_location(F.col("address")).alias("location")).where(F.col("location").isNotNull())
    counts = wanted.groupBy("location").agg(F.count(F.lit(1)).alias("addresses"))
    return counts.join(pages.distinct(), "location", "left_anti").select(
        "location",
        F.concat(F.lit(f"{profile.site_host}/rent/"), "location", F.lit(f"/?{profile.location_query}")).alias("url"),
        "addresses",
    )


def next_geocode_requests(
    spark: SparkSession,
    address: DataFrame,
    geocode_failures: DataFrame,
    snapshots: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Geocoder requests for keys without an answer, and when to make them.

    Keys that were asked for before come first.  The clock is the newest
    geocoder capture.  After an overload (502, 503) the next request waits
    for :data:`OVERLOAD_WAIT` seconds.  For :data:`LIMIT_HOURS` after a refusal (429)
    requests are :data:`LIMITED_PACE` seconds apart.  ``ask_at`` is null if nothing was ever captured.
    """
    captures = snapshots.where(F.col("kind") == "geocode").select(
        "snapshot_id", "fetched_at", "status", "timed_out", fields.geocoder_key(F.col("url")).alias("geocode_key")
    ).dropDuplicates(["snapshot_id"])
    no_answer = F.coalesce(F.col("timed_out") | F.col("status").isin(429, 502, 503), F.lit(False))
    asked = captures.groupBy("geocode_key").agg(F.count(F.lit(1)).alias("attempts"), F.bool_or(~no_answer).alias("answered"))
    keys = geocode.skip_failed_lookups(address, geocode_failures).select("geocode_key").where(F.col("geocode_key").isNotNull()).distinct()
    open_keys = keys.join(asked, "geocode_key", "left").where(~F.coalesce("answered", F.lit(False))).select(
        "geocode_key", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")
    )
    order = [F.col("attempts") == 0, F.col("geocode_key")]
    ranged = open_keys.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(spark, ranged.withColumn("row", F.monotonically_increasing_id()), "geocode-requests")
    clock = captures.agg(
        F.max(F.struct("fetched_at", "snapshot_id", "status")).alias("newest"),
        F.max(F.when(F.col("status") == 429, F.col("fetched_at"))).alias("refused"),
    )

    def later(time: Column, seconds: Column | float) -> Column:
        seconds = seconds if isinstance(seconds, Column) else F.lit(seconds)
        return F.timestamp_micros(F.unix_micros(time) + (seconds * 1_000_000).cast("long"))

    now = F.col("newest.fetched_at")
    limit_end = later(F.col("refused"), LIMIT_HOURS * 3600.0)
    wait = F.when(F.col("newest.status").isin(502, 503), OVERLOAD_WAIT).when(now < limit_end, LIMITED_PACE).otherwise(0.0)
    clock = clock.select(later(now, wait).alias("start"), limit_end.alias("limit_end"))
    paced = later(F.col("start"), (F.col("position") - 1) * LIMITED_PACE)
    ask_at = F.least(paced, F.greatest("limit_end", "start"))
    return with_positions(ranged, "row", "position").crossJoin(F.broadcast(clock)).select(
        "geocode_key",
        F.concat(F.lit(f"{profile.geocoder_host}/search?q="), "geocode_key").alias("url"),
        "attempts",
        "position",
        ask_at.alias("ask_at"),
    )


def refresh_from_snapshots(store: Store, captures: Captures, relist: bool = False) -> tuple[DataFrame, Store]:
    """Refresh live listings from their captured detail pages."""
    return history.refresh_listings(store, captures.observations(), relist)


def discover_listings(
    store: Store,
    bands: DataFrame,
    captures: Captures,
    spark: SparkSession | None = None,
    replay: Paging | None = None,
) -> tuple[DataFrame, Store]:
    """Create listings found on band pages that the store lacks.

    ``replay`` may pass a paging replay already made for this store.
    """
    if replay is None:
        replay = replay_paging(store, bands, captures, spark)
    read = cards_read(replay.usable, replay)
    known = ingest.split_known_listings(
        read.select("listing_id"), store.listing, store.listing_history
    ).where(~F.col("is_known"))
    candidates = known.join(store.listing.select("listing_id"), "listing_id", "left_anti")
    obs = captures.observations().join(candidates, "listing_id", "left_semi")
    return ingest.ingest_new_listings(obs, store)


def geocode_from_maps(store: Store, seen: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, Store]:
    """Fill coordinates from captured map redirects for the addresses of the
    listings in ``seen`` (by listing_id)."""
    targets = geocode.addresses_missing_coordinates(store.address, store.listing, seen)
    coords = extract.extract_url_coordinates(snapshots)
    found = geocode.geocode_addresses(targets, coords)
    fill = found.select(
        "address_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    address = store.address.join(fill, "address_id", "left").select(
        "address_id",
        "address",
        F.coalesce("_lat", "latitude").alias("latitude"),
        F.coalesce("_lon", "longitude").alias("longitude"),
    )
    return found, store.replace(address=address)


def geocode_cycle_listings(
    spark: SparkSession, store: Store, bands: DataFrame, captures: Captures
) -> tuple[DataFrame, Store]:
    """Fill coordinates for every listing a cycle sees, stored or found while paging."""
    replay = replay_paging(store, bands, captures, spark)
    _, grown = discover_listings(store, bands, captures, spark, replay)
    grown = grown.replace(
        address=materialize(spark, grown.address, "cycle-address"),
        listing=materialize(spark, grown.listing, "cycle-listing"),
    )
    return geocode_from_maps(grown, union_seen_listings(replay), captures.snapshots)


def run_cycle(
    spark: SparkSession,
    store: Store,
    bands: DataFrame,
    snapshots: DataFrame,
    captures: Captures | None = None,
) -> tuple[Store, DataFrame]:
    """One whole cycle over captured pages: (new store, per-band report).

    Refresh once, then count every band against the refreshed store, replay
    paging, create the listings found, and geocode the addresses of all
    listings seen in this cycle.  ``captures`` are the pages of ``snapshots`` if
    they have been parsed before.
    """
    captures = captures or Captures.parse(spark, snapshots)
    _, refreshed = refresh_from_snapshots(store, captures)
    # A refresh changes only the two histories; the other tables pass through.
    refreshed = refreshed.replace(
        listing_history=materialize(spark, refreshed.listing_history, "cycle-listing-history"),
        address_history=materialize(spark, refreshed.address_history, "cycle-address-history"),
    )
    return grow_refreshed(spark, refreshed, bands, captures)


def grow_refreshed(
    spark: SparkSession, refreshed: Store, bands: DataFrame, captures: Captures
) -> tuple[Store, DataFrame]:
    """The rest of a cycle once live listings are refreshed: (new store, per-band report)."""
    replay = replay_paging(refreshed, bands, captures, spark)
    report = band_coverage_report(replay)
    _, grown = discover_listings(refreshed, bands, captures, spark, replay)
    seen = union_seen_listings(replay).select("listing_id").unionByName(
        captures.observations().select("listing_id")
    )
    _, located = geocode_from_maps(grown, seen, captures.snapshots)
    return located, report
