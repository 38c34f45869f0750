"""Change history: price spells per listing and room-count versions per address.

Both histories are type-2 tables built from observations ordered by time.
Instead of folding observations one by one, each merge

1. keeps the rows that can change something, one per key and instant
   (largest ``seq``);
2. attaches each row's previous market state (the stored history's newest
   state for the first new row) with the two-level scan of
   :mod:`leaseline.functions.ordered`, so a hot listing or address is spread
   over many tasks;
3. keeps rows whose state differs, null-safely, from the previous state;
4. for listings, turns those change rows into spells whose end is the next
   change's time.

Incremental merges ignore observations at or before the newest stored
timestamp of their key, so replaying a batch changes nothing.  Late captures
are honoured by splicing them into the stored spells, or by rebuilding the
history from the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.functions.ordered import DEFAULT_CHUNK_SECONDS, with_neighbour
from leaseline.operators.views import latest_spells
from leaseline.sources.store import Store

ROOMS = ("beds", "baths", "cars")


def listing_candidates(observations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Observations that can move a price spell, one per listing and instant.

    Rejected pages and available pages without a price change nothing.
    ``state`` is the price when on the market and null when off it.  ``keep``
    names further columns of the observation to carry along.
    """
    rows = observations.where(
        F.col("reject_reason").isNull() & ~(F.col("available") & F.col("price").isNull())
    )
    latest = rows.groupBy("listing_id", "observed_at").agg(
        F.max(F.struct("seq", "available", "price", *keep)).alias("o")
    )
    return latest.select(
        "listing_id",
        "observed_at",
        F.col("o.seq").alias("seq"),
        F.when(F.col("o.available"), F.col("o.price")).alias("state"),
        *[F.col(f"o.{c}").alias(c) for c in keep],
    )


def candidates_after(
    observations: DataFrame, start: DataFrame | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Candidates newer than what is known of their listing, with its ``start_state``.

    ``start`` holds listing_id, cutoff (newest known time) and start_state (the
    price if on the market then); without it every listing starts off the market.
    """
    cands = listing_candidates(observations, keep)
    if start is None:
        return cands.withColumn("start_state", F.lit(None).cast("int"))
    return cands.join(start.select("listing_id", "cutoff", "start_state"), "listing_id", "left").where(
        F.col("cutoff").isNull() | (F.col("observed_at") > F.col("cutoff"))
    )


def _history_summary(listing_history: DataFrame) -> DataFrame:
    """Per listing: newest stored timestamp, newest spell, and its open state."""
    agg = listing_history.groupBy("listing_id").agg(
        F.max(F.greatest("valid_from", "valid_until")).alias("cutoff"),
        F.max(
            F.struct(
                F.col("valid_from"),
                F.col("valid_until").isNull().alias("open"),
                F.col("price"),
            )
        ).alias("newest"),
    )
    return agg.select(
        "listing_id",
        "cutoff",
        F.col("newest.valid_from").alias("newest_from"),
        F.col("newest.open").alias("newest_open"),
        F.when(F.col("newest.open"), F.col("newest.price")).alias("start_state"),
    )


def listing_changes(
    observations: DataFrame,
    listing_history: DataFrame | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Observations where a listing's market state changes.

    Columns: listing_id, observed_at, seq, state, prev_state and those in
    ``keep``.  Without stored history every listing starts off the market.
    """
    start = None if listing_history is None else _history_summary(listing_history)
    return state_changes(candidates_after(observations, start, keep), chunk_seconds, keep)


def state_changes(
    cands: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The rows of :func:`candidates_after` that differ from the state before them."""
    staged = with_neighbour(
        cands,
        ["listing_id"],
        ["observed_at"],
        F.col("state"),
        "_prev",
        "previous",
        chunk_seconds,
    )
    prev_state = F.when(F.col("_prev").isNull(), F.col("start_state")).otherwise(
        F.col("_prev.v")
    )
    return (
        staged.withColumn("prev_state", prev_state)
        .where(~F.col("state").eqNullSafe(F.col("prev_state")))
        .select("listing_id", "observed_at", "seq", "state", "prev_state", *keep)
    )


def spells_from_changes(changes: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """New spells: each change onto the market lasts until the next change."""
    with_next = with_neighbour(
        changes,
        ["listing_id"],
        ["observed_at"],
        F.col("observed_at"),
        "_next",
        "next",
        chunk_seconds,
    )
    return with_next.where(F.col("state").isNotNull()).select(
        "listing_id",
        F.col("state").alias("price"),
        F.col("observed_at").alias("valid_from"),
        F.col("_next.v").alias("valid_until"),
    )


def apply_listing_changes(
    listing_history: DataFrame,
    observations: DataFrame,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Merge observations into price spells (type-2 history).

    A price change while live closes the open spell and opens another at the
    same instant; going off the market closes it; coming back opens a spell,
    even at the old price.  Stored rows are kept, except that the newest open
    spell is closed at the first change.
    """
    changes = listing_changes(observations, listing_history, chunk_seconds)
    # The newest open spell takes part as a change of its time, so it ends at the first new one.
    # It only finds the stored rows that start then, which keep their own prices.
    newest_open = (
        _history_summary(listing_history)
        .where(F.col("newest_open") & F.col("listing_id").isNotNull() & F.col("newest_from").isNotNull())
        .select("listing_id", F.col("newest_from").alias("observed_at"), F.lit(0).alias("state"))
    )
    spells = spells_from_changes(changes.select(*newest_open.columns).unionByName(newest_open), chunk_seconds)
    # New spells start after all stored ones of their listing, so they match none.
    stored = listing_history.withColumn("_stored", F.lit(True)).alias("h")
    same_start = (F.col("h.listing_id") == F.col("s.listing_id")) & (F.col("h.valid_from") == F.col("s.valid_from"))
    return stored.join(spells.alias("s"), same_start, "full").select(
        F.coalesce("h.listing_id", "s.listing_id").alias("listing_id"),
        F.when(F.col("_stored"), F.col("h.price")).otherwise(F.col("s.price")).alias("price"),
        F.coalesce("h.valid_from", "s.valid_from").alias("valid_from"),
        F.coalesce("h.valid_until", "s.valid_until").alias("valid_until"),
    )


def rebuild_listing_history(
    observations: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """All spells from the whole feed, ignoring stored history."""
    return spells_from_changes(listing_changes(observations, None, chunk_seconds), chunk_seconds)


def stored_states(listing_history: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Price spells as the states they stand for: listing_id, observed_at, state.

    A spell gives its price when it starts, and null (off the market) when it
    ends unless a later spell has started by then.  Spells that end before they
    last count for nothing; of those that start together the lower price
    counts, then the later end.
    """
    lasting = listing_history.where(F.col("valid_until").isNull() | (F.col("valid_until") > F.col("valid_from")))
    never = F.lit("9999-12-31").cast("timestamp")
    spells = lasting.groupBy("listing_id", "valid_from").agg(
        F.min("price").alias("price"),
        F.max_by(F.struct("valid_until"), F.struct(-F.col("price"), F.coalesce("valid_until", never))).alias("end"),
    )
    spells = with_neighbour(
        spells.select("listing_id", "valid_from", "price", "end.valid_until"),
        ["listing_id"],
        ["valid_from"],
        F.col("valid_from"),
        "_next",
        "next",
        chunk_seconds,
    )
    off = F.col("_next").isNull() | (F.col("_next.v") > F.col("valid_until"))
    start = F.struct(F.col("valid_from").alias("observed_at"), F.col("price").alias("state"))
    end = F.struct(F.col("valid_until").alias("observed_at"), F.lit(None).cast("int").alias("state"))
    points = F.array(start, F.when(F.col("valid_until").isNotNull() & off, end))
    return spells.select("listing_id", F.explode(F.array_compact(points)).alias("_p")).select("listing_id", "_p.*")


def splice_late_observations(
    listing_history: DataFrame, observations: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Stored price spells corrected by observations of any age.

    Unlike :func:`apply_listing_changes` this also honours observations older
    than the newest stored ones, and unlike :func:`rebuild_listing_history` it
    keeps what happened before the feed begins.  An observation replaces the
    stored state of its instant.  Applying it again changes nothing.
    """
    stored = stored_states(listing_history, chunk_seconds).select(
        "listing_id", "observed_at", F.col("state").isNotNull().alias("available"), F.col("state").alias("price")
    )
    # Without a seq, a stored state gives way to an observation of its instant.
    points = observations.unionByName(stored, allowMissingColumns=True)
    return rebuild_listing_history(points, chunk_seconds)


def listing_change_events(
    observations: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """listed, price_changed, delisted and relisted events from the whole feed.

    Every listing starts unknown, so its first change is always onto the
    market ('listed'); later returns are 'relisted'.
    """
    return events_from_changes(listing_changes(observations, None, chunk_seconds))


def events_from_changes(changes: DataFrame, listed_before: DataFrame | None = None) -> DataFrame:
    """Name each change.  Listings in ``listed_before`` have been on the market
    earlier, so their first change here cannot be 'listed'."""
    first = changes.groupBy("listing_id").agg(F.min(F.struct("observed_at", "seq")).alias("_first"))
    if listed_before is not None:
        first = first.join(listed_before.select("listing_id"), "listing_id", "left_anti")
    marked = changes.join(first, "listing_id", "left")
    is_first = F.coalesce(F.struct("observed_at", "seq") == F.col("_first"), F.lit(False))
    state, prev = F.col("state"), F.col("prev_state")
    event = (
        F.when(state.isNotNull() & prev.isNull() & is_first, F.lit("listed"))
        .when(state.isNotNull() & prev.isNull(), F.lit("relisted"))
        .when(state.isNull(), F.lit("delisted"))
        .otherwise(F.lit("price_changed"))
    )
    return marked.select(
        "listing_id",
        F.col("observed_at").alias("event_time"),
        event.alias("event"),
        state.alias("price"),
    )


def _rooms(prefix: str | None = None) -> Column:
    cols = [F.col(f"{prefix}.{c}" if prefix else c).alias(c) for c in ROOMS]
    return F.struct(*cols)


def address_candidates(observations: DataFrame, listing: DataFrame) -> DataFrame:
    """Usable observations placed under their listing's stored address,
    one per address and instant (largest ``seq``)."""
    usable = observations.where(
        F.col("available") & F.col("price").isNotNull() & F.col("reject_reason").isNull()
    ).select("listing_id", "observed_at", "seq", *ROOMS)
    placed = usable.join(listing.select("listing_id", "address_id"), "listing_id", "inner")
    latest = placed.groupBy("address_id", "observed_at").agg(
        F.max(F.struct("seq", *ROOMS)).alias("o")
    )
    return latest.select(
        "address_id", "observed_at", F.col("o.seq").alias("seq"), *[F.col(f"o.{c}").alias(c) for c in ROOMS]
    )


def apply_address_changes(
    address_history: DataFrame | None,
    observations: DataFrame,
    listing: DataFrame,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Append a version whenever beds, baths or cars differ from the previous one.

    A, B, A gives three versions.  Observations at or before an address's
    newest stored version are ignored.  Stored rows are returned unchanged.
    """
    cands = address_candidates(observations, listing)
    if address_history is not None:
        summary = address_history.groupBy("address_id").agg(
            F.max("valid_from").alias("cutoff"),
            F.max(F.struct("valid_from", *ROOMS)).alias("newest"),
        )
        cands = cands.join(
            summary.select("address_id", "cutoff", _rooms("newest").alias("start_rooms")),
            "address_id",
            "left",
        ).where(F.col("cutoff").isNull() | (F.col("observed_at") > F.col("cutoff")))
        start = F.when(F.col("cutoff").isNotNull(), F.col("start_rooms"))
    else:
        start = F.lit(None)
    staged = with_neighbour(
        cands,
        ["address_id"],
        ["observed_at", "seq"],
        _rooms(),
        "_prev",
        "previous",
        chunk_seconds,
    )
    prev = F.when(F.col("_prev").isNull(), start).otherwise(F.col("_prev.v"))
    appended = staged.where(~_rooms().eqNullSafe(prev)).select(
        "address_id", *ROOMS, F.col("observed_at").alias("valid_from")
    )
    if address_history is None:
        return appended
    return address_history.select("address_id", *ROOMS, "valid_from").unionByName(appended)


def rebuild_address_history(
    observations: DataFrame, listing: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """All room-count versions from the whole feed, ignoring stored history."""
    return apply_address_changes(None, observations, listing, chunk_seconds)


def refresh_observations(store: Store, observations: DataFrame, relist: bool = False) -> DataFrame:
    """Observations that refresh live listings.

    Only listings whose current spell is open take part, and only their
    observations after that spell began.  Unless ``relist`` is set, a
    listing's observations stop at (and include) its first unavailable one,
    rejected or not, so a delisted listing is not revived.  An unavailable page
    delists whatever else is wrong with it, so its ``reject_reason`` is blanked.
    """
    live = (
        latest_spells(store.listing_history)
        .where("available")
        .join(store.listing.select("listing_id"), "listing_id", "left_semi")
        .select("listing_id", F.col("valid_from").alias("live_from"))
    )
    if not relist:
        gone = (
            observations.where(~F.col("available"))
            .groupBy("listing_id", "observed_at")
            .agg(F.min("seq").alias("seq"))
        )
        stop = (
            gone.join(live, "listing_id")
            .where(F.col("observed_at") > F.col("live_from"))
            .groupBy("listing_id")
            .agg(F.min(F.struct("observed_at", "seq")).alias("_stop"))
        )
        live = live.join(stop, "listing_id", "left")
    rows = observations.join(live, "listing_id", "inner").where(
        F.col("observed_at") > F.col("live_from")
    )
    if not relist:
        rows = rows.where(
            F.col("_stop").isNull() | (F.struct("observed_at", "seq") <= F.col("_stop"))
        )
    # The join may leave a hot listing in one partition; deal its rows out by time.
    return (
        rows.withColumn("reject_reason", F.when(F.col("available"), F.col("reject_reason")))
        .select(*observations.columns)
        .repartition("listing_id", "observed_at")
    )


def refresh_listings(
    store: Store,
    observations: DataFrame,
    relist: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> tuple[DataFrame, Store]:
    """Refresh live listings: (their merged spells, the updated store).

    Prices go through :func:`apply_listing_changes`; room counts of usable
    rows go through :func:`apply_address_changes` under the listing's stored
    address.  Closed and other listings are untouched.
    """
    live_ids = (
        latest_spells(store.listing_history)
        .where("available")
        .join(store.listing.select("listing_id"), "listing_id", "left_semi")
        .select("listing_id")
    )
    rows = refresh_observations(store, observations, relist)
    live_history = store.listing_history.join(live_ids, "listing_id", "left_semi")
    other_history = store.listing_history.join(live_ids, "listing_id", "left_anti")
    merged = apply_listing_changes(live_history, rows, chunk_seconds)
    address_history = apply_address_changes(
        store.address_history, rows, store.listing, chunk_seconds
    )
    updated = store.replace(
        listing_history=other_history.unionByName(merged), address_history=address_history
    )
    return merged, updated
