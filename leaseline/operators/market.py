"""Market and capture reports built on the stored tables and the feed.

``days_on_market`` summarises each listing's price spells: how long it has
been on the market, how often its price changed and how often it came back.
``capture_health`` counts captures per kind and day with their time-outs and
HTTP status classes, so a failing fetcher shows up before it leaves gaps in
the history.  The rent reports give median rents per month and postcode, an
index that follows the same dwellings, price moves per band and week, and the
change in rent from one let of a dwelling to the next.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.functions.ordered import DEFAULT_CHUNK_SECONDS, with_latest, with_neighbour
from leaseline.operators.bands import bed_class_of, place_in_bands
from leaseline.operators.history import listing_changes
from leaseline.operators.views import latest_versions
from leaseline.schemas import BAND_KEY
from leaseline.sources.store import Store

SECONDS_PER_DAY = 86400.0


def _utc_day(micros: Column) -> Column:
    """The UTC date of a time in microseconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * 1e6)).cast("int"))


def _newest_time(listing_history: DataFrame) -> Column:
    """The newest timestamp in the history, as a scalar subquery."""
    return listing_history.agg(F.max(F.greatest("valid_from", "valid_until"))).scalar()


def days_on_market(
    listing_history: DataFrame, as_of=None, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Per listing: spells, first listing, days on the market, price changes, relistings.

    Open spells count up to ``as_of``, by default the newest timestamp in the
    history, so the report is the same whenever it is run.  A spell that
    starts exactly when the previous one ended is a price change; one that
    starts later is a relisting.  Spells that end before they start count no
    days.
    """
    spells = listing_history.dropDuplicates()
    now = _newest_time(listing_history) if as_of is None else F.lit(as_of).cast("timestamp")
    end = F.coalesce(F.col("valid_until"), now)
    seconds = F.greatest(F.unix_micros(end) - F.unix_micros("valid_from"), F.lit(0)) / 1e6
    staged = with_neighbour(
        spells.withColumn("_secs", seconds),
        ["listing_id"],
        ["valid_from", "valid_until", "price"],
        F.col("valid_until"),
        "_prev",
        "previous",
        chunk_seconds,
    )
    prev_end = F.col("_prev.v")
    return staged.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("spells"),
        F.min("valid_from").alias("first_listed"),
        F.max(F.col("valid_until").isNull()).alias("live"),
        F.round(F.sum("_secs") / SECONDS_PER_DAY, 3).alias("days_on_market"),
        F.count_if(F.col("_prev").isNotNull() & (prev_end == F.col("valid_from"))).alias(
            "price_changes"
        ),
        F.count_if(F.col("_prev").isNotNull() & (prev_end < F.col("valid_from"))).alias(
            "relistings"
        ),
    )


def capture_health(snapshots: DataFrame) -> DataFrame:
    """Captures per kind and UTC day with time-outs and HTTP status classes."""
    caps = snapshots.select("snapshot_id", "kind", "fetched_at", "status", "timed_out").dropDuplicates(
        ["snapshot_id"]
    )
    status = F.col("status")
    return caps.groupBy("kind", _utc_day(F.unix_micros("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(F.col("timed_out")).alias("timed_out"),
        F.count_if(status.between(200, 299)).alias("ok"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(status.between(400, 499) & (status != 429)).alias("client_errors"),
        F.count_if(status >= 500).alias("server_errors"),
        F.count_if(~F.col("timed_out") & status.isNull()).alias("no_status"),
    )


def _monthly_rents(store: Store) -> DataFrame:
    """One rent per listing and UTC month it is on the market, with its address and bed class.

    A listing counts in every month one of its spells touches, at the price of
    the newest of them; an open spell lasts through the newest month stored.
    Spells that end at or before their start are ignored.
    """
    start, end = F.col("valid_from"), F.col("valid_until")
    last = F.coalesce(F.unix_micros(end) - 1, F.unix_micros(_newest_time(store.listing_history)))
    months = F.sequence(
        F.trunc(_utc_day(F.unix_micros(start)), "month"),
        F.trunc(_utc_day(last), "month"),
        F.make_ym_interval(F.lit(0), F.lit(1)),
    )
    rents = (
        store.listing_history.where(end.isNull() | (end > start))
        .select("listing_id", "valid_from", (-F.col("price")).alias("_minus"), F.explode(months).alias("month"))
        .groupBy("listing_id", "month")
        .agg((-F.max(F.struct("valid_from", "_minus"))["_minus"]).alias("rent"))
    )
    homes = store.address.join(latest_versions(store.address_history), "address_id").select(
        "address_id", "address", bed_class_of(F.col("beds")).alias("bed_class")
    )
    return rents.join(store.listing.join(homes, "address_id"), "listing_id")


def monthly_rents_by_postcode(store: Store) -> DataFrame:
    """Listings and their median rent per month, postcode and bed class.

    The median is exact: prices are counted per distinct value before the
    shuffle, so a large group costs no more than its range of prices.
    """
    postcode = F.nullif(F.regexp_extract(F.rtrim("address"), r"[0-9]{4}\z", 0), F.lit(""))
    return (
        _monthly_rents(store)
        .groupBy("month", postcode.alias("postcode"), "bed_class")
        .agg(F.count(F.lit(1)).alias("listings"), F.median("rent").alias("median_rent"))
    )


def like_for_like_rent_index(store: Store) -> DataFrame:
    """Monthly rent index per bed class that follows the same dwellings over time.

    The logarithm of a rent is modelled as a level of its dwelling (an exact
    address text) plus a level of its month, by least squares.  Dwelling levels
    are eliminated on the executors: each dwelling adds to the equations of the
    months it has rents in, so what is left to solve per bed class is as large
    as the number of months, whatever the number of dwellings.  The first month
    has 100; months that no chain of dwellings links to it have null.
    """
    rents = _monthly_rents(store).where(F.col("rent") > 0)
    months = rents.groupBy("bed_class", "address", F.unix_date("month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("rent")).alias("total")
    )
    dwellings = months.groupBy("bed_class", "address").agg(
        F.collect_list(F.struct("month", "n", "total")).alias("own"),
        F.sum("n").alias("all_n"),
        F.avg(F.col("total") / F.col("n")).alias("typical"),
    )
    one, other = F.col("one"), F.col("other")
    same = one["month"] == other["month"]
    shared = one["n"] * other["n"] / F.col("all_n")
    # Totals are taken from the dwelling's typical level, so that sums stay small.
    above = other["total"] - other["n"] * F.col("typical")
    equations = (
        dwellings.withColumn("one", F.explode("own"))
        .withColumn("other", F.explode("own"))
        .groupBy("bed_class", one["month"].alias("month"), other["month"].alias("other_month"))
        .agg(
            F.sum(F.when(same, one["n"]).otherwise(0) - shared).alias("weight"),
            F.sum(F.when(same, above).otherwise(0) - one["n"] * above / F.col("all_n")).alias("excess"),
            F.sum(F.when(same, one["n"]).otherwise(0)).alias("rents"),
        )
    )
    levels = equations.groupBy("bed_class").applyInPandas(
        _month_levels, "bed_class string, month int, rents long, level double"
    )
    return levels.select(
        "bed_class",
        F.date_from_unix_date("month").alias("month"),
        "rents",
        F.when(~F.isnan("level"), 100 * F.exp("level")).alias("rent_index"),
    )


def _month_levels(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one bed class's equations for its months' levels above the first; NaN where not linked to it."""
    months, at = np.unique(equations["month"], return_inverse=True)
    weight, excess = np.zeros((2, len(months), len(months)))
    others = np.searchsorted(months, equations["other_month"])
    weight[at, others] = equations["weight"]
    excess[at, others] = equations["excess"]
    linked = np.arange(len(months)) == 0
    while (grown := linked | (weight[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = grown
    level = np.full(len(months), np.nan)
    level[0] = 0
    rest = np.flatnonzero(linked)[1:]
    level[rest] = np.linalg.solve(weight[np.ix_(rest, rest)], excess.sum(axis=1)[rest])
    rents = np.bincount(at, equations["rents"]).astype(np.int64)
    return pd.DataFrame({"bed_class": equations["bed_class"].iloc[0], "month": months, "rents": rents, "level": level})


def price_moves_by_band(observations: DataFrame, bands: DataFrame) -> DataFrame:
    """Price changes of live listings per band and week (from its Monday, UTC).

    A move belongs to every band that held the listing at its old price, with
    the bedrooms of the observation that showed the new one.
    """
    changes = listing_changes(observations, keep=("beds",))
    moves = changes.where(F.col("state").isNotNull() & F.col("prev_state").isNotNull()).select(
        "listing_id",
        "beds",
        F.col("prev_state").alias("price"),
        (F.col("state").cast("long") - F.col("prev_state")).alias("change"),
        F.trunc(_utc_day(F.unix_micros("observed_at")), "week").alias("week_start"),
    )
    return place_in_bands(moves, bands).groupBy(*BAND_KEY, "week_start").agg(
        F.count_distinct("listing_id").alias("changed_listings"),
        F.count_if(F.col("change") > 0).alias("rises"),
        F.count_if(F.col("change") < 0).alias("falls"),
        F.avg("change").alias("mean_change"),
    )


def rent_changes_between_lets(
    store: Store, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Each listing's first price against the last price of the dwelling's let before it.

    A dwelling is an exact address text.  The let before is the other listing
    that ended last, at or before this one's start; listings still open have
    not ended.  Ties on the end go to the greater listing id.
    """
    spells = store.listing_history.groupBy("listing_id").agg(
        F.min(F.struct("valid_from", "price")).alias("first"),
        F.max(F.struct("valid_from", (-F.col("price")).alias("minus"))).alias("last"),
        F.bool_or(F.col("valid_until").isNull()).alias("open"),
        F.max("valid_until").alias("ended_at"),
    )
    lets = store.listing.join(spells, "listing_id").join(
        store.address.where(F.col("address").isNotNull()), "address_id"
    )
    let = F.struct("listing_id", F.col("at").alias("ended_at"), "price")
    ends = lets.where(~F.col("open")).select(
        "address", F.col("ended_at").alias("at"), "listing_id", (-F.col("last.minus")).alias("price")
    )
    # A listing whose own end is the newest before its start needs the end before that.
    ends = with_neighbour(
        ends, ["address"], ["at", "listing_id"], let, "_before", "previous", chunk_seconds
    ).select("*", F.struct(let.alias("newest"), F.col("_before.v").alias("before")).alias("_ended"))
    starts = lets.select(
        "address", F.col("first.valid_from").alias("at"), "listing_id", F.col("first.price").alias("price")
    )
    order = ["at", "_is_start", "listing_id"]
    timeline = ends.drop("_before").withColumn("_is_start", F.lit(False)).unionByName(
        starts.withColumn("_is_start", F.lit(True)), allowMissingColumns=True
    )
    found = with_latest(timeline, ["address"], order, F.col("_ended"), "_latest", chunk_seconds)
    previous = F.when(
        F.col("_latest.newest.listing_id") == F.col("listing_id"), F.col("_latest.before")
    ).otherwise(F.col("_latest.newest"))
    return (
        found.where("_is_start")
        .withColumn("_p", previous)
        .where(F.col("_p").isNotNull())
        .select(
            "listing_id",
            "address",
            F.col("_p.listing_id").alias("previous_listing_id"),
            F.col("_p.ended_at").alias("ended_at"),
            F.col("at").alias("started_at"),
            F.col("_p.price").alias("previous_price"),
            "price",
            (F.col("price").cast("long") - F.col("_p.price")).alias("change"),
        )
    )
