"""Price bands: membership, counts, reconciliation and adaptive splitting.

A band is a bed class (``0``-``4`` for that many bedrooms, ``5-any`` for five
or more) and a price range.  Bands are small by construction (at most two per
price unit and class) so they are broadcast to the listings after a row-count
check; beyond the bound a bucketed equi-join on (class, price bucket) is used
instead.  The listing side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaseline.functions.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from leaseline.operators.views import current_listings, latest_versions
from leaseline.schemas import BAND_KEY
from leaseline.session import checkpoint_root
from leaseline.sources.store import Store

ANY_CLASS = "5-any"
# The six bed classes searched, in order.
BED_CLASSES = ("0", "1", "2", "3", "4", "5-any")
# Default cap of listings per band and searched price range.
DEFAULT_CAP = 1000
DEFAULT_LOWER = 0
DEFAULT_UPPER = 50000
# Quantiles reported per bed class.
DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def available_listings(store: Store) -> DataFrame:
    """Available current listings with their address's current bedrooms."""
    listings = current_listings(store.listing, store.listing_history).where("available")
    beds = latest_versions(store.address_history).select("address_id", "beds")
    present = store.address.select("address_id")
    return (
        listings.join(beds, "address_id", "inner")
        .join(present, "address_id", "left_semi")
        .select("listing_id", "address_id", "price", "beds")
    )


def class_matches(bed_class: str, beds: Column) -> Column:
    if bed_class == ANY_CLASS:
        return beds >= 5
    return beds == F.lit(bed_class).try_cast("int")


def in_range(price: Column, lower, upper, bounds: str = "open") -> Column:
    if bounds == "open":
        return (price > lower) & (price < upper)
    if bounds == "half_open":
        return (price >= lower) & (price < upper)
    raise ValueError("bounds must be 'open' or 'half_open'")


def available_in_band(
    store: Store, bed_class: str, lower: int, upper: int, bounds: str = "open"
) -> DataFrame:
    """Available current listings of one class strictly inside one range."""
    listings = available_listings(store)
    return listings.where(
        class_matches(bed_class, F.col("beds")) & in_range(F.col("price"), lower, upper, bounds)
    ).select("listing_id", "address_id", "price", "beds")


def _band_class_key(bed_class: Column) -> Column:
    return F.when(bed_class == ANY_CLASS, F.lit(ANY_CLASS)).otherwise(
        bed_class.try_cast("int").cast("string")
    )


def usable_bands(bands: DataFrame) -> DataFrame:
    """Distinct bands that can hold listings: a class and both bounds."""
    return (
        bands.where(
            (F.coalesce(F.col("bed_class"), F.lit("")) != "")
            & F.col("lower_price").isNotNull()
            & F.col("upper_price").isNotNull()
        )
        .select(*BAND_KEY)
        .distinct()
        .withColumn("_class_key", _band_class_key(F.col("bed_class")))
        .where(F.col("_class_key").isNotNull())
    )


def _listing_class_keys(listings: DataFrame) -> DataFrame:
    keys = F.array(
        F.col("beds").cast("string"), F.when(F.col("beds") >= 5, F.lit(ANY_CLASS))
    )
    return listings.withColumn(
        "_class_key", F.explode(F.filter(keys, lambda k: k.isNotNull()))
    )


def assign_bands(
    store: Store,
    bands: DataFrame,
    bounds: str = "open",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bucket_width: int = 100,
) -> DataFrame:
    """Every (band, listing) pair where the listing falls in the band."""
    placed = place_in_bands(available_listings(store), bands, bounds, max_broadcast_rows, bucket_width)
    return placed.select(*BAND_KEY, "listing_id", "price", "beds")


def place_in_bands(
    rows: DataFrame,
    bands: DataFrame,
    bounds: str = "open",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bucket_width: int = 100,
) -> DataFrame:
    """``rows`` (with ``price`` and ``beds``) once for each distinct band they fall in."""
    listings = _listing_class_keys(rows)
    bands_ok = usable_bands(bands)
    price = F.col("l.price")
    cond = in_range(price, F.col("b.lower_price"), F.col("b.upper_price"), bounds)
    if fits_broadcast(bands, max_broadcast_rows):
        joined = listings.alias("l").join(
            F.broadcast(bands_ok).alias("b"),
            (F.col("l._class_key") == F.col("b._class_key")) & cond,
            "inner",
        )
    else:
        width = F.lit(bucket_width)
        bucketed = bands_ok.withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    F.floor(F.col("lower_price") / width).cast("long"),
                    F.floor(F.col("upper_price") / width).cast("long"),
                )
            ),
        )
        keyed = listings.withColumn("_bucket", F.floor(F.col("price") / width).cast("long"))
        joined = keyed.alias("l").join(
            bucketed.alias("b"),
            (F.col("l._class_key") == F.col("b._class_key"))
            & (F.col("l._bucket") == F.col("b._bucket"))
            & cond,
            "inner",
        )
    return joined.select(
        *[F.col(f"b.{c}").alias(c) for c in BAND_KEY], *[F.col(f"l.{c}").alias(c) for c in rows.columns]
    )


def match_bands(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows name the same band, missing values included."""
    cond = None
    for c in BAND_KEY:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def band_counts(
    store: Store, bands: DataFrame, bounds: str = "open", members: DataFrame | None = None
) -> DataFrame:
    """Distinct available listings per bands row; unusable or empty bands count 0.

    ``members`` may pass an already computed :func:`assign_bands` result.
    """
    if members is None:
        members = assign_bands(store, bands, bounds)
    counts = (
        members.groupBy(*BAND_KEY)
        .agg(F.count(F.lit(1)).alias("stored_count"))
    )
    b = bands.alias("b")
    c = counts.alias("c")
    joined = b.join(c, match_bands(b, c), "left")
    return joined.select(
        *[F.col(f"b.{k}").alias(k) for k in BAND_KEY],
        F.coalesce(F.col("c.stored_count"), F.lit(0)).cast("long").alias("stored_count"),
    )


def reconcile_counts(stored: DataFrame, reported: DataFrame) -> DataFrame:
    """Classify each band: complete, missing, surplus or unknown.

    A surplus (more stored than the site reports) is an error for that band
    only; the other bands are still reported.
    """
    r = reported.select(*BAND_KEY, "reported_count").alias("r")
    s = stored.alias("s")
    joined = s.join(r, match_bands(s, r), "left")
    reported_count = F.col("r.reported_count")
    stored_count = F.col("s.stored_count")
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in BAND_KEY],
        stored_count.alias("stored_count"),
        reported_count.alias("reported_count"),
        (reported_count.cast("long") - stored_count).alias("gap"),
        F.when(reported_count.isNull(), F.lit("unknown"))
        .when(stored_count > reported_count, F.lit("surplus"))
        .when(stored_count == reported_count, F.lit("complete"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )


def bed_class_of(beds: Column) -> Column:
    """The one class that names a dwelling's bedrooms: ``5-any`` from five up."""
    return F.when(beds >= 5, F.lit(ANY_CLASS)).otherwise(beds.cast("string"))


def classed_listings(store: Store) -> DataFrame:
    """Available current listings with their bed class (beds of 5+ in 5-any)."""
    listings = available_listings(store)
    return listings.where(F.col("beds") >= 0).withColumn("bed_class", bed_class_of(F.col("beds")))


def _levels(lower: int, upper: int) -> int:
    """Number of tree levels until ranges have width 1, root included."""
    return max(upper - lower - 1, 0).bit_length() + 1


def _midpoint(lo: Column, hi: Column) -> Column:
    return F.floor((lo + hi) / F.lit(2)).cast("long")


def adaptive_price_bands(
    store: Store,
    cap: int = DEFAULT_CAP,
    lower: int = DEFAULT_LOWER,
    upper: int = DEFAULT_UPPER,
) -> DataFrame:
    """Split each class's range by halving until no band holds more than ``cap`` available listings."""
    histogram = classed_listings(store).groupBy("bed_class", "price").agg(F.count(F.lit(1)).alias("n"))
    return _split_ranges(histogram, cap, lower, upper)


def adaptive_bands_from_histogram(
    histogram: DataFrame,
    cap: int = DEFAULT_CAP,
    lower: int = DEFAULT_LOWER,
    upper: int = DEFAULT_UPPER,
) -> DataFrame:
    """As :func:`adaptive_price_bands`, from stored counts per ``beds`` and ``price``, without any listings."""
    classed = histogram.where(F.col("beds") >= 0).groupBy(bed_class_of(F.col("beds")).alias("bed_class"), "price")
    return _split_ranges(classed.agg(F.sum("listings").alias("n")), cap, lower, upper)


def _split_ranges(histogram: DataFrame, cap: int, lower: int, upper: int) -> DataFrame:
    """Adaptive bands from counts ``n`` per bed class and price.

    The tree of midpoints depends only on the starting range, so each count is
    expanded to its at most ``levels`` enclosing ranges and summed per range:
    one aggregation whose size is bounded by the price domain, not by the number of listings.  A
    range splits when its count exceeds ``cap`` and its width exceeds 1;
    because counts only shrink down the tree, the final bands are the roots
    that do not split plus the children of split ranges that do not split
    themselves.  Empty children are kept so the bands tile the range.
    """
    histogram = histogram.where((F.col("price") >= lower) & (F.col("price") < upper))
    levels = _levels(lower, upper)
    root = F.struct(F.lit(lower).cast("long").alias("lo"), F.lit(upper).cast("long").alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        last = F.element_at(acc, -1)
        lo, hi = last["lo"], last["hi"]
        mid = _midpoint(lo, hi)
        child = F.when(F.col("price") < mid, F.struct(lo.alias("lo"), mid.alias("hi"))).otherwise(
            F.struct(mid.alias("lo"), hi.alias("hi"))
        )
        return F.when(hi - lo > 1, F.concat(acc, F.array(child))).otherwise(acc)

    paths = histogram.select(
        "bed_class",
        "n",
        F.aggregate(F.sequence(F.lit(1), F.lit(max(levels - 1, 1))), F.array(root), step).alias(
            "path"
        ),
    )
    nodes = (
        paths.select("bed_class", "n", F.inline("path"))
        .groupBy("bed_class", "lo", "hi")
        .agg(F.sum("n").alias("listing_count"))
    )
    splits = F.col("listing_count") > cap
    split_nodes = nodes.where(splits & (F.col("hi") - F.col("lo") > 1))
    mid = _midpoint(F.col("lo"), F.col("hi"))
    children = split_nodes.select(
        "bed_class",
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("lo"), mid.alias("hi")),
                F.struct(mid.alias("lo"), F.col("hi").alias("hi")),
            )
        ).alias("c"),
    ).select("bed_class", "c.lo", "c.hi")
    spark = histogram.sparkSession
    roots = spark.createDataFrame(
        [(c, lower, upper) for c in BED_CLASSES], "bed_class string, lo long, hi long"
    )
    candidates = roots.unionByName(children)
    counted = candidates.join(nodes, ["bed_class", "lo", "hi"], "left").select(
        "bed_class",
        "lo",
        "hi",
        F.coalesce(F.col("listing_count"), F.lit(0)).cast("long").alias("listing_count"),
    )
    final = counted.where(~((F.col("listing_count") > cap) & (F.col("hi") - F.col("lo") > 1)))
    return final.select(
        "bed_class",
        F.col("lo").cast("int").alias("lower_price"),
        F.col("hi").cast("int").alias("upper_price"),
        "listing_count",
        (F.col("listing_count") > cap).alias("overfull"),
    )


def split_bands_by_reported_count(
    bands: DataFrame, reported: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Halve every band for which the site reports more than ``cap`` listings.

    Each half is judged by its own reported count, and stays as it is while it
    has none.  One pass handles all ranges of one width level, so there are at
    most as many passes as the widest range can be halved; each pass holds only
    the halves of the pass before and is checkpointed.
    """
    checkpoint_root(bands.sparkSession)
    lower, upper = F.col("lower_price"), F.col("upper_price")
    count = F.col("reported_count")
    mid = _midpoint(lower.cast("long"), upper).cast("int")
    halves = F.array(
        F.struct(lower.alias("lower_price"), mid.alias("upper_price")),
        F.struct(mid.alias("lower_price"), upper.alias("upper_price")),
    )
    splits = F.coalesce((count > cap) & (upper.cast("long") - lower > 1), F.lit(False))
    final = None
    ranges = bands.select(*BAND_KEY)
    while True:
        r, c = ranges.distinct().alias("r"), reported.alias("c")
        counted = r.join(c, match_bands(r, c), "left").select("r.*", "c.reported_count").checkpoint()
        kept = counted.where(~splits)
        final = kept if final is None else final.unionByName(kept)
        wide = counted.where(splits)
        if wide.isEmpty():
            break
        ranges = wide.select("bed_class", F.inline(halves))
    status = (
        F.when(count.isNull(), F.lit("uncounted")).when(count > cap, F.lit("overfull")).otherwise(F.lit("ok"))
    )
    return final.distinct().withColumn("status", status)


def price_quantiles_by_bed_class(
    store: Store, quantiles=DEFAULT_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate price quantiles per bed class, from a mergeable sketch.

    ``percentile_approx`` aggregates partially on each executor, so a class
    holding most listings never gathers its prices in one task; with the
    default accuracy the rank error is at most one ten-thousandth of the class
    size.
    """
    listings = classed_listings(store)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = listings.groupBy("bed_class").agg(
        F.percentile_approx("price", qs, accuracy).alias("prices")
    )
    pairs = F.transform(
        F.col("prices"),
        lambda p, i: F.struct(F.element_at(qs, i + 1).alias("quantile"), p.alias("price")),
    )
    return agg.select("bed_class", F.explode(pairs).alias("q")).select(
        "bed_class",
        F.col("q.quantile").alias("quantile"),
        F.col("q.price").cast("int").alias("price"),
    )
