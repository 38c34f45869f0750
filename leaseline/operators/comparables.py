"""Each listing's rent against the nearest similar listings on the market.

Neighbours are found through cells of several sizes.  The smallest cell around
a place that surely holds enough listings gives a distance within which its
nearest ones lie; only listings within that distance are then paired with the
place.  So a dense city centre is searched by the street and open country by
the whole reach, and the pairs that are sorted stay few for each listing.

Listings of one address at one point share one search.  Others of that address
are not comparables, so at most ``NEAREST`` of one address and ``2 * NEAREST``
in all are kept of a point: they hold the nearest for every own address.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaseline.functions.fields import LATITUDE_RANGE, in_box
from leaseline.operators.bands import bed_class_of
from leaseline.operators.views import latest_versions
from leaseline.session import checkpoint_root
from leaseline.sources.store import Store

NEAREST = 10
REACH_KM = 5.0
EARTH_KM = 6371.0
#: Cell sizes tried; each is half the one before.
SIZES = 11
#: Sides of the largest cells in degrees.  Two cells in any direction cover the reach, at every latitude of the box.
CELL_HEIGHT = math.degrees(1.02 * REACH_KM / 2 / EARTH_KM)
CELL_WIDTH = CELL_HEIGHT / math.cos(math.radians(max(map(abs, LATITUDE_RANGE))))

POINT = ["bed_class", "latitude", "longitude"]
PLACE = POINT + ["address"]
CELL = ["bed_class", "size", "row", "column"]


def _distance_km(a: Column, b: Column) -> Column:
    """Distance along the great circle between two structs with latitude and longitude."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    lon = F.radians(b["longitude"] - a["longitude"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _placed_listings(store: Store) -> DataFrame:
    """Available listings with valid coordinates; of tied newest spells the open, then the cheaper one counts."""
    newest = F.max(F.struct("valid_from", F.col("valid_until").isNull().alias("open"), (-F.col("price")).alias("minus")))
    spells = store.listing_history.groupBy("listing_id").agg(newest.alias("s")).where("s.open")
    homes = store.address.where(in_box(F.col("latitude"), F.col("longitude")))
    return (
        spells.join(store.listing, "listing_id")
        .join(homes, "address_id")
        .join(latest_versions(store.address_history), "address_id")
        .select("listing_id", "address", bed_class_of(F.col("beds")).alias("bed_class"), (-F.col("s.minus")).alias("price"), "latitude", "longitude")
    )


def _first(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first rows of each key that can be among the nearest for some own address."""
    for part, most in ((keys + ["address"], NEAREST), (keys, 2 * NEAREST)):
        rows = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("_n") <= most)
    return rows.drop("_n")


def _position() -> tuple[Column, Column]:
    """Row and column of a point among the cells of ``size``, with fractions."""
    scale = F.pow(F.lit(2.0), F.col("size"))
    return F.col("latitude") * scale / CELL_HEIGHT, F.col("longitude") * scale / CELL_WIDTH


def _in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` once for every cell size, with the cell they lie in."""
    row, column = _position()
    return rows.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1)))).withColumns(
        {"row": F.floor(row), "column": F.floor(column)}
    )


def _pairs(searches: DataFrame, candidates: DataFrame, how: str = "inner") -> DataFrame:
    """Each search with the listings of other addresses in its cell, within its ``reach``."""
    km = _distance_km(F.struct("s.latitude", "s.longitude"), F.struct("c.latitude", "c.longitude"))
    same_cell = [F.col(f"s.{c}") == F.col(f"c.{c}") for c in CELL]
    near = same_cell + [F.col("s.address") != F.col("c.address"), km <= F.col("s.reach")]
    return searches.alias("s").join(candidates.alias("c"), near, how).select("s.*", km.alias("km"), "c.listing_id", "c.price")


def _with_reach(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Places with a distance that surely holds their nearest listings: that of the last of them in the own cell.

    A millimetre more allows for rounding.  If the cell holds too few, it is the whole reach.
    """
    place = CELL + ["latitude", "longitude", "address"]
    nearest = F.row_number().over(Window.partitionBy(*place).orderBy(F.col("km").asc_nulls_last()))
    last = F.min(F.when(F.col("_n") == NEAREST, F.col("km") + 1e-6))
    ranked = _pairs(searches.withColumn("reach", F.lit(REACH_KM)), candidates, "left").withColumn("_n", nearest)
    return ranked.groupBy(*place).agg(F.least(last, F.lit(REACH_KM)).alias("reach")).select(*PLACE, "reach")


def _around(places: DataFrame) -> DataFrame:
    """Places once for every cell that their ``reach`` touches, in cells at least four times as wide where there are such."""
    size = F.floor(F.log2(REACH_KM / 4 / F.greatest("reach", F.lit(1e-6))))
    margin = 2 * F.col("reach") / REACH_KM * F.pow(F.lit(2.0), F.col("size"))

    def touched(position: Column) -> Column:
        return F.explode(F.sequence(F.floor(position - margin), F.floor(position + margin)))

    row, column = _position()
    sized = places.withColumn("size", F.greatest(F.lit(0), F.least(F.lit(SIZES - 1), size)).cast("int"))
    return sized.withColumn("row", touched(row)).withColumn("column", touched(column))


def _nearby(listings: DataFrame) -> DataFrame:
    """Each class, point and own address with its nearest listings of other addresses, and few more."""
    candidates = _in_cells(_first(listings, POINT, ["listing_id"]))
    full = (
        candidates.groupBy(*CELL, "address")
        .agg(F.least(F.count(F.lit(1)), F.lit(NEAREST)).alias("n"))
        .groupBy(*CELL)
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= 2 * NEAREST)
        .select(*CELL, F.lit(True).alias("full"))
    )
    # The smallest full cell that holds each point, or else the largest cell.
    size = F.max(F.when(F.col("full"), F.col("size")).otherwise(0))
    sizes = _in_cells(listings.select(*POINT).distinct()).join(full, CELL, "left").groupBy(*POINT).agg(size.alias("size"))
    row, column = _position()
    searches = listings.select(*PLACE).distinct().join(sizes, POINT).withColumns({"row": F.floor(row), "column": F.floor(column)})
    return _pairs(_around(_with_reach(searches, candidates)), candidates)


def _comparables(listings: DataFrame) -> DataFrame:
    """For each class, point and own address with comparables, their number and median price."""
    nearest = F.row_number().over(Window.partitionBy(*PLACE).orderBy("km", "listing_id"))
    return (
        _nearby(listings)
        .withColumn("_n", nearest)
        .where(F.col("_n") <= NEAREST)
        .groupBy(*PLACE)
        .agg(F.count(F.lit(1)).alias("comparables"), F.median("price").alias("median_rent"))
    )


def rents_against_comparables(store: Store) -> DataFrame:
    """Each available listing's price against the median of its comparables.

    Comparables are the ten nearest listings of its bed class within five
    kilometres, other than those with its own address text; equal distances go
    to the smaller listing id.  Listings without any have a null median.
    """
    checkpoint_root(store.listing.sparkSession)
    listings = _placed_listings(store).checkpoint()
    return listings.join(_comparables(listings), PLACE, "left").select(
        "listing_id",
        "bed_class",
        "price",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        "median_rent",
        (F.col("price") - F.col("median_rent")).alias("difference"),
    )
