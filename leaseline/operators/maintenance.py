"""Store upkeep: integrity checks, duplicate and differently written addresses, cascade deletes.

Parquet enforces no keys, so the store's primary keys, foreign keys and
not-null rules are checked here as counting jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseline.functions.fields import dwelling_key
from leaseline.operators.geocode import flag_incomplete_addresses
from leaseline.sources.store import Store

PRIMARY_KEYS = {
    "address": ("address_id",),
    "address_history": ("address_id", "valid_from"),
    "listing": ("listing_id",),
    "listing_history": ("listing_id", "valid_from"),
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("address_history", "address_id", "address", "address_id"),
    ("listing", "address_id", "address", "address_id"),
    ("listing_history", "listing_id", "listing", "listing_id"),
)
NOT_NULL = {
    "address": ("address_id", "address"),
    "address_history": ("beds", "baths", "cars", "address_id", "valid_from"),
    "listing": ("listing_id", "address_id"),
    "listing_history": ("listing_id", "price", "valid_from"),
}


def check_integrity(store: Store) -> DataFrame:
    """Violations per table and rule, zeros included.

    Primary-key and not-null counts of a table come from one grouped
    aggregation over its key (groups are combined on each executor before
    the shuffle); each foreign key is one anti join.
    """
    tables = store.tables()
    parts: list[DataFrame] = []
    for table, key in PRIMARY_KEYS.items():
        cols = NOT_NULL[table]
        groups = tables[table].groupBy(*key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
        )
        totals = groups.agg(
            (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).alias("_pk"),
            *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in cols],
        )
        rules = [F.struct(F.lit("primary_key").alias("rule"), F.col("_pk").alias("violations"))] + [
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(f"_null_{c}").alias("violations"))
            for c in cols
        ]
        parts.append(
            totals.select(F.explode(F.array(*rules)).alias("r")).select(
                F.lit(table).alias("table_name"), "r.rule", "r.violations"
            )
        )
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = tables[child].join(
            tables[parent].select(F.col(pcol).alias(col)).distinct(), col, "left_anti"
        )
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"), "violations"
            )
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "rule", F.col("violations").cast("long").alias("violations")
    )


def duplicate_addresses(address: DataFrame) -> DataFrame:
    """Addresses whose exact text is stored under several ids, with the lowest id."""
    shared = (
        address.groupBy("address")
        .agg(F.min("address_id").alias("canonical_id"), F.count_distinct("address_id").alias("_ids"))
        .where(F.col("_ids") > 1)
    )
    return address.join(shared, "address", "inner").select("address_id", "address", "canonical_id")


def dedupe_addresses(store: Store) -> tuple[DataFrame, Store]:
    """Merge addresses sharing exact text into the lowest id: (mapping, new store)."""
    mapping = duplicate_addresses(store.address)
    remap = mapping.select("address_id", "canonical_id").distinct()

    def repoint(df: DataFrame) -> DataFrame:
        return (
            df.join(remap, "address_id", "left")
            .withColumn("address_id", F.coalesce("canonical_id", "address_id"))
            .drop("canonical_id")
            .select(*df.columns)
        )

    dropped = mapping.where(F.col("address_id") != F.col("canonical_id")).select("address_id")
    updated = store.replace(
        address=store.address.join(dropped, "address_id", "left_anti"),
        address_history=repoint(store.address_history),
        listing=repoint(store.listing),
    )
    return mapping, updated


def link_address_spellings(address: DataFrame, observations: DataFrame) -> DataFrame:
    """Every way an address is written, with the lowest stored id of the dwelling it names.

    One row per distinct text stored or observed; the id is null where no
    stored address names the same dwelling.  Null texts give no row.
    """
    stored = address.where(F.col("address").isNotNull())
    homes = stored.groupBy(dwelling_key(F.col("address")).alias("_dwelling")).agg(
        F.min("address_id").alias("address_id")
    )
    texts = stored.select("address").union(observations.select("address")).where(F.col("address").isNotNull())
    spellings = texts.distinct().withColumn("_dwelling", dwelling_key(F.col("address")))
    return spellings.join(homes, "_dwelling", "left").select("address", "address_id")


def delete_addresses(store: Store, address_ids: DataFrame) -> tuple[DataFrame, Store]:
    """Cascade-delete addresses with their listings and both histories.

    Returns rows deleted per table (repeated rows counted each time) and the
    store without them.  Nothing else is removed.
    """
    ids = address_ids.select("address_id").distinct()
    listings = store.listing.join(ids, "address_id", "left_semi").select("listing_id").distinct()
    removed = {
        "address": store.address.join(ids, "address_id", "left_semi"),
        "address_history": store.address_history.join(ids, "address_id", "left_semi"),
        "listing": store.listing.join(ids, "address_id", "left_semi"),
        "listing_history": store.listing_history.join(listings, "listing_id", "left_semi"),
    }
    kept = Store(
        address=store.address.join(ids, "address_id", "left_anti"),
        address_history=store.address_history.join(ids, "address_id", "left_anti"),
        listing=store.listing.join(ids, "address_id", "left_anti"),
        listing_history=store.listing_history.join(listings, "listing_id", "left_anti"),
    )
    counts = reduce(
        DataFrame.unionByName,
        [
            df.agg(F.count(F.lit(1)).alias("rows_deleted")).select(
                F.lit(name).alias("table_name"), "rows_deleted"
            )
            for name, df in removed.items()
        ],
    )
    return counts, kept


def incomplete_address_ids(address: DataFrame) -> DataFrame:
    return flag_incomplete_addresses(address).where(~F.col("is_complete")).select("address_id")
