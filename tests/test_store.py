"""Versioned store writes, new listings, duplicates and cascade deletes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leaseline.operators import bands, ingest, maintenance
from leaseline.sources import bands_cache
from leaseline.sources import store as store_io
from tests.builders import observations, store
from tests.compare import as_multiset


def test_versions_round_trip(spark, sf0001, scratch):
    st = store_io.store_from_tables(spark, sf0001)
    root = os.path.join(scratch, "store")
    first, counts = store_io.write_store(spark, st, root)
    second, _ = store_io.write_store(spark, st.replace(listing=st.listing.limit(3)), root)
    assert first != second and second.endswith("0000000002")
    assert {r.table_name: r.rows_written for r in counts.collect()}["address"] == st.address.count()
    newest = store_io.read_store(spark, root)
    assert newest.listing.count() == 3
    for name, df in st.tables().items():
        again = spark.read.parquet(f"{first}/{name}.parquet")
        assert as_multiset(again.collect()) == as_multiset(df.collect())


def test_incomplete_version_is_invisible(spark, sf0001, scratch):
    st = store_io.store_from_tables(spark, sf0001)
    root = os.path.join(scratch, "store")
    store_io.write_store(spark, st, root)
    half = store_io.version_dir(root, 2)
    st.listing.write.parquet(f"{half}/listing.parquet")
    assert store_io.latest_complete_version(spark, root).endswith("0000000001")
    third, _ = store_io.write_store(spark, st, root)
    assert third.endswith("0000000003")


def test_band_cache_is_built_once(spark, sf0001, scratch):
    st = store_io.store_from_tables(spark, sf0001)
    path = os.path.join(scratch, "bands.parquet")
    built = bands_cache.cached_bands(spark, path, lambda: bands.adaptive_price_bands(st, cap=5))
    again = bands_cache.cached_bands(spark, path, lambda: 1 / 0)
    assert as_multiset(built.collect()) == as_multiset(again.collect())
    assert built.count() > 6


def test_new_listings_share_new_addresses(spark):
    st = store(spark, address=[(1, "1 Known St", None, None)], listing=[("old", 1)])
    rows = [
        ("n1", 1, 10, True, 500, 2, 1, 1, "5 New St"),
        ("n2", 2, 11, True, 600, 3, 1, 1, "5 New St"),
        ("n3", 3, 12, True, 700, 1, 1, 1, "5 new st"),
        ("n4", 4, 13, True, 800, 1, 1, 1, "1 Known St"),
        ("n5", 5, 14, True, None),
    ]
    created, updated = ingest.ingest_new_listings(observations(spark, rows), st)
    got = {r.listing_id: (r.address_id, r.new_address) for r in created.collect()}
    assert set(got) == {"n1", "n2", "n3", "n4"}
    assert got["n1"][0] == got["n2"][0] != got["n3"][0]
    assert got["n4"] == (1, False) and got["n1"][1] is True
    assert updated.address.count() == 3
    versions = {r.address_id: r.beds for r in updated.address_history.collect()}
    assert versions == {got["n1"][0]: 2, got["n3"][0]: 1}
    assert updated.listing.count() == 5 and updated.listing_history.where("valid_until IS NULL").count() == 4

    _, pruned = maintenance.delete_addresses(updated, updated.address.where(F.col("address") == "5 New St"))
    remaining = {r.listing_id for r in pruned.listing.collect()}
    assert remaining == {"old", "n3", "n4"}
    assert pruned.listing_history.where(F.col("listing_id").isin("n1", "n2")).count() == 0


def test_new_listing_without_an_address_is_not_stored(spark):
    rows = [("n1", 1, 1, True, 500), ("n1", 2, 2, True, 510), ("n2", 1, 3, True, 600, None, None, None, None, "h1_count")]
    created, updated = ingest.ingest_new_listings(observations(spark, rows), store(spark))
    assert [(r.listing_id, r.price, r.address, r.address_id, r.new_address) for r in created.collect()] == [("n1", 500, None, None, None)]
    assert all(table.count() == 0 for table in updated.tables().values())


def test_dedupe_repoints_to_lowest_id(spark):
    st = store(
        spark,
        address=[(5, "7 Same St", None, None), (3, "7 Same St", None, None), (4, "7 same st", None, None)],
        address_history=[(5, 1, 1, 1, 0)],
        listing=[("a", 5), ("b", 4)],
    )
    mapping, updated = maintenance.dedupe_addresses(st)
    assert sorted((r.address_id, r.canonical_id) for r in mapping.collect()) == [(3, 3), (5, 3)]
    assert sorted(r.address_id for r in updated.address.collect()) == [3, 4]
    assert {r.listing_id: r.address_id for r in updated.listing.collect()} == {"a": 3, "b": 4}
    assert [r.address_id for r in updated.address_history.collect()] == [3]
    assert all(r.violations == 0 for r in maintenance.check_integrity(updated).collect() if r.rule == "foreign_key")


def test_band_cache_reads_a_json_array_file(spark, scratch):
    path = os.path.join(scratch, "ranges.json")
    with open(path, "w") as f:
        f.write('[{"lower_price": 0, "upper_price": 25000, "beds": "5-any"}, '
                '{"lower_price": 25000, "upper_price": 50000, "beds": "5-any"}]')
    got = bands_cache.cached_bands(spark, path, lambda: 1 / 0, fmt="json").collect()
    assert sorted(tuple(r) for r in got) == [("5-any", 0, 25000), ("5-any", 25000, 50000)]


def test_band_cache_json_round_trip(spark, sf0001, scratch):
    st = store_io.store_from_tables(spark, sf0001)
    path = os.path.join(scratch, "bands-json")
    built = bands_cache.cached_bands(spark, path, lambda: bands.adaptive_price_bands(st, cap=5), fmt="json")
    again = bands_cache.cached_bands(spark, path, lambda: 1 / 0, fmt="json")
    assert as_multiset(built.collect()) == as_multiset(again.collect())


def test_empty_store_is_valid(spark, scratch):
    from leaseline.operators import views

    empty = store_io.read_store(spark, os.path.join(scratch, "nothing-here"))
    assert all(df.count() == 0 for df in empty.tables().values())
    assert views.current_listings(empty.listing, empty.listing_history).count() == 0
    assert bands.adaptive_price_bands(empty).count() == 6
    assert all(r.violations == 0 for r in maintenance.check_integrity(empty).collect())


def test_known_cards(spark):
    st = store(
        spark,
        listing=[("live", 1), ("closed", 1), ("no-history", 1)],
        listing_history=[("live", 500, 0, None), ("closed", 500, 0, 1)],
    )
    cards = spark.createDataFrame(
        [("live",), ("closed",), ("no-history",), ("new",), ("new",), ("",), (None,)], "listing_id string"
    )
    got = {r.listing_id: r.is_known for r in ingest.split_known_listings(cards, st.listing, st.listing_history).collect()}
    assert got == {"live": True, "closed": True, "no-history": False, "new": False}


def _same_store(got, want):
    for name, df in want.tables().items():
        assert as_multiset(getattr(got, name).collect()) == as_multiset(df.collect()), name


def test_changes_write_only_the_rows_of_changed_keys(spark, sf0001, scratch):
    root = os.path.join(scratch, "store")
    old = store_io.store_from_tables(spark, sf0001)
    store_io.write_store_changes(spark, old, root)
    chosen = F.xxhash64("listing_id") % 100 == 0
    spells = old.listing_history
    dearer = old.replace(
        listing_history=spells.withColumn("price", F.when(chosen, F.col("price") + 5).otherwise(F.col("price"))),
        address=old.address.where("address_id % 50 != 0"),
    )
    version = store_io.write_store_changes(spark, dearer, root)
    _same_store(store_io.read_store(spark, root), dearer)
    written = spark.read.parquet(f"{version}/listing_history.changes")
    assert written.where("not _replaced").count() == spells.where(chosen).count() < spells.count() / 20
    assert spark.read.parquet(f"{version}/listing.changes").count() == 0
    # Back again: the older change of the same keys no longer counts.
    store_io.write_store_changes(spark, old, root)
    _same_store(store_io.read_store(spark, root), old)


def test_changes_of_repeated_rows_and_missing_keys(spark, scratch):
    root = os.path.join(scratch, "store")
    first = store(spark, listing=[("a", 1), ("a", 1), ("b", None), (None, 2), (None, 3)])
    second = store(spark, listing=[("a", 1), ("b", 2), (None, 3), ("c", None)])
    for version in (first, second, first, first):
        store_io.write_store_changes(spark, version, root)
        _same_store(store_io.read_store(spark, root), version)


def test_a_whole_version_follows_many_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(store_io, "MAX_CHANGES", 2)
    root = os.path.join(scratch, "store")
    for n in range(5):
        version = store_io.write_store_changes(spark, store(spark, listing=[("a", n), ("b", 0)]), root)
        assert os.path.exists(f"{version}/listing.parquet") == (n in (0, 3))
    _same_store(store_io.read_store(spark, root), store(spark, listing=[("a", 4), ("b", 0)]))


def test_writers_never_share_a_version(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    root = os.path.join(scratch, "store")
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda n: store_io.write_store(spark, store(spark, listing=[("a", n)]), root)[0], range(4)))
    assert len(set(versions)) == 4
    assert sorted(spark.read.parquet(f"{v}/listing.parquet").first().address_id for v in versions) == [0, 1, 2, 3]
