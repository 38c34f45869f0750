"""Streams give the batch answer across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leaseline import schemas
from leaseline.operators import extract, history
from leaseline.sources.tables import read_table
from leaseline.streaming import changes, observations
from tests.compare import as_multiset


def _split_by_time(df, folder, bounds):
    """Write ``df`` as one file per time slice, in time order."""
    edges = [None, *bounds, None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col("observed_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.where(F.col("observed_at") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.parquet(f"{folder}-{i:03d}")


def test_change_events_across_batches_and_restart(spark, sf0001, scratch):
    obs = read_table(spark, sf0001, "observations")
    first = obs.where(F.col("observed_at") < F.lit("2026-04-01").cast("timestamp"))
    later = obs.where(F.col("observed_at") >= F.lit("2026-04-01").cast("timestamp"))
    source = os.path.join(scratch, "source")
    out, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    _split_by_time(first, os.path.join(source, "a"), ["2026-03-01", "2026-03-15"])
    changes.stream_listing_changes(spark, os.path.join(source, "*"), out, ckpt, max_files_per_trigger=1)
    _split_by_time(later, os.path.join(source, "b"), ["2026-05-01"])
    changes.stream_listing_changes(spark, os.path.join(source, "*"), out, ckpt, max_files_per_trigger=1)
    streamed = changes.read_events(spark, out)
    batch = history.listing_change_events(obs)
    assert streamed.count() == streamed.select("listing_id", "event_time").distinct().count()
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


def test_late_rows_do_not_rewrite_events(spark, scratch):
    rows = [("L", 1, 1, True, 500), ("L", 3, 3, True, 520), ("L", 2, 2, True, 510)]
    import datetime as dt

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    source = os.path.join(scratch, "source")
    for i, (lid, h, seq, avail, price) in enumerate(rows):
        spark.createDataFrame(
            [(lid, base + dt.timedelta(hours=h), seq, avail, price, None, None, None, None, None)],
            schemas.OBSERVATIONS,
        ).write.parquet(os.path.join(source, f"f{i}"))
    out, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    changes.stream_listing_changes(spark, os.path.join(source, "*"), out, ckpt, max_files_per_trigger=1)
    got = sorted((r.event, r.price) for r in changes.read_events(spark, out).collect())
    assert got == [("listed", 500), ("price_changed", 520)]


def test_observation_stream_drops_redelivered_captures(spark, sf0001, scratch):
    snaps = read_table(spark, sf0001, "snapshots")
    source = os.path.join(scratch, "source")
    bounds = ["2026-03-15", "2026-04-15", "2026-05-15"]
    edges = [None, *bounds, None]
    # A backfill: the newest captures arrive first, the oldest last.
    for i, (lo, hi) in enumerate(reversed(list(zip(edges, edges[1:])))):
        part = snaps
        if lo is not None:
            part = part.where(F.col("fetched_at") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.where(F.col("fetched_at") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.parquet(os.path.join(source, f"a-{i:03d}"))
    # Re-deliver the newest detail captures in a later file.
    snaps.where("kind = 'detail'").orderBy(F.desc("fetched_at")).limit(5).write.parquet(
        os.path.join(source, "b-000")
    )
    out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("obs", "quarantine", "ckpt"))
    observations.stream_observations(
        spark, os.path.join(source, "*"), out, quarantine, ckpt, max_files_per_trigger=1
    )
    streamed = spark.read.schema(schemas.OBSERVATIONS).parquet(out)
    batch = extract.extract_observations(extract.extract_page_fields(snaps))
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())
    assert streamed.count() == streamed.select("seq").distinct().count()
    rejected = spark.read.schema(schemas.OBSERVATIONS).parquet(quarantine)
    assert rejected.count() == batch.where("reject_reason IS NOT NULL").count()


def test_store_stream_equals_the_batch_cycle(spark, sf0001, scratch):
    """Three batches, the oldest captures last, and one batch replayed after a crash."""
    from leaseline.plans import cycle
    from leaseline.sources import store as store_io
    from leaseline.streaming import store as stream_store

    store = store_io.store_from_tables(spark, sf0001)
    bands = read_table(spark, sf0001, "bands")
    snaps = read_table(spark, sf0001, "snapshots")
    batch_store, _ = cycle.run_cycle(spark, store, bands, snaps)

    root = os.path.join(scratch, "store")
    day = F.to_date("fetched_at")
    parts = [day >= "2026-05-01", (day >= "2026-04-01") & (day < "2026-05-01"), day < "2026-04-01"]
    for batch, part in enumerate(parts):
        stream_store.apply_batch(spark, snaps.where(part), bands, root, batch, store)
    stream_store.apply_batch(spark, snaps.where(parts[1]), bands, root, 1, store)
    streamed = store_io.read_store(spark, root)
    assert store_io.latest_complete_version(spark, root).endswith("0000000003")
    for name in ("address", "address_history", "listing", "listing_history"):
        got = getattr(streamed, name).collect()
        want = getattr(batch_store, name).collect()
        assert as_multiset(got) == as_multiset(want), name


def test_a_batch_refreshes_only_what_it_touches(spark, scratch):
    """Made-up listings: a and b share an address, c has another."""
    from leaseline.sources import store as store_io
    from leaseline.streaming import store as stream_store
    from tests.builders import observations as feed
    from tests.builders import store

    start = store(
        spark,
        address=[(1, "1 A St", None, None), (2, "2 B St", None, None)],
        address_history=[(1, 2, 1, 1, 0), (2, 3, 1, 1, 0)],
        listing=[("a", 1), ("b", 1), ("c", 2)],
        listing_history=[("a", 500, 0, None), ("b", 600, 0, None), ("c", 700, 0, None)],
    )
    root = os.path.join(scratch, "store")
    refreshed = os.path.join(root, stream_store.REFRESHED)
    store_io.write_store(spark, start, refreshed)
    rows = [
        [("a", 10, 10, True, 550, 2, 1, 1), ("c", 10, 11, True, 700, 3, 2, 1)],
        [("a", 5, 5, True, 520, 3, 1, 1)],  # late
        [("b", 20, 20, False, None), ("a", 10, 10, True, 550, 2, 1, 1)],  # one delivered again
    ]
    for batch in rows:
        stream_store.refresh_touched(spark, root, feed(spark, batch))
    stream_store.refresh_touched(spark, root, feed(spark, []))
    _, want = history.refresh_listings(start, feed(spark, sorted({r for batch in rows for r in batch})))
    got = store_io.read_store(spark, refreshed)
    for name, table in want.tables().items():
        assert as_multiset(getattr(got, name).collect()) == as_multiset(table.collect()), name
    second = spark.read.parquet(f"{store_io.version_dir(refreshed, 3)}/listing_history.changes")
    assert {r.listing_id for r in second.collect()} == {"a", "b"}


def test_kept_captures_stay_small(spark):
    from leaseline.streaming import store as stream_store
    from tests.builders import at
    from tests.builders import observations as feed

    captures = [(i, "map", f"https://maps.example/place/{i % 3}", None, at(i), None, i == 8, None) for i in range(9)]
    kept = stream_store.newest_per_url(spark.createDataFrame(captures, schemas.SNAPSHOTS))
    assert sorted(r.snapshot_id for r in kept.collect()) == [6, 7, 8]
    rows = [("a", h, h, True, *rest) for h, rest in enumerate([(None,), (500,), (510, 2, None, 1, "1 A St"), (520, 2, 1, 1), (530, 2, 1, 1, "1 A St")])]
    assert sorted(r.seq for r in stream_store.first_observations(feed(spark, rows)).collect()) == [0, 1, 2, 3]
