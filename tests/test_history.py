"""Type-2 histories: hand traces and properties over the sample feed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from leaseline.functions.ordered import with_neighbour
from leaseline.operators import history
from leaseline.sources.tables import read_table
from tests.builders import at, hours, observations, store
from tests.compare import as_multiset

TRACE = [
    ("L", 1, 1, True, 500),
    ("L", 2, 2, True, 500),
    ("L", 3, 3, True, 520),
    ("L", 4, 4, True, None),
    ("L", 5, 5, False, 540),
    ("L", 6, 6, False, None),
    ("L", 7, 7, True, 520),
]


def spells(df):
    return sorted(
        ((r.price, hours(r.valid_from), hours(r.valid_until)) for r in df.collect()),
        key=lambda s: (s[1], s[0]),
    )


def test_listing_trace(spark):
    got = spells(history.rebuild_listing_history(observations(spark, TRACE)))
    assert got == [(500, 1, 3), (520, 3, 5), (520, 7, None)]


def test_events_trace(spark):
    events = history.listing_change_events(observations(spark, TRACE)).orderBy("event_time").collect()
    assert [(e.event, e.price) for e in events] == [
        ("listed", 500),
        ("price_changed", 520),
        ("delisted", None),
        ("relisted", 520),
    ]


def test_merge_closes_open_spell_and_replay_changes_nothing(spark):
    stored = store(spark, listing_history=[("L", 500, 1, None)]).listing_history
    obs = observations(spark, TRACE)
    merged = history.apply_listing_changes(stored, obs)
    assert spells(merged) == [(500, 1, 3), (520, 3, 5), (520, 7, None)]
    assert spells(history.apply_listing_changes(merged, obs)) == spells(merged)


def test_ties_keep_largest_seq_and_rejects_change_nothing(spark):
    rows = [
        ("L", 1, 1, True, 500),
        ("L", 1, 2, True, 510),
        ("L", 2, 3, True, 999, None, None, None, None, "h1_count"),
        ("L", 3, 4, True, 510),
    ]
    assert spells(history.rebuild_listing_history(observations(spark, rows))) == [(510, 1, None)]


def test_refresh_stops_at_first_delisting(spark):
    st = store(
        spark,
        address=[(1, "1 Test St", None, None)],
        address_history=[(1, 2, 1, 1, 0)],
        listing=[("L", 1)],
        listing_history=[("L", 500, 0.5, None)],
    )
    merged, updated = history.refresh_listings(st, observations(spark, TRACE))
    assert spells(merged) == [(500, 0.5, 3), (520, 3, 5)]
    relisted, _ = history.refresh_listings(st, observations(spark, TRACE), relist=True)
    assert spells(relisted)[-1] == (520, 7, None)


def test_address_versions(spark):
    st = store(spark, listing=[("L", 7)])
    rows = [
        ("L", 1, 1, True, 500, 2, 1, 1),
        ("L", 2, 2, True, 500, 2, 1, 1),
        ("L", 3, 3, True, 500, 3, 1, 1),
        ("L", 4, 4, True, 500, 2, 1, 1),
    ]
    got = history.rebuild_address_history(observations(spark, rows), st.listing).collect()
    assert sorted((hours(r.valid_from), r.beds) for r in got) == [(1, 2), (3, 3), (4, 2)]


def test_incremental_equals_rebuild(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    split = obs.agg(F.percentile_approx(F.unix_micros("observed_at"), 0.5)).first()[0]
    early = obs.where(F.unix_micros("observed_at") <= split)
    late = obs.where(F.unix_micros("observed_at") > split)
    once = history.rebuild_listing_history(obs)
    first = history.rebuild_listing_history(early)
    twice = history.apply_listing_changes(first, late)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_spells_never_overlap(spark, sf001):
    spells_df = history.rebuild_listing_history(read_table(spark, sf001, "observations"))
    open_counts = spells_df.groupBy("listing_id").agg(F.count_if(F.col("valid_until").isNull()).alias("n"))
    assert open_counts.where("n > 1").count() == 0
    w = Window.partitionBy("listing_id").orderBy("valid_from")
    nxt = spells_df.withColumn("next_from", F.lead("valid_from").over(w))
    assert nxt.where(F.col("next_from") < F.col("valid_until")).count() == 0
    assert nxt.where(F.col("valid_until").isNull() & F.col("next_from").isNotNull()).count() == 0


def test_result_does_not_depend_on_chunking(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    fine = history.rebuild_listing_history(obs, chunk_seconds=60)
    coarse = history.rebuild_listing_history(obs, chunk_seconds=90 * 86400)
    assert as_multiset(fine.collect()) == as_multiset(coarse.collect())
    fine_a = history.rebuild_address_history(obs, read_table(spark, sf001, "listing"), chunk_seconds=60)
    coarse_a = history.rebuild_address_history(obs, read_table(spark, sf001, "listing"), chunk_seconds=90 * 86400)
    assert as_multiset(fine_a.collect()) == as_multiset(coarse_a.collect())


def test_hot_listing_spreads_over_tasks(spark):
    """One listing with a third of all rows is split across tasks by time chunk."""
    import datetime as dt

    from leaseline import schemas
    from leaseline.functions.ordered import _chunk_of

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        listing = "HOT" if hot else f"L{i % 400}"
        price = 500 + (i // 7) % 5 * 10
        rows.append((listing, base + dt.timedelta(minutes=37 * i), i, i % 11 != 0, price, 2, 1, 1, "1 Test St", None))
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    staged = obs.withColumn("_chunk", _chunk_of("observed_at", 3600))

    def largest_share(df):
        counts = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
        return max(r["count"] for r in counts) / df.count()

    assert largest_share(staged.repartition(16, "listing_id")) >= 1 / 3
    assert largest_share(staged.repartition(16, "listing_id", "_chunk")) < 0.15

    fine = history.rebuild_listing_history(obs)
    coarse = history.rebuild_listing_history(obs, chunk_seconds=365 * 86400)
    assert as_multiset(fine.collect()) == as_multiset(coarse.collect())
    assert fine.where("listing_id = 'HOT'").count() > 10


def test_two_listings_disagreeing_alternate_versions(spark):
    st = store(spark, listing=[("A", 1), ("B", 1)])
    rows = [
        ("A", 1, 1, True, 500, 2, 1, 1),
        ("B", 2, 2, True, 600, 3, 1, 1),
        ("A", 3, 3, True, 500, 2, 1, 1),
        ("B", 4, 4, True, 600, 3, 1, 1),
    ]
    got = history.rebuild_address_history(observations(spark, rows), st.listing).collect()
    assert sorted((hours(r.valid_from), r.beds) for r in got) == [(1, 2), (2, 3), (3, 2), (4, 3)]


def test_late_observations_are_spliced_into_stored_spells(spark, sf0001):
    feed = read_table(spark, sf0001, "observations")
    whole = as_multiset(history.rebuild_listing_history(feed).collect())
    stored = history.rebuild_listing_history(feed.where("seq % 3 = 0"))
    spliced = history.splice_late_observations(stored, feed)
    assert as_multiset(spliced.collect()) == whole
    assert as_multiset(history.splice_late_observations(spliced, feed).collect()) == whole


def test_splicing_keeps_what_came_before_the_feed(spark):
    st = store(spark, listing_history=[("L", 500, 0, 10), ("L", 500, 20, None), ("L", 480, 30, 30), ("M", 700, 0, 5), ("M", 690, 0, 9)])
    late = observations(spark, [("L", 5, 1, True, 520), ("L", 12, 2, False, None), ("L", 20, 3, True, 510)])
    got = sorted((r.listing_id, r.price, hours(r.valid_from), hours(r.valid_until)) for r in history.splice_late_observations(st.listing_history, late).collect())
    assert got == [("L", 500, 0, 5), ("L", 510, 20, None), ("L", 520, 5, 10), ("M", 690, 0, 9)]


def test_neighbours_of_rows_without_a_key_or_a_time(spark):
    times = [("A", None), ("A", None), ("A", 1), ("A", 1.2), ("A", 1.3), ("A", 5), (None, 1), (None, 1.5), (None, 5), ("B", 2)]
    rows = [(key, None if hour is None else at(hour), seq) for seq, (key, hour) in enumerate(times)]
    df = spark.createDataFrame(rows, "listing_id string, observed_at timestamp, seq int")

    def found(direction):
        got = with_neighbour(df, ["listing_id"], ["observed_at", "seq"], F.col("seq"), "near", direction)
        assert got.columns == [*df.columns, "near"]
        return [r.near and r.near.v for r in sorted(got.collect(), key=lambda r: r.seq)]

    assert found("previous") == [None, 0, 1, 2, 3, 4, None, 6, None, None]
    assert found("next") == [1, None, 3, 4, 5, None, 7, None, None, None]


def test_changes_close_every_stored_row_of_the_newest_open_spell(spark):
    stored = [("L", 500, 1, None), ("L", 500, 1, None), ("L", 480, 1, None), ("L", 450, 1, 1), ("L", 470, 0, None)]
    odd = [("M", None, 2, None), ("N", 700, 3, None), (None, 100, 1, None)]
    feed = observations(spark, [("L", 5, 1, True, 520), ("L", 6, 2, False, None), ("M", 4, 3, True, 600), ("N", 6, 4, True, 700), (None, 5, 5, True, 110)])
    merged = history.apply_listing_changes(store(spark, listing_history=stored + odd).listing_history, feed)
    got = Counter((r.listing_id, r.price, hours(r.valid_from), hours(r.valid_until)) for r in merged.collect())
    assert got == Counter([
        ("L", 500, 1, 5), ("L", 500, 1, 5), ("L", 480, 1, 5), ("L", 450, 1, 1), ("L", 470, 0, None), ("L", 520, 5, 6),
        ("M", None, 2, 4), ("M", 600, 4, None), ("N", 700, 3, None), (None, 100, 1, None), (None, 110, 5, None),
    ])
