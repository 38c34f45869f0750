"""Physical plans: pushdown, pruning, Python only where needed, keyed windows."""

from __future__ import annotations

import re

import pytest

from leaseline.operators import bands, extract, history, ingest
from leaseline.plans import jobs
from leaseline.sources.snapshots import load_snapshots
from leaseline.sources.store import store_from_tables
from leaseline.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_filter_reaches_the_scan(spark, sf0001):
    df = extract.extract_prices(extract.extract_page_fields(extract.live_pages(load_snapshots(spark, sf0001), "detail")))
    plan = plan_of(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,detail\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*timed_out", plan)


def test_unused_columns_are_not_read(spark, sf0001):
    st = store_from_tables(spark, sf0001)
    plan = plan_of(bands.available_in_band(st, "2", 400, 600))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<address_id:bigint>" in schemas
    assert all("latitude" not in s for s in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "apply_listing_changes",
        "apply_address_changes",
        "rebuild_listing_history",
        "listing_change_events",
        "band_counts",
        "adaptive_price_bands",
        "check_integrity",
        "current_listing_details",
        "listings_as_of",
        "diff_observations",
    ],
)
def test_store_jobs_stay_on_the_jvm(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_windows_always_have_partition_keys(spark, sf0001):
    obs = read_table(spark, sf0001, "observations")
    plan = plan_of(history.rebuild_listing_history(obs)) + plan_of(
        history.rebuild_address_history(obs, read_table(spark, sf0001, "listing"))
    )
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(keys.strip() for keys in windows)


def test_hot_listing_is_split_by_time(spark, sf0001):
    obs = read_table(spark, sf0001, "observations")
    plan = plan_of(history.rebuild_listing_history(obs))
    assert re.search(r"hashpartitioning\(listing_id#\d+, _chunk#\d+", plan)


def test_following_time_scans_compute_their_input_once(spark, sf0001):
    stored, feed = read_table(spark, sf0001, "listing_history"), read_table(spark, sf0001, "observations")
    plan = plan_of(history.splice_late_observations(stored, feed))
    assert plan.count("FileScan") == 2
    assert "Join" not in plan


def test_stored_states_and_observations_are_grouped_once(spark, sf0001):
    stored, feed = read_table(spark, sf0001, "listing_history"), read_table(spark, sf0001, "observations")
    plan = plan_of(history.splice_late_observations(stored, feed))
    assert len(re.findall(r"Exchange hashpartitioning\(listing_id#\d+, observed_at#\d+", plan)) == 1


def test_listing_changes_read_the_feed_once(spark, sf0001):
    stored, feed = read_table(spark, sf0001, "listing_history"), read_table(spark, sf0001, "observations")
    plan = plan_of(history.apply_listing_changes(stored, feed))
    assert len(re.findall(r"FileScan[^\n]*observations", plan)) == 1


def test_new_listings_are_computed_once(spark, sf0001):
    plans = []

    def keep(rows):
        plans.append(plan_of(rows))
        return spark.createDataFrame(rows.collect(), rows.schema)

    feed, stored = read_table(spark, sf0001, "observations"), store_from_tables(spark, sf0001)
    created, updated = ingest.ingest_new_listings(feed, stored, keep)
    assert len(plans) == 1 and len(re.findall(r"FileScan[^\n]*observations", plans[0])) == 1
    for table in (created, *updated.tables().values()):
        assert "observations" not in plan_of(table)
