"""Plan shape: the cleaning chain stays in the JVM and never windows over a link."""

from __future__ import annotations

from immolake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_no_python_and_no_window(spark, sf001):
    plan = _plan(jobs.clean_listings(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" not in plan
    # The first copy of each link: one scan, combined before the only shuffle by link, no join back.
    assert "partial_min_by" in plan and "Join" not in plan
    assert plan.count("FileScan") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(jobs.listing_sightings(spark, sf001))
    assert "PushedFilters: [IsNotNull(link)]" in plan
    assert "ReadSchema: struct<crawl_id:bigint,link:string,seen_at:timestamp_ntz>" in plan


def test_price_changes_window_is_split_by_day(spark, sf001):
    plan = _plan(jobs.listing_price_changes(spark, sf001))
    assert "Window" in plan
    assert "hashpartitioning(link" in plan and "day" in plan
