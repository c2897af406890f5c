"""Each job equals its DuckDB statement over the sf0.01 tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck_rows
from immolake import jobs
from immolake.operators import duckdb_sql as D

CASES = [
    ("clean_listings", D.CLEAN_LISTINGS_SQL),
    ("dedup_keep_first", D.DEDUP_KEEP_FIRST_SQL),
    ("parse_number", D.PARSE_NUMBER_SQL),
    ("parse_integer", D.PARSE_INTEGER_SQL),
    ("city_from_text", D.CITY_FROM_TEXT_SQL),
    ("district_from_title", D.DISTRICT_FROM_TITLE_SQL),
    ("standardize_city", D.STANDARDIZE_CITY_SQL),
    ("split_location", D.SPLIT_LOCATION_SQL),
    ("impute_location", D.IMPUTE_LOCATION_SQL),
    ("quality_status", D.QUALITY_STATUS_SQL),
    ("cleaning_shape", D.CLEANING_SHAPE_SQL),
    ("rejected_listings", D.REJECTED_LISTINGS_SQL),
    ("listings_by_city_month", D.LISTINGS_BY_CITY_MONTH_SQL),
    ("city_imputation_audit", D.CITY_IMPUTATION_AUDIT_SQL),
    ("dim_time_by_seen_date", D.DIM_TIME_BY_SEEN_DATE_SQL),
    ("price_per_m2_by_city", D.PRICE_PER_M2_BY_CITY_SQL),
    ("listing_sightings", D.LISTING_SIGHTINGS_SQL),
    ("daily_new_listings", D.DAILY_NEW_LISTINGS_SQL),
    ("top_repeated_links", D.TOP_REPEATED_LINKS_SQL),
    ("latest_listing_version", D.LATEST_LISTING_VERSION_SQL),
    ("stale_listings", D.STALE_LISTINGS_SQL),
    ("crawl_coverage", D.CRAWL_COVERAGE_SQL),
    ("listing_price_changes", D.LISTING_PRICE_CHANGES_SQL),
    ("parse_failure_profile", D.PARSE_FAILURE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, name, sql, folder):
    tables = f"{data_root}/{folder}"
    job = jobs.rejected_listings if name == "rejected_listings" else getattr(jobs, name)
    df = job(spark, tables)
    cols, expected = duck_rows(tables, sql)
    got = df.select(*cols).collect()
    assert_same_rows([tuple(r) for r in got], expected, f"{name}@{folder}")
