"""CSV export jobs and the merge of all listing sources."""

import datetime as dt

from immolake import jobs
from immolake.plans import runs


def test_export_jobs_agree(spark, data_root):
    tables = f"{data_root}/sf0.001"
    read = jobs.read_listing_csv_exports(spark, tables)
    streamed = jobs.stream_csv_exports(spark, tables)
    assert sorted(map(str, read.collect())) == sorted(map(str, streamed.collect()))
    per_file = {r["file_id"]: r["records"] for r in jobs.csv_scan_encoding_fallback(spark, tables).collect()}
    assert {k: v for k, v in per_file.items() if v} == {r["file_id"]: r["count"] for r in read.groupBy("file_id").count().collect()}
    report = jobs.raw_to_warehouse(spark, tables).first()
    assert report["passed"] and report["clean_rows"] > 0


def test_latest_observation_over_all_sources(spark):
    """Made-up sightings of five listings, with ties in time between and within sources."""
    day = lambda n: dt.datetime(2024, 1, n)
    fields = "title string, price string, location string, surface string, rooms string, baths string, link string"
    listing = lambda title, link: (title, None, None, None, None, None, link)
    raw = [(1, day(1), *listing("r1", "a")), (2, day(3), *listing("r2", "b")), (3, day(3), *listing("r3", "b")), (4, day(9), *listing("r4", None))]
    card = '<a href="http://x/appartements/{}"><p title="t">{}</p></a>'
    pages = [(7, day(2), "http://x/", card.format(1, "p1") + card.format(2, "p2") + card.format(1, "p3")), (8, day(5), "http://x/", None)]
    records = [(1, 1, day(2), *listing("f1", "http://x/appartements/2")), (1, 2, day(3), *listing(None, "b")), (2, 1, day(4), *listing("f3", "a"))]
    found = runs.merge_sources(
        spark.createDataFrame(raw, f"row_id bigint, seen_at timestamp_ntz, {fields}"),
        spark.createDataFrame(pages, "page_id bigint, fetched_at timestamp_ntz, url string, html string"),
        spark.createDataFrame(records, f"file_id bigint, record_no bigint, exported_at timestamp_ntz, {fields}"))
    assert sorted(found.select("link", "source", "observed_at", "sources", "title").collect()) == [
        ("a", "file", day(4), 2, "f3"), ("b", "raw", day(3), 2, "r3"),
        ("http://x/appartements/1", "page", day(2), 1, "p3"), ("http://x/appartements/2", "page", day(2), 2, "p2")]
