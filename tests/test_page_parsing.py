"""Jobs over stored pages hand them to the parser as rows, never as batches of thousands of whole pages."""

import pytest

from immolake import jobs

PARSING_JOBS = [
    "extract_listings",
    "card_text_lines",
    "next_page_link",
    "page_fetch_audit",
    "card_field_gaps_by_crawl",
    "pages_to_warehouse",
    "merge_listing_sources",
]


@pytest.mark.parametrize("name", PARSING_JOBS)
def test_pages_are_parsed_row_by_row(spark, sf001, name, monkeypatch):
    def refuse(*_args, **_kwargs):
        raise AssertionError("whole batches of pages sent to Python")

    for method in ("mapInPandas", "mapInArrow"):
        monkeypatch.setattr(f"pyspark.sql.classic.dataframe.DataFrame.{method}", refuse)
    assert getattr(jobs, name)(spark, sf001).count() > 0
