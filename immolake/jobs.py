"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the listing tables as Parquet
(``raw_listings``, ``listing_pages``, ``listing_csv_files``, ``crawl_runs``).
Jobs that write (warehouse loads, sinks, streams) write below the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.functions import dates as D
from immolake.functions import text as T
from immolake.operators import analytics as A
from immolake.operators import clean as C
from immolake.operators import extract as X
from immolake.operators import history, outliers, price_model, same_listings, star, validate
from immolake.operators.dedup import first_per_key, latest_per_key
from immolake.plans import runs as R
from immolake.plans import star_updates
from immolake.plans import warehouse as W
from immolake.sources import csv_exports as E
from immolake.sources import sinks as S
from immolake.sources.stored_files import write_files
from immolake.streaming import jobs as SJ
from immolake.session import dataset_tag, fresh_path, read_table, spread, stored, work_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows for row-wise parsing jobs, spread over the cores if stored in few partitions."""
    return spread(read_table(spark, tables_dir, "raw_listings"), "row_id")


def _raw_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows as stored, for jobs that start with an aggregation or a keyed shuffle."""
    return read_table(spark, tables_dir, "raw_listings")


def _clean_with_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_listings(_raw(spark, tables_dir), carry=("row_id",))


# ---------------------------------------------------------------- cleaning rules

def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price_mad and area_m2 of every raw row, by the first-number rule."""
    raw = _raw(spark, tables_dir)
    return raw.select("row_id", T.parse_number(F.col("price")).alias("price_mad"),
                      T.parse_number(F.col("surface")).alias("area_m2"))


def parse_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bedrooms and bathrooms of every raw row, truncated toward zero."""
    raw = _raw(spark, tables_dir)
    return raw.select("row_id", T.parse_integer(F.col("rooms")).alias("bedrooms"),
                      T.parse_integer(F.col("baths")).alias("bathrooms"))


def standardize_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical city of every distinct non-null location text."""
    loc = _raw(spark, tables_dir).select("location").where(F.col("location").isNotNull()).distinct()
    return loc.select("location", T.standardize_city(F.col("location")).alias("city"))


def city_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city named in each raw title, first known city in list order."""
    raw = _raw(spark, tables_dir)
    return raw.select("row_id", T.city_from_text(F.col("title")).alias("city"))


def district_from_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district named in each raw title, first known district in list order."""
    raw = _raw(spark, tables_dir)
    return raw.select("row_id", T.district_from_title(F.col("title")).alias("district"))


def split_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and district of each raw location text, before imputation."""
    raw = _raw(spark, tables_dir)
    return raw.select("row_id", T.split_location(F.col("location")).alias("l")).select(
        "row_id", F.col("l.city").alias("city"), F.col("l.district").alias("district"))


def impute_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and district of each raw row after filling gaps from its title."""
    return C.with_location(_raw(spark, tables_dir)).select("row_id", "city", "district")


def quality_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VALID or REVIEW for each raw row, before dedup and filtering."""
    df = C.prepare(_raw(spark, tables_dir))
    return df.select("row_id", C.quality_status(F.col("link"), F.col("price_mad"), F.col("city")).alias("status"))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw row (lowest row_id) of each exact link; null links form one group."""
    return first_per_key(_raw(spark, tables_dir))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, validated row per usable listing URL."""
    return C.clean_listings(_raw(spark, tables_dir))


def cleaning_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts before and after cleaning."""
    raw = _raw(spark, tables_dir)
    clean = C.clean_listings(raw)
    tagged = raw.select(F.lit(0).alias("_t")).unionByName(clean.select(F.lit(1).alias("_t")))
    return tagged.agg(
        F.count_if(F.col("_t") == 0).cast("bigint").alias("rows_before"),
        F.lit(len(C.RAW_FIELDS)).alias("cols_before"),
        F.count_if(F.col("_t") == 1).cast("bigint").alias("rows_after"),
        F.lit(len(clean.columns)).alias("cols_after"),
    )


def rejected_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, each with the first failing reason."""
    return C.rejected_listings(_raw(spark, tables_dir))


# ---------------------------------------------------------------- warehouse tables

def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.cleaned_listings_table(_clean_with_row_id(spark, tables_dir))


def _layout(spark: SparkSession, tables_dir: str, **namespaces: str) -> W.WarehouseLayout:
    return W.WarehouseLayout(root=work_path(spark, "warehouse", dataset_tag(tables_dir)), **namespaces)


def _published(spark: SparkSession, tables_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Replace one warehouse table and return it read back."""
    return W.publish({name: table}, _layout(spark, tables_dir), name)


def cleaned_listings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the keyed clean table: listing_sk 1..N in raw file order, fixed-point money."""
    return _published(spark, tables_dir, "cleaned_listings", _keyed(spark, tables_dir))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean money and area values as decimal(14,2) / decimal(10,2)."""
    clean = C.clean_listings(_raw(spark, tables_dir))
    return star.conform_types(clean).select("source_url", "price_mad", "area_m2", "price_per_m2")


def _warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return W.build_tables(_clean_with_row_id(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the time dimension: distinct observed dates of the clean table with their parts."""
    return _published(spark, tables_dir, "dim_time", star.dim_time(_keyed(spark, tables_dir)))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the location dimension: keyed distinct (city, district) pairs."""
    return _published(spark, tables_dir, "dim_location", star.dim_location(_keyed(spark, tables_dir)))


def dim_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the characteristics dimension: keyed distinct tuples."""
    return _published(spark, tables_dir, "dim_characteristics", star.dim_characteristics(_keyed(spark, tables_dir)))


def fact_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the listing fact with its dimension keys and measures."""
    return _published(spark, tables_dir, "fact_listing", _warehouse_tables(spark, tables_dir)["fact_listing"])


def ml_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the flat ML table, one row per keyed listing."""
    return _published(spark, tables_dir, "listings_features", star.ml_feature_table(_keyed(spark, tables_dir)))


def validate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the clean, fact and ML tables and whether they agree."""
    t = _warehouse_tables(spark, tables_dir)
    return validate.validate_counts(t["cleaned_listings"], t["fact_listing"], t["listings_features"])


def validate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows missing a URL, a price or a city."""
    return validate.validate_quality(_keyed(spark, tables_dir))


def _dims_after_planted_loss(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions with two rows removed, to show the relation checks at work."""
    lost_loc = (F.col("city") == "Casablanca") & (F.col("district") == "Californie")
    lost_chars = (
        F.col("bedrooms").eqNullSafe(2) & F.col("bathrooms").eqNullSafe(2) & F.col("floor_no").isNull()
        & F.col("construction_year").isNull() & F.col("estimated_age").isNull()
    )
    loc = t["dim_location"].where(~F.coalesce(lost_loc, F.lit(False)))
    chars = t["dim_characteristics"].where(~lost_chars)
    return {"dim_time": t["dim_time"], "dim_location": loc, "dim_characteristics": chars}


def validate_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows pointing to a missing dimension row, after a planted dimension loss."""
    t = _warehouse_tables(spark, tables_dir)
    return validate.validate_relations(t["fact_listing"], _dims_after_planted_loss(t))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan fact rows per dimension, after a planted dimension loss."""
    t = _warehouse_tables(spark, tables_dir)
    return validate.foreign_key_violations(t["fact_listing"], _dims_after_planted_loss(t))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts per declared rule of the six warehouse tables; a missing city is counted, not an error."""
    return validate.constraint_violations(W.build_tables(_clean_with_row_id(spark, tables_dir), strict=False))


def star_rejoin_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the star joins back to the clean table without loss or change."""
    t = _warehouse_tables(spark, tables_dir)
    return validate.star_rejoin_check(t["cleaned_listings"], t["fact_listing"], t)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, load the six warehouse tables once, and return the validation row."""
    return W.build_warehouse(_raw(spark, tables_dir), _layout(spark, tables_dir))


# ---------------------------------------------------------------- analytics

def _crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def _hand_off(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows as the warehouse stores them (hand-off nulls, fixed-point money), unkeyed."""
    return star.hand_off(C.clean_listings(_raw(spark, tables_dir)))


def price_per_m2_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and price per m2 (mean, min, max) per city of the warehouse."""
    return A.price_per_m2_by_city(_hand_off(spark, tables_dir))


def price_rollup_city_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and prices rolled up district -> city -> whole market."""
    t = _warehouse_tables(spark, tables_dir)
    return A.price_rollup_city_district(t["fact_listing"], t["dim_location"])


def district_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by mean price per m2 within each city."""
    return A.district_price_ranking(_hand_off(spark, tables_dir))


def listings_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings by city and month of the kept sighting."""
    return A.listings_by_city_month(C.clean_listings(_raw(spark, tables_dir), carry=("seen_at",)))


def listing_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link: sightings, crawls, first and last sighting."""
    return A.listing_sightings(_raw_scan(spark, tables_dir))


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every asking-price change between consecutive priced sightings of a link."""
    return A.listing_price_changes(_raw_scan(spark, tables_dir))


def daily_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: cards seen and links seen for the first time."""
    return A.daily_new_listings(_raw_scan(spark, tables_dir))


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links not seen since before the latest finished crawl started."""
    return A.stale_listings(_raw_scan(spark, tables_dir), _crawls(spark, tables_dir))


def top_repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated links and their share of all rows."""
    return A.top_repeated_links(_raw_scan(spark, tables_dir))


def latest_listing_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest raw row (by seen_at, row_id) of each link."""
    return latest_per_key(_raw_scan(spark, tables_dir))


def approx_distinct_links_per_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: exact rows and estimated distinct links."""
    return A.approx_distinct_links_per_crawl(_raw_scan(spark, tables_dir))


def approx_price_per_m2_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: estimated quartiles of price per m2."""
    return A.approx_quantiles_by_city(_hand_off(spark, tables_dir))


def approx_frequent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links holding a large share of all rows, from bounded one-pass summaries."""
    return A.approx_frequent_links(_raw_scan(spark, tables_dir))


def parse_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw field: present texts and those that do not parse."""
    return A.parse_failure_profile(_raw(spark, tables_dir))


def city_imputation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings by origin of their city and district."""
    clean = C.clean_listings(_raw(spark, tables_dir), carry=("loc_city", "loc_district"))
    return A.city_imputation_audit(clean)


def characteristics_with_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characteristics dimension with stand-in floor and construction year values."""
    clean = C.clean_listings(_raw(spark, tables_dir), carry=("row_id",))
    r = F.col("row_id")
    year = F.when(r % 4 != 0, (F.lit(1960) + r % 60).cast("int"))
    floor = F.when(r % 4 != 0, (r % 8).cast("int"))
    with_years = clean.withColumns({
        "construction_year": year,
        "floor_no": floor,
        "estimated_age": D.estimated_age(year, F.col("extracted_at")),
    })
    return star.dim_characteristics(with_years)


def estimated_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each clean listing's building. The tables hold no construction years, so row ids stand in for them."""
    clean = C.clean_listings(_raw(spark, tables_dir), carry=("row_id",))
    year = F.when(F.col("row_id") % 4 != 0, (1950 + F.col("row_id") % 90).cast("int"))
    return clean.select("source_url", year.alias("construction_year"), D.estimated_age(year, F.col("extracted_at")).alias("estimated_age"))


def duplicate_listing_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings grouped by the apartment they advertise."""
    return same_listings.duplicate_groups(C.clean_listings(_raw(spark, tables_dir)))


def listing_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each listing's price and size, with the time it held."""
    return history.version_history(_raw_scan(spark, tables_dir))


def price_outliers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose price per square metre lies far outside the quartiles of their city."""
    return outliers.price_outliers(_keyed(spark, tables_dir))


def listing_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a price model on four fifths of the ML table, store it, and estimate the other fifth from the stored model."""
    listings = stored(star.ml_feature_table(_keyed(spark, tables_dir)))
    held_out = F.col("listing_sk") % 5 == 0
    path = _out(spark, tables_dir, "price_model")
    price_model.train(listings.where(~held_out)).write().save(path)
    estimated = price_model.estimate(PipelineModel.load(path), listings.where(held_out))
    return estimated.select("listing_sk", "price_mad", "estimated_price")


def validate_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each column of the BI and ML tables is filled."""
    tables = _warehouse_tables(spark, tables_dir)
    return validate.validate_completeness({name: df for name, df in tables.items() if name != "cleaned_listings"})


def card_field_gaps_by_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: listing cards that lack each scraped field."""
    return X.card_field_gaps(_pages(spark, tables_dir))


def dim_time_by_seen_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension from each kept row's scrape time."""
    clean = C.clean_listings(_raw(spark, tables_dir), run_ts=F.col("seen_at"))
    return star.dim_time(clean)


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: status, rows, distinct links, pages, first and last sighting."""
    return A.crawl_coverage(_crawls(spark, tables_dir), _raw_scan(spark, tables_dir), _pages(spark, tables_dir))


def resumed_crawl_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root crawl and depth of every crawl's restart chain."""
    return A.resumed_crawl_chains(_crawls(spark, tables_dir))


# ---------------------------------------------------------------- page extraction

def explode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing card of each stored page, in document order."""
    return X.explode_cards(_pages(spark, tables_dir)).select("page_id", "card_pos", "href")


def card_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text lines of each card."""
    return X.explode_cards(_pages(spark, tables_dir)).select("page_id", "card_pos", "lines")


def card_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title text of each card."""
    return X.explode_cards(_pages(spark, tables_dir)).select("page_id", "card_pos", "title")


def card_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price of each card as a whole number."""
    cards = X.explode_cards(_pages(spark, tables_dir))
    return cards.select("page_id", "card_pos", T.card_price_number(F.col("price_text")).alias("price"))


def card_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location line of each card."""
    cards = X.explode_cards(_pages(spark, tables_dir))
    return cards.select("page_id", "card_pos", X.card_location(F.col("lines")).alias("location"))


def card_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface, rooms and baths lines of each card."""
    cards = X.explode_cards(_pages(spark, tables_dir))
    d = X.card_details(F.col("lines"))
    return cards.select("page_id", "card_pos", d["surface"].alias("surface"),
                        d["rooms"].alias("rooms"), d["baths"].alias("baths"))


def card_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute listing URL of each card."""
    return X.explode_cards(_pages(spark, tables_dir)).select("page_id", "card_pos", "link")


def next_page_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-page address of each stored page."""
    return X.next_page_link(_pages(spark, tables_dir))


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: missing, cut-off and card-less pages."""
    return X.page_fetch_audit(_pages(spark, tables_dir))


def crawl_page_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawl's path through result pages, following next-page links."""
    pages = _pages(spark, tables_dir)
    return X.crawl_page_chain(pages, _crawls(spark, tables_dir), X.next_page_link(pages))


# ---------------------------------------------------------------- sinks and whole runs

def _out(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh output folder for one run of a job."""
    return fresh_path(spark, "jobs", dataset_tag(tables_dir), name)


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows extracted from stored pages; a rerun replaces the table."""
    return R.write_extracted_listings(_pages(spark, tables_dir), work_path(spark, "extracted", dataset_tag(tables_dir)))


def pages_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages to a validated warehouse in namespaces of its own; returns the validation row."""
    layout = _layout(spark, tables_dir, clean_db="clean_pages", bi_db="bi_pages", ml_db="ml_pages")
    return R.pages_to_warehouse(_pages(spark, tables_dir), layout, work_path(spark, "page_listings", dataset_tag(tables_dir)))


def rejected_listings_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw rows with their reason, written beside the clean table."""
    return R.write_rejected(_raw(spark, tables_dir), os.path.join(_layout(spark, tables_dir).root, "clean", "rejected_listings"))


def _state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder where a job keeps its progress between calls, one for each tables folder."""
    return work_path(spark, "state", dataset_tag(tables_dir), name)


def incremental_crawl_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with all crawls; a later call loads only crawls that are new."""
    return R.incremental_crawl_load(_raw_scan(spark, tables_dir), _crawls(spark, tables_dir), _state(spark, tables_dir, "crawl_load"))


def incremental_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star schema with all crawls, each key given once; a later call loads only crawls that are new."""
    return star_updates.load_new_crawls(_raw_scan(spark, tables_dir), _crawls(spark, tables_dir), _layout(spark, tables_dir))


def table_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ML table refreshed twice from the keyed clean rows; it holds each row once."""
    ml = stored(star.ml_feature_table(_keyed(spark, tables_dir)))
    _published(spark, tables_dir, "listings_features", ml)
    return _published(spark, tables_dir, "listings_features", ml)


def clustered_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ML table clustered by (city, district) and fact by its keys; returns the ML table."""
    t = _warehouse_tables(spark, tables_dir)
    root = _out(spark, tables_dir, "clustered")
    S.write_clustered(t["listings_features"], os.path.join(root, "listings_features"), ["city", "district"])
    S.write_clustered(t["fact_listing"], os.path.join(root, "fact_listing"),
                      ["time_key", "location_key", "characteristics_key"])
    return spark.read.parquet(os.path.join(root, "listings_features"))


def raw_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw fields written as a UTF-8 CSV folder (twice, replacing), read back."""
    folder = _out(spark, tables_dir, "raw_csv")
    raw = _raw(spark, tables_dir)
    S.write_raw_csv(raw, folder)
    S.write_raw_csv(raw, folder)
    return S.read_raw_csv(spark, folder)


def clean_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean hand-off CSV (BOM, fourteen columns) written and read back typed."""
    folder = _out(spark, tables_dir, "clean_csv")
    S.write_clean_csv(C.clean_listings(_raw(spark, tables_dir)), folder)
    return S.read_clean_csv(spark, folder, missing=("",))


def clean_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean hand-off CSV read back with NA tokens as nulls."""
    folder = _out(spark, tables_dir, "clean_csv")
    S.write_clean_csv(C.clean_listings(_raw(spark, tables_dir)), folder)
    return S.read_clean_csv(spark, folder)


# ---------------------------------------------------------------- CSV exports

def _export_files(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """The stored exports written out as files: their folder, and each file's id by path."""
    return write_files(read_table(spark, tables_dir, "listing_csv_files"), "exports")


def read_listing_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export record as seven raw text fields, keyed by (file_id, record_no)."""
    folder, ids = _export_files(spark, tables_dir)
    return E.read_csv_exports(spark, folder).join(ids, "path").select("file_id", "record_no", *E.EXPORT_FIELDS)


def csv_scan_encoding_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: the encoding that reads it, whether it has a byte-order mark, its record count."""
    folder, ids = _export_files(spark, tables_dir)
    counts = E.read_csv_exports(spark, folder).groupBy("path").agg(F.count("*").alias("records"))
    return E.scan_file_encodings(spark, folder).join(ids, "path").join(counts, "path", "left").select(
        "file_id", "encoding", "has_bom", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


def raw_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports, cleaned and handed off as CSV, to a validated warehouse in namespaces of its own; returns the validation row."""
    folder, ids = _export_files(spark, tables_dir)
    layout = _layout(spark, tables_dir, clean_db="clean_exports", bi_db="bi_exports", ml_db="ml_exports")
    handoff = work_path(spark, "exports_handoff", dataset_tag(tables_dir))
    return R.load_from_raw(E.read_csv_exports(spark, folder).join(ids, "path"), layout, ("file_id", "record_no"), handoff)


def stream_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports taken in as a stream of files (two per batch), each once."""
    folder, ids = _export_files(spark, tables_dir)
    root = _out(spark, tables_dir, "stream_csv")
    rows = SJ.stream_csv_exports(spark, folder, os.path.join(root, "raw"), os.path.join(root, "checkpoint"), files_per_batch=2)
    return rows.join(ids, "path").select("file_id", "record_no", *E.EXPORT_FIELDS)


def merge_listing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of each listing over scraped rows, stored pages and CSV exports."""
    files = read_table(spark, tables_dir, "listing_csv_files").select("file_id", "exported_at")
    return R.merge_sources(_raw_scan(spark, tables_dir), _pages(spark, tables_dir), read_listing_csv_exports(spark, tables_dir).join(files, "file_id"))


# ---------------------------------------------------------------- streams

def _stream_of(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """The table as a stream of its files. As a pattern, the path finds one file as well as a folder of files."""
    return spark.readStream.schema(schema).parquet(os.path.join(tables_dir, f"{{{name}}}.parquet"))


def stream_listing_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version per link maintained by upserting streamed raw rows."""
    root = _state(spark, tables_dir, "stream_upsert")
    src = _stream_of(spark, tables_dir, "raw_listings", SJ.RAW_SCHEMA)
    return SJ.stream_listing_upsert(src, os.path.join(root, "table"), os.path.join(root, "checkpoint"))


def stream_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table kept current from streamed raw rows, first copy by row_id winning."""
    root = _state(spark, tables_dir, "stream_clean")
    src = _stream_of(spark, tables_dir, "raw_listings", SJ.RAW_SCHEMA)
    return SJ.stream_clean_listings(src, os.path.join(root, "firsts"), os.path.join(root, "clean"),
                                    os.path.join(root, "checkpoint"))


def stream_hourly_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards and distinct links per hour of scrape time from streamed raw rows."""
    root = _state(spark, tables_dir, "stream_hourly")
    src = _stream_of(spark, tables_dir, "raw_listings", SJ.RAW_SCHEMA)
    return SJ.stream_hourly_sightings(src, os.path.join(root, "pairs"), os.path.join(root, "checkpoint"))


PAGES_SCHEMA = "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp_ntz, html string"


def stream_pages_to_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows appended from streamed pages, exactly once per page."""
    root = _state(spark, tables_dir, "stream_pages")
    src = _stream_of(spark, tables_dir, "listing_pages", PAGES_SCHEMA)
    return SJ.stream_pages_to_raw_listings(src, os.path.join(root, "raw"), os.path.join(root, "checkpoint"))
