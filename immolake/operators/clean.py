"""Cleaning of raw listing rows into one typed row per usable listing URL.

The steps run in a fixed order, because the order decides which rows survive:

1. keep the first row of each exact link (by row id), before any filtering, so an
   unusable first copy removes the listing even when a later copy is usable;
2. default the title, parse price, surface, rooms and baths;
3. split the location into city and district, then impute both from the title;
4. drop rows without URL, price or city, and rows whose area is missing or
   outside the accepted range;
5. derive price per square metre, the batch time and the quality status.

The whole chain is one lazy plan: a scan, one aggregation shuffle on the link,
one semi-join on the row id, and narrow projections and filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions import text as T
from immolake.functions.dates import run_ts_literal
from immolake.operators.dedup import first_per_key

MIN_AREA = 10.0
MAX_AREA = 500.0

RAW_FIELDS = ("title", "price", "location", "surface", "rooms", "baths", "link")

CLEAN_COLUMNS = (
    "source_url", "title", "city", "district", "price_mad", "area_m2", "bedrooms",
    "bathrooms", "floor_no", "construction_year", "estimated_age", "price_per_m2",
    "extracted_at", "data_quality_status",
)

CLEAN_SCHEMA = (
    "source_url string, title string, city string, district string, price_mad double, "
    "area_m2 double, bedrooms int, bathrooms int, floor_no int, construction_year int, "
    "estimated_age int, price_per_m2 double, extracted_at timestamp_ntz, "
    "data_quality_status string"
)


def with_parsed_fields(df: DataFrame) -> DataFrame:
    """Add price_mad, area_m2, bedrooms and bathrooms parsed from the raw text."""
    return df.withColumns({
        "price_mad": T.parse_number(F.col("price")),
        "area_m2": T.parse_number(F.col("surface")),
        "bedrooms": T.parse_integer(F.col("rooms")),
        "bathrooms": T.parse_integer(F.col("baths")),
    })


def with_location(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Add city and district from the location text, imputed from the title.

    Also adds ``loc_city`` and ``loc_district``, the values before imputation, so
    audits can tell where each value came from. Intermediate values are separate
    columns so that each costly expression (regex strip, split, lowercase) is
    evaluated once per row.
    """
    loc = F.col("location")
    staged = df.withColumn("_ls", T.strip_ws(loc)).withColumns({
        "_p1": F.regexp_extract(F.col("_ls"), T.TWO_PARTS, 1),
        "_p2": F.regexp_extract(F.col("_ls"), T.TWO_PARTS, 2),
        "_lt": F.lower(F.col(title_col)),
    })
    two = F.col("_p2") != ""
    staged = staged.withColumn(
        "_ck", F.lower(T.strip_ws(F.replace(F.when(two, F.col("_p1")).otherwise(F.col("_ls")),
                                            F.lit(T.LOCATION_PREFIX), F.lit("")))))
    staged = staged.withColumns({
        "loc_city": F.when(loc.isNotNull(), T.standardize_city_key(F.col("_ck"))),
        "loc_district": F.when(loc.isNotNull() & two, T.title_case(F.col("_p2")))
        .otherwise(F.lit(T.UNKNOWN_DISTRICT)),
    })
    return staged.withColumns({
        "city": F.coalesce(F.col("loc_city"), T.city_from_text(F.col("_lt"), lowered=True)),
        "district": F.when(
            F.col("loc_district") == T.UNKNOWN_DISTRICT,
            F.coalesce(T.district_from_title(F.col("_lt"), lowered=True), F.lit(T.UNKNOWN_DISTRICT)),
        ).otherwise(F.col("loc_district")),
    }).drop("_ls", "_p1", "_p2", "_lt", "_ck")


def quality_status(url: Column, price: Column, city: Column) -> Column:
    """'REVIEW' when the URL, the price or the city is missing, else 'VALID'."""
    return F.when(url.isNull() | price.isNull() | city.isNull(), F.lit("REVIEW")).otherwise(F.lit("VALID"))


def usable(df: DataFrame, min_area: float = MIN_AREA, max_area: float = MAX_AREA) -> Column:
    """The keep condition of cleaning, over parsed and imputed columns."""
    return (
        F.col("link").isNotNull()
        & F.col("price_mad").isNotNull()
        & F.col("city").isNotNull()
        & F.col("area_m2").isNotNull()
        & F.col("area_m2").between(min_area, max_area)
    )


def prepare(raw: DataFrame) -> DataFrame:
    """Parse and impute every raw row (no dedup, no filter)."""
    df = raw.withColumn("title", F.coalesce(F.col("title"), F.lit(T.UNTITLED)))
    return with_location(with_parsed_fields(df))


def clean_listings(raw: DataFrame, run_ts: dt.datetime | Column | None = None,
                   carry: tuple[str, ...] = (), min_area: float = MIN_AREA,
                   max_area: float = MAX_AREA, within: tuple[str, ...] = ()) -> DataFrame:
    """Clean raw listing rows (``row_id`` plus the seven raw fields).

    With ``within`` the rows of each value of these columns (a crawl, say) are cleaned on their own.

    ``run_ts`` stamps extracted_at: a datetime, a Column (e.g. ``F.col('seen_at')``)
    or None for the default batch time. ``carry`` names raw columns (e.g. row_id,
    seen_at) to keep beside the fourteen clean columns.
    """
    ts = run_ts if isinstance(run_ts, Column) else run_ts_literal(run_ts)
    firsts = first_per_key(raw.where(F.col("link").isNotNull()), *within, "link")
    # The partition id column is a plan barrier: the keep filter cannot be pushed below
    # it, so the parsed values are computed once and filtered, not parsed twice.
    parsed = prepare(firsts).withColumn("_part", F.spark_partition_id())
    df = parsed.where(usable(firsts, min_area, max_area)).drop("_part")
    out = df.select(
        F.col("link").alias("source_url"),
        "title",
        "city",
        "district",
        "price_mad",
        "area_m2",
        "bedrooms",
        "bathrooms",
        F.lit(None).cast("int").alias("floor_no"),
        F.lit(None).cast("int").alias("construction_year"),
        F.lit(None).cast("int").alias("estimated_age"),
        F.try_divide(F.col("price_mad"), F.col("area_m2")).alias("price_per_m2"),
        ts.cast("timestamp_ntz").alias("extracted_at"),
        quality_status(F.col("link"), F.col("price_mad"), F.col("city")).alias("data_quality_status"),
        *[F.col(c) for c in carry],
    )
    return out


def rejected_listings(raw: DataFrame, min_area: float = MIN_AREA,
                      max_area: float = MAX_AREA) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason that applies.

    Reasons, in order: duplicate_link, missing_url, missing_price, missing_city,
    area_out_of_range. Rejected plus clean rows are exactly the raw rows.
    """
    firsts = raw.groupBy("link").agg(F.min("row_id").alias("_first"))
    first_ids = firsts.select(F.col("_first").alias("row_id"), F.lit(True).alias("_is_first"))
    df = prepare(raw.join(first_ids, on="row_id", how="left"))
    reason = (
        F.when(F.col("_is_first").isNull(), F.lit("duplicate_link"))
        .when(F.col("link").isNull(), F.lit("missing_url"))
        .when(F.col("price_mad").isNull(), F.lit("missing_price"))
        .when(F.col("city").isNull(), F.lit("missing_city"))
        .when(F.col("area_m2").isNull() | ~F.col("area_m2").between(min_area, max_area),
              F.lit("area_out_of_range"))
    )
    return (
        df.select("row_id", "link", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
