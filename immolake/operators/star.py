"""The keyed clean table, the star schema (three dimensions and a fact) and the ML table.

Dimensions are distinct projections of the keyed clean table, so they are as small
as the number of distinct values; Spark's partial aggregation builds them without
moving listing-sized data more than once. The fact joins the clean table to the
location and characteristics dimensions; the time key is computed from the date,
not looked up. Join strategies are left to Catalyst and AQE, which broadcast a
dimension only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.dates import date_key, date_parts
from immolake.functions.text import UNKNOWN_DISTRICT
from immolake.operators.keys import dense_keys

# Whole CSV fields read as missing by the clean hand-off (the pandas default NA list).
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CLEAN_TEXT_COLUMNS = ("source_url", "title", "city", "district", "data_quality_status")

CHARACTERISTICS = ("bedrooms", "bathrooms", "floor_no", "construction_year", "estimated_age")

KEYED_COLUMNS = (
    "listing_sk", "source_url", "title", "city", "district", "price_mad", "area_m2",
    "bedrooms", "bathrooms", "floor_no", "construction_year", "estimated_age",
    "price_per_m2", "extracted_at", "data_quality_status",
)

FACT_COLUMNS = (
    "fact_listing_key", "listing_sk", "time_key", "location_key", "characteristics_key",
    "price_mad", "area_m2", "price_per_m2", "title", "source_url",
)

MONEY = "decimal(14,2)"
AREA = "decimal(10,2)"


def na_to_null(c: Column) -> Column:
    """Null for an empty field or an NA token, the rule of the clean CSV hand-off."""
    return F.when(~c.isin(*NA_TOKENS), c)


def conform_types(df: DataFrame) -> DataFrame:
    """Money and area as fixed two-decimal types; a value that does not fit fails the job.

    A double becomes a decimal through its shortest decimal text, rounded half away
    from zero (512.045 -> 512.05).
    """
    def fixed(name: str, kind: str) -> Column:
        value = F.col(name).try_cast(kind)
        too_large = F.raise_error(F.concat(F.lit(f"{name} does not fit {kind}: "), F.col(name).cast("string")))
        return F.when(F.col(name).isNotNull() & value.isNull(), too_large).otherwise(value).cast(kind)

    return df.withColumns({name: fixed(name, kind) for name, kind in
                           (("price_mad", MONEY), ("area_m2", AREA), ("price_per_m2", MONEY))})


def hand_off(clean: DataFrame) -> DataFrame:
    """Cleaned rows as the warehouse stores them, before keys: hand-off nulls on text,
    the unknown-district label for a null district, fixed-point money and area."""
    df = clean.withColumns({c: na_to_null(F.col(c)) for c in CLEAN_TEXT_COLUMNS})
    df = df.withColumn("district", F.coalesce(F.col("district"), F.lit(UNKNOWN_DISTRICT)))
    return conform_types(df)


def cleaned_listings_table(clean: DataFrame, order: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Key cleaned rows 1..N in ``order`` (the raw file order) and fix types.

    ``clean`` is the output of ``clean_listings`` carrying the columns of ``order``. Text passes
    through the hand-off null rule and a null district becomes the unknown label.
    """
    keyed = dense_keys(hand_off(clean), list(order), "listing_sk")
    return keyed.select(*KEYED_COLUMNS)


def dim_time(keyed: DataFrame, ts_col: str = "extracted_at") -> DataFrame:
    """One row per distinct date of ``ts_col``: time_key yyyymmdd and the date parts."""
    return keyed.select(*date_parts(F.col(ts_col))).distinct()


def dim_location(keyed: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct (city, district) pairs keyed 1..N in code-point order; a null city fails if ``strict``."""
    city = F.col("city")
    if strict:
        city = F.when(city.isNull(), F.raise_error(F.lit("dim_location: city is null"))).otherwise(city).cast("string")
    pairs = keyed.select(
        city.alias("city"),
        F.coalesce(F.col("district"), F.lit(UNKNOWN_DISTRICT)).alias("district"),
    ).distinct()
    return dense_keys(pairs, ["city", "district"], "location_key").select(
        "location_key", "city", "district"
    )


def dim_characteristics(keyed: DataFrame) -> DataFrame:
    """Distinct 5-tuples of characteristics (nulls equal), keyed 1..N ascending, nulls first."""
    tuples = keyed.select(*CHARACTERISTICS).distinct()
    return dense_keys(tuples, list(CHARACTERISTICS), "characteristics_key").select(
        "characteristics_key", *CHARACTERISTICS
    )


def fact_listing(keyed: DataFrame, locations: DataFrame, characteristics: DataFrame) -> DataFrame:
    """Each keyed listing with its time, location and characteristics keys and measures.

    Characteristics match null-safely on all five columns; listings without a
    matching dimension row are left out (inner joins).
    """
    c = keyed.alias("c")
    loc = locations.alias("l")
    ch = characteristics.alias("d")
    joined = c.join(
        loc,
        (F.col("l.city") == F.col("c.city"))
        & (F.col("l.district") == F.coalesce(F.col("c.district"), F.lit(UNKNOWN_DISTRICT))),
        "inner",
    ).join(ch, [F.col(f"d.{k}").eqNullSafe(F.col(f"c.{k}")) for k in CHARACTERISTICS], "inner")
    return joined.select(
        F.col("c.listing_sk").alias("fact_listing_key"),
        F.col("c.listing_sk").alias("listing_sk"),
        date_key(F.col("c.extracted_at")).alias("time_key"),
        F.col("l.location_key").alias("location_key"),
        F.col("d.characteristics_key").alias("characteristics_key"),
        F.col("c.price_mad").alias("price_mad"),
        F.col("c.area_m2").alias("area_m2"),
        F.col("c.price_per_m2").alias("price_per_m2"),
        F.col("c.title").alias("title"),
        F.col("c.source_url").alias("source_url"),
    )


def ml_feature_table(keyed: DataFrame) -> DataFrame:
    """The flat ML table: the fifteen keyed clean columns, copied unchanged."""
    return keyed.select(*KEYED_COLUMNS)
