"""The star schema kept up to date crawl by crawl, with lasting keys.

Known listings keep their key and take a new crawl's values; new listings, places and
characteristics continue the numbers. All crawls not yet loaded are merged in one pass, which
gives the same tables as loading them one by one.

Each call writes a new version of the five tables beside the old one, then records the crawls
it holds, and only then lets the catalog tables read it. A call that breaks off before the record
leaves the old version in place, and the next call starts again from there. Old versions stay on
disk until someone deletes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import star
from immolake.operators.clean import RAW_FIELDS, clean_listings
from immolake.operators.dedup import latest_per_key
from immolake.operators.keys import dense_keys
from immolake.plans.warehouse import TABLE_DDL, ConstraintViolation, WarehouseLayout, ensure_tables, point_table
from immolake.session import read_or_empty, scratch_tables, stored

TABLES = ("cleaned_listings", "dim_time", "dim_location", "dim_characteristics", "fact_listing")
_LOAD = ["started_at", "crawl_id"]


def loaded_crawls(spark: SparkSession, state: str) -> DataFrame:
    """The crawls loaded so far and the version that each came with."""
    return read_or_empty(spark, os.path.join(state, "loaded"), "crawl_id bigint, version int")


def load_new_crawls(raw: DataFrame, crawls: DataFrame, layout: WarehouseLayout, most: int | None = None) -> DataFrame:
    """Load the crawls not yet loaded, earliest first and ``most`` at a time; return the fact table.

    A crawl with a listing that lacks a URL or city fails: the crawls before it are loaded, then
    ``ConstraintViolation`` is raised.
    """
    spark, state = raw.sparkSession, os.path.join(layout.root, "star_versions")
    loaded = loaded_crawls(spark, state)
    version = loaded.agg(F.max("version")).first()[0] or 0
    pending = crawls.select(*_LOAD).join(loaded, "crawl_id", "left_anti")
    if most is not None:
        pending = pending.orderBy(*_LOAD).limit(most)
    failed = None
    with scratch_tables(spark):
        pending = stored(pending)
        if not pending.isEmpty():
            new = raw.select("crawl_id", "row_id", *RAW_FIELDS).join(pending, "crawl_id")
            batch = clean_listings(new, run_ts=F.col("started_at"), carry=("row_id", *_LOAD), within=("crawl_id",))
            rows = stored(star.hand_off(batch))
            failed = rows.where("city is null or source_url is null").agg(F.min(F.struct(*_LOAD))).first()[0]
            if failed:
                time = F.lit(str(failed["started_at"])).cast("timestamp_ntz")
                before = (F.col("started_at") < time) | ((F.col("started_at") == time) & (F.col("crawl_id") < failed["crawl_id"]))
                rows, pending = rows.where(before), pending.where(before)
            if not pending.isEmpty():
                tables = {name: _read(spark, state, version, name) for name in TABLES}
                version += 1
                _write_version(tables, rows, os.path.join(state, f"v={version}"))
                log = pending.select("crawl_id", F.lit(version).alias("version")).coalesce(1)
                log.write.mode("append").parquet(os.path.join(state, "loaded"))
    ensure_tables(spark, layout, TABLES)
    if version:
        for name in TABLES:
            point_table(spark, layout.table(name), TABLE_DDL[name], os.path.join(state, f"v={version}", name))
    if failed:
        raise ConstraintViolation(f"crawl {failed['crawl_id']} has a listing without a URL or city and was not loaded")
    return spark.table(layout.table("fact_listing"))


def _read(spark: SparkSession, state: str, version: int, name: str) -> DataFrame:
    if not version:
        return spark.createDataFrame([], TABLE_DDL[name])
    return spark.read.schema(TABLE_DDL[name]).parquet(os.path.join(state, f"v={version}", name))


def _continued(old: DataFrame, rows: DataFrame, columns: tuple[str, ...], key: str) -> DataFrame:
    """``old`` with the tuples that are new in ``rows``: those of earlier crawls first, then in ascending order."""
    first = rows.groupBy(*columns).agg(F.min(F.struct(*_LOAD)).alias("first")).select("first.*", *columns)
    known = old.select(*[F.col(c).alias(f"_{c}") for c in columns])
    new = first.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_anti")
    last = old.agg(F.max(key)).first()[0] or 0
    keyed = dense_keys(new, [*_LOAD, *columns], key).select((F.col(key) + last).alias(key), *columns)
    return old.select(key, *columns).union(keyed)


def _write_version(old: dict[str, DataFrame], rows: DataFrame, path: str) -> None:
    spark = rows.sparkSession

    def written(name: str, df: DataFrame) -> DataFrame:
        target = os.path.join(path, name)
        df.write.mode("overwrite").parquet(target)
        return spark.read.schema(df.schema).parquet(target)

    listings = old["cleaned_listings"]
    first = rows.groupBy("source_url").agg(F.min(F.struct(*_LOAD, "row_id")).alias("first"))
    new = first.join(listings, "source_url", "left_anti").select("source_url", "first.*")
    last = listings.agg(F.max("listing_sk")).first()[0] or 0
    numbers = dense_keys(new, [*_LOAD, "row_id"], "listing_sk").select("source_url", (F.col("listing_sk") + last).alias("listing_sk"))
    keys = listings.select("source_url", "listing_sk").union(numbers)
    # Listings loaded before have no load here, which makes any new row of theirs the later one.
    states = listings.drop("listing_sk").unionByName(rows, allowMissingColumns=True)
    keyed = written("cleaned_listings", latest_per_key(states, "source_url", *_LOAD).join(keys, "source_url").select(*star.KEYED_COLUMNS))

    locations = written("dim_location", _continued(old["dim_location"], rows, ("city", "district"), "location_key"))
    characteristics = written("dim_characteristics", _continued(old["dim_characteristics"], rows, star.CHARACTERISTICS, "characteristics_key"))
    written("dim_time", old["dim_time"].union(star.dim_time(rows)).distinct())
    written("fact_listing", star.fact_listing(keyed, locations, characteristics))
