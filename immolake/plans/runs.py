"""Whole runs: from stored pages or CSV exports to a validated warehouse, and the
incremental load of crawls into the clean table.

Every step replaces its output (never appends), so a run that stops partway and is
started again ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.operators import extract as X
from immolake.operators.clean import RAW_FIELDS, clean_listings, rejected_listings
from immolake.operators.dedup import first_per_key
from immolake.plans.warehouse import WarehouseLayout, build_tables, load_warehouse, warehouse_report
from immolake.session import read_or_empty, scratch_tables, stored
from immolake.sources import sinks

def write_extracted_listings(pages: DataFrame, path: str) -> DataFrame:
    """Extract cards from pages, replace the raw listings table at ``path``, read it back."""
    X.extract_listings(pages).write.mode("overwrite").parquet(path)
    return pages.sparkSession.read.parquet(path)


def load_from_raw(raw: DataFrame, layout: WarehouseLayout, order: tuple[str, str], handoff_dir: str | None = None,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean raw rows (the seven fields, in file order by the two columns ``order``), write the hand-off, load once, report."""
    spark = raw.sparkSession
    # The two columns together stand for the row id, so neither has to fit into a part of it.
    rows = raw.select(F.struct(*order).alias("row_id"), *RAW_FIELDS)
    with scratch_tables(spark):
        clean = stored(clean_listings(rows, run_ts=run_ts, carry=("row_id",)))
        if handoff_dir is not None:
            sinks.write_clean_csv(clean, handoff_dir)
        load_warehouse(build_tables(clean, strict=False), layout)
    return warehouse_report(spark, layout)


def pages_to_warehouse(pages: DataFrame, layout: WarehouseLayout, raw_path: str) -> DataFrame:
    """Stored pages -> raw listings table -> clean -> warehouse; returns the report row."""
    raw = write_extracted_listings(pages, raw_path)
    return load_from_raw(raw.withColumn("price", F.col("price").cast("string")), layout, ("page_id", "card_pos"))


def merge_sources(raw: DataFrame, pages: DataFrame, records: DataFrame) -> DataFrame:
    """The latest observation of each link, whole, from scraped rows, page cards and export records.

    Ties go to scraped rows, then cards, then records; within a source to the last one.
    ``records`` carries ``exported_at``. ``sources`` counts the sources that know the link.
    """
    cards = X.extract_listings(pages).join(pages.select("page_id", "fetched_at"), "page_id")

    def observed(df: DataFrame, source: str, rank: int, time: str, first: str, second: Column) -> DataFrame:
        return df.where("link is not null").select(
            F.col(time).alias("observed_at"), F.lit(rank).alias("rank"), F.col(first).alias("first"), second.cast("bigint").alias("second"),
            F.lit(source).alias("source"), *[F.col(c).cast("string").alias(c) for c in RAW_FIELDS])

    rows = (observed(raw, "raw", 3, "seen_at", "row_id", F.lit(0))
            .union(observed(cards, "page", 2, "fetched_at", "page_id", F.col("card_pos")))
            .union(observed(records, "file", 1, "exported_at", "file_id", F.col("record_no"))))
    fields = [c for c in RAW_FIELDS if c != "link"]
    latest = F.max_by(F.struct("source", "observed_at", *fields), F.struct("observed_at", "rank", "first", "second"))
    known = [F.max((F.col("rank") == rank).cast("int")) for rank in (1, 2, 3)]
    return rows.groupBy("link").agg(latest.alias("row"), (known[0] + known[1] + known[2]).alias("sources")).select(
        "link", "row.source", "row.observed_at", "sources", *[f"row.{c}" for c in fields])


def write_rejected(raw: DataFrame, path: str) -> DataFrame:
    """Quarantine the rows cleaning drops, with their reason, at ``path``; read back."""
    rejected_listings(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def incremental_crawl_load(raw: DataFrame, crawls: DataFrame, state_dir: str, most: int | None = None,
                           run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the crawls not yet loaded, earliest first and ``most`` at a time, and return the clean table.

    Each crawl adds a partition of its own to ``state_dir``, with its first row of every link, so
    a load costs in proportion to its rows. A crawl counts as loaded once the log says so, which
    comes after its rows; a call that breaks off before that is made up for by the next one.
    The clean table is then cleaned from the partitions of all loaded crawls, which equals
    cleaning all their rows at once.
    """
    spark = raw.sparkSession
    firsts, log, clean = (os.path.join(state_dir, name) for name in ("firsts", "loaded", "clean"))
    loaded = read_or_empty(spark, log, "crawl_id bigint")
    pending = crawls.select("started_at", "crawl_id").join(loaded, "crawl_id", "left_anti")
    if most is not None:
        pending = pending.orderBy("started_at", "crawl_id").limit(most)
    with scratch_tables(spark):
        pending = stored(pending.select("crawl_id"))
        if not pending.isEmpty():
            (first_per_key(raw.join(pending, "crawl_id", "left_semi"), "crawl_id", "link").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("crawl_id").parquet(firsts))
            pending.coalesce(1).write.mode("append").parquet(log)
    rows = read_or_empty(spark, firsts, raw.schema).join(read_or_empty(spark, log, "crawl_id bigint"), "crawl_id", "left_semi")
    clean_listings(rows, run_ts=run_ts).write.mode("overwrite").parquet(clean)
    return spark.read.parquet(clean)
