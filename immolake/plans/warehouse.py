"""Load cleaned listings into the warehouse and report the checks as one row.

Order of work, chosen so a failed check never leaves half-replaced tables:

1. build every table from the cleaned rows, which are keyed and stored once;
2. count constraint violations on all six tables; any violation stops the load
   before a single table is replaced;
3. create the namespaces and tables if absent, then replace (never append) the
   clean table, the dimensions, the fact and finally the ML table;
4. empty the raw staging table if it exists;
5. compute the report from the written tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators import star, validate
from immolake.operators.clean import clean_listings
from immolake.session import scratch_tables, stored, work_path

REPORT_SCHEMA = (
    "clean_rows bigint, fact_rows bigint, ml_rows bigint, missing_important bigint, "
    "broken_relations bigint, passed boolean"
)

# Table definitions of the warehouse (Spark DDL column lists).
TABLE_DDL: dict[str, str] = {
    "cleaned_listings": (
        "listing_sk bigint, source_url string, title string, city string, district string, "
        "price_mad decimal(14,2), area_m2 decimal(10,2), bedrooms int, bathrooms int, "
        "floor_no int, construction_year int, estimated_age int, price_per_m2 decimal(14,2), "
        "extracted_at timestamp_ntz, data_quality_status string"
    ),
    "dim_time": "time_key int, full_date date, year int, quarter int, month int, day int",
    "dim_location": "location_key bigint, city string, district string",
    "dim_characteristics": (
        "characteristics_key bigint, bedrooms int, bathrooms int, floor_no int, "
        "construction_year int, estimated_age int"
    ),
    "fact_listing": (
        "fact_listing_key bigint, listing_sk bigint, time_key int, location_key bigint, "
        "characteristics_key bigint, price_mad decimal(14,2), area_m2 decimal(10,2), "
        "price_per_m2 decimal(14,2), title string, source_url string"
    ),
    "listings_features": (
        "listing_sk bigint, source_url string, title string, city string, district string, "
        "price_mad decimal(14,2), area_m2 decimal(10,2), bedrooms int, bathrooms int, "
        "floor_no int, construction_year int, estimated_age int, price_per_m2 decimal(14,2), "
        "extracted_at timestamp_ntz, data_quality_status string"
    ),
}


@dataclass(frozen=True)
class WarehouseLayout:
    """Where the warehouse lives: a root folder and the three namespaces."""

    root: str
    clean_db: str = "clean"
    bi_db: str = "bi_schema"
    ml_db: str = "ml_schema"
    staging_db: str = "staging"

    def table(self, name: str) -> str:
        db = {
            "cleaned_listings": self.clean_db,
            "listings_features": self.ml_db,
        }.get(name, self.bi_db)
        return f"{db}.{name}"

    @staticmethod
    def default(spark: SparkSession) -> "WarehouseLayout":
        return WarehouseLayout(root=work_path(spark, "warehouse"))


class ConstraintViolation(RuntimeError):
    """Raised when a built table breaks a declared key, not-null or unique rule."""


def build_tables(clean: DataFrame, order: tuple[str, ...] = ("row_id",), strict: bool = True) -> dict[str, DataFrame]:
    """All six warehouse tables from cleaned rows carrying the columns of ``order``.

    The keyed rows and the fact are written once, and everything else is read from them. A row
    without a city fails if ``strict``; else it stays, to be found by the constraint checks.
    """
    keyed = stored(star.cleaned_listings_table(clean, order))
    locations = star.dim_location(keyed, strict)
    characteristics = star.dim_characteristics(keyed)
    return {
        "cleaned_listings": keyed,
        "dim_time": star.dim_time(keyed),
        "dim_location": locations,
        "dim_characteristics": characteristics,
        "fact_listing": stored(star.fact_listing(keyed, locations, characteristics)),
        "listings_features": star.ml_feature_table(keyed),
    }


def point_table(spark: SparkSession, table: str, ddl: str, location: str) -> None:
    """Create ``table`` at ``location``, or make an existing one read and write there."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{location}'")
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)


def ensure_tables(spark: SparkSession, layout: WarehouseLayout, names: Iterable[str] = tuple(TABLE_DDL)) -> None:
    """Create the namespaces and tables if they do not exist yet, and make existing ones use the layout's folders."""
    for db in {layout.clean_db, layout.bi_db, layout.ml_db}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{os.path.join(layout.root, db + '.db')}'")
    for name in names:
        table = layout.table(name)
        point_table(spark, table, TABLE_DDL[name], os.path.join(layout.root, table.replace(".", "/")))


def check_constraints(tables: dict[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` listing every broken rule; return quietly otherwise."""
    found = validate.constraint_violations(tables).where(F.col("violations") > 0).collect()
    if found:
        detail = "; ".join(f"{r.table_name}: {r.rule} ({r.violations})" for r in found)
        raise ConstraintViolation(f"warehouse load stopped, nothing replaced: {detail}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace a table's rows with ``df``, keeping its definition (a full refresh)."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=True)


def clear_staging(spark: SparkSession, layout: WarehouseLayout) -> bool:
    """Empty the raw staging table if it exists; report whether it did."""
    name = f"{layout.staging_db}.raw_listings"
    if spark.catalog.tableExists(name):
        # Also empties an external table, which TRUNCATE refuses.
        spark.createDataFrame([], spark.table(name).schema).write.insertInto(name, overwrite=True)
        return True
    return False


def publish(tables: dict[str, DataFrame], layout: WarehouseLayout, *names: str) -> DataFrame:
    """Replace the tables ``names`` and return the first, read back."""
    spark = tables[names[0]].sparkSession
    ensure_tables(spark, layout, names)
    for name in names:
        replace_table(tables[name], layout.table(name))
    return spark.table(layout.table(names[0]))


def load_warehouse(tables: dict[str, DataFrame], layout: WarehouseLayout) -> None:
    """Check, then replace the six tables: clean, dimensions, fact, and the ML table last."""
    spark = tables["cleaned_listings"].sparkSession
    check_constraints(tables)
    publish(tables, layout, "cleaned_listings", "dim_time", "dim_location", "dim_characteristics",
            "fact_listing", "listings_features")
    clear_staging(spark, layout)


def warehouse_report(spark: SparkSession, layout: WarehouseLayout) -> DataFrame:
    """The validation row, computed from the written tables."""
    t = {name: spark.table(layout.table(name)) for name in TABLE_DDL}
    counts = validate.validate_counts(t["cleaned_listings"], t["fact_listing"], t["listings_features"]).first()
    missing = validate.validate_quality(t["cleaned_listings"]).first()
    relations = validate.validate_relations(t["fact_listing"], t).first()
    passed = bool(counts.passed and missing.missing == 0 and relations.broken == 0)
    return spark.createDataFrame(
        [(counts.clean_rows, counts.fact_rows, counts.ml_rows, missing.missing, relations.broken, passed)],
        REPORT_SCHEMA,
    )


def build_warehouse(raw: DataFrame, layout: WarehouseLayout | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean raw listing rows, load the warehouse once, and return the validation row."""
    spark = raw.sparkSession
    layout = layout or WarehouseLayout.default(spark)
    clean = clean_listings(raw, run_ts=run_ts, carry=("row_id",))
    with scratch_tables(spark):
        load_warehouse(build_tables(clean, strict=False), layout)
    return warehouse_report(spark, layout)
