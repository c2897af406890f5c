"""Loads that go on where they stopped, and warehouse tables that stay whole."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from immolake import jobs
from immolake.operators import star
from immolake.operators.clean import clean_listings
from immolake.operators.keys import dense_keys
from immolake.plans import attempts, runs, star_updates, warehouse
from immolake.session import fresh_path

RAW = ("row_id bigint, crawl_id bigint, title string, price string, location string, surface string, rooms string, "
       "baths string, link string, seen_at timestamp_ntz")
CRAWLS = "crawl_id bigint, started_at timestamp_ntz"


def _made_up(spark, crawls=6, rows=240):
    """Invented listings seen by several crawls whose ids don't follow their times."""
    rng = random.Random(8)
    day = dt.datetime(2024, 1, 1)
    order = rng.sample(range(crawls), crawls)
    raw = [(i, rng.randrange(crawls), rng.choice(["t1", "t2", None]), rng.choice(["100000", "200000", "n/a"]),
            f"Appartements dans {rng.choice(['Rabat', 'Fes'])}, {rng.choice('abc')}", rng.choice(["50 m²", "60 m²", "5 m²"]),
            rng.choice(["1", "2", None]), None, rng.choice([None, *(f"u{n}" for n in range(60))]), day) for i in range(rows)]
    return spark.createDataFrame(raw, RAW), spark.createDataFrame([(c, day + dt.timedelta(days=order[c] // 2)) for c in range(crawls)], CRAWLS)


def _star(raw, crawls):
    """The fact table by loading one crawl after the other with plain dictionaries."""
    listings, places, characteristics = {}, {}, {}
    for crawl in sorted(crawls.collect(), key=lambda r: (r["started_at"], r["crawl_id"])):
        own = clean_listings(raw.where(F.col("crawl_id") == crawl["crawl_id"]), run_ts=crawl["started_at"], carry=("row_id",))
        rows = sorted(star.hand_off(own).collect(), key=lambda r: r["row_id"])
        tuples = lambda names: sorted({tuple(r[n] for n in names) for r in rows}, key=lambda t: [(v is not None, v) for v in t])
        for known, names in ((places, ("city", "district")), (characteristics, star.CHARACTERISTICS)):
            for values in tuples(names):
                known.setdefault(values, len(known) + 1)
        for r in rows:
            key = listings[r["source_url"]][0] if r["source_url"] in listings else len(listings) + 1
            listings[r["source_url"]] = (
                key, key, int(r["extracted_at"].strftime("%Y%m%d")), places[r["city"], r["district"]],
                characteristics[tuple(r[n] for n in star.CHARACTERISTICS)], r["price_mad"], r["area_m2"], r["price_per_m2"], r["title"], r["source_url"])
    return sorted(listings.values())


@pytest.mark.parametrize("most", [None, 1, 4])
def test_star_keeps_its_keys_over_any_stops(spark, most):
    raw, crawls = _made_up(spark)
    layout = warehouse.WarehouseLayout(fresh_path(spark, "star"), "s_clean", "s_bi", "s_ml")
    for _ in range(6 if most == 1 else 2):
        fact = star_updates.load_new_crawls(raw, crawls, layout, most)
    assert sorted(map(tuple, fact.collect())) == _star(raw, crawls)
    version = star_updates.loaded_crawls(spark, f"{layout.root}/star_versions").agg(F.count("*"), F.max("version")).first()
    assert tuple(version) == (6, {None: 1, 1: 6, 4: 2}[most])
    star_updates.load_new_crawls(raw, crawls, layout)
    assert spark.table("s_bi.dim_location").count() == raw.where("price != 'n/a'").select("location").distinct().count()


def test_a_crawl_without_a_city_stops_the_star_load(spark):
    raw, crawls = _made_up(spark)
    third = crawls.orderBy("started_at", "crawl_id").collect()[2]["crawl_id"]
    bad = spark.createDataFrame([(999, third, "No place", "100000", "Appartements dans", "50 m²", None, None, "bad", dt.datetime(2024, 1, 1))], RAW)
    layout = warehouse.WarehouseLayout(fresh_path(spark, "star"), "s_clean", "s_bi", "s_ml")
    with pytest.raises(warehouse.ConstraintViolation):
        star_updates.load_new_crawls(raw.union(bad), crawls, layout)
    first = crawls.orderBy("started_at", "crawl_id").limit(2)
    assert sorted(map(tuple, spark.table("s_bi.fact_listing").collect())) == _star(raw, first)
    fact = star_updates.load_new_crawls(raw, crawls, layout)
    assert sorted(map(tuple, fact.collect())) == _star(raw, crawls)


def test_crawls_load_in_parts(spark, scratch):
    raw, crawls = _made_up(spark)
    expected = lambda rows: sorted(map(str, clean_listings(rows).collect()))
    first = crawls.orderBy("started_at", "crawl_id").limit(2)
    part = runs.incremental_crawl_load(raw, crawls, f"{scratch}/load", most=2)
    assert sorted(map(str, part.collect())) == expected(raw.join(first, "crawl_id", "left_semi"))
    for _ in range(2):
        whole = runs.incremental_crawl_load(raw, crawls, f"{scratch}/load")
        assert sorted(map(str, whole.collect())) == expected(raw)
    assert spark.read.parquet(f"{scratch}/load/loaded").count() == 6


def test_a_run_goes_on_at_its_first_unfinished_step(spark, scratch):
    calls = []

    def step(name, failures):
        def act():
            calls.append(name)
            if calls.count(name) <= failures:
                raise OSError(name)
            return 7
        return name, act

    steps = [step("a", 1), step("b", 4), step("c", 0)]
    with pytest.raises(OSError):
        attempts.run_steps(spark, steps, f"{scratch}/log")
    log = attempts.run_steps(spark, steps, f"{scratch}/log").drop("ended_at")
    expected = [("a", 1, "ERROR", None), ("a", 2, "SUCCESS", 7), *[("b", n, "ERROR", None) for n in (1, 2, 3, 4)], ("b", 5, "SUCCESS", 7), ("c", 1, "SUCCESS", 7)]
    assert sorted(map(tuple, log.collect())) == [(n, *row) for n, row in enumerate(expected, 1)]
    attempts.run_steps(spark, steps, f"{scratch}/log")
    assert len(calls) == 8


def test_tables_from_the_hand_off_equal_those_of_a_direct_load(spark, scratch):
    raw, _ = _made_up(spark)
    one, other = (warehouse.WarehouseLayout(f"{scratch}/{n}", f"{n}_clean", f"{n}_bi", f"{n}_ml") for n in ("direct", "steps"))
    assert warehouse.build_warehouse(raw, one).first()["passed"]
    attempts.run_steps(spark, attempts.warehouse_steps(raw, f"{scratch}/handoff", other), f"{scratch}/log")
    for name in warehouse.TABLE_DDL:
        assert sorted(map(str, spark.table(one.table(name)).collect())) == sorted(map(str, spark.table(other.table(name)).collect()))


def test_keys_follow_the_order_with_one_far_value(spark):
    rows = spark.range(1000).selectExpr("id * 3 as row_id").union(spark.range(1).selectExpr("9000000000000000000 as row_id"))
    keyed = dense_keys(rows.repartition(7), ["row_id"], "k", partitions=8)
    assert [r["k"] for r in keyed.orderBy("row_id").collect()] == list(range(1, 1002))
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 400


def test_single_tables_replace_their_rows(spark, sf001):
    for job, table in ((jobs.dim_time, "bi_schema.dim_time"), (jobs.cleaned_listings_table, "clean.cleaned_listings")):
        assert job(spark, sf001).count() == job(spark, sf001).count() == spark.table(table).count()


def test_external_staging_table_is_emptied(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS staging LOCATION '{scratch}/staging'")
    spark.sql("DROP TABLE IF EXISTS staging.raw_listings")
    spark.sql(f"CREATE TABLE staging.raw_listings (link string) USING parquet LOCATION '{scratch}/raw'")
    spark.sql("INSERT INTO staging.raw_listings VALUES ('u1')")
    assert warehouse.clear_staging(spark, warehouse.WarehouseLayout(scratch))
    assert spark.table("staging.raw_listings").count() == 0
    spark.sql("DROP TABLE staging.raw_listings")


def test_a_missing_city_is_counted_but_fails_its_dimension(spark):
    raw, _ = _made_up(spark)
    bad = spark.createDataFrame([(999, 1, "No place", "100000", "Appartements dans", "50 m²", None, None, "bad", dt.datetime(2024, 1, 1))], RAW)
    clean = clean_listings(raw.union(bad), carry=("row_id",))
    found = warehouse.validate.constraint_violations(warehouse.build_tables(clean, strict=False)).where("violations > 0").collect()
    assert ("dim_location", "city not null", 1) in map(tuple, found)
    with pytest.raises(Exception, match="city is null"):
        star.dim_location(star.cleaned_listings_table(clean)).collect()


def test_overflow_fails_without_ansi_mode(spark):
    rows = spark.createDataFrame([(1e12, 50.0, None)], "price_mad double, area_m2 double, price_per_m2 double")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="price_mad does not fit"):
            star.conform_types(rows).collect()
        assert star.conform_types(rows.withColumn("price_mad", F.lit(2.005))).first()["price_mad"] == Decimal("2.01")
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
