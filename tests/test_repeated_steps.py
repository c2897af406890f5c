"""Jobs of several steps compute their costly input once. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immolake.operators import same_listings
from immolake.operators.dedup import first_per_key, latest_per_key
from immolake.plans import attempts, warehouse


def _counted(spark, df, column):
    """``df`` with a column passed through a function that counts its calls."""
    calls = spark.sparkContext.accumulator(0)

    def same(value):
        calls.add(1)
        return value

    return df.withColumn(column, F.udf(same, "string", useArrow=False).asNondeterministic()(column)), calls


def test_duplicate_groups_read_listings_once(spark):
    rows = [("a?x", "T", "C", "D", 1.0, 50.0), ("a?y", "U", "C", "D", 2.0, 50.0), ("b", "U", "C", "D", 2.0, 50.0), ("c", "V", "C", "D", 3.0, 50.0)]
    clean = spark.createDataFrame(rows, "source_url string, title string, city string, district string, price_mad double, area_m2 double")
    clean, calls = _counted(spark, clean, "title")
    groups = same_listings.duplicate_groups(clean).collect()
    assert sorted(tuple(r) for r in groups) == [("a?x", "a?x", 3), ("a?y", "a?x", 3), ("b", "a?x", 3), ("c", "c", 1)]
    assert calls.value == 4


def test_a_retried_load_neither_cleans_nor_builds_again(spark, scratch, monkeypatch):
    rows = [(i, "T", "100000", "Appartements dans Fes, A", "50 m²", "2", None, f"u{i % 30}") for i in range(40)]
    raw = spark.createDataFrame(rows, "row_id long, title string, price string, location string, surface string, rooms string, baths string, link string")
    cleaned, calls = _counted(spark, attempts.clean_listings(raw, carry=("row_id",)), "title")
    monkeypatch.setattr(attempts, "clean_listings", lambda *_, **__: cleaned)
    loaded = []

    def load(tables, layout):
        loaded.append(tables["fact_listing"].inputFiles())
        if len(loaded) < 6:
            raise OSError("made up")
        warehouse.load_warehouse(tables, layout)

    layout = warehouse.WarehouseLayout(f"{scratch}/tables", "r_clean", "r_bi", "r_ml")
    steps = attempts.warehouse_steps(raw, f"{scratch}/handoff", layout, load)
    with pytest.raises(OSError):
        attempts.run_steps(spark, steps, f"{scratch}/log")
    assert calls.value == 30
    log = attempts.run_steps(spark, steps, f"{scratch}/log")
    assert [r["rows_out"] for r in log.orderBy("attempt_no").collect()] == [30, None, None, None, None, None, 30]
    # The second call comes after the first one's tables are deleted, so it builds its own.
    assert loaded[0] == loaded[1] == loaded[2] != loaded[3] == loaded[4] == loaded[5]


def test_chosen_rows_join_on_their_key_without_another_shuffle(spark):
    rows = spark.createDataFrame([(1, None, "a", 2), (2, "x", "b", 1), (2, "x", "b", 1), (3, "x", "c", 5)], "row_id long, link string, title string, seen_at int")
    assert sorted(map(tuple, first_per_key(rows).collect())) == [(1, None, "a", 2), (2, "x", "b", 1)]
    assert list(map(tuple, latest_per_key(rows).collect())) == [(3, "x", "c", 5)]
    keys = spark.createDataFrame([("x", 7)], "link string, key int")
    joined = latest_per_key(rows).hint("merge").join(keys, "link")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
    assert tuple(joined.first()) == ("x", 3, "c", 5, 7)
