"""Analytics checked against brute force on small invented rows, and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from immolake.operators import analytics as A
from immolake.operators.keys import dense_keys


def test_resumed_chains_with_loop_and_unknown_parent(spark):
    # Made-up crawl log: 1 <- 2 <- 3, 4 resumes an unknown crawl, 5 <- 6 <- 7 <- 5 loop, 8 <- 7.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 7), (6, 5), (7, 6), (8, 7)]
    crawls = spark.createDataFrame(
        [(c, dt.datetime(2024, 1, c), None, "u", 10, 1, "finished", r) for c, r in rows],
        "crawl_id long, started_at timestamp_ntz, finished_at timestamp_ntz, start_url string, "
        "max_pages int, pages_fetched int, status string, resumed_from long")
    got = {r.crawl_id: (r.root_crawl_id, r.depth) for r in A.resumed_crawl_chains(crawls).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (5, 0), 6: (5, 1), 7: (5, 2), 8: (5, 3)}


def test_approximations_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_listings.parquet")
    exact = {r.crawl_id: r.n for r in raw.groupBy("crawl_id").agg(F.count_distinct("link").alias("n")).collect()}
    for r in A.approx_distinct_links_per_crawl(raw).collect():
        n = exact[r.crawl_id]
        assert abs(r.approx_links - n) <= (1 if n < 20 else 0.05 * n)
    total = raw.count()
    counts = {r.link: r["count"] for r in raw.where("link is not null").groupBy("link").count().collect()}
    reported = {r.link: r.est_sightings for r in A.approx_frequent_links(raw).collect()}
    for link, f in counts.items():
        if f >= 0.01 * total:
            assert link in reported
        if f < 0.005 * total:
            assert link not in reported
    for link, est in reported.items():
        assert abs(est - counts[link]) <= 0.005 * total


def test_dense_keys_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("row_id"))
    for parts in (1, 3, 8):
        keyed = dense_keys(df.repartition(parts), ["row_id"], "k").orderBy("row_id").collect()
        assert [r.k for r in keyed] == list(range(1, 5001))
    names = spark.createDataFrame([("b", None), ("a", "x"), ("a", None), (None, "z")], "c string, d string")
    keyed = dense_keys(names, ["c", "d"], "k").orderBy("k").collect()
    assert [(r.c, r.d) for r in keyed] == [(None, "z"), ("a", None), ("a", "x"), ("b", None)]


def _odd_rows():
    # Made-up raw rows: repeated links, a late row with a lower row_id, null links.
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1, 61):
        link = None if i % 13 == 0 else f"https://x.test/appartements/{i % 9}"
        seen = t + dt.timedelta(minutes=37 * i) - (dt.timedelta(days=3) if i % 10 == 0 else dt.timedelta())
        loc = "Appartements dans Rabat, Agdal" if i % 4 else "Appartements dans"
        rows.append((i, 1 + i % 2, f"T{i}", f"{100 + i} 000 DH", loc, f"{20 + i} m²", "2 chambres", "1 sdb",
                     link, seen))
    return rows
