"""Analytics over raw listing rows and the crawl log.

Per-link statistics use partial (map-side) aggregation, so a sponsored link that
holds a large share of all rows costs one small record per input partition
instead of landing in one task. Ordered per-link work (price changes) is split by
day, so no single task has to sort all rows of a hot link.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions import text as T
from immolake.functions.text import UNKNOWN_DISTRICT
from immolake.session import cut_lineage


def normalized_status(c):
    """Crawl status stripped of whitespace and lowercased."""
    return F.lower(T.strip_ws(c))


def listing_sightings(raw: DataFrame) -> DataFrame:
    """Per non-null link: rows, distinct crawls, first and last sighting."""
    return raw.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def listing_price_changes(raw: DataFrame) -> DataFrame:
    """Each sighting whose parsed price differs from the previous priced sighting of its link.

    Rows are ordered by (seen_at, row_id) within a link. The ordering window is
    partitioned by (link, day); the first row of each day takes its predecessor
    from the last priced row of the link's previous day, found on a small
    per-(link, day) summary.
    """
    priced = (
        raw.where(F.col("link").isNotNull())
        .select("link", "row_id", "seen_at", T.parse_number(F.col("price")).alias("price"))
        .where(F.col("price").isNotNull())
        .withColumn("day", F.to_date("seen_at"))
    )
    in_day = Window.partitionBy("link", "day").orderBy("seen_at", "row_id")
    rows = priced.withColumn("prev_in_day", F.lag("price").over(in_day))
    last_of_day = priced.groupBy("link", "day").agg(
        F.max_by("price", F.struct("seen_at", "row_id")).alias("day_last_price"))
    by_day = Window.partitionBy("link").orderBy("day")
    carried = last_of_day.select(
        "link", "day", F.lag("day_last_price").over(by_day).alias("prev_day_price"))
    joined = rows.join(carried, on=["link", "day"], how="left")
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_price"))
    return joined.where(prev.isNotNull() & (prev != F.col("price"))).select(
        "link", "row_id", "seen_at", prev.alias("old_price"), F.col("price").alias("new_price"))


def daily_new_listings(raw: DataFrame) -> DataFrame:
    """Per calendar day: rows seen and links seen for the first time."""
    per_day = raw.groupBy(F.to_date("seen_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sightings"))
    first = (
        raw.where(F.col("link").isNotNull()).groupBy("link")
        .agg(F.min("seen_at").alias("first_seen"))
        .groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("new_links"))
    )
    return per_day.join(first, on="day", how="left").select(
        "day", "sightings", F.coalesce(F.col("new_links"), F.lit(0)).cast("bigint").alias("new_links"))


def latest_finished_crawl_start(crawls: DataFrame):
    """Scalar column: start of the latest finished crawl (ties to the greatest crawl_id)."""
    finished = crawls.where(normalized_status(F.col("status")) == "finished")
    return finished.select(
        F.max(F.struct("started_at", "crawl_id")).getField("started_at")).scalar()


def stale_listings(raw: DataFrame, crawls: DataFrame) -> DataFrame:
    """Links whose last sighting is before the latest finished crawl started."""
    last = raw.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.max(F.struct("seen_at", "row_id", "crawl_id")).alias("_m"))
    return last.select(
        "link",
        F.col("_m.seen_at").alias("last_seen"),
        F.col("_m.crawl_id").alias("last_crawl_id"),
    ).where(F.col("last_seen") < latest_finished_crawl_start(crawls))


def top_repeated_links(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most repeated links with their share of all raw rows."""
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.count(F.lit(1)).alias("sightings"))
    top = counts.orderBy(F.col("sightings").desc(), F.col("link").asc()).limit(k)
    rank = Window.orderBy(F.col("sightings").desc(), F.col("link").asc())
    return top.select(
        F.row_number().over(rank).cast("int").alias("rank_no"),
        "link",
        "sightings",
        (F.col("sightings") / total).cast("double").alias("share"),
    )


def approx_distinct_links_per_crawl(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct links per crawl."""
    return raw.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("link", rsd).cast("bigint").alias("approx_links"),
    )


def approx_quantiles_by_city(keyed: DataFrame, value: str = "price_per_m2",
                             accuracy: int = 10000) -> DataFrame:
    """Per city: count and approximate quartiles of the non-null ``value``."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.5, 0.75], accuracy)
    return keyed.where(F.col(value).isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "city", "n",
        F.get("_q", 0).alias("p25"), F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p75"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count, drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _frequent_summary(k: int):
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            batch = pdf["link"].dropna().value_counts()
            summary = _misra_gries(summary.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"link": summary.index.astype(object), "cnt": summary.values.astype("int64"),
                            "part_rows": 0})
        total = pd.DataFrame({"link": [None], "cnt": [0], "part_rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return summarize


def approx_frequent_links(raw: DataFrame, report_share: float = 0.01,
                          never_below: float = 0.005) -> DataFrame:
    """Heavy-hitter links by mergeable Misra-Gries summaries, one pass over the rows.

    Each partition keeps at most k counters (k from the allowed error), so memory is
    bounded; the summaries are summed per link. A counter under-counts by at most
    N/(k+1), so reporting counters above the midpoint of the two thresholds reports
    every link at or above ``report_share`` and none below ``never_below``.
    """
    err = (report_share - never_below) / 2
    k = int(math.ceil(1 / err))
    summaries = raw.select("link").mapInPandas(
        _frequent_summary(k), "link string, cnt long, part_rows long")
    merged = summaries.groupBy("link").agg(F.sum("cnt").alias("cnt"), F.sum("part_rows").alias("rows"))
    total = Window.partitionBy()
    with_n = merged.withColumn("n", F.sum("rows").over(total))
    threshold = (report_share + never_below) / 2 - err / 2
    return with_n.where(F.col("link").isNotNull() & (F.col("cnt") >= F.col("n") * threshold)).select(
        "link", F.col("cnt").cast("bigint").alias("est_sightings"))


def price_per_m2_by_city(keyed: DataFrame) -> DataFrame:
    """Per city: listings and mean/min/max price per m2 over the non-null values."""
    return keyed.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price_per_m2").cast("double")).alias("avg_price_per_m2"),
        F.min("price_per_m2").alias("min_price_per_m2"),
        F.max("price_per_m2").alias("max_price_per_m2"),
    )


def price_rollup_city_district(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Listings, mean and total price rolled up district -> city -> market."""
    j = fact.join(locations, on="location_key", how="inner")
    return j.rollup("city", "district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price_mad").cast("double")).alias("avg_price_mad"),
        F.sum("price_mad").cast("decimal(24,2)").alias("total_price_mad"),
    )


def district_price_ranking(keyed: DataFrame) -> DataFrame:
    """Districts of each city ranked by mean price per m2, highest first, dense ranks."""
    per = keyed.where(F.col("price_per_m2").isNotNull()).groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price_per_m2").cast("double")).alias("avg_price_per_m2"),
    )
    w = Window.partitionBy("city").orderBy(F.col("avg_price_per_m2").desc())
    return per.withColumn("rank_no", F.dense_rank().over(w).cast("int"))


def listings_by_city_month(clean_seen: DataFrame) -> DataFrame:
    """Clean listings by city and the month of the kept raw row's sighting."""
    return clean_seen.groupBy(
        "city", F.year("seen_at").cast("int").alias("year"), F.month("seen_at").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price_per_m2").alias("avg_price_per_m2"),
    )


def parse_failure_profile(raw: DataFrame) -> DataFrame:
    """Per raw text field: present texts, texts that do not parse, distinct such texts."""
    fields = [
        ("price", T.parse_number), ("surface", T.parse_number),
        ("rooms", T.parse_integer), ("baths", T.parse_integer),
    ]
    exploded = raw.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("text"),
                 (F.col(name).isNotNull() & fn(F.col(name)).isNull()).alias("unparsed"))
        for name, fn in fields
    ])).alias("f")).select("f.*")
    return exploded.groupBy("field").agg(
        F.count("text").alias("present"),
        F.count_if("unparsed").cast("bigint").alias("unparsed"),
        F.count_distinct(F.when(F.col("unparsed"), F.col("text"))).alias("distinct_unparsed"),
    )


def city_imputation_audit(clean_sources: DataFrame) -> DataFrame:
    """Clean listings counted by where city and district came from."""
    city_source = F.when(F.col("loc_city").isNotNull(), "location").otherwise("title")
    district_source = (
        F.when(F.col("loc_district") != UNKNOWN_DISTRICT, "location")
        .when(F.col("district") != UNKNOWN_DISTRICT, "title")
        .otherwise("default")
    )
    return clean_sources.groupBy(
        city_source.alias("city_source"), district_source.alias("district_source")
    ).agg(F.count(F.lit(1)).alias("listings"))


def crawl_coverage(crawls: DataFrame, raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Per crawl run: normalized status, raw rows, distinct links, pages, first/last seen."""
    per_raw = raw.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("link").alias("distinct_links"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    per_pages = pages.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("pages"))
    j = crawls.join(per_raw, on="crawl_id", how="left").join(per_pages, on="crawl_id", how="left")
    return j.select(
        "crawl_id",
        normalized_status(F.col("status")).alias("status"),
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.col("distinct_links"), F.lit(0)).cast("bigint").alias("distinct_links"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        "first_seen",
        "last_seen",
    )


def _double(state: DataFrame, rounds: int) -> DataFrame:
    """Pointer doubling: after r rounds each node points 2^r steps ahead.

    Each round joins the state with itself, so the state is checkpointed first to
    keep the plan from doubling in size every round.

    state columns: node, nxt (absorbing nodes point to themselves), steps (edges
    actually followed), low (smallest node visited, start included).
    """
    for _ in range(rounds):
        state = cut_lineage(state)
        ahead = state.select(
            F.col("node").alias("_n"), F.col("nxt").alias("_nxt"),
            F.col("steps").alias("_steps"), F.col("low").alias("_low"))
        state = state.join(ahead, F.col("nxt") == F.col("_n"), "inner").select(
            "node",
            F.col("_nxt").alias("nxt"),
            (F.col("steps") + F.col("_steps")).alias("steps"),
            F.least("low", "_low").alias("low"),
        )
    return state


def resumed_crawl_chains(crawls: DataFrame) -> DataFrame:
    """Root crawl and depth of every crawl's restart chain (resumed_from edges).

    A chain ends at a crawl whose resumed_from is null or unknown. In a loop, the
    root is the loop's smallest crawl_id. Computed by pointer doubling: O(log n)
    self-joins of the crawl table, no per-crawl walks.
    """
    ids = crawls.select(F.col("crawl_id").alias("_target"))
    edges = crawls.select("crawl_id", "resumed_from").join(
        ids, F.col("resumed_from") == F.col("_target"), "left")
    follows = F.col("_target").isNotNull()
    base = edges.select(
        F.col("crawl_id").alias("node"),
        F.when(follows, F.col("_target")).otherwise(F.col("crawl_id")).alias("nxt"),
        F.when(follows, 1).otherwise(0).cast("int").alias("steps"),
        F.col("crawl_id").alias("low"),
    )
    n = crawls.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    first = _double(base, rounds)
    # A looping path follows an edge at every step, so it has taken 2^rounds steps
    # and now stands on its loop; the loop's smallest node is the low mark of that
    # position. That smallest node becomes absorbing for the second pass.
    loop_low = first.select(F.col("node").alias("_c"), F.col("low").alias("_loop_low"))
    in_loop = F.col("steps") >= F.lit(2 ** rounds)
    loop_roots = (
        first.join(loop_low, F.col("nxt") == F.col("_c"), "inner")
        .where(in_loop & (F.col("node") == F.col("_loop_low")))
        .select(F.col("node").alias("_root"))
    )
    base2 = base.join(loop_roots, F.col("node") == F.col("_root"), "left").select(
        "node",
        F.when(F.col("_root").isNotNull(), F.col("node")).otherwise(F.col("nxt")).alias("nxt"),
        F.when(F.col("_root").isNotNull(), 0).otherwise(F.col("steps")).cast("int").alias("steps"),
        "low",
    )
    second = _double(base2, rounds)
    return second.select(
        F.col("node").alias("crawl_id"),
        F.col("nxt").alias("root_crawl_id"),
        F.col("steps").cast("int").alias("depth"),
    )
