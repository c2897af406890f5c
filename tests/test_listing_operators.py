"""Grouping, history, outliers and the price model against plain Python on made-up listings."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from immolake import jobs
from immolake.operators import history, price_model, same_listings
from immolake.operators.validate import validate_completeness

CLEAN = "source_url string, title string, city string, district string, price_mad double, area_m2 double"


def _groups(rows):
    """Groups by merging every pair that is the same, until nothing changes."""
    page = lambda url: url.replace("#", "?").split("?")[0]
    same = lambda a, b: page(a[0]) == page(b[0]) or (a[1] == b[1] != "Annonce sans titre" and a[1:] == b[1:])
    group = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if same(a, b) and group[b[0]] < group[a[0]]:
                    group[a[0]], changed = group[b[0]], True
    sizes = list(group.values())
    return sorted((url, g, sizes.count(g)) for url, g in group.items())


def test_groups_against_all_pairs(spark):
    rng = random.Random(5)
    urls = {f"u{rng.randrange(40)}{rng.choice(['', '?a', '?b', '#c', '?a#d'])}" for _ in range(70)}
    rows = [(u, rng.choice(["Annonce sans titre", "t1", "t2"]), "Rabat", rng.choice("de"), float(rng.randrange(12)), 50.0) for u in sorted(urls)]
    found = same_listings.duplicate_groups(spark.createDataFrame(rows, CLEAN)).collect()
    assert sorted(map(tuple, found)) == _groups(rows)
    assert same_listings.duplicate_groups(spark.createDataFrame([], CLEAN)).collect() == []


def test_long_chains_and_large_groups_of_listings(spark):
    # Listing i shares its page with one neighbour and its fields with the other.
    chain = spark.range(300).selectExpr(
        "concat('chain', lpad((id + 1) div 2, 4, '0'), '?', id) source_url", "concat('t', id div 2) title", "'Fes' city", "'d' district",
        "1D price_mad", "1D area_m2")
    large = spark.range(100_000).selectExpr(
        "concat('large', lpad(id, 6, '0')) source_url", "'alike' title", "'Fes' city", "'d' district", "1D price_mad", "1D area_m2")
    found = same_listings.duplicate_groups(chain.union(large)).groupBy("group_url", "group_size").count().collect()
    assert sorted(map(tuple, found)) == [("chain0000?0", 300, 300), ("large000000", 100_000, 100_000)]


def _history(rows):
    links = {}
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        versions = links.setdefault(row[2], [])
        before = versions[-1][0] if versions else (None,) * 4
        state = tuple(old if new is None else new for old, new in zip(before, row[3:]))
        if not versions or state != before:
            versions.append([state, row[1], 0])
        versions[-1][2] += 1
    return sorted((link, n + 1, *v[0], v[1], versions[n + 1][1] if n + 1 < len(versions) else None, v[2])
                  for link, versions in links.items() if link is not None for n, v in enumerate(versions))


@pytest.mark.parametrize("few", [0, 200, history.FEW_ROWS])
def test_versions_against_a_plain_loop(spark, few):
    rng = random.Random(2)
    start = dt.datetime(2024, 3, 9, 22, 30)
    some = lambda *values: rng.choice([None, *values])
    rows = [(i, start + dt.timedelta(minutes=20 * rng.randrange(200)), some("a", "b", "hot", "hot", "hot"),
             some(1.0, 2.0), some(50.0), some(2), some(1, 1, 3)) for i in range(600)]
    text = lambda v: None if v is None else str(v)
    raw = spark.createDataFrame([(*r[:3], *map(text, r[3:])) for r in rows],
                                "row_id bigint, seen_at timestamp_ntz, link string, price string, surface string, rooms string, baths string")
    found = history.version_history(raw, few)
    assert sorted(map(tuple, found.collect())) == _history(rows)


def test_versions_of_links_with_few_rows_take_one_shuffle(spark):
    time = dt.datetime(2024, 3, 9)
    rows = [(1, None, "a", "5", None, None, None), (2, time, "a", None, "50", None, None), (2, time, "a", None, "50", None, None), (3, time, None, "7", None, None, None)]
    raw = spark.createDataFrame(rows, "row_id bigint, seen_at timestamp_ntz, link string, price string, surface string, rooms string, baths string")
    found = history.version_history(raw)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    expected = [("a", 1, 5.0, 50.0, None, None, time, None, 2)]
    assert list(map(tuple, found.collect())) == list(map(tuple, history.version_history(raw, few=0).collect())) == expected


def _limits(values):
    values = sorted(values)

    def quartile(p):
        at = p * (len(values) - 1)
        low = int(at)
        return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    q1, q3 = quartile(Fraction(1, 4)), quartile(Fraction(3, 4))
    return q1 - Fraction(3, 2) * (q3 - q1), q3 + Fraction(3, 2) * (q3 - q1)


def test_price_estimates(spark, data_root):
    rows = jobs.listing_price_model(spark, f"{data_root}/sf0.1").toPandas()
    keyed = jobs.ml_feature_table(spark, f"{data_root}/sf0.1").where("listing_sk % 5 != 0").selectExpr("cast(price_mad as double) p").toPandas()
    price = rows["price_mad"].astype(float)
    error = (rows["estimated_price"] - price).abs().median()
    assert len(rows) > 500 and rows["estimated_price"].notna().all()
    assert error <= 0.8 * (keyed["p"].median() - price).abs().median()


def test_stored_price_model_takes_missing_and_unseen_values(spark, scratch):
    kind = "listing_sk bigint, city string, district string, price_mad decimal(14,2), area_m2 decimal(10,2), bedrooms int, bathrooms int, price_per_m2 decimal(14,2)"
    rows = [(i, "Fes", "d", Decimal(1000 * (50 + i)), Decimal(50 + i), 2, 1, Decimal(1000)) for i in range(40)]
    price_model.train(spark.createDataFrame(rows, kind)).write().save(f"{scratch}/model")
    model = PipelineModel.load(f"{scratch}/model")
    odd = [(1, None, None, None, None, None, None, None), (2, "Nowhere", "x", Decimal(5), Decimal(60), 900, None, None), rows[5]]
    found = price_model.estimate(model, spark.createDataFrame(odd, kind)).toPandas()["estimated_price"]
    assert found.notna().all() and (found < float("inf")).all()
    dearer = [(*rows[5][:3], Decimal(1), *rows[5][4:7], Decimal(9))]
    assert price_model.estimate(model, spark.createDataFrame(dearer, kind)).first()["estimated_price"] == pytest.approx(found[2])


def test_completeness_counts(spark):
    tables = {"full": spark.createDataFrame([(1, ""), (2, None)], "a int, b string"), "empty": spark.createDataFrame([], "a int")}
    found = sorted(tuple(r) for r in validate_completeness(tables).collect())
    assert found == [("empty", "a", 0, 0, True), ("full", "a", 2, 2, True), ("full", "b", 2, 1, False)]


def test_age_and_field_gaps_jobs(spark, sf001):
    ages = jobs.estimated_age(spark, sf001)
    wrong = ages.where("not (estimated_age <=> 2024 - construction_year)").count()
    assert wrong == 0 and ages.where("estimated_age is null").count() > 0
    gaps = {r["crawl_id"]: r for r in jobs.card_field_gaps_by_crawl(spark, sf001).collect()}
    pages = jobs.read_table(spark, sf001, "listing_pages")
    whole = pages.where(F.rtrim("html").endswith("</html>")).select("page_id", "crawl_id")
    cards = jobs.X.extract_listings(pages).join(whole, "page_id").toPandas()
    assert set(gaps) == {r["crawl_id"] for r in pages.select("crawl_id").distinct().collect()}
    for crawl, own in cards.groupby("crawl_id"):
        assert gaps[crawl]["cards"] == len(own) and gaps[crawl]["no_price"] == own["price"].isna().sum()
        assert gaps[crawl]["no_title"] == own["title"].isna().sum()
