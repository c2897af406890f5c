"""No task gets nearly all rows, however alike they are. All rows are made up."""

import datetime as dt
import glob

from immolake.operators import star, validate
from immolake.operators.clean import RAW_FIELDS


def test_star_check_counts_like_listings_before_joining_dimensions(spark):
    ts = dt.datetime(2024, 1, 1)
    keyed = spark.createDataFrame(
        [(n, f"u{n}", "T", "Rabat", "Agdal", 1, ts) for n in range(1, 7)],
        "listing_sk long, source_url string, title string, city string, district string, bedrooms int, extracted_at timestamp_ntz",
    ).selectExpr("*", *[f"cast(null as int) {c}" for c in star.CHARACTERISTICS[1:]],
                 "cast(1 as decimal(14,2)) price_mad", "cast(1 as decimal(10,2)) area_m2", "cast(1 as decimal(14,2)) price_per_m2")
    dims = {"dim_time": star.dim_time(keyed), "dim_location": star.dim_location(keyed), "dim_characteristics": star.dim_characteristics(keyed)}
    fact = star.fact_listing(keyed, dims["dim_location"], dims["dim_characteristics"])
    # One listing is missing from the fact, another has a different title there.
    fact = fact.where("listing_sk != 2").selectExpr("* except (title)", "if(listing_sk = 3, 'other', title) title")
    fact, dims = fact.localCheckpoint(), {name: df.localCheckpoint() for name, df in dims.items()}
    check = validate.star_rejoin_check(keyed.localCheckpoint(), fact, dims)
    assert tuple(check.first()) == (6, 4, False)
    above_counts = check._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1]
    assert above_counts.count("Join LeftOuter") == 3
