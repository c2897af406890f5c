"""Dated versions of each listing's price and size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.functions import text as T

STATE = ("price_mad", "area_m2", "bedrooms", "bathrooms")


#: Rows are counted by so many groups of links, which keeps the counts few at any table size.
LINK_GROUPS = 10_000

#: Groups of up to so many rows are never crowded.
FEW_ROWS = 10_000

#: The hour of rows without a time, before all others.
_NO_HOUR = -(2 ** 31)


def version_history(raw: DataFrame, few: int = FEW_ROWS) -> DataFrame:
    """One row per version of each link: its values, when they held, and how often it was seen.

    A row's state is the latest known value of each field up to then; a version is a stretch of
    rows with one state. Most links have few rows and are put in order whole, in one shuffle. One
    link can hold a large part of all rows; groups of links that hold far more than others are
    put in order hour by hour.
    """
    group = F.pmod(F.xxhash64("link"), F.lit(LINK_GROUPS))
    rows = raw.where("link is not null").select(
        "link", "seen_at", "row_id", T.parse_number(F.col("price")).alias("price_mad"),
        T.parse_number(F.col("surface")).alias("area_m2"), T.parse_integer(F.col("rooms")).alias("bedrooms"),
        T.parse_integer(F.col("baths")).alias("bathrooms"))
    sizes = dict(map(tuple, rows.groupBy(group).count().collect()))
    limit = max(few, 2 * sum(sizes.values()) / LINK_GROUPS)
    crowded = [number for number, size in sizes.items() if size > limit]
    if not crowded:
        return _whole_links(rows)
    return _whole_links(rows.where(~group.isin(crowded))).union(_hour_by_hour(rows.where(group.isin(crowded))))


def _whole_links(rows: DataFrame) -> DataFrame:
    """The versions of links whose rows each fit into one task."""
    link = Window.partitionBy("link")
    in_order = link.orderBy("seen_at", "row_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Rows without a time come first: their values count, but they are no sightings.
    known = rows.select("link", "seen_at", "row_id", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in STATE]).where("seen_at is not null")
    state, number = F.struct(*STATE), F.row_number().over(in_order)
    marked = known.select("*", number.alias("n"), F.count("*").over(link).alias("rows"),
                          ((number == 1) | ~state.eqNullSafe(F.lag(state).over(in_order))).alias("starts"))
    return marked.where("starts").select(
        "link", number.alias("version_no"), *STATE, F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_order).alias("valid_to"),
        (F.coalesce(F.lead("n").over(in_order), F.col("rows") + 1) - F.col("n")).alias("sightings"))


def _hour_by_hour(rows: DataFrame) -> DataFrame:
    """The versions of links that can have too many rows for one task.

    A short summary of each hour (last known values, versions begun, when the first began) carries
    state and numbering from hour to hour.
    """
    hour = F.datediff(F.to_date("seen_at"), F.lit("1970-01-01")) * 24 + F.hour("seen_at")
    # Never null, so that the joins below add no filter to one side only and both read the same shuffle.
    rows = rows.withColumn("hour", F.coalesce(hour, F.lit(_NO_HOUR)))
    slices = ["link", "hour"]
    in_order = Window.partitionBy(*slices).orderBy("seen_at", "row_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    known = rows.select(*slices, "seen_at", "row_id", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in STATE])

    earlier = Window.partitionBy("link").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("link").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    ends = known.groupBy(*slices).agg(F.max_by(F.struct(*STATE), F.struct("seen_at", "row_id")).alias("end"))
    hour_before = F.lag("hour", 1, _NO_HOUR).over(Window.partitionBy("link").orderBy("hour"))
    carried = ends.select(*slices, (hour_before == _NO_HOUR).alias("first_hour"),
                          *[F.last(f"end.{c}", ignorenulls=True).over(earlier).alias(f"_{c}") for c in STATE])
    full = known.join(carried, slices).where("seen_at is not null").select(
        *slices, "seen_at", "row_id", "first_hour", F.struct(*[F.coalesce(c, f"_{c}").alias(c) for c in STATE]).alias("state"),
        F.struct(*[F.col(f"_{c}").alias(c) for c in STATE]).alias("before"))
    first_row = F.row_number().over(in_order) == 1
    changed = ~F.col("state").eqNullSafe(F.when(first_row, F.col("before")).otherwise(F.lag("state").over(in_order)))
    marked = full.select(*slices, "seen_at", "row_id", "state", ((first_row & F.col("first_hour")) | changed).alias("starts"))

    begun = marked.groupBy(*slices).agg(F.count_if("starts").alias("n"))
    numbered = (marked.join(begun.select(*slices, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), slices)
                .withColumn("version_no", (F.col("before") + F.count_if("starts").over(so_far)).cast("int")))
    versions = numbered.groupBy("link", "version_no").agg(
        F.any_value("state").alias("state"), F.min("seen_at").alias("valid_from"), F.min("hour").alias("hour"),
        F.count("*").alias("sightings"))
    # The next version begins in the same hour or in the next hour that begins one.
    next_hour = versions.groupBy(*slices).agg(F.min("valid_from").alias("first")).select(
        *slices, F.first("first").over(later).alias("next_first"))
    following = F.lead("valid_from").over(Window.partitionBy(*slices).orderBy("version_no"))
    return versions.join(next_hour, slices).select(
        "link", "version_no", "state.*", "valid_from", F.coalesce(following, "next_first").alias("valid_to"), "sightings")
