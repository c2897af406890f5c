"""Listings that advertise the same apartment under different URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.functions.text import UNTITLED
from immolake.operators.components import connected_components
from immolake.session import cut_lineage

#: Listings that agree in all of these show the same apartment.
SAME_FIELDS = ("title", "city", "district", "price_mad", "area_m2")


def duplicate_groups(clean: DataFrame) -> DataFrame:
    """Rows (source_url, group_url, group_size): each listing's group and the least URL in it.

    Two listings are the same if their URLs are equal up to the query or fragment, or if they
    agree in ``SAME_FIELDS``; untitled listings match by URL alone. Sameness passes along chains.
    Each listing is linked to the least URL that shares its key, so a group of any size has one
    link per listing, never one per pair.
    """
    # Stored, because five steps read it and would each clean the listings again.
    listings = cut_lineage(clean.select("source_url", F.regexp_extract("source_url", "^[^?#]*", 0).alias("_page"), *SAME_FIELDS))
    links = (_links(listings, ["_page"])
             .union(_links(listings.where(F.col("title") != UNTITLED), list(SAME_FIELDS))))
    groups = connected_components(links).withColumnRenamed("node", "source_url")
    grouped = listings.select("source_url").join(groups, "source_url", "left").select(
        "source_url", F.coalesce("component", "source_url").alias("group_url"))
    sizes = grouped.groupBy("group_url").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_url").select("source_url", "group_url", "group_size")


def _links(listings: DataFrame, key: list[str]) -> DataFrame:
    """Each listing beside the least URL among those with the same key, where that is another one."""
    same = F.struct(*key).alias("_key")
    least = listings.groupBy(same).agg(F.min("source_url").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return listings.select(F.col("source_url").alias("a"), same).join(least, "_key").where("a != b").select("a", "b")
