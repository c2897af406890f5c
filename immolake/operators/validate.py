"""Checks over the warehouse tables: counts, missing values, orphan facts, constraints.

Every check is an aggregation that returns a few rows, so it runs distributed and
only its small result reaches the driver. Dimension lookups are left joins on the
dimension key; Catalyst/AQE broadcast the dimension when it measures small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.functions.text import UNKNOWN_DISTRICT
from immolake.operators.star import CHARACTERISTICS

DIMENSION_KEYS = (
    ("dim_time", "time_key"),
    ("dim_location", "location_key"),
    ("dim_characteristics", "characteristics_key"),
)


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def validate_counts(clean: DataFrame, fact: DataFrame, ml: DataFrame) -> DataFrame:
    """One row: the three row counts and whether they agree."""
    tagged = (
        clean.select(F.lit(0).alias("_t"))
        .unionByName(fact.select(F.lit(1).alias("_t")))
        .unionByName(ml.select(F.lit(2).alias("_t")))
    )
    counts = tagged.agg(
        F.count_if(F.col("_t") == 0).cast("bigint").alias("clean_rows"),
        F.count_if(F.col("_t") == 1).cast("bigint").alias("fact_rows"),
        F.count_if(F.col("_t") == 2).cast("bigint").alias("ml_rows"),
    )
    return counts.withColumn(
        "passed", (F.col("clean_rows") == F.col("fact_rows")) & (F.col("fact_rows") == F.col("ml_rows"))
    )


def validate_quality(clean: DataFrame,
                     important: Sequence[str] = ("source_url", "price_mad", "city")) -> DataFrame:
    """One row: rows missing any important value (each row once) and a pass flag."""
    return clean.agg(F.count_if(_any_null(important)).cast("bigint").alias("missing")).withColumn(
        "passed", F.col("missing") == 0
    )


def validate_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, rows with a value, and whether these agree. One pass over each table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in df.columns])
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_total").alias("total"), F.inline(columns)))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select("table_name", "column_name", "total", "filled", (F.col("total") == F.col("filled")).alias("complete"))


def _with_dimension_flags(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    out = fact
    for name, key in DIMENSION_KEYS:
        present = dims[name].select(F.col(key), F.lit(True).alias(f"_has_{key}")).distinct()
        out = out.join(present, on=key, how="left")
    return out


def validate_relations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row: fact rows whose time, location or characteristics key has no dimension row."""
    flagged = _with_dimension_flags(fact, dims)
    broken = _any_null([f"_has_{key}" for _, key in DIMENSION_KEYS])
    return flagged.agg(F.count_if(broken).cast("bigint").alias("broken")).withColumn(
        "passed", F.col("broken") == 0
    )


def foreign_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per (fact row, dimension) whose non-null key has no dimension row."""
    parts = []
    for name, key in DIMENSION_KEYS:
        orphans = fact.where(F.col(key).isNotNull()).join(dims[name].select(key), on=key, how="left_anti")
        parts.append(orphans.select(
            F.lit(name).alias("dimension"),
            F.col("fact_listing_key").cast("bigint").alias("fact_listing_key"),
            F.col("source_url"),
            F.col(key).cast("bigint").alias("missing_key"),
        ))
    return reduce(DataFrame.unionByName, parts)


# Declared rules per warehouse table: primary key first, then NOT NULL and UNIQUE.
TABLE_RULES: dict[str, dict[str, list]] = {
    "cleaned_listings": {"pk": ["listing_sk"], "not_null": ["source_url"], "unique": [["source_url"]]},
    "dim_time": {"pk": ["time_key"], "not_null": ["full_date", "year", "quarter", "month", "day"],
                 "unique": []},
    "dim_location": {"pk": ["location_key"], "not_null": ["city", "district"],
                     "unique": [["city", "district"]]},
    "dim_characteristics": {"pk": ["characteristics_key"], "not_null": [],
                            "unique": [list(CHARACTERISTICS)]},
    "fact_listing": {"pk": ["fact_listing_key"],
                     "not_null": ["listing_sk", "source_url", "time_key", "location_key",
                                  "characteristics_key"],
                     "unique": [["listing_sk"], ["source_url"]]},
    "listings_features": {"pk": ["listing_sk"], "not_null": ["source_url"], "unique": [["source_url"]]},
}


def _rule_rows(table: str, df: DataFrame, rules: dict[str, list]) -> DataFrame:
    """Violation counts of one table's rules, computed in one pass for the not-null rules
    and one aggregation per unique rule."""
    not_null = list(rules["pk"]) + list(rules["not_null"])
    uniques = [list(rules["pk"])] + [list(u) for u in rules["unique"]]
    nn = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in not_null])
    nn_rows = nn.select(F.explode(F.array(*[
        F.struct(F.lit(f"{c} not null").alias("rule"), F.col(c).alias("violations")) for c in not_null
    ])).alias("r")).select("r.*")
    parts = [nn_rows]
    for cols in uniques:
        dup = (
            df.where(~_any_null(cols)).groupBy(*cols).count()
            .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations"))
            .select(F.lit(f"{', '.join(cols)} unique").alias("rule"), "violations")
        )
        parts.append(dup)
    rows = reduce(DataFrame.unionByName, parts)
    return rows.select(F.lit(table).alias("table_name"), "rule", "violations")


def constraint_violations(tables: dict[str, DataFrame],
                          rules: dict[str, dict[str, list]] | None = None) -> DataFrame:
    """Violations per (table_name, rule) over the six warehouse tables."""
    rules = TABLE_RULES if rules is None else rules
    return reduce(DataFrame.unionByName, [
        _rule_rows(name, tables[name], rules[name]) for name in rules if name in tables
    ])


def star_rejoin_check(keyed: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row: clean rows whose fact and dimension rows give back every clean value.

    Most listings share a date, and many a location, so joining them to the dimensions one by
    one could send nearly all to one task. Those with equal keys and values are counted first.
    """
    c = keyed.alias("c")
    f = fact.alias("f")
    t = dims["dim_time"].alias("t")
    lo = dims["dim_location"].alias("l")
    ch = dims["dim_characteristics"].alias("d")
    keys = ("time_key", "location_key", "characteristics_key")
    same_fact = [F.col("f.listing_sk").isNotNull(), *[F.col(f"f.{k}").eqNullSafe(F.col(f"c.{k}"))
                 for k in ("price_mad", "area_m2", "price_per_m2", "title", "source_url")]]
    alike = c.join(f, F.col("f.listing_sk") == F.col("c.listing_sk"), "left").groupBy(
        reduce(lambda a, b: a & b, same_fact).alias("same_fact"), *[F.col(f"f.{k}").alias(k) for k in keys],
        F.col("c.city").alias("city"), F.coalesce(F.col("c.district"), F.lit(UNKNOWN_DISTRICT)).alias("district"),
        F.to_date(F.col("c.extracted_at")).alias("full_date"), *[F.col(f"c.{k}").alias(k) for k in CHARACTERISTICS],
    ).agg(F.count(F.lit(1)).alias("n")).alias("a")
    j = (
        alike.join(t, F.col("t.time_key") == F.col("a.time_key"), "left")
        .join(lo, F.col("l.location_key") == F.col("a.location_key"), "left")
        .join(ch, F.col("d.characteristics_key") == F.col("a.characteristics_key"), "left")
    )
    same = [
        F.col("a.same_fact"),
        F.col("l.city").eqNullSafe(F.col("a.city")),
        F.col("l.district").eqNullSafe(F.col("a.district")),
        *[F.col(f"d.{k}").eqNullSafe(F.col(f"a.{k}")) for k in CHARACTERISTICS],
        F.col("t.full_date").eqNullSafe(F.col("a.full_date")),
    ]
    ok = reduce(lambda a, b: a & b, same)
    return j.agg(
        F.coalesce(F.sum("a.n"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("a.n"))), F.lit(0)).cast("bigint").alias("matched"),
    ).withColumn("passed", F.col("matched") == F.col("clean_rows"))
