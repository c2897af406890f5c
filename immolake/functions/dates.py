"""Date expressions for the time dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The batch time used when none is given: every cleaned row of a run carries it.
DEFAULT_RUN_TS = dt.datetime(2024, 3, 15, 10, 30, 0)


def run_ts_literal(run_ts: dt.datetime | None = None) -> Column:
    """A ``timestamp_ntz`` literal for the run time, resolved once per run."""
    value = DEFAULT_RUN_TS if run_ts is None else run_ts
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(ts: Column) -> Column:
    """The date of a timestamp as the integer yyyymmdd."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(ts: Column) -> list[Column]:
    """time_key, full_date, year, quarter, month and day of a timestamp."""
    d = F.to_date(ts)
    return [
        date_key(ts).alias("time_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def estimated_age(construction_year: Column, ts: Column) -> Column:
    """Years from construction to the year of ``ts``; null without a year, negative for a later one."""
    return (F.year(ts) - construction_year).cast("int")
