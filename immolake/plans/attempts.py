"""Runs of several steps that are tried again after a failure and go on where they stopped."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.operators.clean import clean_listings
from immolake.plans.warehouse import WarehouseLayout, build_tables, load_warehouse
from immolake.session import read_or_empty, scratch_tables, stored
from immolake.sources import sinks

LOG = "attempt_no int, step string, attempt int, outcome string, rows_out bigint, ended_at timestamp_ntz"

#: A step's name and what it does; it returns how many rows it made. A third part, if there is
#: one, is called once the step's attempts are over.
Step = tuple[str, Callable[[], int]] | tuple[str, Callable[[], int], Callable[[], None]]


def run_steps(spark: SparkSession, steps: Sequence[Step], log_path: str, attempts: int = 3) -> DataFrame:
    """Run ``steps`` in order, each at most ``attempts`` times, and return the log of all attempts.

    Every attempt is appended to the log when it ends. A step with a success in the log is not
    run again, so a later call with the same log starts at the first unfinished step. If a step
    fails ``attempts`` times in one call, its last error is raised. Tables that an attempt stores
    stay for the step's next attempts and are deleted after the last one.
    """
    log = read_or_empty(spark, log_path, LOG).collect()  # a few rows for each call
    number = len(log)
    for name, action, *at_end in steps:
        own = [row for row in log if row["step"] == name]
        if any(row["outcome"] == "SUCCESS" for row in own):
            continue
        with scratch_tables(spark), ExitStack() as over:
            for call in at_end:
                over.callback(call)
            for attempt in range(len(own) + 1, len(own) + attempts + 1):
                error, rows = None, None
                try:
                    rows = action()
                except Exception as caught:
                    error = caught
                number += 1
                ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                entry = (number, name, attempt, "ERROR" if error else "SUCCESS", rows, ended)
                spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(log_path)
                if not error:
                    break
            else:
                raise error
    return spark.read.schema(LOG).parquet(log_path)


def warehouse_steps(raw: DataFrame, handoff: str, layout: WarehouseLayout,
                    load: Callable[[dict[str, DataFrame], WarehouseLayout], None] = load_warehouse) -> list[Step]:
    """The two steps from raw listings to a checked warehouse: write the clean hand-off, then load it.

    ``load`` checks the tables built from the hand-off and replaces the warehouse's. When it fails,
    the next attempt loads the same built tables.
    """
    spark = raw.sparkSession
    built: dict[str, DataFrame] = {}

    def clean() -> int:
        with scratch_tables(spark):
            # In file order, so that keys given from the hand-off follow the row ids. Sorting reads
            # its input twice, first to find the ranges, so the rows are cleaned and stored before.
            rows = stored(clean_listings(raw, carry=("row_id",)))
            sinks.write_clean_csv(rows.repartitionByRange("row_id").sortWithinPartitions("row_id"), handoff)
        return sinks.read_clean_csv(spark, handoff).count()

    def warehouse() -> int:
        if not built:
            built.update(handoff_tables(spark, handoff))
        load(built, layout)
        return spark.table(layout.table("fact_listing")).agg(F.count("*")).first()[0]

    return [("clean", clean), ("warehouse", warehouse, built.clear)]


def handoff_tables(spark: SparkSession, handoff: str) -> dict[str, DataFrame]:
    """The six warehouse tables, built from the hand-off that the first step wrote."""
    return build_tables(sinks.read_clean_csv(spark, handoff, with_order=True), ("file", "position"), strict=False)
