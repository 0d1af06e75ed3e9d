"""Source freshness checks for the raw tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.operators.joins import union_all
from pledgemart.periods import AS_OF
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import LOADED_AT, RAW_TABLES

MAX_AGE = timedelta(hours=24)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Report each raw table's latest load time, for use as a pre-build check.

    A table is stale if its latest load time is unknown or older than `max_age`. `unstamped_rows`
    counts rows with a null load timestamp, which the reported age does not cover.
    """
    last_loaded_at = F.max(LOADED_AT)
    aggregates = [
        last_loaded_at.alias("last_loaded_at"),
        F.timestamp_diff("SECOND", last_loaded_at, F.lit(as_of)).alias("age_seconds"),
        (last_loaded_at.isNull() | (last_loaded_at < as_of - max_age)).alias(
            "is_stale"
        ),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(LOADED_AT)).alias("unstamped_rows"),
    ]
    return union_all(
        read_raw(spark, data_dir, table).select(
            F.lit(table.name).alias("table_name"), *aggregates
        )
        for table in RAW_TABLES
    )


def all_fresh(freshness: DataFrame) -> bool:
    """Return whether every table in the output of `source_freshness` is fresh."""
    return freshness.filter("is_stale").isEmpty()
