"""Calendar tables: the gap-free time spine and the date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.dates import month_start

TIME_SPINE = "time_spine"
DIM_DATE = "dim_date"

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def time_spine(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Generate one `date_day` row per day from `first` to `last`, inclusive."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")
    )


def dim_date(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension from the time spine. Weeks are ISO weeks; Sunday is day 1."""
    day = F.col("date_day")
    return time_spine(spark, first, last).select(
        (F.year(day) * 10000 + F.month(day) * 100 + F.day(day)).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        F.day(day).alias("day_of_month"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        (day == month_start(day)).alias("is_month_start"),
        (day == F.last_day(day)).alias("is_month_end"),
        month_start(day).alias("month_start_date"),
        F.last_day(day).alias("month_end_date"),
    )
