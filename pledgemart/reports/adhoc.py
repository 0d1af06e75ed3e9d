"""Entry point for ad hoc SQL queries over the raw tables, staging views and mart."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pledgemart.models.calendar import DIM_DATE, TIME_SPINE, dim_date, time_spine
from pledgemart.models.mart import MART_NAME, load_mart
from pledgemart.models.staging import STAGING_VIEWS
from pledgemart.periods import AS_OF
from pledgemart.sources.local import create_local_df
from pledgemart.sources.raw import read_raw
from pledgemart.sources.schemas import TABLES_BY_NAME

_STAGING = {view.name: view for view in STAGING_VIEWS}
_CALENDARS = {TIME_SPINE: time_spine, DIM_DATE: dim_date}

# Relation aliases commonly used in analyst queries.
_ALIASES = {"transactions": "payment_transactions", f"fct_{MART_NAME}": MART_NAME}

RELATIONS = (*TABLES_BY_NAME, *_STAGING, *_CALENDARS, MART_NAME, *_ALIASES)

# Compares revenue by time to first pledge, joining a raw table, a staging view and the mart.
EXAMPLE_QUESTION = """
WITH earned AS (
    SELECT creator_id, sum(gross_revenue_usd) AS revenue_usd
    FROM creator_monthly_performance
    GROUP BY creator_id
), offered AS (
    SELECT creator_id, count(*) AS tier_count FROM tiers GROUP BY creator_id
)
SELECT
    category,
    days_to_first_pledge <= 90 AS fast_start,
    count(*) AS creator_count,
    coalesce(sum(tier_count), 0) AS tier_count,
    CAST(sum(revenue_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM stg_creators
JOIN earned USING (creator_id)
LEFT JOIN offered USING (creator_id)
GROUP BY ALL
"""


def open_relation(
    spark: SparkSession, data_dir: str, name: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load one of `RELATIONS` by name."""
    name = _ALIASES.get(name, name)
    if name in TABLES_BY_NAME:
        return read_raw(spark, data_dir, TABLES_BY_NAME[name])
    if name in _STAGING:
        return _STAGING[name].apply(
            read_raw(spark, data_dir, _STAGING[name].source), as_of
        )
    if name in _CALENDARS:
        return _CALENDARS[name](spark)
    if name == MART_NAME:
        return load_mart(spark, data_dir)
    raise ValueError(
        f"Unknown table or model {name!r}; choose from {', '.join(RELATIONS)}"
    )


def preview(
    spark: SparkSession,
    data_dir: str,
    name: str,
    rows: int = 10,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return up to `rows` rows of a table or model, in no particular order."""
    return open_relation(spark, data_dir, name, as_of).limit(rows)


def describe(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the name, type, comment and other metadata of each column in a table or model."""
    rows = []
    for field in open_relation(spark, data_dir, name).schema:
        metadata = dict(sorted(field.metadata.items()))
        comment = metadata.pop("comment", "")
        details = ", ".join(f"{key}={value}" for key, value in metadata.items())
        rows.append((field.name, field.dataType.simpleString(), comment, details))
    return create_local_df(spark, rows, "column_name", "type", "comment", "metadata")


def adhoc_analysis(
    spark: SparkSession,
    data_dir: str,
    sql: str = EXAMPLE_QUESTION,
    parameters: Mapping[str, Any] | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run an ad hoc Spark SQL query over the raw tables, staging views, calendars and mart.

    Use `:name` for named parameters. Only the `RELATIONS` whose names appear in the query text
    are loaded and registered as temporary views.
    """
    for name in set(re.findall(r"\w+", sql.lower())).intersection(RELATIONS):
        open_relation(spark, data_dir, name, as_of).createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))
