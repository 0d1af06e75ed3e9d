"""Monthly history as map columns, so each key is joined once instead of once per month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemart.functions.columns import alias_columns


def build_month_maps(
    df: DataFrame, keys: Sequence[str], month: Column, **aggs: Column
) -> DataFrame:
    """Return one row per key, with each aggregate as a map from month number to monthly value.

    Rows are aggregated by month first, so even a hot key has at most one map entry per month.
    """
    monthly = df.groupBy(*keys, month.alias("month")).agg(*alias_columns(aggs))
    maps = {
        name: F.map_from_entries(F.collect_list(F.struct("month", name)))
        for name in aggs
    }
    return monthly.groupBy(*keys).agg(*alias_columns(maps))


def get_month_value(month_map: str, month: Column) -> Column:
    """Look up a month's value in a month map, defaulting to 0."""
    return F.zeroifnull(F.try_element_at(month_map, month))
