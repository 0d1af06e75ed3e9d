"""Top-N selection and row numbering without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgemart.functions.columns import ColumnOrName
from pledgemart.operators.joins import join_null_safe
from pledgemart.sources.scratch import materialize

Order = Sequence[ColumnOrName]


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark pushes a limit on `row_number` down to each task before the shuffle, so a group of any
    size shuffles at most `n` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int = 1
) -> DataFrame:
    """Like `top_per_group`, without the rank column."""
    return top_per_group(df, by, order_by, n, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordering by `recency_cols` descending, nulls last."""
    return first_per_group(
        df, keys, [F.desc_nulls_last(column) for column in recency_cols]
    )


def with_position(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `order_by` must be a total order. Rows are range-partitioned and numbered per partition, then
    offset by the cumulative partition sizes. The sorted rows are materialized because the range
    boundaries are sampled, and the offsets and the final join must see the same partitioning.
    """
    numbered = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        *by,
        "_range",
        (F.sum("size").over(group_window.orderBy("_range")) - F.col("last_id")).alias(
            "_offset"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    position = F.col("_id") + F.col("_offset")
    joined = join_null_safe(numbered, offsets, [*by, "_range"], "inner")
    return joined.select(*df.columns, position.alias("position"), "group_size")
