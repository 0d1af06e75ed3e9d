"""Row counts by high-cardinality keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from pledgemart.operators.joins import HotKeys, union_all

ROWS_PER_TASK = 750_000


def count_by_key(df: DataFrame, key: str, *extra_keys: str) -> DataFrame:
    """Return the exact `count` grouped by a high-cardinality `key` and any `extra_keys`.

    A plain groupBy would hold a fixed fraction of all keys in each task's hash table, where an id
    takes many times its shuffled size. Instead, the task count scales with the row count and rows
    are shuffled without partial aggregation. Only hot keys, detected by sampling, are aggregated
    before the shuffle to avoid skew. Sampling affects only partitioning, never the counts.

    This call eagerly counts and samples `df`, so it should be cheap to re-read.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    splits = [df]
    if num_partitions > 1:
        hot_keys = HotKeys(df, [key])
        is_hot = hot_keys.key_hash.isin(list(hot_keys.salts))
        splits = [
            df.filter(~is_hot).repartition(num_partitions, key),
            df.filter(is_hot),
        ]
    return union_all(split.groupBy(*extra_keys, key).count() for split in splits)
