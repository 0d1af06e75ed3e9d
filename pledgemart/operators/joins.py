"""Joins and unions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import all_of
from pledgemart.session import shuffle_partitions
from pledgemart.sources.local import create_local_df

ROWS_PER_SALT_SETTING = "spark.pledgemart.join.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000

# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_SALTED_KEYS = 1000

# Expected number of sampled rows for a key right at the salting threshold.
_SAMPLED_ROWS_PER_SALT = 100

# Maximum number of keys to collect and push down to the scan as a filter.
MAX_LISTED_KEYS = 1000


class HotKeys:
    """A table's most frequent keys, sampled on first use and cached for later joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self.key_hash = F.xxhash64(*keys)

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, by key hash."""
        spark = self._rows.sparkSession
        rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
        )
        max_salts = 4 * shuffle_partitions(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        sampled_per_salt = rows_per_salt * fraction

        sample = self._rows.select(self.key_hash.alias("key")).sample(fraction, seed=0)
        hot_keys = (
            sample.groupBy("key").count().filter(F.col("count") > sampled_per_salt)
        )
        return {
            key: min(math.ceil(count / sampled_per_salt), max_salts)
            for key, count in hot_keys.orderBy(F.desc("count"))
            .limit(MAX_SALTED_KEYS)
            .collect()
        }


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided equi-join with null-safe key equality."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = all_of(F.equal_null(key, alias) for key, alias in renamed.items())
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with few rows per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, hot keys are
    detected by sampling; their fact rows are salted and their lookup rows replicated per salt.
    Sampling affects only partitioning, never the result. If one shuffle partition of the lookup
    fits the threshold, a shuffle hash join is used to avoid sorting the facts.

    If the facts are expensive to compute, pass a cheaper DataFrame to sample as `keyed_like`.
    Joins with common key columns can reuse one sample by passing the `HotKeys` of those columns.
    `condition` is an extra join predicate, applied in addition to key equality.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), keys, how, condition)

    key_source = facts if keyed_like is None else keyed_like
    hot_keys = (
        key_source if isinstance(key_source, HotKeys) else HotKeys(key_source, keys)
    )
    if hot_keys.salts:
        facts, lookup = _add_salt(facts, lookup, hot_keys.key_hash, hot_keys.salts)
        keys = [*keys, "_salt"]
    if fits_hash_join(lookup):
        lookup = lookup.hint("shuffle_hash")
    return _join(facts, lookup, keys, how, condition).drop("_salt")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`, which should contain only id columns and be cheap to read.

    Small key sets are also pushed down as a scan filter, so Parquet can skip row groups and pages.
    """
    key_rows = keys.head(MAX_LISTED_KEYS + 1)
    if len(key_rows) <= MAX_LISTED_KEYS:
        predicates = (
            F.col(name).isin({row[name] for row in key_rows}) for name in keys.columns
        )
        df = df.filter(all_of(predicates))
    return join_lookup(df, keys, keys.columns, "left_semi")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimated_bytes(rows) <= _broadcast_limit(rows.sparkSession)


def fits_hash_join(rows: DataFrame) -> bool:
    """Check if one shuffle partition fits the broadcast threshold, as hash joins cannot spill."""
    spark = rows.sparkSession
    return _estimated_bytes(rows) <= _broadcast_limit(spark) * shuffle_partitions(spark)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    renamed = {key: f"_right_{key}" for key in keys}
    predicate = (
        all_of(F.col(key) == F.col(alias) for key, alias in renamed.items()) & condition
    )
    return left.join(right.withColumnsRenamed(renamed), predicate, how).drop(
        *renamed.values()
    )


def _add_salt(
    facts: DataFrame, lookup: DataFrame, key_hash: Column, salts: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    hot_df = F.broadcast(
        create_local_df(facts.sparkSession, salts.items(), "_hot_hash", "_salts")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(hot_df, key_hash == F.col("_hot_hash"), "left")
        return joined.withColumn("_salt", salt).drop(*hot_df.columns)

    # Salting by input partition id also spreads duplicate rows and is stable across task retries.
    fact_salt = F.spark_partition_id() % num_salts
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(facts, fact_salt), with_salt(lookup, lookup_salts)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
