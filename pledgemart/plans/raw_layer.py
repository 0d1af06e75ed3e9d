"""Build the raw layer from an export and optimize its file layout."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.functions.columns import fingerprint
from pledgemart.functions.money import to_cents, to_dollars_or_null
from pledgemart.operators.joins import union_all
from pledgemart.periods import AS_OF
from pledgemart.session import run_concurrently
from pledgemart.sources.raw import conform_to_schema, export_path, read_raw
from pledgemart.sources.schemas import (
    CREATORS,
    PATRONS,
    PLEDGES,
    RAW_TABLES,
    TRANSACTIONS,
    RawTable,
)
from pledgemart.sources.stored import PARTITION_MONTH, StoredTable, TableVersion
from pledgemart.sources.warehouse import MARTS, RAW, STAGING, Output, Warehouse

# The most common lookup columns for each table.
CLUSTER_KEYS = {
    CREATORS: ("creator_id", "category"),
    PATRONS: ("patron_id",),
    PLEDGES: ("creator_id", "patron_id", "started_at"),
    TRANSACTIONS: ("creator_id", "transaction_at"),
}

# The column summed to report a control total after a rewrite.
_CONTROL_AMOUNTS = {
    PATRONS: "lifetime_spend_usd",
    PLEDGES: "pledge_amount_usd",
    TRANSACTIONS: "gross_amount_usd",
}


def raw_layer_build(
    spark: SparkSession, data_dir: str, output: Output = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Create the namespaces, write the seven raw tables, and count rows and keys per partition.

    Values are stored unchanged, including duplicates. Pledges, transactions and events are
    partitioned by month; each unpartitioned table produces one result row with a null month.
    """
    warehouse = Warehouse.at(spark, output, needs_catalog=True)
    warehouse.create_namespaces(RAW, STAGING, MARTS)
    store_raw_tables(warehouse, data_dir, RAW_TABLES, as_of)

    def count_by_partition(table: RawTable) -> DataFrame:
        partition_columns = [PARTITION_MONTH] if table.month_of else []
        return (
            warehouse.raw_table(table)
            .scan()
            .groupBy(*partition_columns)
            .agg(*_row_counts(table))
        )

    counts = union_all(map(count_by_partition, RAW_TABLES))
    return counts.select("table_name", PARTITION_MONTH, "row_count", "key_count")


def raw_layout_optimize(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compact and cluster the most frequently read raw tables, then return their control totals.

    Tables that are not yet in the warehouse are read from `data_dir`.
    """
    warehouse = Warehouse.at(spark, output)
    targets = {table: warehouse.raw_table(table) for table in CLUSTER_KEYS}

    def rewrite_table(table: RawTable) -> None:
        source_df = (
            targets[table].read()
            if targets[table].exists()
            else read_raw(spark, data_dir, table)
        )
        recluster(targets[table], source_df, CLUSTER_KEYS[table])

    def compute_control_totals(table: RawTable) -> DataFrame:
        df = targets[table].read()
        total = to_dollars_or_null(
            F.sum(to_cents(_CONTROL_AMOUNTS.get(table, F.lit(None))))
        )
        return df.select(
            *_row_counts(table),
            total.cast("decimal(22,2)").alias("amount_total_usd"),
            F.lit(len(df.inputFiles())).cast("bigint").alias("file_count"),
        )

    run_concurrently(spark, rewrite_table, targets)
    return union_all(map(compute_control_totals, targets))


def store_raw_tables(
    warehouse: Warehouse,
    data_dir: str,
    tables: Sequence[RawTable],
    loaded_at: datetime = AS_OF,
) -> None:
    """Overwrite raw tables from an export. If any table fails validation, none are published."""

    def write_draft(table: RawTable) -> TableVersion:
        # Infer the schema from the files, since an explicit schema would hide missing columns.
        source_df = warehouse.spark.read.parquet(export_path(data_dir, table.name))
        return warehouse.raw_table(table).draft(
            conform_to_schema(source_df, table, loaded_at)
        )

    for table, draft in zip(
        tables, run_concurrently(warehouse.spark, write_draft, tables), strict=True
    ):
        warehouse.raw_table(table).publish(draft)


def recluster(table: StoredTable, source_df: DataFrame, keys: Sequence[str]) -> None:
    """Compact a table into evenly sized files, range-clustered by `keys`.

    This enables data skipping for lookups on those keys. The new version is read back and
    published only if its digest matches that of `source_df`.
    """
    draft = table.draft(source_df, cluster_by=keys)
    digest = fingerprint(source_df.columns)
    source_digest, draft_digest = (
        source_df.select(digest).union(table.scan(draft).select(digest)).collect()
    )
    if source_digest != draft_digest:
        raise RuntimeError(
            f"The rewrite of {table.path} changed its rows and was not published"
        )
    table.publish(draft, table.notes())


def _row_counts(table: RawTable) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(table.key).alias("key_count"),
    ]
