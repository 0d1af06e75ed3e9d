"""Readers for the raw tables.

A `data_dir` is either an export containing `<table>.parquet` files or folders, or the root of
a warehouse that has its own raw layer or has recorded the input path it was built from.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.session import configure_session
from pledgemart.sources.catalog import ExternalTable
from pledgemart.sources.files import Location
from pledgemart.sources.schemas import LOADED_AT_FIELD, TABLES_BY_NAME, Field, RawTable
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import RAW, Warehouse, catalog_entry

Tables = Mapping[str, DataFrame]


class LazyTables(dict[str, DataFrame]):
    """Tables keyed by name and loaded on first access, so that a job lists only the files it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._open_table(name))


def export_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in an export."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    """Read a raw table with its declared schema."""
    source = _resolve_source(spark, data_dir, table)
    if isinstance(source, StoredTable):
        return source.read()
    return configure_session(spark).read.schema(table.schema).parquet(source)


def raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a lazily loaded mapping of raw table names to DataFrames."""
    return LazyTables(lambda name: read_raw(spark, data_dir, TABLES_BY_NAME[name]))


def register_raw(warehouse: Warehouse, data_dir: str, table: RawTable) -> None:
    """Register a raw table from `data_dir` in the warehouse catalog without copying its data."""
    source = _resolve_source(warehouse.spark, data_dir, table)
    if isinstance(source, StoredTable):
        entry = catalog_entry(source.path, source.current(), table.comment)
    else:
        entry = ExternalTable(
            Location(warehouse.spark, source).uri(), table.schema, table.comment
        )
    warehouse.register(RAW, table.name, entry)


def conform_to_schema(
    source_df: DataFrame, table: RawTable, loaded_at: datetime
) -> DataFrame:
    """Conform source rows to the table's declared schema, following SQL INSERT semantics.

    Missing columns get their default value, while explicit nulls are preserved. A null in a
    required column raises an error when the result is evaluated.
    """

    def conform_column(field: Field) -> Column:
        source_column = (
            F.col(field.name)
            if field.name in source_df.columns
            else F.lit(field.default)
        )
        typed_column = source_column.cast(field.type.simpleString())
        if field.required:
            typed_column = F.coalesce(
                typed_column,
                F.raise_error(f"{table.name}.{field.name} must not be null"),
            )
        return typed_column.alias(field.name, metadata={"comment": field.comment})

    return source_df.select(
        *map(
            conform_column, [*table.fields, replace(LOADED_AT_FIELD, default=loaded_at)]
        )
    )


def _resolve_source(
    spark: SparkSession, data_dir: str, table: RawTable
) -> str | StoredTable:
    path = export_path(data_dir, table.name)
    if Location(spark, path).exists():
        return path
    warehouse = Warehouse(spark, data_dir)
    if (stored_table := warehouse.raw_table(table)).exists():
        return stored_table
    if (input_dir := warehouse.recorded_input()) in (None, warehouse.root):
        raise FileNotFoundError(
            f"Found neither {path} nor a table at {stored_table.path}"
        )
    return _resolve_source(spark, input_dir, table)
