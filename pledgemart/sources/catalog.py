"""Register namespaces, views and Parquet tables in the session catalog for SQL and BI tools."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ExternalTable:
    """Catalog definition of an external Parquet table; `partitions` are relative paths like `a=1/b=2`."""

    location: str
    schema: StructType
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)
    partition_columns: Sequence[str] = ()
    partitions: Sequence[str] = ()


def create_namespace(
    spark: SparkSession, name: str, comment: str, location: str
) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{name}` "
        f"COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
    )


def register_table(
    spark: SparkSession, namespace: str, name: str, table: ExternalTable
) -> None:
    """Create or replace an external table's catalog entry without modifying its data files.

    If only the location of an unpartitioned table has changed, it is updated in one statement.
    Otherwise the entry is built under a staging name and then renamed, so readers never see a
    partial set of partitions. A managed table is never replaced: dropping it would delete its files.
    """
    target_name = f"`{namespace}`.`{name}`"
    staging_name = f"`{namespace}`.`{name}_{uuid.uuid4().hex[:8]}`"
    table_exists = spark.catalog.tableExists(target_name)
    if table_exists and spark.catalog.getTable(target_name).tableType != "EXTERNAL":
        raise ValueError(f"{target_name} exists and is not an external table")
    if table_exists and _differs_in_location_only(spark, target_name, table):
        spark.sql(
            f"ALTER TABLE {target_name} SET LOCATION {_quote_literal(table.location)}"
        )
        return

    clauses = [
        f"COMMENT {_quote_literal(table.comment)}",
        f"LOCATION {_quote_literal(table.location)}",
    ]
    if table.partition_columns:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_columns)})")
    if table.properties:
        pairs = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in table.properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(
        f"CREATE TABLE {staging_name} ({table.schema.toDDL()}) USING parquet {' '.join(clauses)}"
    )

    if table.partitions:
        partition_clauses = " ".join(
            _partition_clause(table, path) for path in table.partitions
        )
        spark.sql(f"ALTER TABLE {staging_name} ADD {partition_clauses}")
    if table_exists:
        spark.sql(f"DROP TABLE {target_name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {target_name}")


def _differs_in_location_only(
    spark: SparkSession, target_name: str, table: ExternalTable
) -> bool:
    if table.partition_columns or table.properties:
        return False
    expected_columns = [
        (field.name, field.dataType.simpleString(), False) for field in table.schema
    ]
    catalog_columns = spark.catalog.listColumns(target_name)
    actual_columns = [
        (column.name, column.dataType, column.isPartition) for column in catalog_columns
    ]
    return (
        actual_columns == expected_columns
        and spark.catalog.getTable(target_name).description == table.comment
    )


def _partition_clause(table: ExternalTable, partition_path: str) -> str:
    partition_values = dict(segment.split("=") for segment in partition_path.split("/"))
    spec = ", ".join(
        f"{name} = {_quote_literal(partition_values[name])}"
        for name in table.partition_columns
    )
    return f"PARTITION ({spec}) LOCATION {_quote_literal(f'{table.location}/{partition_path}')}"


def _quote_literal(text: str) -> str:
    """Quote a SQL string literal, also escaping braces to prevent Spark's `${name}` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"
