"""Load CSV files into the raw layer and quarantine lines that fail schema validation."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemart.operators.joins import union_all
from pledgemart.operators.ranking import first_per_group
from pledgemart.periods import AS_OF
from pledgemart.plans.runs import Run
from pledgemart.session import run_concurrently
from pledgemart.sources.csv import LOADED, file_name, parse_lines, read_lines
from pledgemart.sources.raw import conform_to_schema
from pledgemart.sources.schemas import RAW_TABLES, TRANSACTIONS, RawTable
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import StoredTable
from pledgemart.sources.warehouse import AUDIT, Output, Warehouse


def csv_raw_load(
    spark: SparkSession, data_dir: str, output: Output = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the seven CSV files into typed raw tables and return line counts by file and outcome.

    Counts are read from the written tables, so they match the number of input data lines only if
    no rows were lost. Duplicate lines and keys are preserved.
    """
    warehouse = Warehouse.at(spark, output)
    load_csv_files(warehouse, data_dir, Run(as_of))

    def read_outcomes(table: RawTable) -> DataFrame:
        loaded = (
            warehouse.raw_table(table).read().select(F.lit(LOADED).alias("outcome"))
        )
        rejected = quarantine_table(warehouse, table).read().select("outcome")
        return loaded.union(rejected).withColumn("file_name", F.lit(file_name(table)))

    lines = union_all(map(read_outcomes, RAW_TABLES))
    return lines.groupBy("file_name", "outcome").agg(F.count("*").alias("line_count"))


def csv_transactions_load(
    spark: SparkSession, data_dir: str, output: Output = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Load only the transactions CSV into its month-partitioned table and return the stored rows.

    The payment processor never zero-pads amounts, so an amount with more digits than its type
    allows is rejected.
    """
    warehouse = Warehouse.at(spark, output)
    load_csv_file(warehouse, data_dir, Run(as_of), TRANSACTIONS, zero_padding=False)
    return warehouse.raw_table(TRANSACTIONS).read().select(*TRANSACTIONS.columns)


def quarantine_table(warehouse: Warehouse, table: RawTable) -> StoredTable:
    """Return the table of CSV lines rejected by the latest load, each with its `outcome`."""
    comment = f"Lines of {file_name(table)} that could not be loaded"
    return warehouse.table(AUDIT, f"rejected_{table.name}", comment=comment)


def load_csv_files(
    warehouse: Warehouse, data_dir: str, run: Run, one_row_per_key: bool = False
) -> None:
    """Run `load_csv_file` concurrently for all seven raw tables."""
    load_table = partial(
        load_csv_file, warehouse, data_dir, run, one_row_per_key=one_row_per_key
    )
    run_concurrently(warehouse.spark, load_table, RAW_TABLES)


def load_csv_file(
    warehouse: Warehouse,
    data_dir: str,
    run: Run,
    table: RawTable,
    one_row_per_key: bool = False,
    zero_padding: bool = True,
) -> None:
    """Parse a CSV file once and overwrite its raw and quarantine tables.

    With `one_row_per_key`, deduplicate by key and keep the first line. Append-only logs are never
    deduplicated.
    """
    target = warehouse.raw_table(table)
    quarantine = quarantine_table(warehouse, table)
    if run.has_written(target) and run.has_written(quarantine):
        return

    is_rejected = F.col("outcome") != LOADED
    lines = parse_lines(
        read_lines(warehouse.spark, data_dir, table), table, zero_padding
    )
    lines = lines.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    with ScratchSpace(warehouse.spark) as scratch:
        lines = scratch.materialize(lines)
        accepted = lines.filter(~is_rejected)
        if one_row_per_key and not table.append_log:
            accepted = first_per_group(accepted, [table.key], ["line_id"])
        run.write_once(quarantine, lines.filter(is_rejected).drop(*table.columns))
        run.write_once(target, conform_to_schema(accepted, table, run.as_of))
