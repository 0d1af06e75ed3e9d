"""The warehouse: a directory of stored tables, organized by layer and registered in the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pledgemart.session import configure_session
from pledgemart.sources.catalog import ExternalTable, create_namespace, register_table
from pledgemart.sources.files import Location
from pledgemart.sources.schemas import RawTable
from pledgemart.sources.scratch import ScratchSpace
from pledgemart.sources.stored import (
    WRITE_ID,
    MonthPartitioning,
    StoredTable,
    TableVersion,
)

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
AUDIT = "audit"
_STATE, _INPUTS = "state", "_inputs"

LAYER_COMMENTS = {
    RAW: "Source records as they were delivered",
    STAGING: "Views of the raw tables with defaults and derived columns",
    MARTS: "Tables for dashboards, analysts and models",
    AUDIT: "Rejected lines, test failures and model quality",
}


class Warehouse:
    """The output location for jobs. Each layer has a catalog namespace named `prefix` + layer."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = "", in_catalog: bool = True
    ) -> None:
        self.spark = configure_session(spark)
        self.root = Location(spark, root).uri()
        self.prefix = prefix
        self.in_catalog = in_catalog

    @classmethod
    def at(
        cls, spark: SparkSession, output: Output, needs_catalog: bool = False
    ) -> Warehouse:
        """Resolve a job's `output` argument to a warehouse.

        Without an output, the job is a trial run isolated from live tables. It gets a temporary
        directory for the lifetime of the application and, if `needs_catalog`, its own namespaces.
        """
        if output is None:
            prefix = f"trial_{uuid.uuid4().hex[:8]}_"
            return cls(spark, ScratchSpace(spark).folder, prefix, needs_catalog)
        return output if isinstance(output, Warehouse) else cls(spark, output)

    def table(
        self,
        layer: str,
        name: str,
        partitioning: MonthPartitioning | None = None,
        comment: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> StoredTable:
        """Return a table whose catalog entry is updated whenever a version is committed."""
        path = self.path(layer, name)

        def register_version(version: TableVersion) -> None:
            is_keyed = bool(partitioning and partitioning.key)
            self.register(
                layer, name, catalog_entry(path, version, comment, properties, is_keyed)
            )

        return StoredTable(
            self.spark,
            path,
            partitioning,
            register_version if self.in_catalog else None,
        )

    def raw_table(self, table: RawTable) -> StoredTable:
        """Return the stored table for a raw table definition."""
        partitioning = MonthPartitioning(table.month_of) if table.month_of else None
        return self.table(RAW, table.name, partitioning, table.comment)

    def state_table(
        self, name: str, partitioning: MonthPartitioning | None = None
    ) -> StoredTable:
        """Return an incremental job's internal state table, which is not in the catalog."""
        return StoredTable(self.spark, self.path(_STATE, name), partitioning)

    def recorded_input(self) -> str | None:
        """Return the raw input location of the last build, if there was one."""
        file_name = Location(self.spark, self.path(_INPUTS)).last_name("*.txt")
        return (
            file_name
            and Location(self.spark, self.path(_INPUTS, file_name)).read_text()
        )

    def record_input(self, data_dir: str) -> None:
        """Record a build's raw input location so that later sessions can find it."""
        if (
            source_uri := Location(self.spark, data_dir).uri()
        ) != self.recorded_input():
            next_index = len(Location(self.spark, self.path(_INPUTS)).names("*.txt"))
            Location(
                self.spark, self.path(_INPUTS, f"{next_index:010d}.txt")
            ).create_text(source_uri)

    def superseded_folders(self) -> list[str]:
        """List the folders, across all tables, that the current versions no longer reference."""
        tables = (
            StoredTable(self.spark, self.path(layer, name))
            for layer in (*LAYER_COMMENTS, _STATE)
            for name in Location(self.spark, self.path(layer)).names("*")
        )
        return [folder for table in tables for folder in table.superseded_folders()]

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def qualified(self, layer: str, name: str) -> str:
        """Return the quoted, namespace-qualified SQL name of a table or view."""
        return f"`{self.prefix}{layer}`.`{name}`"

    def create_namespaces(self, *layers: str) -> None:
        """Create the catalog namespaces for the given layers if they don't exist."""
        for layer in layers:
            comment = LAYER_COMMENTS[layer]
            create_namespace(self.spark, self.prefix + layer, comment, self.path(layer))

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a catalog view for a query."""
        self.create_namespaces(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {query}"
        )

    def register(self, layer: str, name: str, table: ExternalTable) -> None:
        """Register Parquet files as an external table, replacing any existing catalog entry."""
        self.create_namespaces(layer)
        register_table(self.spark, self.prefix + layer, name, table)


Output = Warehouse | str | None


def catalog_entry(
    path: str,
    version: TableVersion,
    comment: str,
    properties: Mapping[str, str] | None = None,
    is_keyed: bool = False,
) -> ExternalTable:
    """Build the external table definition for one version of the stored table at `path`.

    The catalog allows one location per partition, so a keyed table is also partitioned by write ID.
    """
    schema = version.full_schema
    partition_columns = [version.partition_column]
    if not version.partition_column:
        return ExternalTable(
            f"{path}/{version.folders[0]}", schema, comment, properties or {}
        )
    if is_keyed:
        schema = StructType([*schema]).add(WRITE_ID, "string")
        partition_columns = [*partition_columns, WRITE_ID]
    return ExternalTable(
        path, schema, comment, properties or {}, partition_columns, version.folders
    )
