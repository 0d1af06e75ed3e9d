"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark's `overwrite` deletes the old files before the new ones exist, so every write goes to a new
folder instead. The write is published by creating a numbered manifest that lists the active folders:

    <table>/write_id=3fa2.../partition_month=2024-11-01/part-*.parquet
    <table>/_versions/0000000007.json

A job that fails before publishing leaves the table unchanged. Each version also stores commit
metadata (`notes`), such as the input high-water mark, so data and progress are committed together.
Nothing is ever deleted: superseded folders are retained for in-flight readers and can be listed
for external cleanup. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pledgemart.functions.columns import ColumnOrName
from pledgemart.functions.dates import month_start
from pledgemart.session import configure_session
from pledgemart.sources.files import Location
from pledgemart.sources.local import create_empty_df

CommitMetadata = Mapping[str, Any]

PARTITION_MONTH = "partition_month"

# Sentinel partition for rows with a null timestamp, such as record versions that are still open.
UNDATED_MONTH = date(9999, 12, 1)

# Once a month partition spans this many folders, the next write compacts the smaller half of them.
MAX_FOLDERS_PER_MONTH = 32

# In a keyed table, each write hash-buckets its null-timestamp rows into this many folders.
UNDATED_FOLDERS = 8

WRITE_ID = "write_id"


@dataclass(frozen=True)
class MonthPartitioning:
    """Monthly partitioning on the `time` column, with the partition value stored in `column`.

    Set `key` for tables with frequent small updates. A partition may then span several folders,
    so that inserts are appended and an update rewrites only the folder containing the row.
    With `cluster_by`, every write is sorted by those columns to enable data skipping on lookups.
    """

    time: str
    column: str = PARTITION_MONTH
    key: str | None = None
    cluster_by: Sequence[str] = ()


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a stored table."""

    number: int
    schema: StructType
    partition_column: str | None
    folders: list[str]
    notes: CommitMetadata = field(default_factory=dict)

    @property
    def full_schema(self) -> StructType:
        """The data schema, with the partition column appended if it isn't already included."""
        if self.partition_column in (None, *self.schema.names):
            return self.schema
        return StructType(
            [*self.schema, StructField(self.partition_column, DateType())]
        )


def month_partition(time_column: ColumnOrName) -> Column:
    """Return the month partition for a timestamp, or `UNDATED_MONTH` if it is null."""
    return F.coalesce(month_start(time_column), F.lit(UNDATED_MONTH))


def collect_month_partitions(df: DataFrame, *time_columns: ColumnOrName) -> set[str]:
    """Collect the distinct month partitions across the given columns, as ISO dates.

    The result size is bounded by the number of calendar months.
    """
    month_sets = [
        F.collect_set(month_partition(column)).cast("array<string>")
        for column in time_columns
    ]
    return set().union(*df.select(*month_sets).first())


def folder_month(folder: str) -> str:
    """Extract the month value from a partition folder's path."""
    return folder.rpartition("=")[2]


class StoredTable:
    """A versioned table in a dedicated folder; `register` adds a published version to the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: MonthPartitioning | None = None,
        register: Callable[[TableVersion], None] | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self.path = path
        self.partitioning = partitioning
        self.is_keyed = bool(partitioning and partitioning.key)
        self._register = register

    def current(self) -> TableVersion | None:
        """Return the latest published version, or None if there isn't one."""
        manifest_name = Location(self.spark, f"{self.path}/_versions").last_name(
            "*.json"
        )
        return self._version(manifest_name) if manifest_name else None

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current() is not None

    def notes(self) -> CommitMetadata:
        """Return the commit metadata of the latest version."""
        version = self.current()
        return version.notes if version else {}

    def months(self) -> list[str]:
        """List the month partitions of a partitioned table, oldest first."""
        return sorted(set(map(folder_month, self._published().folders)))

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the published snapshot, optionally pruned to `months`. Later writes don't affect it."""
        return self.read_folders(self.folders(months))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read a subset of the published folders."""
        version = replace(self._published(), folders=folders)
        return self.scan(version).to(version.schema)

    def scan(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version (the latest published by default), including its partition column."""
        return self._scan(version or self._published()).drop(WRITE_ID)

    def folders(self, months: Collection[str] | None = None) -> list[str]:
        """List the published folders, optionally limited to the given month partitions."""
        version = self._published()
        if months is None or not version.partition_column:
            return version.folders
        return [folder for folder in version.folders if folder_month(folder) in months]

    def folders_with(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        months: Collection[str] | None = None,
    ) -> list[str]:
        """List the folders of a partitioned table that contain rows matched by `filter_rows`."""
        version = replace(self._published(), folders=self.folders(months))
        column = version.partition_column
        matched_df = (
            filter_rows(self._scan(version))
            .select(WRITE_ID, F.col(column).cast("string"))
            .distinct()
        )
        return [
            f"{WRITE_ID}={write_id}/{column}={month}"
            for write_id, month in matched_df.collect()
        ]

    def lay_out(self, df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Repartition for evenly sized output files, coalescing small months and splitting large ones.

        Rows with identical keys are salted with their input partition ID to avoid skew.
        """
        partition_columns = []
        input_partition_id = F.spark_partition_id()
        if self.partitioning:
            partition_columns = [self.partitioning.column]
            cluster_by = cluster_by or self.partitioning.cluster_by
            df = df.withColumn(
                self.partitioning.column, month_partition(self.partitioning.time)
            )
        if cluster_by:
            sort_keys = [*partition_columns, *cluster_by]
            repartitioned_df = df.withColumn(
                "_origin", input_partition_id
            ).repartitionByRange(*sort_keys, "_origin")
            return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_keys)
        if self.partitioning:
            df = df.withColumn(
                "_origin", F.when(F.isnull(self.partitioning.time), input_partition_id)
            )
            return df.hint("rebalance", *partition_columns, "_origin").drop("_origin")
        return df.hint("rebalance")

    def draft(
        self, df: DataFrame, cluster_by: Sequence[str] = (), is_laid_out: bool = False
    ) -> TableVersion:
        """Stage the DataFrame as the next version without publishing it.

        To avoid shuffling wide rows, a caller can apply `lay_out` to the narrow DataFrame they are
        derived from and pass `is_laid_out=True`.
        """
        previous_version = self.current()
        write_id = uuid.uuid4().hex
        column = self.partitioning.column if self.partitioning else None
        repartitioned_df = df if is_laid_out else self.lay_out(df, cluster_by)
        folders = [f"{WRITE_ID}={write_id}"]
        if self.is_keyed:
            bucket = F.pmod(F.xxhash64(self.partitioning.key), F.lit(UNDATED_FOLDERS))
            suffix = F.when(F.isnull(self.partitioning.time), bucket)
            output_df = repartitioned_df.withColumn(
                WRITE_ID, F.concat_ws("-", F.lit(write_id), suffix)
            )
            output_df.write.parquet(self.path, "append", [WRITE_ID, column])
            folders = Location(self.spark, self.path).names(f"{WRITE_ID}={write_id}*")
        else:
            repartitioned_df.write.parquet(
                f"{self.path}/{folders[0]}", partitionBy=column
            )
        if column:
            folders = [
                f"{folder}/{month}"
                for folder in folders
                for month in Location(self.spark, f"{self.path}/{folder}").names(
                    f"{column}=*"
                )
            ]
        version_number = previous_version.number + 1 if previous_version else 1
        return TableVersion(version_number, df.schema.toNullable(), column, folders)

    def publish(self, draft: TableVersion, notes: CommitMetadata | None = None) -> None:
        """Commit a draft as the current version. Fails if another was published since it was staged."""
        version = replace(draft, notes=dict(notes or {}))
        manifest_json = json.dumps(
            vars(version) | {"schema": version.schema.jsonValue()}, indent=1
        )
        manifest_path = f"{self.path}/_versions/{version.number:010d}.json"
        Location(self.spark, manifest_path).create_text(manifest_json)
        self.sync_catalog()

    def sync_catalog(self) -> None:
        """Point the catalog at the published version; an interrupted job may have left it stale."""
        if self._register:
            self._register(self._published())

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        is_laid_out: bool = False,
    ) -> None:
        """Overwrite the entire table with `df`; see `draft` for `is_laid_out`."""
        self.publish(self.draft(df, (), is_laid_out), notes)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Drop the given partitions and append `df`; other partitions keep their files."""
        self.replace_folders(df, self.folders(months) if self.exists() else [], notes)

    def replace_folders(
        self,
        df: DataFrame,
        folders: Collection[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        """Drop the given folders and append `df`, compacting small folders in fragmented partitions."""
        previous_version = self.current()
        if not (previous_version and self.partitioning):
            self.replace(df, notes)
            return
        retained_folders = set(previous_version.folders).difference(folders)
        if folders_to_compact := self._small_folders(retained_folders):
            df = df.unionByName(self.read_folders(folders_to_compact))
        active_folders = (
            sorted(retained_folders.difference(folders_to_compact))
            + self.draft(df).folders
        )
        self.publish(
            replace(
                previous_version,
                number=previous_version.number + 1,
                folders=active_folders,
            ),
            notes,
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to a partitioned table that is not registered in the catalog."""
        if not self.partitioning or self._register:
            raise ValueError(
                f"{self.path} is unpartitioned or in the catalog; use an upsert"
            )
        self.replace_folders(df, [])

    def superseded_folders(self) -> list[str]:
        """List the folders referenced only by earlier versions. In-progress drafts are never included."""
        manifest_names = Location(self.spark, f"{self.path}/_versions").names("*.json")
        folders_per_version = [
            set(self._version(name).folders) for name in manifest_names
        ]
        superseded = (
            set().union(*folders_per_version).difference(*folders_per_version[-1:])
        )
        return [f"{self.path}/{folder}" for folder in sorted(superseded)]

    def _scan(self, version: TableVersion) -> DataFrame:
        schema = StructType([*version.full_schema, StructField(WRITE_ID, StringType())])
        if not version.folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in version.folders))

    def _small_folders(self, folders: Collection[str]) -> list[str]:
        def get_size(folder: str) -> int:
            return Location(self.spark, f"{self.path}/{folder}").size()

        month_groups = [
            list(group)
            for _, group in groupby(sorted(folders, key=folder_month), folder_month)
        ]
        fragmented = [
            sorted(group, key=get_size)
            for group in month_groups
            if len(group) >= MAX_FOLDERS_PER_MONTH
        ]
        return [
            folder for group in fragmented for folder in group[: len(group) // 2 + 1]
        ]

    def _version(self, manifest_name: str) -> TableVersion:
        manifest = json.loads(
            Location(self.spark, f"{self.path}/_versions/{manifest_name}").read_text()
        )
        return TableVersion(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def _published(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return version
