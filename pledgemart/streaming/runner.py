"""Read incoming files as a stream and merge each micro-batch into a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pledgemart.operators.upsert import upsert
from pledgemart.session import changed_settings, configure_session
from pledgemart.sources.files import Location
from pledgemart.sources.local import create_empty_df
from pledgemart.sources.raw import export_path
from pledgemart.sources.schemas import RawTable
from pledgemart.sources.stored import CommitMetadata, StoredTable

MergeFunction = Callable[[DataFrame, CommitMetadata], None]

BATCH_ID = "batch_id"
_NO_BATCH = -1

# By default, Spark ignores new files whose timestamp is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a file stream.

    Without `poll_every`, the stream processes all available files and stops; with an interval such
    as "1 minute", it keeps running. Batches are limited by `max_files` if set, else by `max_bytes`.
    """

    poll_every: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30


CATCH_UP = Pace()


def read_raw_stream(
    spark: SparkSession, data_dir: str, table: RawTable, trigger_config: Pace
) -> DataFrame:
    """Read a raw table's files as a stream, using its declared schema."""
    path = export_path(data_dir, table.name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    reader = (
        configure_session(spark)
        .readStream.schema(table.schema)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    if trigger_config.max_files:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", trigger_config.max_bytes)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    parent_dir, _, name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{name}}}")


def run_merge_stream(
    target: StoredTable,
    stream_df: DataFrame,
    merge_fn: MergeFunction,
    trigger_config: Pace,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> DataFrame:
    """Merge a stream into `target` and return the table's contents once the query has stopped.

    `merge_fn` receives each batch and its commit metadata, and must commit `target` with that
    metadata as its last step. Spark may replay the last batch after a restart; the metadata shows
    whether it was already merged.
    """
    checkpoint = f"{target.path}/_checkpoint"
    has_merged = target.notes().get(BATCH_ID, _NO_BATCH) != _NO_BATCH
    if has_merged and not Location(target.spark, checkpoint).exists():
        raise RuntimeError(
            f"{checkpoint} is missing, so merged files can't be told from new ones"
        )

    def merge_idempotently(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = target.notes().get(BATCH_ID, _NO_BATCH)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The stream's checkpoint is older than its table {target.path}"
            )
        if batch_id > last_batch_id:
            merge_fn(batch, {BATCH_ID: batch_id})
        else:
            # Spark commits a batch's state only once all of its rows have been read.
            batch.write.format("noop").mode("append").save()
            target.sync_catalog()

    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(merge_idempotently)
        .trigger(**trigger)
    )
    # A query keeps the settings it starts with, and Spark never coalesces state partitions.
    settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with changed_settings(stream_df.sparkSession, settings):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        merge_fn(create_empty_df(target.spark, stream_df.schema), {BATCH_ID: _NO_BATCH})
    return target.read()


def run_aggregation_stream(
    target: StoredTable,
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    trigger_config: Pace,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming aggregation via `run_merge_stream`, upserting groups as they change."""

    def upsert_batch(batch: DataFrame, notes: CommitMetadata) -> None:
        upsert(target, batch, key_columns, notes=notes)

    return run_merge_stream(
        target, aggregated_df, upsert_batch, trigger_config, "update", state_partitions
    )
