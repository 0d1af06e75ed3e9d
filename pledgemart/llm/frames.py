"""Shared DataFrame utilities for ID deduplication, joins and running Arrow code on executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pledgemart.functions.columns import ColumnOrName
from pledgemart.llm.arrays import iter_bounded_slices
from pledgemart.operators.joins import join_lookup
from pledgemart.operators.ranking import top_per_group
from pledgemart.session import changed_settings, configure_session
from pledgemart.sources.files import Location
from pledgemart.sources.scratch import ScratchSpace

# Size limits for Arrow batches sent to Python and the cache-sized slices they are processed in.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
MAX_SLICE_BYTES = 2 << 20

# Broadcast lookup tables of up to this many 8-byte values (16 MB) to avoid shuffling text.
MAX_BROADCAST_VALUES = 2_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODE_ARCHIVE_NAME = "pledgemart-code.zip"
_CODE_UPLOAD_LOCK = threading.Lock()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space for intermediate tables, with shuffle file cleanup after each step."""
    with changed_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}), ScratchSpace(
        spark
    ) as scratch:
        yield scratch


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop null IDs and keep the row with the greatest `content_col` value for each ID.

    The duplicate check reads only the IDs, so full rows are not shuffled if the IDs are unique.
    """
    configure_session(df.sparkSession)
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(F.col("count") > 1).isEmpty():
        return df
    rank_col = temp_column_name()
    order_by = [F.desc_nulls_last(content_col), F.to_json(F.struct("*"))]
    return top_per_group(df, [id_col], order_by, 1, rank_col).drop(rank_col)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Semi-join `df` to `ids_df`, a single column of distinct IDs with the same name in both."""
    return size_aware_join(df, scratch.materialize(ids_df), ids_df.columns, "left_semi")


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join large rows to a materialized lookup table, choosing the strategy by lookup size.

    The lookup should hold numbers or numeric arrays, with few rows per key. It is broadcast if it
    has at most `MAX_BROADCAST_VALUES` values; otherwise hot keys are salted.
    """
    values_per_row = sum(
        _count_scalar_values(F.col(field.name), field.dataType)
        for field in lookup_df.schema
    )
    if (lookup_df.agg(F.sum(values_per_row)).first()[0] or 0) <= MAX_BROADCAST_VALUES:
        return df.join(F.broadcast(lookup_df), keys, how)
    return join_lookup(df, lookup_df, keys, how)


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    input_cols: list[ColumnOrName],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `input_cols` as Arrow arrays.

    Only the input columns are serialized to Python. The first must be a text or list column and
    determines the slice boundaries.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                list(func(*(column[row_slice] for column in columns))), arrow_schema
            )
            for row_slice in iter_bounded_slices(columns[0], MAX_SLICE_BYTES)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark as nondeterministic so the optimizer does not rerun the UDF in each filter on its result.
    udf = F.arrow_udf(apply_in_slices, spark_schema).asNondeterministic()
    struct_col = temp_column_name()
    fields = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, udf(*input_cols)).withColumns(fields).drop(struct_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with `func`, which yields the columns of each new batch."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map(list, func(batches)):
            if columns:
                yield pa.record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition's Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and ship this package to the Python workers once."""
    if configure_session(spark).conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _CODE_UPLOAD_LOCK:
        if any(
            path.endswith(_CODE_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("pledgemart"), "pledgemart"
            ):
                archive.writestr(name, source)
        location = Location(spark, f"{ScratchSpace(spark).folder}/{_CODE_ARCHIVE_NAME}")
        location.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(location.uri())


def _count_scalar_values(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.zeroifnull(F.array_size(column)) * _count_scalar_values(
            F.get(column, 0), data_type.elementType
        )
    return F.lit(len(data_type) if isinstance(data_type, StructType) else 1)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
