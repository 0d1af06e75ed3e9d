"""Build small DataFrames from driver-side data, such as the list of declared tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], *column_names: str
) -> DataFrame:
    """Create a DataFrame from one or more in-memory rows.

    An Arrow table is embedded in the plan as a local relation of known size; a list would become
    an RDD of unknown size that requires Python workers.
    """
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=column_names)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
