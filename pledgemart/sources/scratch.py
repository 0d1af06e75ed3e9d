"""Working files, kept in the folder that the cluster names in `spark.checkpoint.dir`.

Writing a result cuts its lineage in a way that survives the loss of an executor. It also gives
the optimizer the result's real size, which it needs to choose between broadcast and shuffle.
"""

from __future__ import annotations

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pledgemart-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A temporary `folder` for intermediate tables.

    It is deleted at the end of the `with` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folder = f"{get_shared_folder(spark)}/pledgemart-{uuid.uuid4().hex}"
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.folder)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Eagerly write the DataFrame to Parquet and read it back, so it is computed only once."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame to temporary files that are kept until the application exits."""
    return ScratchSpace(df.sparkSession).materialize(df)
