"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import new_output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    What is expensive and read more than once is computed once this way; a
    lost executor costs nothing, since the files outlive it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete shuffle files that no result needs any more.

    It does so once the driver has collected its garbage, which may take long
    by itself while large files wait on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class StagedParts:
    """A table staged in parts, each of which can be dropped once it is used up."""

    def __init__(self, df: DataFrame, name: str, column: str):
        """``column`` holds the part that a row belongs to, an integer."""
        self._spark, self._column = df.sparkSession, column
        self._path = new_output_dir(self._spark, name)
        df.write.partitionBy(column).parquet(self._path)
        self._rows = self._spark.read.schema(df.schema).parquet(self._path)

    def part(self, value: int) -> DataFrame:
        return self._rows.filter(F.col(self._column) == value)

    def drop(self, value: int) -> None:
        """Deletes one part's files, which this object has written."""
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{self._column}={value}")
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        free_shuffles(self._spark)
