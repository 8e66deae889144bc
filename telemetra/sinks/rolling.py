"""Named part files that grow batch by batch, each batch exactly once.

A folder per bucket holds files named ``<prefix>-<batch>-<attempt>-<number><suffix>``.
A batch counts once its commit record, a small file under ``_commits``, exists.
It is written last, so files of an attempt that broke off before are never read,
and a batch that is delivered again after its commit changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RollingFiles:
    """Text files under ``folder``, which all workers share; ``prefix`` and ``suffix`` frame their names."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "part", suffix: str = ".txt",
                 max_lines: int = 0):
        """Files hold at most ``max_lines`` lines, if given."""
        self._spark, self._folder = spark, folder.rstrip("/")
        self._prefix, self._suffix, self._max_lines = prefix, suffix, max_lines
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self, batch: str = "*") -> list[str]:
        """The committed attempts at one batch (one at most) or at all."""
        found = self._files.globStatus(self._path(f"{self._folder}/_commits/{batch}-*"))
        return [f.getPath().getName().rsplit("-", 1)[1] for f in found or []]

    def append(self, lines: DataFrame, batch: int) -> None:
        """Add a batch of ``bucket, value``, unless it has been added before."""
        if self._attempts(str(batch)):
            return
        attempt = uuid.uuid4().hex
        made = f"{self._folder}/_made/{batch}-{attempt}"
        (lines.select("bucket", "value").hint("rebalance", "bucket").write.partitionBy("bucket")
         .option("maxRecordsPerFile", self._max_lines).text(made))
        # One cheap renaming per file; the tasks have written them in parallel.
        for number, file in enumerate(self._files.globStatus(self._path(f"{made}/bucket=*/part-*")) or []):
            bucket = f"{self._folder}/{file.getPath().getParent().getName()}"
            self._files.mkdirs(self._path(bucket))
            name = f"{self._prefix}-{batch:06d}-{attempt}-{number:05d}{self._suffix}"
            if not self._files.rename(file.getPath(), self._path(f"{bucket}/{name}")):
                raise OSError(f"could not place {name} in {bucket}")
        self._commit(batch, attempt)

    def _commit(self, batch: int, attempt: str) -> None:
        self._files.create(self._path(f"{self._folder}/_commits/{batch}-{attempt}"), False).close()

    def read(self) -> DataFrame:
        """``bucket, value`` of all committed batches."""
        done = self._spark.createDataFrame([(a,) for a in self._attempts()], "_attempt string")
        rows = self._spark.read.schema("value string, bucket string").option("lineSep", "\n").text(self._folder)
        attempt = F.regexp_extract("_metadata.file_name", r"-([0-9a-f]{32})-[0-9]{5}", 1)
        return rows.withColumn("_attempt", attempt).join(done, "_attempt").select("bucket", "value")
