"""File-backed tables the stream jobs write, each safe against replayed batches.

A micro-batch can be delivered again under the same batch id after a failure
(``foreachBatch`` is at-least-once), so every write here is keyed by batch id:

* ``BatchTable``: append-only rows in a ``batch_id=<n>`` partition, written
  with dynamic partition overwrite; a replay rewrites its own partition.
* ``VersionedTable``: a keyed table kept as full versions ``v=<n>``; batch ``n``
  reads the newest version before ``n`` and writes ``v=n``, so a replay gives
  the same version. Readers take the newest version whose write completed. The last
  few versions stay, for replays and for readers that are still at one of them.

Paths may be on any Hadoop file system; listing goes through Spark's Hadoop
configuration.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START = -1  # batch id of a table's start state


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class BatchTable:
    """Append-only table partitioned by ``batch_id``; rewriting a batch replaces it."""

    def __init__(self, path: str, schema: T.StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.schema = self.schema or df.schema
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def has_batch(self, spark: SparkSession, batch_id: int) -> bool:
        return f"batch_id={int(batch_id)}" in list_children(spark, self.path)

    def has_batches(self, spark: SparkSession) -> bool:
        return any(name.startswith("batch_id=") for name in list_children(spark, self.path))

    def read_batch(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows of one batch, without a look at the others."""
        if not self.has_batch(spark, batch_id):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, spark: SparkSession, with_batch_id: bool = False) -> DataFrame:
        # Batches without rows leave a folder without files, from which no schema can be read.
        if not self.has_batches(spark):
            if self.schema is None:
                raise FileNotFoundError(self.path)
            fields = list(self.schema.fields) + ([T.StructField("batch_id", T.LongType())] if with_batch_id else [])
            return spark.createDataFrame([], T.StructType(fields))
        df = spark.read.parquet(self.path)
        return df if with_batch_id else df.drop("batch_id")


class VersionedTable:
    """A keyed table stored as complete versions, one per batch id.

    A version is (batch id, amendment). Amendments add to a batch's version what did
    not come with a later batch; the next batch builds on the last of them.

    After each write, versions that this object wrote earlier are deleted, but for the
    last ``kept``. Those of earlier runs stay, at most ``kept`` for each restart.
    """

    def __init__(self, path: str, kept: int = 5):
        if kept < 2:
            raise ValueError("a replayed batch needs the version before it: keep two at least")
        self.path, self.kept = path.rstrip("/"), kept
        self._made: list[tuple[int, int]] = []

    def _versions(self, spark: SparkSession) -> Iterator[tuple[int, int]]:
        """Completed versions, the newest first; each is looked up only when it is asked for."""
        parts = [name[2:].partition(".") for name in list_children(spark, self.path) if name.startswith("v=")]
        for version in sorted(((int(batch_id), int(amendment or 0)) for batch_id, _, amendment in parts), reverse=True):
            if exists(spark, f"{self._dir(version)}/_SUCCESS"):
                yield version

    def _dir(self, version: tuple[int, int]) -> str:
        batch_id, amendment = version
        return f"{self.path}/v={batch_id}" + (f".{amendment}" if amendment else "")

    def newest_before(self, spark: SparkSession, batch_id: int) -> tuple[int, int] | None:
        return next((v for v in self._versions(spark) if v[0] < batch_id), None)

    def read_version(self, spark: SparkSession, version: tuple[int, int]) -> DataFrame:
        return spark.read.parquet(self._dir(version))

    def read(self, spark: SparkSession) -> DataFrame | None:
        newest = next(self._versions(spark), None)
        return None if newest is None else self.read_version(spark, newest)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, (int(batch_id), 0))

    def _write(self, df: DataFrame, version: tuple[int, int]) -> None:
        spark = df.sparkSession
        made_here = version in self._made or not exists(spark, self._dir(version))
        df.write.mode("overwrite").parquet(self._dir(version))
        if made_here:
            self._made = sorted({*self._made, version})
        while len(self._made) > self.kept:
            fs, folder = _fs(spark, self._dir(self._made.pop(0)))
            fs.delete(folder, True)

    def amend(self, df: DataFrame) -> None:
        """Write ``df`` as what the table holds from now on, without a new batch."""
        batch_id, amendment = next(self._versions(df.sparkSession), (START, 0))
        self._write(df, (batch_id, amendment + 1))

    def revert(self, spark: SparkSession, batch_id: int) -> None:
        """Make the version of ``batch_id``, if there is one, equal to the version before it."""
        if (batch_id, 0) in self._versions(spark):
            before = self.newest_before(spark, batch_id)
            current = self.read_version(spark, (batch_id, 0))
            self.write(spark.createDataFrame([], current.schema) if before is None else self.read_version(spark, before), batch_id)

    def initialize(self, spark: SparkSession, start: DataFrame) -> None:
        """Write the start state once, as the version before any batch."""
        if next(self._versions(spark), None) is None:
            self.write(start, START)
