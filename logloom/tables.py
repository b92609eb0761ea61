"""Storing job outputs as parquet tables in the shared folder.

* **Change tables** take in batches of changes. A batch is one folder, written by one Spark job, and holds only its
  own changes; whoever reads the table merges them, for example by keeping each key's last one. So a small batch
  costs little however large the table is. Spark's ``_SUCCESS`` file completes a folder; one without it is ignored
  and written anew. Every few batches are merged into a folder that takes their place.
* **Partitioned tables** have one folder for each day, so a rerun of some days replaces those only.

Listing goes through Hadoop's FileSystem API so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.operators.keyed import latest_per_key

#: Batches that are merged at a time.
FAN_IN = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


class Batch(NamedTuple):
    """The changes of one batch, or of all batches from the ``first`` to the ``last`` merged."""

    first: int
    last: int
    tag: str

    @property
    def folder(self) -> str:
        return f"batch={self.first:010d}-{self.last:010d}.{self.tag}"


class ChangeTable:
    """A table kept as batches of changes in folders below ``root``. One writer at a time is assumed."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: set[Batch] = set()
        self._replaced: list[Batch] = []

    def batches(self, spark: SparkSession) -> list[Batch]:
        """The complete batches in order, without those that a merged one holds."""
        fs, pattern, _ = _fs(spark, f"{self.root}/batch=*/_SUCCESS")
        names = [status.getPath().getParent().getName() for status in fs.globStatus(pattern) or []]
        found = [re.fullmatch(r"batch=(\d+)-(\d+)\.(.*)", name) for name in names]
        kept: list[Batch] = []
        for batch in sorted((Batch(int(m[1]), int(m[2]), m[3]) for m in found), key=lambda b: (b.first, -b.last)):
            if not kept or batch.last > kept[-1].last:
                kept.append(batch)
        return kept

    def write(self, changes: DataFrame, tag: str, partition_by: str | None = None) -> bool:
        """Add a batch under ``tag``. A batch that the table already has (a replay) is left as it is."""
        batches = self.batches(changes.sparkSession)
        if tag in (batch.tag for batch in batches):
            return False
        number = batches[-1].last + 1 if batches else 0
        self._write(changes, Batch(number, number, tag), partition_by)
        return True

    def _write(self, changes: DataFrame, batch: Batch, partition_by: str | None) -> None:
        changes.write.mode("overwrite").parquet(f"{self.root}/{batch.folder}", partitionBy=partition_by)
        self._written.add(batch)

    def read(self, spark: SparkSession, schema: str, batches: list[Batch] | None = None) -> DataFrame:
        """The changes of all batches (or the given ones), with ``batch``, which sorts in their order."""
        paths = [f"{self.root}/{batch.folder}" for batch in (self.batches(spark) if batches is None else batches)]
        if not paths:
            return spark.createDataFrame([], f"{schema}, batch string")
        return spark.read.schema(f"{schema}, batch string").option("basePath", self.root).parquet(*paths)

    def compact(self, spark: SparkSession, schema: str, merge: Callable[[DataFrame], DataFrame],
                partition_by: str | None = None, fan_in: int = FAN_IN) -> None:
        """Merge the last ``fan_in`` batches of one length, if there are so many, and go on with longer ones.

        So each change is rewritten as often as the number of batches has digits to the base ``fan_in``. The
        first batch, which a table starts from, and the newest, which may be replayed, stay alone. ``merge`` must
        give rows that stand for all it gets. Folders that were replaced are removed at the next merge, so that
        jobs that still read them can end; those that an earlier process wrote stay, unread.
        """
        batches = self.batches(spark)[1:-1]
        while len(batches) >= fan_in:
            due = batches[-fan_in:]
            if len({b.last - b.first for b in due}) > 1:
                return
            merged = Batch(due[0].first, due[-1].last, "merged")
            self._write(merge(self.read(spark, schema, due)).drop("batch"), merged, partition_by)
            for old in self._replaced:
                fs, path, _ = _fs(spark, f"{self.root}/{old.folder}")
                fs.delete(path, True)
            self._replaced = [batch for batch in due if batch in self._written]
            batches = [*batches[:-fan_in], merged]


def upsert_table(spark: SparkSession, root: str, rows: DataFrame, key: list[str],
                 order: list[str | Column] | None = None) -> DataFrame:
    """Upsert ``rows`` into the keyed table at ``root`` and return the table.

    With ``order``, a key keeps its greatest row; of equals, and without ``order``, the last one stored. Then
    ``rows`` must hold one row for each key. Only ``rows`` are written.
    """
    table = ChangeTable(root)
    table.write(rows, f"upsert-{len(table.batches(spark))}")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return latest_per_key(table.read(spark, schema), key, [*(order or []), F.col("batch")]).drop("batch")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted."""
    fs, hpath, _ = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def replace_partitions(df: DataFrame, root: str, by: list[str], partitions: list[tuple]) -> None:
    """Replace ``partitions``, values of the columns ``by``, with the rows of ``df``, all in one write.

    Other partitions stay as they are, and a partition without rows ends up empty.
    """
    found = Observation()
    seen = df.observe(found, F.collect_set(F.concat_ws("/", *by)).alias("names"))
    seen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(root)
    written = set(found.get["names"])
    for values in partitions:
        texts = [str(value).lower() if isinstance(value, bool) else str(value) for value in values]
        if "/".join(texts) not in written:
            folder = "/".join(f"{name}={text}" for name, text in zip(by, texts))
            df.drop(*by).limit(0).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")


def replace_table(spark: SparkSession, df: DataFrame, name: str, bucket_column: str, buckets: int = 3) -> None:
    """Create or replace a catalog table hashed into ``buckets`` on ``bucket_column``.

    The rows are saved under a staging name first, so a failed load leaves the old table; the old
    table is then dropped and the staging table renamed (two catalog steps, not one atomic swap:
    one writer per table is assumed). Joins and aggregations on the bucket column read the table
    without a shuffle.
    """
    staging = f"{name}__staging"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    df.write.bucketBy(buckets, bucket_column).sortBy(bucket_column).mode("overwrite").saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
