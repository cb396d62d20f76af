"""Tables that streams write from ``foreachBatch``, without deleting anything.

A micro-batch may run again after a failure, and a new checkpoint delivers everything again.

* :func:`append` -- rows in plain Parquet files, written once or more; readers drop repeats by key.
* :class:`VersionedTable` -- a small table (a board, a counter) replaced by each
  batch; the latest committed version is the table.
* :class:`ChangelogTable` -- each batch appends changed rows; the table is the
  latest row per key over all committed batches.

The last two write each batch to a fresh folder, then create a marker for it; readers only see
marked folders.  A batch whose marker exists is read (:func:`read_through`) but not written again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def append(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an appended table; none where nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def stream_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of an appended table as they come; the table may still have to begin."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)
    return spark.readStream.schema(schema).parquet(path)


def read_through(batch: DataFrame) -> None:
    """Compute a micro-batch without keeping it.

    A stateful query must update every state partition in each batch, also in one whose
    rows were committed before a failure; otherwise Spark stops the query.
    """
    batch.write.format("noop").mode("overwrite").save()


class _Committed:
    """Batch folders under ``data/`` and commit markers under ``_commits/``.

    A marker is an empty file, created atomically after its folder is fully written, and named
    ``<version>-<writer>-<batch id>-<folder id>``.  ``writer`` names the checkpoint whose batch ids
    count, so that a new checkpoint on an old table goes on after the versions of the old one.
    The markers are listed once; the one query that writes the table then knows its own.
    """

    def __init__(self, spark: SparkSession, path: str, writer: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writer = hashlib.sha256(writer.encode()).hexdigest()[:12]
        self._markers: list[str] | None = None

    def _known(self) -> list[str]:
        if self._markers is None:
            self._markers = [n for n in list_names(self.spark, f"{self.path}/_commits") if n.count("-") == 3]
        return self._markers

    def _since(self, batch_id: int) -> int:
        """How many of the newest markers this writer made for ``batch_id`` or later."""
        n = 0
        for name in reversed(self._known()):
            _, writer, batch, _ = name.split("-")
            if writer != self.writer or int(batch) < batch_id:
                break
            n += 1
        return n

    def committed(self) -> list[tuple[int, str]]:
        """``(version, data folder)`` of every committed batch, in order."""
        return [(int(name.partition("-")[0]), f"{self.path}/data/{name}") for name in self._known()]

    def is_committed(self, batch_id: int) -> bool:
        return self._since(batch_id) > 0

    def next_version(self) -> int:
        known = self._known()
        return int(known[-1].partition("-")[0]) + 1 if known else 0

    def _write(self, batch_id: int, df: DataFrame) -> None:
        name = f"{self.next_version():012d}-{self.writer}-{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.path}/data/{name}")
        fs, marker = _fs(self.spark, f"{self.path}/_commits/{name}")
        fs.create(marker, False).close()
        self._known().append(name)


class VersionedTable(_Committed):
    """A table replaced as a whole by each committed batch."""

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the one that this writer's batch ``before`` found."""
        versions = self.committed()
        if before is not None:
            versions = versions[:len(versions) - self._since(before)]
        return self.spark.read.parquet(versions[-1][1]) if versions else None

    def history(self, schema: str) -> DataFrame:
        """The rows of all versions, for a table whose versions hold what each batch added."""
        folders = [folder for _, folder in self.committed()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as the next version; False when ``batch_id`` was already committed."""
        if self.is_committed(batch_id):
            return False
        self._write(batch_id, df)
        return True


class ChangelogTable(_Committed):
    """Rows appended per batch; the table is the latest row per key.

    :meth:`compact` writes the current rows as a snapshot; readers then start
    from the newest snapshot and only the batches committed after it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], writer: str = ""):
        super().__init__(spark, path, writer)
        self.keys = keys
        self.snapshots = VersionedTable(spark, f"{self.path}/_snapshots", writer)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        if self.is_committed(batch_id):
            read_through(df)
            return False
        self._write(batch_id, df.withColumn("_batch", F.lit(self.next_version()).cast("long")))
        return True

    def current(self) -> DataFrame | None:
        snapshot, since = self.snapshots.latest(), -1
        if snapshot is not None:
            since = snapshot.agg(F.max("_since")).first()[0]
            since = -1 if since is None else since
        folders = [f for version, f in self.committed() if version > since]
        parts = [self.spark.read.parquet(*folders)] if folders else []
        if snapshot is not None:
            parts.append(snapshot.drop("_since"))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        cols = [c for c in rows.columns if c != "_batch"]
        best = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_r"))
        return best.select("_r.*")

    def compact(self, batch_id: int) -> bool:
        """Snapshot the current rows as of ``batch_id`` (a committed batch)."""
        if self.snapshots.is_committed(batch_id):
            return False
        rows = self.current()
        if rows is None:
            return False
        last = F.lit(self.committed()[-1][0]).cast("long")
        return self.snapshots.commit(batch_id, rows.withColumns({"_batch": last, "_since": last}))
