"""A table with one row per key that micro-batches update in place.

Rows lie in hash buckets of their key. An update reads and rewrites the buckets that it touches, and then
writes a small file that names the folder of every bucket: the new version. Readers take the latest one, so
what they read follows the number of keys, not of updates. The version before stays for readers and for a
micro-batch that is tried again; what is older is deleted, if this run wrote it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = "version long, buckets map<int, string>"


class KeyedTable:
    """The table under ``folder``. The number of ``buckets`` must stay as it was at the first update."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, key: list[str], buckets: int = 16):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.key, self.buckets = key, buckets
        self._written: set[str] = set()
        self._versions: dict[int, dict[int, str]] = {}

    def bucket(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(self.buckets))

    def version(self, before: int | None = None) -> tuple[int, dict[int, str]]:
        """The latest version, or the latest one ``before`` another, and the folder of each of its buckets."""
        if before is not None and before - 1 in self._versions:
            return before - 1, self._versions[before - 1]
        try:
            found = self.spark.read.schema(_VERSION).parquet(f"{self.folder}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        if before is not None:
            found = found.filter(F.col("version") < before)
        latest = found.orderBy(F.desc("version")).first()
        return (latest["version"], latest["buckets"]) if latest else (-1, {})

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(F.inline(F.array(F.from_json(F.lit("{}"), self.schema))))
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{f}" for f in folders])

    def read(self, before: int | None = None) -> DataFrame:
        return self._rows(sorted(self.version(before)[1].values()))

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        return sorted(r[0] for r in changes.select(self.bucket()).distinct().collect())

    def read_touched(self, changes: DataFrame, before: int | None = None) -> DataFrame:
        """The rows in the buckets that hold the keys of ``changes``."""
        held = self.version(before)[1]
        return self._rows([held[b] for b in self.touched(changes) if b in held])

    def update(self, changes: DataFrame, version: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Make the new ``version``: ``merge(rows, changes)`` gives all rows of the buckets that change.

        An update that is tried again starts from the version before its own, as it did at first.
        """
        _, held = self.version(before=version)
        changes = changes.persist()  # read for the buckets and for the merge
        touched = self.touched(changes)
        if touched:
            data = f"data/{version}-{uuid.uuid4().hex[:12]}"
            rows = merge(self._rows([held[b] for b in touched if b in held]), changes)
            rows.withColumn("bucket", self.bucket()).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(
                f"{self.folder}/{data}")
            files, path = self._files(data)
            filled = {f.getPath().getName() for f in files.listStatus(path)}  # a bucket without rows has no folder
            new = {b: f"{data}/bucket={b}" for b in touched if f"bucket={b}" in filled}
            self._written |= set(new.values())
            held = {b: f for b, f in held.items() if b not in touched} | new
        changes.unpersist()
        folders = F.map_from_arrays(F.array(*map(F.lit, held)), F.array(*map(F.lit, held.values()))) if held else F.create_map().cast("map<int,string>")
        self.spark.range(1).select(F.lit(version).cast("long").alias("version"), folders.alias("buckets")).write.mode("overwrite").parquet(
            f"{self.folder}/versions/update={version}")
        self._written.add(f"versions/update={version}")
        self._versions[version] = held
        self._delete_older(version)

    def _files(self, name: str):
        """The file system that holds a file or folder of the table, and its path there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def _delete_older(self, version: int) -> None:
        """Delete what this object wrote and neither the latest version nor the one before it needs."""
        earlier = [v for v in self._versions if v < version]
        if not earlier:
            return
        kept = [version, max(earlier)]
        needed = {f for v in kept for f in self._versions[v].values()} | {f"versions/update={v}" for v in kept}
        for name in self._written - needed:
            files, path = self._files(name)
            files.delete(path, True)
        self._written &= needed
        self._versions = {v: self._versions[v] for v in kept}
