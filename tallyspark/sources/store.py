"""Versioned tables in a shared folder: write-once versions, latest committed wins.

A table is a folder of versions ``v<number>.t<tag>``.  A write never replaces
or removes files: it adds the next version, and the version counts only once
its commit marker exists, so a job stopped half-way leaves an uncommitted
folder that readers ignore, and a rerun simply commits a newer version.
``tag`` records which unit of work (a stream batch, a load) produced the
version, so a retried unit can see that it was already applied.

Listing uses the Hadoop FileSystem of the session, so the same code runs on
HDFS, object stores or a local folder.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})\.t(\d{8})$")
COMMIT_MARKER = "_COMMITTED"


def source_key(base_dir: str) -> str:
    """Short stable name of a source folder, so outputs of different sources never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """Short name of what the files at ``paths`` hold now: it changes when any is written again."""
    seen = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            seen.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]


PART_BYTES = 8 << 20


def parts_for(spark: SparkSession, path: str) -> int | None:
    """How many tasks a shuffle of all rows at ``path`` needs so that each takes PART_BYTES of the files.

    None where the session's own number of shuffle partitions is enough.
    """
    fs, hpath = _fs(spark, path)
    parts = -(-fs.getContentSummary(hpath).getLength() // PART_BYTES)
    return parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


@dataclass(frozen=True)
class Version:
    number: int
    tag: int
    path: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


class VersionedFolder:
    """A folder whose content is a sequence of committed versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _all(self) -> list[Version]:
        out = []
        for name in _children(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                out.append(Version(int(m.group(1)), int(m.group(2)), f"{self.path}/{name}"))
        return sorted(out, key=lambda v: v.number)

    def committed(self) -> list[Version]:
        return [v for v in self._all() if _exists(self.spark, f"{v.path}/{COMMIT_MARKER}")]

    def latest(self) -> Version | None:
        done = self.committed()
        return done[-1] if done else None

    def begin(self, tag: int = 0) -> Version:
        """A fresh, not yet committed version folder (numbered after every existing one)."""
        existing = self._all()
        number = (existing[-1].number + 1) if existing else 1
        return Version(number, tag, f"{self.path}/v{number:08d}.t{tag:08d}")

    def commit(self, version: Version) -> None:
        _touch(self.spark, f"{version.path}/{COMMIT_MARKER}")


class VersionedTable(VersionedFolder):
    """A single Parquet table kept as committed versions."""

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        latest = self.latest()
        if latest is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{latest.path}/data")

    def write(self, df: DataFrame, tag: int = 0, partition_by: list[str] | None = None) -> Version:
        version = self.begin(tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{version.path}/data")
        self.commit(version)
        return version


def write_tables(spark: SparkSession, folder: VersionedFolder, tables: dict[str, DataFrame],
                 tag: int = 0) -> Version:
    """Write several tables as one version that commits all of them together."""
    version = folder.begin(tag)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version.path}/{name}")
    folder.commit(version)
    return version


BASE_MARKER = "_BASE"


class Segments:
    """Committed versions read as the latest full base plus the delta segments after it.

    Incremental jobs commit small delta segments (only what a unit of work
    changed) and, every ``compact_every`` segments, one full base, so a unit
    of work writes in proportion to its input, not to the whole state.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 20):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.compact_every = compact_every

    def chain(self) -> list[Version]:
        done = self.folder.committed()
        start = 0
        for i, v in enumerate(done):
            if _exists(self.spark, f"{v.path}/{BASE_MARKER}"):
                start = i
        return done[start:]

    def last_tag(self) -> int:
        done = self.folder.committed()
        return done[-1].tag if done else 0

    def due_for_base(self) -> bool:
        return len(self.chain()) + 1 >= self.compact_every

    def read(self, name: str, schema: StructType, versions: list[Version] | None = None) -> DataFrame:
        """Rows of the table ``name`` in all segments that count, or in ``versions`` of them."""
        out = None
        for v in self.chain() if versions is None else versions:
            part = self.spark.read.schema(schema).parquet(f"{v.path}/{name}")
            out = part if out is None else out.unionByName(part)
        return out if out is not None else self.spark.createDataFrame([], schema)

    def commit(self, tables: dict[str, DataFrame], tag: int, base: bool,
               partition_by: dict[str, list[str]] | None = None) -> Version:
        version = self.folder.begin(tag)
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{version.path}/{name}")
        if base:
            _touch(self.spark, f"{version.path}/{BASE_MARKER}")
        self.folder.commit(version)
        return version
