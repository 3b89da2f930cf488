"""Layered Parquet tables with atomic, resumable replacement.

Delta Lake is not assumed. A table is a folder of immutable data versions plus
a ``_commits`` folder; a version becomes visible only when its commit file is
created, so a job that stops midway never leaves a partial table behind, and
readers keep seeing the previous version until the new one is complete.

Layout::

    <root>/<layer>/<table>/_commits/<version:010d>.json
    <root>/<layer>/<table>/v<version:010d>-<token>/part-*.parquet

A commit records the data folders that make up the version (several for an
append), its schema, the run that wrote it, and the landing files it has loaded.

A table may be cut into buckets by the hash of a key column. Its folders then hold
one subfolder per bucket, and the commit lists each bucket's folders, so that
replacing the rows of some keys rewrites only the buckets of these keys and
readers of some keys open only their buckets. Dropping
a table commits an empty "dropped" version. Nothing is deleted: superseded
versions stay on storage until an operator removes them.

File system calls go through Hadoop's ``FileSystem`` API, so the same code
works on local disk, HDFS or an object store. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Buckets of a table that is first cut without naming a number.
BUCKETS = 32
_BUCKET = "_bucket"


@dataclass
class Buckets:
    """How a table is cut: by which column, into how many buckets, and the folders of each that holds rows."""

    key: str
    count: int
    folders: dict[str, list[str]] = field(default_factory=dict)

    def number(self) -> Column:
        """The bucket of a row; null keys have one too."""
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.count)).cast("int")


@dataclass
class Commit:
    version: int
    data: list[str] = field(default_factory=list)
    dropped: bool = False
    run: str | None = None
    files: list[str] = field(default_factory=list)
    rows: int | None = None
    schema: dict | None = None
    buckets: Buckets | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Commit":
        commit = Commit(**json.loads(text))
        if commit.buckets is not None:
            commit.buckets = Buckets(**commit.buckets)
        return commit


def widened(old: dict | None, new: StructType) -> dict:
    """The schema of a table after rows of schema ``new`` join it: the old columns, then those it lacked.

    A column that comes back with another type is an error, before anything is committed.
    """
    fields = {f.name: f for f in StructType.fromJson(old).fields} if old else {}
    for f in new.fields:
        known = fields.setdefault(f.name, f)
        if known.dataType.simpleString() != f.dataType.simpleString():
            raise ValueError(f"column {f.name!r} is {known.dataType.simpleString()} in the table, "
                             f"{f.dataType.simpleString()} in the new rows")
    return StructType(list(fields.values())).jsonValue()


class TableStore:
    """Versioned Parquet tables under ``root``, grouped in layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- paths -----------------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _commit_dir(self, layer: str, table: str) -> str:
        return f"{self.table_path(layer, table)}/_commits"

    # -- file system helpers ------------------------------------------------------
    def _list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def _create_exclusive(self, path: str, text: str) -> None:
        stream = self._fs.create(self._Path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    # -- commits ------------------------------------------------------------------
    def commits(self, layer: str, table: str) -> list[Commit]:
        d = self._commit_dir(layer, table)
        names = sorted(n for n in self._list_names(d) if n.endswith(".json"))
        return [Commit.from_json(self._read_text(f"{d}/{n}")) for n in names]

    def latest(self, layer: str, table: str) -> Commit | None:
        d = self._commit_dir(layer, table)
        names = sorted(n for n in self._list_names(d) if n.endswith(".json"))
        if not names:
            return None
        return Commit.from_json(self._read_text(f"{d}/{names[-1]}"))

    def _commit(self, layer: str, table: str, commit: Commit) -> Commit:
        path = f"{self._commit_dir(layer, table)}/{commit.version:010d}.json"
        self._create_exclusive(path, commit.to_json())
        return commit

    def exists(self, layer: str, table: str) -> bool:
        c = self.latest(layer, table)
        return c is not None and not c.dropped

    # -- writes -------------------------------------------------------------------
    def _next_version(self, layer: str, table: str) -> int:
        c = self.latest(layer, table)
        return 0 if c is None else c.version + 1

    def _write_data(self, df: DataFrame, layer: str, table: str, version: int,
                    partition_by: list[str] | None = None) -> str:
        name = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(layer, table)}/{name}")
        return name

    def replace(self, df: DataFrame, layer: str, table: str, run: str | None = None,
                files: list[str] | None = None, partition_by: list[str] | None = None) -> Commit:
        """Write ``df`` as the new version of the table; visible once complete."""
        version = self._next_version(layer, table)
        name = self._write_data(df, layer, table, version, partition_by)
        return self._commit(layer, table, Commit(version, [name], run=run, files=list(files or []),
                                                 schema=widened(None, df.schema)))

    def append(self, df: DataFrame, layer: str, table: str, run: str | None = None,
               files: list[str] | None = None, key: str | None = None, buckets: int = BUCKETS) -> Commit:
        """Add ``df``'s rows as a new version holding the old data plus the new folder.

        With ``key``, a new table is cut into ``buckets`` by it. Later appends follow the cut that the table has.
        """
        prev = self.latest(layer, table)
        version = 0 if prev is None else prev.version + 1
        if prev is None or prev.dropped:
            prev = Commit(version, buckets=Buckets(key, buckets) if key else None)
        schema = widened(prev.schema, df.schema) if prev.schema or not prev.data else None
        files = prev.files + list(files or [])
        if prev.buckets is None:
            name = self._write_data(df, layer, table, version)
            return self._commit(layer, table, Commit(version, prev.data + [name], run=run, files=files, schema=schema))
        cut = Buckets(prev.buckets.key, prev.buckets.count, {b: list(f) for b, f in prev.buckets.folders.items()})
        for number, folder in self._write_buckets(df, layer, table, version, cut).items():
            cut.folders.setdefault(number, []).append(folder)
        return self._commit(layer, table, Commit(version, run=run, files=files, schema=schema, buckets=cut))

    def _write_buckets(self, df: DataFrame, layer: str, table: str, version: int, cut: Buckets) -> dict[str, str]:
        """Write ``df`` with one subfolder per bucket; return the subfolder of each bucket that has rows."""
        # Rebalancing gathers a bucket's rows in few files, yet splits a bucket that is very large.
        rows = df.withColumn(_BUCKET, cut.number()).hint("rebalance", _BUCKET)
        name = self._write_data(rows, layer, table, version, [_BUCKET])
        written = [n for n in self._list_names(f"{self.table_path(layer, table)}/{name}") if n.startswith(f"{_BUCKET}=")]
        return {n.partition("=")[2]: f"{name}/{n}" for n in written}

    def replace_keys(self, keys: DataFrame, fresh: DataFrame, layer: str, table: str, key: str,
                     run: str | None = None, buckets: int = BUCKETS) -> Commit:
        """Replace all rows whose ``key`` is among ``keys`` (a null key counts) with the rows of ``fresh``.

        Only the buckets of these keys are read and written; the others keep their files.
        A new table, or one stored whole until now, is cut by ``key`` first. ``fresh``
        may only hold rows of ``keys``.
        """
        prev = self.latest(layer, table)
        version = 0 if prev is None else prev.version + 1
        exists = prev is not None and not prev.dropped
        if exists and prev.buckets is not None and prev.buckets.key != key:
            raise ValueError(f"table {layer}.{table} is cut by {prev.buckets.key!r}, not by {key!r}")
        cut = Buckets(key, buckets)
        touched = None
        if exists and prev.buckets is not None:
            cut = Buckets(key, prev.buckets.count, dict(prev.buckets.folders))
            touched = self.buckets_of(layer, table, keys)
        rows = fresh
        if exists:
            gone = keys.select(F.col(key).alias("_gone")).distinct()
            old = self.read(layer, table, touched)
            rows = old.join(gone, old[key].eqNullSafe(F.col("_gone")), "left_anti").unionByName(fresh, allowMissingColumns=True)
        schema = widened(prev.schema if exists else None, rows.schema)
        written = self._write_buckets(rows, layer, table, version, cut)
        if touched is not None:
            if strays := set(written) - {str(b) for b in touched}:
                raise ValueError(f"rows outside the replaced keys, in buckets {sorted(strays)}")
            for number in touched:
                cut.folders.pop(str(number), None)
        cut.folders |= {number: [folder] for number, folder in written.items()}
        return self._commit(layer, table, Commit(version, run=run, files=prev.files if exists else [],
                                                 schema=schema, buckets=cut))

    def buckets_of(self, layer: str, table: str, keys: DataFrame) -> list[int] | None:
        """The buckets in which rows of ``keys`` lie; None for a table that is not cut."""
        cut = self.latest(layer, table).buckets
        if cut is None:
            return None
        return sorted(r[0] for r in keys.select(cut.number()).distinct().collect())

    def drop(self, layer: str, table: str, run: str | None = None) -> None:
        if self.exists(layer, table):
            self._commit(layer, table, Commit(self._next_version(layer, table), dropped=True, run=run))

    def tables(self, layer: str) -> list[str]:
        """Tables of a layer that currently exist (not dropped)."""
        names = [n for n in self._list_names(f"{self.root}/{layer}") if not n.startswith(("_", "."))]
        return sorted(n for n in names if self.exists(layer, n))

    def drop_layer(self, layer: str, run: str | None = None) -> None:
        for t in self.tables(layer):
            self.drop(layer, t, run)

    # -- reads --------------------------------------------------------------------
    def read(self, layer: str, table: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current version of a table, or only the given buckets of it."""
        c = self.latest(layer, table)
        if c is None or c.dropped:
            raise FileNotFoundError(f"table {layer}.{table} does not exist under {self.root}")
        folders = c.data
        if c.buckets is not None:
            wanted = c.buckets.folders if buckets is None else [str(b) for b in buckets]
            folders = [f for b in wanted for f in c.buckets.folders.get(b, [])]
        paths = [f"{self.table_path(layer, table)}/{d}" for d in folders]
        if c.schema is None:
            return self.spark.read.option("mergeSchema", "true").parquet(*paths)
        schema = StructType.fromJson(c.schema)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def loaded_files(self, layer: str, table: str) -> set[str]:
        c = self.latest(layer, table)
        return set() if c is None or c.dropped else set(c.files)

    def written_by(self, layer: str, table: str, run: str) -> bool:
        """True when the current version of the table was committed by ``run``."""
        c = self.latest(layer, table)
        return c is not None and not c.dropped and c.run == run
