"""Landing CSV files: write a feed per region, and load landed files back.

Landing writes header CSV with RFC 4180 quoting under
``<folder>/landing_county=<lower-cased county>/``. The rows are rebalanced by
county before the write: adaptive execution then writes about one file per
county, and splits a county holding a large share of the rows into several
files written in parallel.

Loading groups files by their header line (Spark matches CSV columns by
position within one read), reads each group with the known column types, and
unions the groups by name; a column missing from a file is null for its rows.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    # Nulls are written as \N so that empty text survives the round trip as empty text.
    "nullValue": "\\N",
}
# Writing trims white space unless told not to; landed text must stay exact.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
PARTITION_COLUMN = "landing_county"


HEADER_FILE = "_header.csv"


def land_csv(df: DataFrame, folder: str, county_col: str) -> str:
    """Write ``df`` as header CSV under one lower-cased folder per county; return ``folder``.

    The header line is also written once to ``_header.csv`` in the folder, so
    loading the folder's own files needs no per-file header reads.
    """
    out = df.withColumn(PARTITION_COLUMN, F.lower(F.col(county_col))).hint("rebalance", PARTITION_COLUMN)
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).csv(folder)
    p, fs = _fs(df.sparkSession, f"{folder}/{HEADER_FILE}")
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(_csv_line(df.columns).encode("utf-8")))
    finally:
        stream.close()
    return folder


def _csv_line(names: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n").writerow(names)
    return buf.getvalue()


def folder_header(spark: SparkSession, folder: str) -> tuple[str, ...] | None:
    """The header recorded by :func:`land_csv` for a landing folder, if any."""
    p, fs = _fs(spark, f"{folder}/{HEADER_FILE}")
    if not fs.exists(p):
        return None
    return read_header(spark, f"{folder}/{HEADER_FILE}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its _SUCCESS marker exists)."""
    p, fs = _fs(spark, folder)
    return fs.exists(p) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"))


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """All CSV data files below ``folder``, sorted, listed by Spark's file index (no content read)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", "true").load(folder).select("path"))
    return sorted(r["path"] for r in listing.collect())


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names from the first line of a CSV file."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(next(csv.reader([line]), []))


def load_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read every CSV file of a folder written by :func:`land_csv` in one scan."""
    header = folder_header(spark, folder)
    if header is None:
        return load_csv(spark, list_csv_files(spark, folder), schema)
    known = {f.name: f for f in schema.fields}
    fields = [known.get(c, StructField(c, StringType())) for c in header]
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("pathGlobFilter", "*.csv")
          .option("recursiveFileLookup", "true").schema(StructType(fields)).csv(folder))
    return df.select(*[f.name for f in schema.fields if f.name in header], *[c for c in header if c not in known])


def load_csv(spark: SparkSession, files: list[str], schema: StructType,
             header: tuple[str, ...] | None = None) -> DataFrame:
    """Read landed CSV files with the types of ``schema``; columns unknown to it are text.

    Files are grouped by header (``header`` when all files share a known one);
    the result has the union of all columns, ordered as in ``schema`` first.
    """
    known = {f.name: f for f in schema.fields}
    if not files:
        return spark.createDataFrame([], schema)
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(header if header is not None else read_header(spark, f), []).append(f)
    frames = []
    for header, paths in groups.items():
        fields = [known.get(c, StructField(c, StringType())) for c in header if c != PARTITION_COLUMN]
        frames.append(
            spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
            .schema(StructType(fields)).csv(paths)
        )
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    order = [f.name for f in schema.fields if f.name in merged.columns]
    extra = [c for c in merged.columns if c not in known]
    for f in schema.fields:
        if f.name not in merged.columns:
            merged = merged.withColumn(f.name, F.lit(None).cast(f.dataType))
            order.append(f.name)
    return merged.select(*[f.name for f in schema.fields if f.name in order], *extra)


def append_new_files(spark: SparkSession, store, layer: str, table: str, files: list[str],
                     schema: StructType, run: str | None = None) -> list[str]:
    """Append landed CSV files not loaded before to a stored table; return the files loaded.

    A file is identified by its path; a path offered again is skipped. Files
    whose header brings new columns widen the table: rows from files lacking a
    column read null in it. The loaded paths are recorded in the same commit as
    the rows, so a restart between batches neither loses nor repeats a file.
    """
    done = store.loaded_files(layer, table)
    new = sorted({f for f in files if f not in done})
    if not new:
        return []
    df = load_csv(spark, new, schema)
    store.append(df, layer, table, run=run, files=new)
    return new
