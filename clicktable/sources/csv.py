"""Headerless CSV text: reading as string columns, writing fixed part counts.

Object stores are reached through Hadoop's S3A file system: the caller gives
the endpoint and keys, which are passed as per-read and per-write ``fs.s3a.*``
options and never logged.  The S3A connector jar must be on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators.numbering import dealt_evenly
from clicktable.session import _to_local
from clicktable.sources.files import write_text

CSV_READ = {
    "header": "false",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
CSV_WRITE = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def s3a_options(endpoint: str | None, access_key: str | None, secret_key: str | None, path_style: bool = True) -> dict:
    """Hadoop S3A settings for one read or write; empty values are left out."""
    opts = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.access.key": access_key,
        "fs.s3a.secret.key": secret_key,
        "fs.s3a.path.style.access": "true" if path_style else "false",
        "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    return {k: v for k, v in opts.items() if v}


def scan_csv(spark: SparkSession, path: str, columns: int = 3, options: dict | None = None) -> DataFrame:
    """Headerless CSV as string columns ``_c0 .. _c{columns-1}``.

    Fields split at commas outside double quotes; a doubled quote inside a
    quoted field is one quote; surrounding blanks are kept; an unquoted empty
    field is null; missing fields are null and extra fields are dropped;
    empty lines give no row.  Nothing is type-inferred.
    """
    schema = ", ".join(f"_c{i} string" for i in range(columns))
    # Lines end in LF only, and a line of blanks is a row: both hold for the text reader, not for the CSV one.
    lines = spark.read.options(**(options or {})).option("lineSep", "\n").text(path)
    line = F.regexp_replace("value", r"\r\z", "")
    return lines.select(line.alias("value")).filter("value != ''").select(F.from_csv("value", schema, CSV_READ).alias("row")).select("row.*")


def _exists(path: str) -> bool:
    local = _to_local(path)
    return "://" not in local and os.path.exists(local)


def sink_csv(df: DataFrame, path: str, parts: int = 4, options: dict | None = None) -> None:
    """Write ``df`` as exactly ``parts`` headerless CSV files; fail if the target exists.

    Rows are dealt out in turn, so every part holds rows whenever there are at
    least ``parts`` of them; otherwise some files are empty.  Values keep their
    blanks, commas and quotes.  ``df`` is read twice.
    """
    if _exists(path):
        raise FileExistsError(f"{path} already exists")
    dealt_evenly(df, parts).write.options(**CSV_WRITE).options(**(options or {})).mode("errorifexists").csv(path)
    # Spark writes no file for a partition without rows, but for the first one.
    for i in range(max(1, df.limit(parts).count()), parts):
        write_text(f"{path}/part-{i:05d}-empty.csv", "")


def read_csv_back(spark: SparkSession, path: str, schema: str, options: dict | None = None) -> DataFrame:
    """Read files written by :func:`sink_csv` with a declared schema."""
    return spark.read.options(**CSV_READ).option("multiLine", "true").options(**(options or {})).schema(schema).csv(path)


def copy_csv(
    spark: SparkSession,
    source: str,
    target: str,
    parts: int = 4,
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    show: bool = False,
) -> DataFrame:
    """Read headerless CSV (optionally through an S3-compatible endpoint), and write it as ``parts`` files.

    Returns the rows read.  The target must not exist.
    """
    opts = s3a_options(endpoint, access_key, secret_key) if source.startswith("s3a://") else {}
    rows = scan_csv(spark, source, options=opts)
    if show:
        rows.show()
    out_opts = s3a_options(endpoint, access_key, secret_key) if target.startswith("s3a://") else {}
    sink_csv(rows, target, parts, out_opts)
    return rows
