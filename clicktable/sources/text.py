"""Text folders: one row per line.

Lines end at LF only (``lineSep='\\n'``), so a CR inside a line is kept; a
single CR right before the LF belongs to the terminator and is removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.session import _to_local


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value`` for every line of every file under ``path``.

    ``file_name`` is the file's path relative to ``path``.  Empty lines give
    empty strings.
    """
    root = os.path.abspath(_to_local(path)).rstrip("/") + "/"
    df = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value"), F.col("_metadata.file_path").alias("_path"))
    )
    local_path = F.regexp_replace(F.col("_path"), r"^file:(//)?", "")
    relative = F.when(local_path.startswith(root), F.substring(local_path, len(root) + 1, 1 << 30)).otherwise(
        local_path
    )
    return df.select(relative.alias("file_name"), F.regexp_replace("value", r"\r\z", "").alias("value"))
