"""Jobs on two-field text lines and CSV output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktable.operators.pairs import parse_pairs as parse
from clicktable.session import new_work_dir
from clicktable.sources.csv import read_csv_back, sink_csv as write_csv
from clicktable.sources.tables import read_table

PAIR_SCHEMA = "line_id bigint, c1 bigint, c2 string"


def parse_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return parse(read_table(spark, folder, "pair_lines"))


def sink_csv(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Parsed pairs written as ``parts`` CSV files and read back."""
    target = os.path.join(new_work_dir(spark, "csv"), "pairs")
    write_csv(parse_pairs(spark, folder), target, parts)
    return read_csv_back(spark, target, PAIR_SCHEMA)
