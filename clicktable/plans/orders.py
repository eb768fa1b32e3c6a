"""The orders tables rendered as a packed click log, and its encoded slice.

Each order becomes one log line: the label (order status ``F``), then
tokens for the customer (slot 1), the first digit of the priority (slot 2),
and the part and supplier keys of its line items (slots 51 and 52, in line
order).  Running the click-log parser, vocabularies and encoder over these
lines exercises the whole chain on tables whose answer is known from their
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.functions.tokens import VALUE_SPAN, pack_token
from clicktable.operators import encode, parse
from clicktable.sources.tables import read_table
from clicktable.spec import FeatureSpec

ORDERS_SPEC = FeatureSpec.build([1, 2], {51: 5, 52: 5})
SPLIT_DATE = "2001-01-01"


def _token(slot: int, value) -> F.Column:
    ok = value.isNotNull() & (value >= 0) & (value < F.lit(VALUE_SPAN))
    return F.when(ok, pack_token(F.lit(slot), value))


def pack_orders_log(spark: SparkSession, folder: str) -> DataFrame:
    """``row_id, split, label, line`` per order, with its line items' keys as list tokens."""
    orders = read_table(spark, folder, "orders").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority", "o_orderdate"
    )
    items = read_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    lists = items.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct("l_linenumber", "l_partkey", "l_suppkey"))).alias("_items")
    )
    joined = orders.join(lists, orders["o_orderkey"] == lists["l_orderkey"], "left")
    label = F.when(F.col("o_orderstatus") == "F", 1).otherwise(0).cast("bigint")
    split = F.when(F.col("o_orderdate") < F.lit(SPLIT_DATE).cast("date"), "train").otherwise("valid")
    digit = F.regexp_extract(F.coalesce(F.col("o_orderpriority"), F.lit("")), "[0-9]", 0)
    priority = F.when(digit != "", digit.cast("bigint"))
    items_arr = F.coalesce(F.col("_items"), F.array().cast("array<struct<l_linenumber:int,l_partkey:bigint,l_suppkey:bigint>>"))
    part_tokens = F.transform(items_arr, lambda e: _token(51, e["l_partkey"].cast("bigint")))
    supp_tokens = F.transform(items_arr, lambda e: _token(52, e["l_suppkey"].cast("bigint")))
    tokens = F.concat(
        F.array(_token(1, F.col("o_custkey").cast("bigint")), _token(2, priority)), part_tokens, supp_tokens
    )
    kept = F.filter(tokens, lambda t: t.isNotNull())
    line = F.concat(label.cast("string"), F.lit(" | "), F.array_join(kept, " "))
    return joined.select(F.col("o_orderkey").cast("bigint").alias("row_id"), split.alias("split"), label.alias("label"), line.alias("line"))


def encode_orders_log(spark: SparkSession, folder: str) -> DataFrame:
    """The packed orders log parsed, fitted and encoded: ``row_id, split, label, f1, f2, f51, f52``."""
    spec = ORDERS_SPEC
    lines = pack_orders_log(spark, folder).withColumnRenamed("row_id", "line_id")
    ex = parse.line_examples(lines, spec)
    coded = encode.to_wide(encode.fit_and_encode(ex, spec), spec)
    return coded.select(F.col("line_id").alias("row_id"), "split", "label", "f1", "f2", "f51", "f52")
