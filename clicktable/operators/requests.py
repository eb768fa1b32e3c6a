"""Logged prediction requests: unpacking and scoring.

Bodies are JSON objects ``{"signature_name": ..., "instances" | "inputs":
[[x, y], ...]}``.  They are parsed on the JVM into Spark's ``VARIANT`` type,
which keeps the JSON kind of every element, so a number written as a string
(``"1.2"``) is told apart from a number and becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktable.functions.text import strip_ws

DEFAULT_SIGNATURE = "serving_default"
# Variant kinds that hold a JSON number.
NUMERIC_KIND = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z"


def _number(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike(NUMERIC_KIND), F.try_variant_get(v, "$", "double"))


def _whole_json(text: Column) -> Column:
    """The JSON value that makes up all of ``text``, else null.

    The parser ignores what follows a value.  Put in brackets and in braces,
    text behind the value breaks at least one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull() & inside.isNotNull()
    return F.when(single, F.try_variant_get(listed, "$[0]", "variant"))


def parse_predict_requests(requests: DataFrame) -> DataFrame:
    """One row per instance: request_id, model_name, received_at, signature, pos, instance.

    A redelivered request (same ``request_id``, whole-row copy) counts once.
    The instances array is ``instances`` if it is an array, else ``inputs``;
    other bodies give no rows.  Non-number values become null; an element
    that is not an array gives a null instance.
    """
    once = requests.dropDuplicates(["request_id"])
    staged = once.select("request_id", "model_name", "received_at", _whole_json(strip_ws(F.col("body"))).alias("_v"))
    is_object = F.schema_of_variant("_v").startswith("OBJECT")
    items = F.coalesce(
        F.try_variant_get("_v", "$.instances", "array<variant>"),
        F.try_variant_get("_v", "$.inputs", "array<variant>"),
    )
    signature = F.coalesce(F.try_variant_get("_v", "$.signature_name", "string"), F.lit(DEFAULT_SIGNATURE))
    listed = staged.filter(is_object).select(
        "request_id", "model_name", "received_at", signature.alias("signature"), items.alias("_items")
    )
    exploded = listed.select(
        "request_id", "model_name", "received_at", "signature", F.posexplode("_items").alias("pos", "_e")
    )
    elements = F.try_variant_get("_e", "$", "array<variant>")
    instance = F.when(
        F.schema_of_variant("_e").startswith("ARRAY"), F.transform(elements, _number)
    ).cast("array<double>")
    return exploded.select(
        "request_id",
        "model_name",
        "received_at",
        "signature",
        F.col("pos").cast("int").alias("pos"),
        instance.alias("instance"),
    )


def request_errors(instances: DataFrame, models: list[str], dims: int = 2) -> DataFrame:
    """Add ``error``: the first reason an instance cannot be scored, else null."""
    error = (
        F.when(~F.col("model_name").isin(models), F.lit("unknown_model"))
        .when(F.col("signature") != DEFAULT_SIGNATURE, F.lit("unknown_signature"))
        .when(F.col("instance").isNull() | (F.size("instance") != dims), F.lit("bad_shape"))
        .when(F.exists("instance", lambda x: x.isNull()), F.lit("bad_value"))
    )
    return instances.withColumn("error", error)


def score_requests(instances: DataFrame, model, models: list[str], dims: int = 2) -> DataFrame:
    """Score usable instances with a fitted binary classifier; flag the rest.

    ``model`` is any MLlib classification model reading a ``features``
    vector; the prediction is its probability of class 1.  Flagged rows get
    a null prediction.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    checked = request_errors(instances, models, dims)
    # One branch for all rows: a stream then keeps its seen request ids only once.
    stand_in = F.array(*[F.lit(0.0)] * dims)
    usable = F.when(F.col("error").isNull(), F.col("instance")).otherwise(stand_in)
    prediction = F.when(F.col("error").isNull(), vector_to_array("probability")[1])
    scored = model.transform(checked.withColumn("features", array_to_vector(usable)))
    return scored.select("request_id", "pos", "model_name", prediction.alias("prediction"), "error")
