"""Image and dense-feature scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIXELS = 28 * 28


def bytes_to_unit_floats(pixels: Column, n: int = PIXELS) -> Column:
    """Raw bytes as floats in [0, 1]: each unsigned byte divided by 255.

    Bytes are read through their hex text (``conv`` of two hex digits), so
    the whole step stays in native column functions.
    """
    hexed = F.hex(pixels)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: (F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("int") / F.lit(255.0)).cast("float"),
    )


def scale_images(images: DataFrame) -> DataFrame:
    """``image_id, split, label, image`` with pixels scaled to [0, 1]."""
    return images.select("image_id", "split", "label", bytes_to_unit_floats(F.col("pixels")).alias("image"))


def scale_array(col: Column, factor: float) -> Column:
    """Multiply every element by a constant, as float."""
    return F.transform(col, lambda x: (x * F.lit(factor)).cast("float"))
