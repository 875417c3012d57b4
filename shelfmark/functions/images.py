"""Column expressions for product images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from shelfmark.functions.columns import all_between

BACKBONE_WIDTH = 64

_FLOAT32_MAX = 3.4028235e38


def image_file_name(image_id: Column, product_id: Column) -> Column:
    """Build the file name of a product image; null if either id is null."""
    return concat(lit("image_"), image_id, lit("_product_"), product_id, lit(".jpg"))


def is_valid_image(*allowed_channels: int) -> Column:
    """Check whether the row contains a complete image with an allowed channel count; never null."""
    has_valid_shape = expr(
        "height >= 1 AND width >= 1 AND length(pixels) = double(height) * width * channels"
    )
    return coalesce(
        col("channels").isin(*allowed_channels) & has_valid_shape, lit(False)
    )


def is_sound() -> Column:
    """Check whether the row contains a complete RGB image; never null."""
    return is_valid_image(3)


def is_usable(features: Column, width: int = BACKBONE_WIDTH) -> Column:
    """Check whether a backbone feature vector has exactly ``width`` values, all finite; never null."""
    return all_between(features, width, -_FLOAT32_MAX, _FLOAT32_MAX)
