"""Safe access into nested lists of structs (credits, images)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_element_field(arr: Column | str, field: str) -> Column:
    """``arr[0].field``, null for a null or empty list (no out-of-range error under ANSI)."""
    return F.get(_col(arr), 0).getField(field)


def list_size(arr: Column | str) -> Column:
    """Number of elements, 0 for a null list."""
    return F.coalesce(F.size(_col(arr)), F.lit(0))


def largest_image_url(images: Column | str) -> Column:
    """URL of the tallest image: null heights rank lowest, ties go to the greatest URL.

    Evaluated as one array expression per row, so no explode or join is needed.
    """
    imgs = F.filter(_col(images), lambda x: x.isNotNull())
    best = F.array_max(
        F.transform(
            imgs,
            lambda x: F.struct(
                x.getField("height").isNotNull().alias("has_height"),
                x.getField("height").alias("height"),
                x.getField("url").alias("url"),
            ),
        )
    )
    return best.getField("url")
