"""Column-to-column helpers built only from Spark's own expressions."""

from tunefold.functions.arrays import first_element_field, largest_image_url, list_size
from tunefold.functions.dates import (
    CHART_FILE_PATTERN,
    chart_name_fields,
    month_label,
    pad_partial_date,
    parse_chart_file_name,
    parse_partial_date,
    utc_date,
)
from tunefold.functions.numeric import round_ratio, scaled_integer
from tunefold.functions.text import WHITESPACE, is_blank, safe_int, strip_text, uri_id

__all__ = [
    "CHART_FILE_PATTERN",
    "chart_name_fields",
    "WHITESPACE",
    "first_element_field",
    "is_blank",
    "largest_image_url",
    "list_size",
    "month_label",
    "pad_partial_date",
    "parse_chart_file_name",
    "parse_partial_date",
    "round_ratio",
    "safe_int",
    "scaled_integer",
    "strip_text",
    "uri_id",
    "utc_date",
]
