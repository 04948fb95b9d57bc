"""Text cleaning: Unicode-aware trimming, lenient integer parsing and URI ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as white space, in code point order:
# TAB, LF, VT, FF, CR, the information separators U+001C-U+001F, SPACE, NEL (U+0085),
# NO-BREAK SPACE (U+00A0), OGHAM SPACE MARK (U+1680), the spaces U+2000-U+200A,
# LINE and PARAGRAPH SEPARATOR (U+2028, U+2029), NARROW NO-BREAK SPACE (U+202F),
# MEDIUM MATHEMATICAL SPACE (U+205F) and IDEOGRAPHIC SPACE (U+3000).
# Spark's plain trim() removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0 "
    + "".join(chr(cp) for cp in range(0x2000, 0x200B))
    + "    　"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    ``btrim`` with a character set is a code-point-aware, codegen-friendly expression, so no
    regular expression runs per row.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def safe_int(c: Column | str) -> Column:
    """Parse a chart cell as a whole integer: commas removed, white space stripped.

    Blank text, words such as ``n/a``, decimals and out-of-range values give null: after
    stripping, ``try_cast`` accepts exactly an optional sign followed by ASCII digits.
    """
    return strip_text(F.replace(_col(c), F.lit(","), F.lit(""))).try_cast("bigint")


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    return F.coalesce(strip_text(c) == F.lit(""), F.lit(True))


def uri_id(c: Column | str) -> Column:
    """The part of a ``kind:type:id`` URI after its last colon; '' for blank or null."""
    return F.substring_index(F.coalesce(_col(c), F.lit("")), ":", -1)
