"""Text normalisation for labels typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing ASCII white space (space, tab, LF, VT, FF, CR) and the
# ideographic space U+3000.
_EDGE_SPACE = "^[ \\t\\n\\u000B\\f\\r\\u3000]+|[ \\t\\n\\u000B\\f\\r\\u3000]+$"


def trim_label(col) -> Column:
    """Remove leading and trailing ASCII white space and U+3000."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_city_suffix(col) -> Column:
    """Remove one trailing ``市`` (city) from an already trimmed label."""
    return F.regexp_replace(col, "市$", "")
