"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: blank, tab, new line, vertical tab, form feed, carriage
# return. Spark's one-argument trim() only removes blanks.
WHITESPACE = " \t\n\x0b\f\r"


def trim_ws(col: Column | str) -> Column:
    """Trim every kind of ASCII white space from both ends of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))
