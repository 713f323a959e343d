"""Fields of wide daily-profile CSV lines: ``sensor,yyyy-MM-dd,v1,...``.

Lines are split on every comma (no quoting), each field is trimmed of white
space and trailing empty fields are dropped.  Value fields become doubles: a
blank is 0.0, a decimal number its value; anything else marks the line as junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.functions.values import PLAIN_DECIMAL


def split_fields(line: Column | str) -> Column:
    """Trimmed fields of a line, without trailing empty fields.

    Trailing empty fields are exactly the line's trailing run of commas and
    white space, so that run is cut before splitting.  An all-blank line gives
    an empty array.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, r"[\s,]+$", "")
    fields = F.transform(F.split(stripped, ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(fields)


def _value_fields(fields: Column) -> Column:
    n = F.size(fields)
    return F.when(n > 2, F.slice(fields, 3, F.greatest(n - 2, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )


def bad_value_count(fields: Column) -> Column:
    """How many value fields are neither blank nor a plain decimal number."""
    vals = _value_fields(fields)
    return F.size(F.filter(vals, lambda x: (x != "") & ~x.rlike(PLAIN_DECIMAL)))


def profile_values(fields: Column) -> Column:
    """Value fields (the third on) as doubles, blanks as 0.0.

    Only meaningful on lines where :func:`bad_value_count` is 0.
    """
    vals = _value_fields(fields)
    return F.transform(vals, lambda x: F.when(x == "", F.lit(0.0)).when(x.rlike(PLAIN_DECIMAL), x.cast("double")))
