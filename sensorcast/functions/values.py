"""Reading values arrive as text and are only parsed where a job needs numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def plain_number(c: Column | str) -> Column:
    """The value as a double when, trimmed, it is a plain decimal number, else null.

    ``NaN``, ``ERR``, ``-`` and blanks give null; ``9.99e2`` gives 999.0.
    """
    s = strip_space(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))
