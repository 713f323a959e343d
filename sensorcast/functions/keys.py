"""Keys of the replicated reading store.

A stored row is ``<replica>-<sensor><epoch seconds>``, with nothing between the
sensor id and the epoch, and carries the sensor tagged as ``<replica><sensor>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def row_key(replica: Column | str, sensor: Column | str, epoch: Column | str) -> Column:
    """``<replica>-<sensor><epoch>``, e.g. ``3-DG10114641731369600``."""
    return F.concat(_col(replica).cast("string"), F.lit("-"), _col(sensor), _col(epoch).cast("string"))


def tag_sensor(replica: Column | str, sensor: Column | str) -> Column:
    """``<replica><sensor>`` with no separator."""
    return F.concat(_col(replica).cast("string"), _col(sensor))


def untag_exact(tagged: Column | str, replica: Column | str) -> Column:
    """Remove the replica's decimal text from the start of a tagged id, once."""
    tagged, prefix = _col(tagged), _col(replica).cast("string")
    rest = F.substr(tagged, F.length(prefix) + 1, F.length(tagged))
    return F.when(tagged.startswith(prefix), rest).otherwise(tagged)


def untag_first_occurrence(tagged: Column | str, digits: str) -> Column:
    """Remove the first occurrence of ``digits`` wherever it sits in the tagged id.

    This is how a prefix scan untags rows: with ``digits='1'`` replica 10's
    ``10DG1011464`` becomes ``0DG1011464``.  Unchanged when ``digits`` is absent.
    """
    tagged = _col(tagged)
    pos = F.locate(digits, tagged)
    head = F.substr(tagged, F.lit(1), pos - 1)
    tail = F.substr(tagged, pos + len(digits), F.length(tagged))
    return F.when(pos > 0, F.concat(head, tail)).otherwise(tagged)
