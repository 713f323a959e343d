"""Column expressions shared by the operators.  None of them is a UDF."""

from sensorcast.functions.times import (
    MINUTE_TEXT,
    SLOTS_PER_DAY,
    parse_minute,
    slot_labels,
)
from sensorcast.functions.values import PLAIN_DECIMAL, plain_number, strip_space
from sensorcast.functions.keys import (
    row_key,
    tag_sensor,
    untag_exact,
    untag_first_occurrence,
)
from sensorcast.functions.fields import split_fields, profile_values, bad_value_count

__all__ = [
    "MINUTE_TEXT",
    "SLOTS_PER_DAY",
    "parse_minute",
    "slot_labels",
    "PLAIN_DECIMAL",
    "plain_number",
    "strip_space",
    "row_key",
    "tag_sensor",
    "untag_exact",
    "untag_first_occurrence",
    "split_fields",
    "profile_values",
    "bad_value_count",
]
