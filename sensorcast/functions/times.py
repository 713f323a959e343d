"""Reading times: wall-clock text ``year-month-day hour:minute`` with no zone.

The text is read as UTC unless a zone is given.  Every derived column is computed from the text's
own calendar fields, so results do not depend on the session time zone.

Parsing is split in two so that the optimizer never copies the parse into
many places: :func:`local_minute` is the single expression that reads the
text, and :func:`minute_fields` derives everything else from its result with
cheap arithmetic.  Filter on ``local_minute(...).isNotNull()`` and project the
fields in one ``select``; whole-stage code generation then evaluates the
parse once per row in the projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One to four digit year other than 0, then month, day, hour and minute; padding
# optional, nothing before or after.
MINUTE_TEXT = r"^(?!0+-)[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"

SLOTS_PER_DAY = 144
SLOT_MINUTES = 10
DAY_CLOSE = "23:50"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_minute(ts_text: Column | str) -> Column:
    """The time text as a zone-less timestamp, or null when it is not a real minute.

    One regular-expression match checks the shape.  Calendar checks (month 13,
    February 30, hour 24) come from the cast, which wants a year of four digits.
    """
    t = _col(ts_text)
    padded = F.concat(F.repeat(F.lit("0"), 5 - F.instr(t, "-")), t)
    return F.when(t.rlike(MINUTE_TEXT), padded.try_cast("timestamp_ntz"))


def parsed_once(df: DataFrame, ts_text: str, name: str) -> DataFrame:
    """Add ``name`` = :func:`local_minute` of ``ts_text``, evaluated once per row.

    The value is produced by a generator (``explode`` of a one-element array),
    so later filters on it or on columns derived from it stay above it and
    never copy the parse into the scan.
    """
    return df.select("*", F.explode(F.array(local_minute(ts_text))).alias(name))


def minute_fields(local: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """Columns derived from a zone-less minute: ``epoch`` (bigint seconds), ``ts``
    (timestamp instant), ``date``, ``minute_of_day``, ``hhmm``, ``on_grid``
    (minute a multiple of 10) and ``slot`` (on the grid, else null).

    ``epoch`` and ``ts`` are the instant at which clocks in ``zone`` show the
    minute: the earlier one if they show it twice, and the minute moved on by the
    skipped time if they never show it.  All other columns follow the wall clock.
    """
    local = _col(local)
    date = local.cast("date")
    minute_of_day = F.hour(local) * 60 + F.minute(local)
    epoch = F.unix_date(date).cast("long") * 86400 + minute_of_day.cast("long") * 60
    if zone != "UTC":
        epoch = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(epoch), zone))
    on_grid = F.minute(local) % SLOT_MINUTES == 0
    return {
        "epoch": epoch,
        "ts": F.timestamp_seconds(epoch),
        "date": date,
        "minute_of_day": minute_of_day,
        "hhmm": F.date_format(local, "HH:mm"),
        "on_grid": on_grid,
        "slot": F.when(on_grid, (minute_of_day / SLOT_MINUTES).cast("int")),
    }


def parse_minute(ts_text: Column | str) -> Column:
    """Reading time text as a struct of :func:`minute_fields`, null when invalid.

    Convenient for small inputs; large jobs should use :func:`local_minute`
    and :func:`minute_fields` directly (see the module notes).
    """
    local = local_minute(ts_text)
    return F.when(local.isNotNull(), F.struct(*[c.alias(n) for n, c in minute_fields(local).items()]))


def slot_labels(step_minutes: int = SLOT_MINUTES) -> list[str]:
    """The zero-padded slot labels of one day: ``00:00``, ``00:10`` ... ``23:50``."""
    if step_minutes <= 0 or (24 * 60) % step_minutes:
        raise ValueError("step_minutes must divide a day")
    return [f"{m // 60:02d}:{m % 60:02d}" for m in range(0, 24 * 60, step_minutes)]
