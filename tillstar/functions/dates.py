"""Date and time expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

# Date layouts found in the source extracts, tried in this order; the first
# one that reads the whole text wins (English month names).
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "M/d/yyyy",
    "d/M/yyyy",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS,
                     strict: bool = False, name: str = "date") -> Column:
    """Parse a date whose layout varies by row.

    Lenient mode gives null for text no layout reads; strict mode fails the
    job on such text (a null input stays null in both modes).
    """
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats])
    if not strict:
        return parsed
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unreadable {name}: "), c))).otherwise(parsed)


def expiry_month_end(c: Column | str) -> Column:
    """Turn a card expiry ``MM/YY`` into the last day of that month.

    Two-digit years 69-99 read as 19xx and 00-68 as 20xx; text that is not a
    valid month and year gives null.
    """
    first = F.try_to_date(F.concat(F.lit("1/"), _col(c)), "d/M/yy")
    first = F.when(F.year(first) > 2068, F.add_months(first, -1200)).otherwise(first)
    return F.last_day(first)


def assemble_timestamp(year: Column | str, month: Column | str, day: Column | str,
                       clock: Column | str, name: str = "date_time") -> Column:
    """Build a timestamp without zone from year, month, day and ``H:M:S`` text.

    Unpadded numbers are accepted; a missing part or an impossible date or
    time fails the job. The value is built field by field, so no session
    time zone or daylight-saving gap can shift it.
    """
    clock = _col(clock)
    parts = F.split(clock, ":")
    readable = clock.rlike(r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?$")
    built = F.try_make_timestamp_ntz(
        _col(year).try_cast("int"), _col(month).try_cast("int"), _col(day).try_cast("int"),
        parts.getItem(0).try_cast("int"), parts.getItem(1).try_cast("int"),
        parts.getItem(2).try_cast("decimal(16,6)"))
    text = F.concat_ws(" ", F.concat_ws("-", _col(year), _col(month), _col(day)), clock)
    return F.when(~readable | built.isNull(),
                  F.raise_error(F.concat(F.lit(f"impossible {name}: "), text))).otherwise(built)
