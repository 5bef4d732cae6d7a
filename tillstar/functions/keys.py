"""Strict typing expressions: casts and checks that fail the job on a bad value.

Each check is written as a ``try_*`` conversion plus a guarded
``raise_error``, so a bad value fails whichever action evaluates the column,
and a lenient step elsewhere in the plan is never affected.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

UUID_PATTERN = (r"^\{?([0-9a-f]{8})-?([0-9a-f]{4})-?([0-9a-f]{4})-?([0-9a-f]{4})-?"
                r"([0-9a-f]{12})\}?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require(ok: Column, value: Column, message: str) -> Column:
    """Return ``value`` where ``ok`` holds (or is null), else fail with ``message``."""
    return F.when(~ok, F.raise_error(F.lit(message))).otherwise(value)


def canonical_uuid(c: Column | str, name: str = "uuid") -> Column:
    """Validate a UUID and return its lower-case 8-4-4-4-12 form; null stays null.

    Upper case, surrounding braces and omitted hyphens are accepted; any other
    text fails the job.
    """
    low = F.lower(_col(c))
    canonical = F.regexp_replace(low, UUID_PATTERN, "$1-$2-$3-$4-$5")
    ok = low.isNull() | low.rlike(UUID_PATTERN)
    return F.when(~ok, F.raise_error(F.concat(F.lit(f"invalid {name}: "), low))) \
        .otherwise(canonical)


def require_max_length(c: Column | str, n: int, name: str) -> Column:
    """Fail the job on a text value longer than ``n`` characters."""
    c = _col(c)
    return F.when(F.char_length(c) > n,
                  F.raise_error(F.concat(F.lit(f"{name} longer than {n}: "), c))).otherwise(c)


def strict_cast(c: Column | str, to: str, name: str) -> Column:
    """Cast, failing the job when a non-null value does not convert."""
    c = _col(c)
    converted = c.try_cast(to)
    return F.when(c.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {name} as {to}: "),
                                         c.cast("string")))).otherwise(converted)
