"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinels(c: Column | str, tokens: Iterable[str] = ("NULL",)) -> Column:
    """Null a cell that equals one of ``tokens`` exactly (whole cell, case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def null_if_matches(c: Column | str, pattern: str) -> Column:
    """Null a whole cell when the regular expression ``pattern`` finds a match in it."""
    c = _col(c)
    return F.when(~c.rlike(pattern), c)


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def repair_email(c: Column | str) -> Column:
    """Turn each ``@@`` into ``@`` in one left-to-right pass; null a value left without ``@``."""
    fixed = replace_text(c, "@@", "@")
    return F.when(fixed.contains("@"), fixed)


def remap_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass unchanged."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def digits_only(c: Column | str) -> Column:
    """Keep only the digits of a text value (a sign or decimal point is lost too)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
