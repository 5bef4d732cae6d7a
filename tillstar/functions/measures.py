"""Measures: product weights, money amounts, channels and durations."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Grams per ounce used by the catalogue's weight conversion.
GRAMS_PER_OUNCE = 28.35

_NUM = r"([0-9]*\.?[0-9]+)"
_UNIT = r"(kg|g|ml|oz)"
_TAIL = r"(?: ?\.)?\s*$"
# Weight layouts: a pack "k x amount[unit]", a pack "amount unit x k", or a
# single "amount[unit]"; each may end with a stray " .".
PACK_FACTOR_FIRST = rf"^\s*{_NUM}\s*[x*]\s*{_NUM}\s*{_UNIT}?{_TAIL}"
PACK_FACTOR_LAST = rf"^\s*{_NUM}\s*{_UNIT}\s*[x*]\s*{_NUM}{_TAIL}"
SINGLE_AMOUNT = rf"^\s*{_NUM}\s*{_UNIT}?{_TAIL}"


def _to_kg(amount: Column, unit: Column, bare_unit: str) -> Column:
    unit = F.when(unit == "", F.lit(bare_unit)).otherwise(unit)
    return (F.when(unit == "kg", amount)
            .when(unit.isin("g", "ml"), amount / 1000.0)
            .when(unit == "oz", amount * GRAMS_PER_OUNCE / 1000.0))


def weight_is_readable(c: Column | str) -> Column:
    """True when the weight text has one of the known layouts."""
    c = _col(c)
    return c.rlike(PACK_FACTOR_FIRST) | c.rlike(PACK_FACTOR_LAST) | c.rlike(SINGLE_AMOUNT)


def parse_weight_kg(c: Column | str) -> Column:
    """Convert weight text to kilograms; null when the text is unreadable.

    ``kg`` counts as is; ``g`` and ``ml`` are divided by 1000; ``oz`` is
    multiplied by 28.35 and divided by 1000. A bare number is kilograms, a
    bare pack amount is grams, and a pack multiplies by its factor.
    """
    c = _col(c)

    def grp(pattern: str, i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    first = (grp(PACK_FACTOR_FIRST, 1).cast("double")
             * _to_kg(grp(PACK_FACTOR_FIRST, 2).cast("double"), grp(PACK_FACTOR_FIRST, 3), "g"))
    last = (grp(PACK_FACTOR_LAST, 3).cast("double")
            * _to_kg(grp(PACK_FACTOR_LAST, 1).cast("double"), grp(PACK_FACTOR_LAST, 2), "g"))
    single = _to_kg(grp(SINGLE_AMOUNT, 1).cast("double"), grp(SINGLE_AMOUNT, 2), "kg")
    return (F.when(c.rlike(PACK_FACTOR_FIRST), first)
            .when(c.rlike(PACK_FACTOR_LAST), last)
            .when(c.rlike(SINGLE_AMOUNT), single))


def weight_class(kg: Column | str) -> Column:
    """Delivery class of a weight in kg: Light, Mid_Sized, Heavy or Truck_Required."""
    kg = _col(kg)
    return (F.when(kg < 2, "Light").when(kg < 40, "Mid_Sized")
            .when(kg < 140, "Heavy").when(kg >= 140, "Truck_Required"))


def availability_flag(removed: Column | str) -> Column:
    """False exactly when the catalogue marks the product ``Removed``; null counts as available."""
    return ~_col(removed).eqNullSafe("Removed")


def sales_channel(store_type: Column | str) -> Column:
    """``Web`` for the web portal store, ``Offline`` for every other store (null included)."""
    return F.when(_col(store_type).eqNullSafe("Web Portal"), "Web").otherwise("Offline")


def money(c: Column | str, precision: int = 18) -> Column:
    """A money value as an exact decimal with two places."""
    return _col(c).cast(f"decimal({precision},2)")


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Sale-line amount: the unit price rounded half up to cents, times the quantity.

    Exact decimal arithmetic; a null quantity gives a null amount.
    """
    return _col(price).cast("decimal(12,2)") * _col(quantity).cast("decimal(10,0)")


def share_percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half up to two places, from the exact ratio."""
    p = _col(part).cast("decimal(18,2)") * F.lit(100).cast("decimal(3,0)")
    w = _col(whole).cast("decimal(18,2)")
    return F.round(p / w, 2).cast("decimal(5,2)")


def format_duration(micros: Column | str) -> Column:
    """Render microseconds as ``hours: H minutes: M seconds: S.ffffff``.

    Hours are not capped at 24, minutes run 0-59, no leading zeros; null stays null.
    """
    m = _col(micros).cast("long")
    hours = F.floor(m / F.lit(3_600_000_000))
    minutes = F.floor((m % F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = F.floor((m % F.lit(60_000_000)) / F.lit(1_000_000))
    fraction = m % F.lit(1_000_000)
    return F.when(m.isNotNull(), F.format_string(
        "hours: %d minutes: %d seconds: %d.%06d", hours, minutes, seconds, fraction))
