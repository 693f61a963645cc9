"""Numeric parsing and the exact price ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(18,5)"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(c: Column) -> Column:
    """Trimmed numeric text as decimal(18,5), rounded half away from zero.

    NULL when the text is not a finite decimal (an exponent is allowed; separators, NaN and
    infinity are not) or does not fit 13 integer digits after rounding.
    """
    return F.trim(c).try_cast(DECIMAL_TYPE)


def valid_decimal(c: Column) -> Column:
    """NULL and "" are allowed (they load as NULL); any other text must parse."""
    return c.isNull() | (c == "") | parse_decimal(c).isNotNull()


def parse_bigint(c: Column) -> Column:
    """Trimmed signed integer text as bigint; NULL for fractions, exponents or overflow."""
    t = F.trim(c)
    return F.when(t.rlike(SIGNED_INTEGER), t.try_cast("bigint"))


def valid_bigint(c: Column) -> Column:
    return c.isNull() | (c == "") | parse_bigint(c).isNotNull()


def safe_ratio(a: str, b: str, scale: int = 4) -> Column:
    """``round(a / b, scale)`` over two decimal columns, computed exactly and rounded once with
    ties away from zero; NULL when ``b`` is NULL or zero.

    Spark rounds a decimal quotient to a fixed scale before ROUND sees it, which can move a value
    across a rounding tie. So the whole part comes from an integer division, and only the rest is
    scaled, rounded by another integer division, and added.
    """
    factor = 10 ** scale
    by = f"abs(nullif({b}, 0))"
    rest = f"((abs({a}) % {by}) * {2 * factor} + {by}) div (2 * {by})"
    return F.expr(
        f"cast(cast(sign({a}) * sign({b}) as int)"
        f" * (cast(abs({a}) div {by} as decimal(19,0)) + {rest} * {1 / factor:.{scale}f})"
        f" as decimal({21 + scale},{scale}))"
    )


def previous_count(current: Column, inserted: Column) -> Column:
    """Rows before a load: current minus inserted, an absent count being zero."""
    return current - F.coalesce(inserted, F.lit(0))
