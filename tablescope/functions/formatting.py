"""Display labels for dashboard values, as column expressions.

Charts and cards show amounts compactly (K and M, or lakh and crore), months
as short labels and counts with thousands separators. Keeping these as Spark
expressions lets a report carry its labels without a pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.numbers import round_half_up

# Indian numbering units: one lakh is 100,000 and one crore is 10,000,000.
LAKH = 100_000
CRORE = 10_000_000


def compact_amount(c: Column, prefix: str = "") -> Column:
    """1234567 -> '1.2M', 45600 -> '45.6K', 950 -> '950' (one decimal for K and M)."""
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = (F.when(a >= 1_000_000, F.concat(F.format_number(a / 1_000_000, 1), F.lit("M")))
            .when(a >= 1_000, F.concat(F.format_number(a / 1_000, 1), F.lit("K")))
            .otherwise(round_half_up(a).cast("bigint").cast("string")))
    return F.when(c.isNotNull(), F.concat(sign, F.lit(prefix), body))


def indian_amount(c: Column, prefix: str = "") -> Column:
    """Amounts in crore (Cr) and lakh (L): 25000000 -> '2.50 Cr', 450000 -> '4.50 L'."""
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = (F.when(a >= CRORE, F.concat(F.format_number(a / CRORE, 2), F.lit(" Cr")))
            .when(a >= LAKH, F.concat(F.format_number(a / LAKH, 2), F.lit(" L")))
            .otherwise(F.format_number(a, 0)))
    return F.when(c.isNotNull(), F.concat(sign, F.lit(prefix), body))


def month_label(c: Column) -> Column:
    """A date or 'yyyy-MM' text as a short month label: 2010-03 -> 'Mar 10'."""
    d = F.coalesce(F.try_to_date(c.cast("string"), "yyyy-MM-dd"), F.try_to_date(c.cast("string"), "yyyy-MM"))
    return F.date_format(d, "MMM yy")


def thousands(c: Column) -> Column:
    """Whole numbers with thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(c.cast("double"), 0)


def percent_label(c: Column, digits: int = 1) -> Column:
    """12.345 -> '12.3%'."""
    return F.concat(F.format_number(c, digits), F.lit("%"))


def joined(c: Column, sep: str = ", ") -> Column:
    """An array of names as one text: ['a', 'b'] -> 'a, b'."""
    return F.array_join(c, sep)


def records_json(*cols: str) -> Column:
    """The row as a JSON record that keeps NULL fields."""
    target = F.struct(*cols) if cols else F.struct("*")
    return F.to_json(target, {"ignoreNullFields": "false"})
