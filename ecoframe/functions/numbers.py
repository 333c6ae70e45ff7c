"""Parsing numbers from delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ecoframe.functions.text import col_

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
PLAIN_NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def decimal_comma(c: str | Column) -> Column:
    """Decimal-comma text as a double: ``'1,5'`` gives 1.5; ``''``, NULL and
    unparsable text give NULL."""
    text = F.nullif(F.replace(col_(c), F.lit(","), F.lit(".")), F.lit(""))
    return text.try_cast("double")


def try_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Plain decimal text (point separator) as ``decimal(precision, scale)``,
    NULL when it does not parse."""
    return col_(c).try_cast(DecimalType(precision, scale))


def plain_number(c: str | Column) -> Column:
    """Plain decimal text (point separator, optional minus) as a double, else NULL."""
    c = col_(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double"))


def is_integer_text(c: str | Column) -> Column:
    """True when the text is a base-10 integer with an optional sign."""
    return F.coalesce(col_(c).rlike(INTEGER_PATTERN), F.lit(False))


def parse_int(c: str | Column, default: int | None = None) -> Column:
    """Base-10 integer text as a long; anything else gives ``default``."""
    c = col_(c)
    value = F.when(is_integer_text(c), c.try_cast("long"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("long"))


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double; NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(col_(a).cast("double"), F.nullif(col_(b).cast("double"), F.lit(0.0)))
