"""Text normalisation and recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Leading and trailing spaces removed, then upper-cased; NULL stays NULL.

    Only U+0020 is trimmed (tabs stay), and inner double spaces are kept.
    """
    return F.upper(F.trim(col_(c)))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL, ``''`` or only spaces."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def is_empty_text(c: str | Column) -> Column:
    """True when the value is ``''`` or only spaces (NULL gives False)."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(False))


def fill_sentinels(c: str | Column, values: Iterable[str], label: str, nulls: bool = True) -> Column:
    """Replace listed junk values (and NULL when ``nulls``) with ``label``."""
    c = col_(c)
    hit = c.isin(list(values))
    if nulls:
        hit = c.isNull() | hit
    return F.when(hit, F.lit(label)).otherwise(c)


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values by their mapping; other values, NULL included, stay."""
    c = col_(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(src), F.lit(dst))
    return c if out is None else out.otherwise(c)


def map_labels(c: str | Column, mapping: Mapping) -> Column:
    """Look ``c`` up in a fixed mapping (values may be numbers or lists);
    keys outside it give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def split_part(c: str | Column, sep: str, n: int) -> Column:
    """1-based part ``n`` of ``c`` split on the literal ``sep``; ``''`` when missing."""
    return F.split_part(col_(c), F.lit(sep), F.lit(n))


def contains_double_space(c: str | Column) -> Column:
    """True when the trimmed text holds two consecutive U+0020 spaces."""
    return F.trim(col_(c)).contains("  ")
