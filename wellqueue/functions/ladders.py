"""Ordered rule sets, each compiled to a single ``CASE`` expression."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

LEAST_URGENT_LEVEL = 5
NULL_LEVEL_SORT_KEY = 2**31


@dataclass(frozen=True)
class Band:
    """A threshold band covering values less than ``below`` that match no earlier band."""

    below: float
    level: int | None = None
    text: str = ""


def first_match(rules: Iterable[tuple[Column, Any]]) -> Column:
    """Return the value of the first matching (condition, value) rule, or null if none match."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(None) if case_expr is None else case_expr


def last_match(rules: Sequence[tuple[Column, Any]]) -> Column:
    """Like `first_match`, but later rules take precedence."""
    return first_match(reversed(rules))


def band_level(value: Column, bands: Sequence[Band]) -> Column:
    """Return the level of the band containing ``value``, or null if the value is null or beyond the last band."""
    return first_match((value < band.below, band.level) for band in bands).cast("int")


def band_text(value: Column, bands: Sequence[Band]) -> Column:
    """Return the text of the band containing ``value``, or null if the value is null or beyond the last band."""
    return first_match((value < band.below, band.text) for band in bands)


def default_level(level: Column | str, default: int = LEAST_URGENT_LEVEL) -> Column:
    """Replace a null ``level`` with ``default``."""
    return coalesce(level, lit(default))


def priority_sort_key(level_col: str) -> Column:
    """Build a non-null sort key from a level column. Lower values are more urgent and null levels sort last."""
    return coalesce(col(level_col).cast("long"), lit(NULL_LEVEL_SORT_KEY))
