"""String expressions for well keys, keyword matching and alert messages."""

from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substring

# Text shown for null values in messages.
MISSING_NUMBER = "nan"
MISSING_DATE = "NaT"


def api10(api: Column | str) -> Column:
    """Return the first ten characters of an API number, which identify the well; the rest identify a completion."""
    return substring(api, 1, 10)


def action_contains(action: Column, *keywords: str) -> Column:
    """Return whether ``action`` contains any of the keywords (case-sensitive). A null action returns false."""
    return coalesce(reduce(or_, map(action.contains, keywords), lit(False)), lit(False))


def format_number_text(number_col: str) -> Column:
    """Format a numeric column for a message without rounding. Doubles render like ``12.0``."""
    return coalesce(col(number_col).cast("string"), lit(MISSING_NUMBER))


def format_date_text(date_col: str) -> Column:
    """Format a date column for a message."""
    return coalesce(col(date_col).cast("string"), lit(MISSING_DATE))


def render_message(template: str, **fields: Column) -> Column:
    """Fill the ``{name}`` fields of ``template`` with string columns. A null field makes the message null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(f"message field {{{name}}} is not one of {sorted(fields)}")
        parts.append(fields[name])
    return concat(*parts)
