"""String rules: snake-casing of type names and prefix tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

# One pass inserts "_" between a lowercase ASCII letter or any decimal digit and
# a capital, and between a capital and a capital that starts a lowercase word
# ("HTTPError" -> "HTTP_Error").
_SNAKE_BOUNDARY = r"(?<=[a-z\p{Nd}])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def snake_case(c: Column) -> Column:
    """camelCase / PascalCase / kebab-case / spaced text to snake_case.

    Dots and existing underscores are kept; only ``-`` and spaces become ``_``.
    """
    marked = F.regexp_replace(c, _SNAKE_BOUNDARY, "_")
    return F.translate(F.lower(marked), "- ", "__")


def _starts_with_any(c: Column, prefixes) -> Column:
    cond = None
    for p in prefixes:
        t = c.startswith(p)
        cond = t if cond is None else (cond | t)
    return F.coalesce(cond, F.lit(False))


def categorize(event_type: Column, table=rules.CATEGORY_PREFIXES, default: str = rules.DEFAULT_CATEGORY) -> Column:
    """Category of a normalized type by prefix; a missing type is ``default``."""
    out = None
    for prefix, category in table:
        cond = F.coalesce(event_type.startswith(prefix), F.lit(False))
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out.otherwise(F.lit(default))


def priority(event_type: Column, high=rules.HIGH_PRIORITY_PREFIXES, low=rules.LOW_PRIORITY_PREFIXES) -> Column:
    """high / low / normal by prefix; high wins over low."""
    return (
        F.when(_starts_with_any(event_type, high), F.lit("high"))
        .when(_starts_with_any(event_type, low), F.lit("low"))
        .otherwise(F.lit("normal"))
    )


def is_noise(event_type: Column, noise=rules.NOISE_TYPES) -> Column:
    return F.coalesce(event_type.isin(*noise), F.lit(False))


def blank(c: Column) -> Column:
    """True when a string column is absent (NULL) or empty."""
    return c.isNull() | (c == F.lit(""))
