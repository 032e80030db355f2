"""Column expressions for cleaning manually entered text and handling nulls."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def not_blank(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only strings."""
    return column(text).isNotNull() & (trimmed(text) != "")


def null_safe_not_equal(value: Column | str, literal: str) -> Column:
    """Return true unless the value equals ``literal``. Unlike ``!=``, this is true for nulls."""
    return ~column(value).eqNullSafe(literal)


def all_not_null(*values: Column | str) -> Column:
    """Return true if all values are non-null."""
    return reduce(and_, (column(value).isNotNull() for value in values))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def plain_form(name: Column | str) -> Column:
    """Normalize a name for matching by lowercasing it and keeping only letters and digits."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def to_map_column(mapping: Mapping[str, object]) -> Column:
    """Build a map column from string keys to literals or expressions."""
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))


def lookup_value(value: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up the value in ``mapping``, returning null if there is no matching key."""
    return F.try_element_at(to_map_column(mapping), value)


def any_row_matches(condition: Column) -> Column:
    """Aggregate to true if any row matches the condition, and false (never null) otherwise."""
    return F.coalesce(F.bool_or(condition), F.lit(False))
