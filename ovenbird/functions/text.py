"""Text cleaning and normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    collect_list,
    isnotnull,
    lit,
    lower,
    named_struct,
    nullif,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Accented Spanish letters and their ASCII equivalents under the collation of the services' database.
ACCENTED, PLAIN = "áéíóúüñ", "aeiouun"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def fold_case_and_accents(text: Column | str) -> Column:
    """Build a comparison key that ignores case and Spanish accents."""
    return translate(lower(text), ACCENTED, PLAIN)


def trim_lower(text: Column | str) -> Column:
    """Build a comparison key that ignores case and surrounding whitespace."""
    return lower(trim(text))


def normalize_key(text: Column | str) -> Column:
    """Build a comparison key that ignores case, Spanish accents and surrounding whitespace."""
    return fold_case_and_accents(trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: Column | str) -> Column:
    """Replace null or empty strings with ``default`` (a literal or an expression)."""
    return coalesce(null_if_empty(text), lit(default))


def parse_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, non-empty items, trimmed and with case and accents folded."""
    items = transform(split(fold_case_and_accents(text), ","), lambda item: trim(item))
    return array_distinct(array_remove(items, ""))


def ordered_string_agg(
    text: Column | str, separator: str, *order_by: Column | str
) -> Column:
    """Aggregate function: concatenate non-null strings sorted by ``order_by``. The result is empty if there are none."""
    entry = when(
        isnotnull(text),
        named_struct(lit("place"), struct(*order_by), lit("text"), text),
    )
    return array_join(sort_array(collect_list(entry))["text"], separator)
