"""Expressions for converting text and column values to items, and formatting itemsets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwood.functions.columns import named

_POSITION_DIGITS = 4


def split_exactly(text: Column, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty tokens."""
    # Escape only regex metacharacters: Java has a non-regex fast path for a single character.
    pattern = "".join(
        f"\\{char}" if char in ".$|()[{^?*+\\" else char for char in separator
    )
    return F.split(text, pattern)


def line_items(line: Column, separator: str = " ") -> Column:
    """Return the distinct non-empty items in a basket line."""
    return F.array_distinct(F.array_remove(split_exactly(line, separator), ""))


def format_itemset(items: Column | str, separator: str = " ") -> Column:
    """Format an itemset as a delimited string, preserving item order."""
    return F.array_join(items, separator)


def row_to_items(columns: Sequence[str]) -> Column:
    """Convert a row's non-null values to a basket of ``column=value`` items.

    Each item is prefixed with its column index, so that sorted itemsets are in column order.
    """
    items = [
        F.concat(F.lit(get_item_prefix(columns, name)), named(name)) for name in columns
    ]
    return F.array_compact(F.array(*items))


def get_item_prefix(columns: Sequence[str], name: str) -> str:
    """Return the prefix that ``row_to_items`` adds to the given column's values."""
    return f"{columns.index(name):0{_POSITION_DIGITS}d}{name}="


def format_row_items(items: Column | str) -> Column:
    """Format an itemset of ``row_to_items`` items as ``race=A & sex=F``."""
    stripped_items = F.transform(
        items, lambda item: F.substr(item, F.lit(_POSITION_DIGITS + 1))
    )
    return F.array_join(stripped_items, " & ")
