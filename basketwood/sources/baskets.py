"""Parse basket files (one basket per line) and format itemsets and rules as text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.items import format_itemset, line_items
from basketwood.functions.numbers import plain_decimal

# Report line formats. Itemsets: items, frequency. Rules: antecedent, consequent, confidence.
ITEMSET_FORMAT = "[[%s]], %d"
RULE_FORMATS = {"spaced": "[%s] => [%s], %s", "compact": "[%s]=>[%s]  %s"}


def parse_baskets(
    lines: DataFrame, *passthrough_cols: Column | str, separator: str = " "
) -> DataFrame:
    """Parse each non-null ``line`` into ``items``. A blank line yields an empty basket."""
    # A non-nullable array stops Spark from re-evaluating the split just for a null check.
    items = F.coalesce(line_items(F.col("line"), separator), F.array())
    return lines.filter(F.isnotnull("line")).select(
        *passthrough_cols, items.alias("items")
    )


def format_itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Format each itemset as a ``line`` such as ``[[a, b]], 4``."""
    line = F.format_string(ITEMSET_FORMAT, format_itemset("items", ", "), "freq")
    return itemsets.select(line.alias("line"))


def format_rule_lines(rules: DataFrame) -> DataFrame:
    """Write each rule as one ``line`` per ``style``, such as ``[a, b] => [c], 0.8``."""
    formatted = rules.select(
        format_itemset("antecedent", ", ").alias("antecedent"),
        "consequent",
        plain_decimal(F.col("confidence")).alias("confidence"),
    )
    line_structs = [
        F.struct(
            F.lit(style).alias("style"),
            F.format_string(template, *formatted.columns).alias("line"),
        )
        for style, template in RULE_FORMATS.items()
    ]
    return formatted.select(F.inline(F.array(*line_structs)))
