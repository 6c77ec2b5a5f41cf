"""DuckDB reference queries for the deterministic results of ``basketwood.plans.training``."""

from basketwood.plans.shared_sql import (
    NUMERIC_EXAMPLES,
    RECORDS,
    TEXT_FEATURE_NAMES,
    cell_ctes,
)

# For two classes, Gini impurity weighted by row count is 2ab / (a + b). These expressions expect
# class counts ``a`` and ``b`` for the node, and ``left_a`` and ``left_b`` for its left child.
_GINI_BEFORE_SPLIT = "2 * a * b / (a + b) / (a + b)"
_GINI_AFTER_SPLIT = """(
    2 * left_a * left_b / (left_a + left_b)
    + coalesce(2 * (a - left_a) * (b - left_b) / nullif(a + b - left_a - left_b, 0), 0)
) / (a + b)"""

BEST_SPLITS = f"""
WITH {cell_ctes(f"{RECORDS} WHERE income IN ('low', 'high')")},
counted AS (
    SELECT column_name,
           if(column_name IN {TEXT_FEATURE_NAMES}, coalesce(cell, '?'), NULL) AS category,
           if(column_name IN {TEXT_FEATURE_NAMES}, NULL, coalesce(num, 0)) AS value,
           count_if(income = 'low') AS lows, count_if(income = 'high') AS highs
    FROM cells JOIN records USING (id) WHERE column_name <> 'income' GROUP BY ALL),
cuts AS (
    SELECT column_name, sum(lows) OVER whole AS a, sum(highs) OVER whole AS b,
           sum(lows) OVER so_far AS left_a, sum(highs) OVER so_far AS left_b
    FROM counted
    WINDOW whole AS (PARTITION BY column_name),
           so_far AS (PARTITION BY column_name ORDER BY coalesce(value, highs / (lows + highs))))
SELECT column_name, count(*) AS distinct_values, min({_GINI_BEFORE_SPLIT}) AS impurity_before,
       min({_GINI_AFTER_SPLIT}) AS impurity_after
FROM cuts GROUP BY column_name"""


def _tree_level_ctes(depth: int) -> str:
    """Build CTEs that find each node's best split at ``depth`` and assign rows to its children."""
    return f"""
cuts{depth} AS (
    SELECT node, feature, value,
           sum(count_if(label = 0)) OVER whole AS a, sum(count_if(label = 1)) OVER whole AS b,
           sum(count_if(label = 0)) OVER so_far AS left_a,
           sum(count_if(label = 1)) OVER so_far AS left_b
    FROM (SELECT node, label, unnest(range(14))::INT AS feature, unnest(features) AS value
          FROM rows{depth})
    GROUP BY node, feature, value
    WINDOW whole AS (PARTITION BY node, feature),
           so_far AS (PARTITION BY node, feature ORDER BY value)),
splits{depth} AS MATERIALIZED (
    SELECT DISTINCT ON (node) node, feature, value AS threshold
    FROM (SELECT *, {_GINI_BEFORE_SPLIT} - {_GINI_AFTER_SPLIT} AS gain, max(gain) OVER (PARTITION BY node) AS best
          FROM cuts{depth} WHERE left_a + left_b < a + b)
    WHERE best > 1e-12 AND gain >= best - 1e-12 ORDER BY node, feature, value),
rows{depth + 1} AS MATERIALIZED (
    SELECT 2 * node + (features[feature + 1] > threshold)::INT AS node, label, features
    FROM rows{depth} JOIN splits{depth} USING (node))"""


EXACT_TREE = f"""
WITH {NUMERIC_EXAMPLES},
rows0 AS (SELECT 1 AS node, label, features FROM encoded WHERE label IN (0, 1)),
{",".join(map(_tree_level_ctes, range(5)))}
SELECT node, feature, threshold, count(*) FILTER (label = 0) AS zeros,
       count(*) FILTER (label = 1) AS ones, (ones > zeros)::INT AS predicted
FROM ({" UNION ALL ".join(f"FROM rows{depth}" for depth in range(6))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits{depth}" for depth in range(5))}) USING (node)
GROUP BY node, feature, threshold"""
