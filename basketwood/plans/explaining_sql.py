"""DuckDB reference queries for ``basketwood.plans.explaining``."""

from basketwood.plans.shared_sql import (
    COLUMN_NAMES,
    NODES,
    RECORDS,
    format_decimal,
    scoring_ctes,
)

_PATH_CTES = f"""
splits AS MATERIALIZED (
    SELECT model_name, node, left_node, right_node, {COLUMN_NAMES}[feature + 1] AS name,
           {format_decimal("threshold")} AS bound,
           (SELECT list(category ORDER BY list_position(left_codes, code)) FROM saved_codes
            WHERE column_index = feature AND list_contains(left_codes, code)) AS listed
    FROM saved_trees WHERE left_node <> -1),
branches AS MATERIALIZED (
    SELECT model_name, node AS parent, if(turn = 0, left_node, right_node) AS child, turn,
           name || if(listed IS NULL, [' <= ', ' > '][turn + 1], [' in ', ' not in '][turn + 1])
               AS test,
           test || coalesce('(' || array_to_string(list_sort(listed), ', ') || ')', bound) AS step,
           '(feature ' || test || coalesce(array_to_string(listed, ','), bound)
               || [')', ' )'][turn + 1] AS condition
    FROM (SELECT *, unnest([0, 1]) AS turn FROM splits)),
paths(model_name, node, parent, turns, steps, condition) AS (
    SELECT model_name, node, NULL::INT, []::INT[], []::VARCHAR[], NULL::VARCHAR
    FROM saved_trees WHERE node = 0
    UNION ALL
    SELECT p.model_name, child, p.node, list_append(turns, turn), list_append(steps, step),
           b.condition
    FROM paths p JOIN branches b ON b.model_name = p.model_name AND b.parent = p.node),
placed AS (
    SELECT *, len(turns)::INT AS depth, coalesce(array_to_string(steps, ' and '), '') AS rule_text
    FROM nodes JOIN paths USING (model_name, node))"""

_WITH_NODE_PATHS = f"WITH RECURSIVE {NODES},{_PATH_CTES}"

NODE_TABLE = f"""{_WITH_NODE_PATHS}
SELECT model_name, node, parent, depth,
       CASE WHEN left_node = -1 THEN 'leaf' WHEN len(left_codes) > 0 THEN 'categorical'
            ELSE 'continuous' END AS kind,
       if(left_node = -1, NULL, feature) AS feature, list_sum(class_counts)::BIGINT AS train_rows,
       class_code AS predicted, probability,
       1 - list_sum(list_transform(class_counts, lambda n: (n / list_sum(class_counts)) ** 2))
           AS gini
FROM placed"""

TREE_SIZES = f"""{_WITH_NODE_PATHS}
SELECT model_name, max(depth) AS depth, count(*) AS nodes,
       count(*) FILTER (left_node = -1) AS leaves,
       (count(DISTINCT feature) FILTER (left_node <> -1))::INT AS features_used
FROM placed GROUP BY model_name"""

SPLIT_CONDITIONS = f"""{_WITH_NODE_PATHS}
SELECT model_name, parent AS node, arg_min(condition, turn) AS left_condition,
       arg_max(condition, turn) AS right_condition
FROM branches GROUP BY model_name, parent"""

LEAF_RULES = f"""{_WITH_NODE_PATHS}
SELECT model_name, node AS leaf, rule_text, predicted, probability
FROM placed WHERE left_node = -1"""

EXPLAINED_RECORDS = f"""
WITH RECURSIVE {scoring_ctes(RECORDS, "income_live")},{_PATH_CTES}
SELECT id AS record_id, leaf, s.predicted, rule_text
FROM scored s JOIN placed p ON p.model_name = s.model_name AND p.node = s.leaf"""
