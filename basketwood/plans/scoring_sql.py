"""DuckDB reference queries for ``basketwood.plans.scoring``."""

from basketwood import census
from basketwood.plans.shared_sql import (
    COLUMN_NAMES,
    LABELLED_RECORDS,
    LINE_RECORDS,
    NUMERIC_EXAMPLES,
    REQUESTS,
    TEXT_FEATURE_NAMES,
    cell_items,
    cell_items_text,
    mining_ctes,
    scoring_ctes,
    tree_traversal_ctes,
)

SCORED_LINES = f"""
WITH RECURSIVE {scoring_ctes(LINE_RECORDS, "income_live")}
SELECT id AS line_id, income AS actual, predicted, probability,
       printf('%s,%s,%.6f', coalesce(income, ''), predicted, probability) AS scored_line
FROM records JOIN scored USING (id)"""

SCORED_REQUESTS = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, None)}
SELECT request_id, if(leaf IS NULL, 'no_model', 'scored') AS status, predicted,
       printf('%s,%.6f', predicted, probability) AS scored_line
FROM records LEFT JOIN scored USING (id, model_name)"""

SCORED_VECTORS = f"""
WITH RECURSIVE {NUMERIC_EXAMPLES},{tree_traversal_ctes("income_deep")}
SELECT id AS line_id, label, leaf, class_code AS predicted, probability
FROM encoded JOIN scored USING (id)"""

MISCLASSIFIED_RECORDS = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_live")}
SELECT record_id, income AS actual, predicted, leaf, probability
FROM records JOIN scored USING (id) WHERE income <> predicted"""

MODEL_ERRORS = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, None)}
SELECT model_name, count(id) AS records, count(*) FILTER (income <> predicted) AS wrong,
       wrong / nullif(count(id), 0) AS test_error
FROM (SELECT DISTINCT model_name FROM saved_trees)
LEFT JOIN (scored JOIN records USING (id)) USING (model_name)
GROUP BY model_name"""

CONFUSION_MATRIX = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_next")}
SELECT income AS actual, predicted, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY income) AS share_of_actual,
       count(*) / sum(count(*)) OVER (PARTITION BY predicted) AS share_of_predicted
FROM records JOIN scored USING (id) GROUP BY income, predicted"""

CATEGORY_ERRORS = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_live")}
SELECT column_name, cell AS category, count(*) AS records,
       count(*) FILTER (income <> predicted) AS wrong, wrong / count(*) AS error_rate
FROM records JOIN scored USING (id) JOIN cells USING (id)
WHERE cell IS NOT NULL AND column_name IN {TEXT_FEATURE_NAMES} GROUP BY column_name, cell"""

ERROR_PATTERNS = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_live")},
answers AS MATERIALIZED (
    SELECT {cell_items(census.TEXT_FEATURES)} AS items, income <> predicted AS is_wrong
    FROM records JOIN scored USING (id)),
{mining_ctes("SELECT 0 AS grp, items FROM answers WHERE is_wrong", 0.05, 5)}
SELECT {cell_items_text("i.items")} AS pattern, freq AS wrong, count(*) AS records,
       freq / count(*) AS error_rate
FROM itemsets i JOIN answers a ON list_has_all(a.items, i.items) GROUP BY i.items, freq"""

LEAF_CALIBRATION = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_next")}
SELECT node AS leaf, n.predicted, n.probability, count(id) AS records,
       count(*) FILTER (income = n.predicted) AS correct, correct / nullif(count(id), 0) AS observed
FROM nodes n LEFT JOIN (scored s JOIN records USING (id)) ON s.leaf = node
WHERE n.model_name = 'income_next' AND left_node = -1 GROUP BY node, n.predicted, n.probability"""

FEATURE_GAINS = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_next")},
costs AS (
    SELECT node, sum(n) * (1 - sum(n * n) / (sum(n) * sum(n))) AS cost
    FROM (SELECT node, count(*) AS n FROM passed JOIN records USING (id) GROUP BY node, income)
    GROUP BY node),
gains AS (
    SELECT feature, coalesce(own.cost, 0) - coalesce(l.cost, 0) - coalesce(r.cost, 0) AS gain
    FROM nodes n LEFT JOIN costs own ON own.node = n.node
    LEFT JOIN costs l ON l.node = left_node LEFT JOIN costs r ON r.node = right_node
    WHERE model_name = 'income_next' AND left_node <> -1)
SELECT {COLUMN_NAMES}[feature + 1] AS column_name, count(gain)::INT AS splits,
       if(sum(gain) >= 1e-9, sum(gain), 0) AS gain
FROM range(14) every(feature) LEFT JOIN gains USING (feature) GROUP BY feature"""

ROC_CURVE = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_next")},
rated AS (
    SELECT class_counts[2] / list_sum(class_counts) AS chance, coalesce(label = 1, false) AS is_hit
    FROM encoded JOIN scored s USING (id)
    JOIN nodes n ON n.model_name = s.model_name AND node = leaf)
SELECT cutoff, count(*) AS flagged, count(*) FILTER (is_hit) AS hits,
       hits / nullif((SELECT count_if(is_hit) FROM rated), 0) AS true_positive_rate,
       (flagged - hits) / nullif((SELECT count_if(NOT is_hit) FROM rated), 0) AS false_positive_rate
FROM (SELECT DISTINCT chance AS cutoff FROM rated) JOIN rated ON chance >= cutoff GROUP BY cutoff"""

MODEL_AGREEMENT = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, None)}
SELECT a.predicted AS live, b.predicted AS next, count(*) AS requests, count(income) AS labelled,
       count(*) FILTER (a.predicted = income) AS live_correct,
       count(*) FILTER (b.predicted = income) AS next_correct
FROM records JOIN scored a USING (id) JOIN scored b USING (id)
WHERE a.model_name = 'income_live' AND b.model_name = 'income_next' GROUP BY ALL"""

LEAF_DRIFT = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, "income_live")},
expected AS (
    SELECT node AS leaf, list_sum(class_counts) / sum(list_sum(class_counts)) OVER () AS share
    FROM nodes WHERE model_name = 'income_live' AND left_node = -1),
observed AS (
    SELECT date_trunc('month', received_at)::DATE AS month_start, leaf, count(*) AS n,
           n / sum(n) OVER (PARTITION BY month_start) AS share
    FROM records JOIN scored USING (id) GROUP BY month_start, leaf)
SELECT month_start, sum(n)::BIGINT AS records,
       1 - sum(least(observed.share, expected.share)) AS drift
FROM observed JOIN expected USING (leaf) GROUP BY month_start"""

# Pruning input: each node of the deep tree with the income labels of the records that reach it.
INCOMES_PER_NODE = f"""
WITH RECURSIVE {scoring_ctes(LABELLED_RECORDS, "income_deep")}
SELECT node, left_node, right_node, predicted, list(income) FILTER (id IS NOT NULL) AS incomes
FROM nodes LEFT JOIN (passed JOIN records USING (id)) USING (model_name, node)
WHERE model_name = 'income_deep' GROUP BY ALL"""
