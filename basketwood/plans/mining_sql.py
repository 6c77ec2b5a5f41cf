"""DuckDB reference queries for ``basketwood.plans.mining``."""

from basketwood import census
from basketwood.plans.shared_sql import (
    LINE_BASKETS,
    cell_items,
    cell_items_text,
    format_decimal,
    mining_ctes,
    in_train_split,
)


def _with_mining_ctes(
    support: float, min_count: int = 1, group: str = "0", where: str = "true"
) -> str:
    baskets_sql = f"SELECT {group} AS grp, * FROM line_baskets WHERE {where}"
    return (
        f"WITH RECURSIVE {LINE_BASKETS},{mining_ctes(baskets_sql, support, min_count)}"
    )


_ITEMSET = "array_to_string(items, ' ') AS itemset"
_ANTECEDENT = "array_to_string(antecedent, ' ') AS antecedent"

_RULES_WITH_LIFT = """
    SELECT r.*, r.freq / n AS support, confidence / (i.freq / n) AS lift
    FROM rules r JOIN sizes USING (grp) JOIN itemsets i ON i.items = [r.consequent]
    WHERE confidence >= 0.6"""

IDENTICAL_BASKET_COUNTS = f"""
WITH {LINE_BASKETS}
SELECT coalesce(array_to_string(items, ' '), '') AS itemset, len(items)::INT AS item_count,
       count(*) AS baskets
FROM line_baskets GROUP BY items"""

COMMON_RULES = f"""{_with_mining_ctes(0.3)}
SELECT {_ANTECEDENT}, consequent, freq, confidence FROM rules WHERE confidence >= 0.6"""

ITEMSET_LINES = f"""{_with_mining_ctes(0.3)}
SELECT '[[' || array_to_string(items, ', ') || ']], ' || freq AS report_line FROM itemsets"""

RULE_LINES = f"""{_with_mining_ctes(0.3)}
SELECT unnest(['spaced', 'compact']) AS style,
       unnest([head || ' => ' || tail || ', ' || share, head || '=>' || tail || '  ' || share])
           AS report_line
FROM (SELECT '[' || array_to_string(antecedent, ', ') || ']' AS head,
             '[' || consequent || ']' AS tail, {format_decimal("confidence")} AS share
      FROM rules WHERE confidence >= 0.6)"""

FREQUENT_ITEMSETS = f"""{_with_mining_ctes(0.005)}
SELECT {_ITEMSET}, len(items)::INT AS item_count, freq FROM itemsets"""

# The ranking is complete only if at least 500 multi-item itemsets reach 0.5% support.
RANKED_FREQUENT_ITEMSETS = f"""
SELECT row_number() OVER (ORDER BY freq DESC, item_count, itemset) AS place, itemset, freq
FROM ({FREQUENT_ITEMSETS}) WHERE item_count > 1 QUALIFY place <= 500"""

RULES_WITH_LIFT = f"""{_with_mining_ctes(0.01)}
SELECT {_ANTECEDENT}, consequent, confidence, support, lift FROM ({_RULES_WITH_LIFT})"""

COMMON_RULES_WITH_LIFT = f"""{_with_mining_ctes(0.3)}
SELECT {_ANTECEDENT}, consequent, confidence, support, lift FROM ({_RULES_WITH_LIFT})"""

PRODUCTIVE_RULES = f"""{_with_mining_ctes(0.01)}
SELECT array_to_string(r.antecedent, ' ') AS antecedent, r.consequent, r.freq, r.confidence,
       r.confidence - max(s.confidence) AS improvement
FROM rules r
JOIN (SELECT antecedent, consequent, confidence FROM rules
      UNION ALL
      SELECT [], items[1], freq / n FROM itemsets NATURAL JOIN sizes WHERE len(items) = 1) s
    ON s.consequent = r.consequent AND len(s.antecedent) = len(r.antecedent) - 1
    AND list_has_all(r.antecedent, s.antecedent)
WHERE r.confidence >= 0.6
GROUP BY r.antecedent, r.consequent, r.freq, r.confidence HAVING improvement >= 0.05"""

THRESHOLD_SWEEP = f"""{_with_mining_ctes(0.01)}
SELECT support_pct, confidence_pct,
       (SELECT count(*) FROM itemsets NATURAL JOIN sizes
        WHERE freq >= ceil(support_pct / 100 * n)) AS itemsets,
       (SELECT count(*) FROM rules NATURAL JOIN sizes
        WHERE freq >= ceil(support_pct / 100 * n) AND confidence >= confidence_pct / 100)
           AS kept_rules
FROM (SELECT support_pct, unnest([40, 60, 75, 90]) AS confidence_pct
      FROM (SELECT unnest([30, 10, 3, 1]) AS support_pct))"""

CLOSED_ITEMSETS = f"""{_with_mining_ctes(0.005)}
SELECT array_to_string(a.items, ' ') AS itemset, a.freq, count(b.freq) = 0 AS is_maximal
FROM itemsets a LEFT JOIN candidates b ON b.antecedent = a.items
GROUP BY a.items, a.freq HAVING coalesce(max(b.freq), 0) < a.freq"""

STORE_RULES = f"""{_with_mining_ctes(0.05, 10, group="store_id", where="store_id IS NOT NULL")}
SELECT grp AS store_id, {_ANTECEDENT}, consequent, freq, confidence
FROM rules WHERE confidence >= 0.6"""

_ORDER_BASKETS = """
    SELECT 0 AS grp, list_sort(list(DISTINCT p_type)) AS items
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type IS NOT NULL GROUP BY l_orderkey"""

PART_TYPE_RULES = f"""WITH RECURSIVE {mining_ctes(_ORDER_BASKETS, 0.1)}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, freq, confidence
FROM rules WHERE confidence >= 0.48"""

_MATCHES = """
    rules r JOIN grown ON grown.items = r.antecedent AND r.confidence >= 0.6
    JOIN numbered b USING (basket)"""

RECOMMENDATIONS = f"""{_with_mining_ctes(0.02)}
SELECT DISTINCT basket_id, consequent AS item, max(confidence) AS confidence,
       count(*) AS fired_rules
FROM {_MATCHES} WHERE NOT list_contains(b.items, consequent)
GROUP BY basket, basket_id, consequent"""

HOLDOUT_CONFIDENCE = f"""{_with_mining_ctes(0.01, where=in_train_split("basket_id"))},
tested AS (
    SELECT i.items, count(b.items) AS n
    FROM itemsets i
    LEFT JOIN (SELECT items, unnest(items) AS item FROM line_baskets
               WHERE NOT {in_train_split("basket_id")}) b
        ON b.item = i.items[1] AND list_has_all(b.items, i.items)
    GROUP BY i.items)
SELECT {_ANTECEDENT}, consequent, confidence AS train_confidence, part.n AS test_baskets,
       whole.n / nullif(part.n, 0) AS test_confidence
FROM rules r JOIN tested part ON part.items = r.antecedent
JOIN tested whole ON whole.items = list_sort(list_append(r.antecedent, consequent))
WHERE confidence >= 0.6"""

MONTHLY_CONFIDENCE = f"""{_with_mining_ctes(0.02)}
SELECT {_ANTECEDENT}, consequent, date_trunc('month', sold_at)::DATE AS month_start,
       count(*) AS antecedent_baskets, avg(list_contains(b.items, consequent)::INT) AS confidence
FROM {_MATCHES} WHERE sold_at IS NOT NULL GROUP BY r.antecedent, consequent, month_start"""

_CUMULATIVE_BASKETS = """
    SELECT load_no AS grp, items
    FROM line_baskets JOIN loads ON date_trunc('month', received_at) <= load_month"""

ITEMSET_CHANGES = f"""
WITH RECURSIVE {LINE_BASKETS},
loads AS (
    SELECT load_month, row_number() OVER (ORDER BY load_month) AS load_no
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS load_month FROM line_baskets)),
{mining_ctes(_CUMULATIVE_BASKETS, 0.02, 10)}
SELECT load_month, {_ITEMSET},
       CASE WHEN old_freq IS NULL THEN 'insert' WHEN new_freq IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_freq, new_freq
FROM (SELECT grp + 1 AS load_no, items, freq AS old_freq FROM itemsets)
FULL JOIN (SELECT grp AS load_no, items, freq AS new_freq FROM itemsets) USING (load_no, items)
JOIN loads USING (load_no)
WHERE old_freq IS DISTINCT FROM new_freq"""

_CENSUS_BASKETS = f"""
    SELECT 0 AS grp, {cell_items((*census.TEXT_FEATURES, census.LABEL))} AS items
    FROM census_records WHERE income IS NOT NULL"""

CLASS_RULES = f"""WITH RECURSIVE {mining_ctes(_CENSUS_BASKETS, 0.02)}
SELECT {cell_items_text("antecedent")} AS antecedent, consequent[9:] AS income,
       freq, confidence, lift
FROM ({_RULES_WITH_LIFT}) WHERE consequent[2:8] = 'income='"""
