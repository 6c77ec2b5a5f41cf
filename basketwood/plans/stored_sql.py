"""DuckDB reference queries for ``basketwood.plans.stored``."""

from basketwood.plans.shared_sql import LINE_BASKETS, RULES

_WITH_STORED_ITEMSETS = f"""
WITH itemsets AS (
    SELECT run_id AS grp, list_sort(itemset) AS items, max(freq) AS freq
    FROM stored_itemsets GROUP BY ALL),
{RULES}"""

CONFIDENT_RULES = f"""{_WITH_STORED_ITEMSETS}
SELECT grp AS run_id, array_to_string(antecedent, ' ') AS antecedent, consequent, confidence
FROM rules WHERE confidence >= 0.6"""

CANDIDATES = f"""{_WITH_STORED_ITEMSETS}
SELECT grp AS run_id, array_to_string(antecedent, ' ') AS antecedent, consequent, freq
FROM candidates"""

SUPPORTS = f"""{_WITH_STORED_ITEMSETS}
SELECT grp AS run_id, array_to_string(items, ' ') AS itemset, len(items)::INT AS item_count, freq,
       freq / (SELECT max(s.run_baskets) FROM stored_itemsets s WHERE s.run_id = grp) AS support
FROM itemsets"""

STAGE_COUNTS = f"""{_WITH_STORED_ITEMSETS}
SELECT grp AS run_id, count(*) AS itemsets,
       (SELECT count(*) FROM candidates c WHERE c.grp = i.grp) AS candidates,
       (SELECT count(*) FROM rules r WHERE r.grp = i.grp) AS scored_rules,
       (SELECT count(*) FROM rules r WHERE r.grp = i.grp AND confidence >= 0.6) AS kept_rules
FROM itemsets i GROUP BY grp"""

CURRENT_COUNTS = f"""
WITH {LINE_BASKETS},
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS set_no, *
    FROM (SELECT list_sort(itemset) AS items, count(DISTINCT run_id) AS runs
          FROM stored_itemsets GROUP BY ALL)),
matches AS (
    SELECT set_no
    FROM (SELECT set_no, len(items) AS size, unnest(items) AS item FROM sets)
    JOIN (SELECT row_number() OVER () AS basket, unnest(items) AS item FROM line_baskets)
        USING (item)
    GROUP BY set_no, size, basket HAVING count(*) = size)
SELECT array_to_string(items, ' ') AS itemset, runs, count(matches.set_no) AS freq_now,
       freq_now / nullif((SELECT count(*) FROM line_baskets), 0) AS support_now
FROM sets LEFT JOIN matches ON matches.set_no = sets.set_no GROUP BY items, runs"""
