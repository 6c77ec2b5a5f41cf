"""DuckDB batch reference queries for the final results of ``basketwood.plans.streams``."""

from basketwood.plans.shared_sql import (
    LINE_BASKETS,
    LINE_RECORDS,
    REQUESTS,
    cell_ctes,
    mining_ctes,
    scoring_ctes,
)

_DEDUPLICATED_BASKETS = (
    f"{LINE_BASKETS}, delivered AS (SELECT DISTINCT * FROM line_baskets)"
)

CURRENT_RULES = f"""
WITH RECURSIVE {_DEDUPLICATED_BASKETS},{mining_ctes("SELECT 0 AS grp, items FROM delivered", 0.05)}
SELECT array_to_string(antecedent, ' ') AS antecedent, consequent, freq, confidence
FROM rules WHERE confidence >= 0.6"""

DAILY_ITEMS = f"""
WITH {_DEDUPLICATED_BASKETS}
SELECT sold_day, item, count(*) AS freq, day_baskets
FROM (SELECT sold_at::DATE AS sold_day, count(*) OVER (PARTITION BY sold_day) AS day_baskets,
             unnest(items) AS item
      FROM delivered WHERE received_at <= sold_at + INTERVAL 168 HOURS)
GROUP BY ALL HAVING freq >= ceil(0.05::DOUBLE * day_baskets)"""

QUARANTINED_BASKETS = f"""
WITH {_DEDUPLICATED_BASKETS}
SELECT basket_id, if(sold_at IS NULL, 'undated', 'late') AS reason
FROM delivered WHERE coalesce(received_at > sold_at + INTERVAL 168 HOURS, true)"""

_WINDOWED_BASKETS = """
    SELECT date_trunc('week', sold_at)::DATE - unnest([0, 7, 14, 21]) AS grp, items
    FROM delivered WHERE sold_at IS NOT NULL"""

WINDOW_ITEMSETS = f"""
WITH RECURSIVE {_DEDUPLICATED_BASKETS},{mining_ctes(_WINDOWED_BASKETS, 0.05, 10)}
SELECT grp AS window_start, array_to_string(items, ' ') AS itemset, freq, n AS window_baskets
FROM itemsets NATURAL JOIN sizes"""

FILE_CLASS_COUNTS = f"""
SELECT file_name, income, count(*) AS records,
       (sum(count(*)) OVER (PARTITION BY file_name))::BIGINT AS file_records
FROM ({LINE_RECORDS}) GROUP BY file_name, income QUALIFY income IS NOT NULL"""

# Category codes are omitted because their assignment depends on how the input is micro-batched.
DISCOVERED_CATEGORIES = f"""
WITH {cell_ctes(REQUESTS)}
SELECT column_index, cell AS category, count(*) AS requests, min(received_at)::DATE AS first_day
FROM cells JOIN records USING (id) WHERE is_category GROUP BY ALL"""

PREDICTIONS = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, "income_live")}
SELECT id AS request_id, leaf, predicted, probability FROM scored"""

LATEST_PREDICTIONS = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, "income_live")}
SELECT person_id, request_id, predicted, probability
FROM records JOIN scored USING (id) WHERE person_id IS NOT NULL AND sent_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY sent_at DESC, request_id DESC) = 1"""

DAILY_ERRORS = f"""
WITH RECURSIVE {scoring_ctes(REQUESTS, "income_live")}
SELECT sent_at::DATE AS sent_day, count(*) AS requests, count(income) AS labelled,
       count(*) FILTER (income <> predicted) AS wrong, wrong / nullif(labelled, 0) AS error_rate
FROM records JOIN scored USING (id) WHERE sent_at IS NOT NULL GROUP BY sent_day"""
