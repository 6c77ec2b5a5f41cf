"""DuckDB reference queries for ``basketwood.plans.encoding``."""

from basketwood import census
from basketwood.plans.shared_sql import (
    COLUMN_NAMES,
    FEATURE_COLUMNS,
    LINE_RECORDS,
    NUMERIC_EXAMPLES,
    RECORDS,
    REQUESTS,
    cell_ctes,
    encoding_ctes,
    number,
)

CATEGORY_TOKENS = f"""
WITH {cell_ctes(LINE_RECORDS)}
SELECT column_index || '_' || category AS token, column_index, category, occurrences
FROM dictionary"""

ENCODED_LINES = f"""
WITH {encoding_ctes(LINE_RECORDS, codes="dictionary")}
SELECT id AS line_id, label, {FEATURE_COLUMNS} FROM encoded WHERE label IS NOT NULL"""

CATEGORICAL_CELLS = f"""
WITH {cell_ctes(RECORDS)}
SELECT id AS record_id, column_index, column_name, cell AS category FROM cells WHERE is_category"""

VOCABULARIES = f"""
WITH {cell_ctes(RECORDS)}
SELECT column_index, column_name, count(*) AS categories,
       string_agg(category, '|' ORDER BY category) AS vocabulary
FROM dictionary GROUP BY ALL"""

DICTIONARY = f"WITH {cell_ctes(RECORDS)} SELECT * FROM dictionary"

PROFILE = f"""
WITH {cell_ctes(RECORDS)}
SELECT column_index, column_name, count(id) - count(cell) AS null_cells,
       count(num) AS number_cells, count(cell) - count(num) AS text_cells,
       count(DISTINCT cell) FILTER (is_category) AS categories,
       CASE WHEN column_name = 'income' THEN 'label' WHEN categories >= 2 THEN 'categorical'
            ELSE 'continuous' END AS kind
FROM (SELECT unnest(range(15))::INT AS column_index, unnest({COLUMN_NAMES}) AS column_name)
LEFT JOIN cells USING (column_index, column_name)
GROUP BY column_index, column_name"""

TREE_PARAMETERS = f"""
WITH {cell_ctes(LINE_RECORDS)}
SELECT file_name, max(n) AS records, (max(size) FILTER (column_name = 'income'))::INT AS classes,
       count_if(size >= 2 AND column_name <> 'income')::INT AS categorical_features,
       greatest(2, max(size))::INT AS max_bins
FROM (SELECT file_name, column_name, count(*) AS n,
             count(DISTINCT cell) FILTER (is_category) AS size
      FROM cells JOIN records USING (id) GROUP BY ALL)
GROUP BY file_name"""

CLASS_HISTOGRAM = """
SELECT income, (row_number() OVER (ORDER BY income) - 1)::INT AS code, count(*) AS records,
       count(*) / sum(count(*)) OVER () AS share, (count(*) OVER ())::INT AS classes
FROM census_records WHERE income IS NOT NULL GROUP BY income"""


def _number_or_code(column: str) -> str:
    is_text = f"{column} IS NOT NULL AND ({number(column)}) IS NULL"
    code = f"dense_rank() OVER (PARTITION BY {is_text} ORDER BY {column}) - 1"
    return f"if({is_text}, {code}, coalesce({number(column)}, 0))"


ENCODED_CUSTOMERS = f"""
SELECT c_custkey, {_number_or_code("c_name")} AS name_value,
       {_number_or_code("c_mktsegment")} AS segment_value
FROM customer"""

UNSEEN_CATEGORIES = f"""
WITH {cell_ctes(REQUESTS)}
SELECT column_name, cell AS category, count(*) AS requests,
       count(*) / (SELECT count(*) FROM records) AS share, min(received_at)::DATE AS first_day
FROM cells c JOIN records USING (id)
ANTI JOIN saved_codes s ON s.column_index = c.column_index AND s.category = c.cell
WHERE is_category AND column_name <> 'income' GROUP BY column_name, cell"""

MERGED_DICTIONARY = f"""
WITH {cell_ctes(REQUESTS)}
SELECT column_index, category, code, false AS is_new FROM saved_codes
UNION ALL
SELECT column_index, category,
       (row_number() OVER (PARTITION BY column_index ORDER BY category) - 1
        + (SELECT count(*) FROM saved_codes s WHERE s.column_index = d.column_index))::INT,
       true
FROM dictionary d ANTI JOIN saved_codes USING (column_index, category)"""

_NUMBERED_FEATURES = ", ".join(f"features[{i + 1}] AS f{i}" for i in range(14))

ENCODED_FOR_OCCUPATION = f"""
WITH {cell_ctes(RECORDS)},
coded AS (
    SELECT *, cell IS NOT NULL AND (num IS NULL OR column_name = 'occupation') AS is_coded,
           if(is_coded, dense_rank() OVER (PARTITION BY column_index, is_coded ORDER BY cell) - 1,
              coalesce(num, 0)) AS value
    FROM cells)
SELECT id AS record_id, {_NUMBERED_FEATURES}, label
FROM (SELECT id, list(value ORDER BY column_index) FILTER (column_name <> 'occupation') AS features,
             max(value) FILTER (column_name = 'occupation' AND is_coded) AS label
      FROM coded GROUP BY id)
WHERE label IS NOT NULL"""

REGRESSION_LABELS = f"""
SELECT record_id, {_number_or_code("hoursperweek")} AS label,
       ({number("hoursperweek")}) IS NULL AS is_coded
FROM census_records WHERE hoursperweek IS NOT NULL"""

ENCODED_BY_KIND = f"""
WITH {cell_ctes(RECORDS)},
coded AS (
    SELECT *, coalesce(cell IN ('?', 'n/a'), true) AS missing,
           CASE WHEN missing THEN NULL
                WHEN bool_and(missing OR num IS NOT NULL) OVER (PARTITION BY column_index) THEN num
                ELSE dense_rank() OVER (PARTITION BY column_index, missing ORDER BY cell) - 1
           END AS value
    FROM cells)
SELECT id AS record_id, {FEATURE_COLUMNS}
FROM (SELECT id, list(value ORDER BY column_index) AS features FROM coded GROUP BY id)"""

ENCODED_REQUESTS = f"""
WITH {encoding_ctes(REQUESTS)}
SELECT id AS request_id, {FEATURE_COLUMNS}, label, failed_cells FROM encoded"""

_DECODED = ", ".join(
    f"""(SELECT category FROM saved_codes
         WHERE column_name = '{name}' AND code = list_append(features, label)[{i}]) AS {name}"""
    for i, name in enumerate(census.COLUMNS, start=1)
    if name not in census.NUMERIC_FEATURES
)

DECODED_LINES = f"WITH {NUMERIC_EXAMPLES} SELECT id AS line_id, {_DECODED} FROM encoded"

# Exact reference values for checking the two approximate queries within a tolerance.
CARDINALITIES = f"""
WITH {cell_ctes("SELECT request_id AS id, * FROM scoring_requests")}
SELECT column_name, count(cell) AS filled_cells, count(DISTINCT cell) AS distinct_cells,
       count(DISTINCT cell) FILTER (is_category) AS categories
FROM cells GROUP BY column_name"""

SORTED_NUMBERS = f"""
WITH {cell_ctes(RECORDS)}
SELECT column_name, list(num ORDER BY num) AS numbers
FROM cells WHERE num IS NOT NULL GROUP BY ALL"""
