"""CTEs and SQL expressions shared by the DuckDB reference queries."""

from basketwood import census

COLUMN_LIST = ", ".join(census.COLUMNS)
COLUMN_NAMES = str(list(census.COLUMNS))
TEXT_FEATURE_NAMES = str(census.TEXT_FEATURES)

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(text: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') "
        f"AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"
    )


def format_decimal(value: str) -> str:
    """Return SQL that formats a double as a plain decimal string.

    Only valid for magnitudes that DuckDB prints without scientific notation.
    """
    return f"CAST({value} AS VARCHAR)"


def in_train_split(key: str) -> str:
    """Return a SQL predicate for whether a key hashes into the training set of the 70/30 split."""
    return (
        f"('0x' || substr(md5('42:' || {key}::VARCHAR), 1, 8))::BIGINT % 10000 < 7000"
    )


ITEMS = "list_sort(list_distinct(list_filter(string_split(line, ' '), lambda item: item <> '')))"

LINE_BASKETS = f"""
line_baskets AS (SELECT *, {ITEMS} AS items FROM basket_lines WHERE line IS NOT NULL)"""


def mining_ctes(baskets_sql: str, support: float, min_count: int = 1) -> str:
    """Build the ``sizes``, ``itemsets`` and ``rules`` CTEs.

    ``baskets_sql`` must return ``grp`` and sorted ``items``. Each recursive step extends a
    basket's frequent itemsets with one of its items that comes later in sort order.
    """
    return f"""
baskets AS MATERIALIZED ({baskets_sql}),
sizes AS (
    SELECT grp, count(*) AS n, greatest({min_count}, ceil({support}::DOUBLE * count(*))) AS need
    FROM baskets GROUP BY grp),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS basket, * FROM baskets),
held AS MATERIALIZED (
    SELECT * FROM (SELECT grp, basket, need, unnest(items) AS item FROM numbered NATURAL JOIN sizes)
    QUALIFY count(*) OVER (PARTITION BY grp, item) >= need),
grown(grp, basket, items, last_item) AS (
    SELECT grp, basket, [item], item FROM held
    UNION ALL
    SELECT held.grp, basket, list_append(items, item), item
    FROM grown JOIN held USING (basket) WHERE item > last_item
    QUALIFY count(*) OVER (PARTITION BY held.grp, items, item) >= need),
itemsets AS MATERIALIZED (SELECT grp, items, count(*) AS freq FROM grown GROUP BY ALL),
{RULES}"""


RULES = """
candidates AS (
    SELECT grp, list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, freq
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets WHERE len(items) > 1)),
rules AS MATERIALIZED (
    SELECT c.*, c.freq / i.freq AS confidence
    FROM candidates c JOIN itemsets i ON i.grp = c.grp AND i.items = c.antecedent)"""

_FIELDS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(census.COLUMNS, start=1)
)

# Each of these queries returns an ``id`` and the census columns.
LINE_RECORDS = f"""
    SELECT line_id AS id, file_name, {_FIELDS}
    FROM (SELECT *, string_split(line, ',') AS fields FROM census_lines)
    WHERE line <> '{census.HEADER}' AND len(fields) = {len(census.COLUMNS)}"""
RECORDS = "SELECT record_id AS id, * FROM census_records"
LABELLED_RECORDS = f"{RECORDS} WHERE income IS NOT NULL"
REQUESTS = "SELECT DISTINCT request_id AS id, * FROM scoring_requests"


def cell_ctes(records_sql: str) -> str:
    """Build CTEs for ``records``, their unpivoted ``cells`` and the category ``dictionary``."""
    return f"""
records AS MATERIALIZED ({records_sql}),
cells AS MATERIALIZED (
    SELECT *, {number("cell")} AS num,
           cell IS NOT NULL AND (num IS NULL OR column_name = 'income') AS is_category
    FROM (SELECT id, unnest(range({len(census.COLUMNS)}))::INT AS column_index,
                 unnest({COLUMN_NAMES}) AS column_name, unnest([{COLUMN_LIST}]) AS cell
          FROM records)),
dictionary AS (
    SELECT column_index, column_name, cell AS category,
           (row_number() OVER (PARTITION BY column_index ORDER BY cell) - 1)::INT AS code,
           count(*) AS occurrences
    FROM cells WHERE is_category GROUP BY column_index, column_name, cell)"""


def encoding_ctes(records_sql: str, codes: str = "saved_codes") -> str:
    """Extend ``cell_ctes`` with an ``encoded`` CTE holding each record's features and label."""
    return f"""{cell_ctes(records_sql)},
encoded AS MATERIALIZED (
    SELECT id,
           list(coalesce(num, code, 0) ORDER BY c.column_index)
               FILTER (c.column_name <> 'income') AS features,
           max(code::DOUBLE) FILTER (c.column_name = 'income') AS label,
           count_if(c.column_name <> 'income' AND coalesce(num, code) IS NULL)::INT AS failed_cells
    FROM cells c LEFT JOIN {codes} d ON d.column_index = c.column_index AND d.category = c.cell
    GROUP BY id)"""


FEATURE_COLUMNS = ", ".join(
    f"features[{position}] AS {name}"
    for position, name in enumerate(census.FEATURES, start=1)
)

NUMERIC_EXAMPLES = f"""
encoded AS MATERIALIZED (
    SELECT line_id AS id, numbers[:14] AS features, numbers[15] AS label
    FROM (SELECT line_id,
                 list_transform(string_split(line, ','), lambda f: {number("f")}) AS numbers
          FROM numeric_lines)
    WHERE len(numbers) = 15 AND list_count(numbers) = 15)"""

NODES = """
nodes AS MATERIALIZED (
    SELECT t.*, c.category AS predicted
    FROM (SELECT *, (list_position(class_counts, list_max(class_counts)) - 1)::INT AS class_code,
                 list_max(class_counts) / list_sum(class_counts) AS probability
          FROM saved_trees) t
    LEFT JOIN saved_codes c ON c.column_name = 'income' AND c.code = t.class_code)"""


def tree_traversal_ctes(model_name: str | None) -> str:
    """Build CTEs for the nodes each ``encoded`` row visits (``passed``) and its leaf (``scored``).

    If ``model_name`` is None, rows are scored with every model.
    """
    model_filter = f"model_name = '{model_name}'" if model_name else "true"
    return f"""{NODES},
passed(id, model_name, node) AS (
    SELECT id, unnest((SELECT list(model_name) FROM nodes WHERE node = 0 AND {model_filter})), 0
    FROM encoded
    UNION ALL
    SELECT id, model_name,
           if(if(len(left_codes) > 0, list_contains(left_codes, features[feature + 1]),
                 features[feature + 1] <= threshold), left_node, right_node)
    FROM passed JOIN nodes USING (model_name, node) JOIN encoded USING (id)
    WHERE left_node <> -1),
scored AS MATERIALIZED (
    SELECT id, model_name, node AS leaf, class_code, predicted, probability
    FROM passed JOIN nodes USING (model_name, node) WHERE left_node = -1)"""


def scoring_ctes(records_sql: str, model_name: str | None) -> str:
    """Build CTEs that encode records with the saved dictionary, plus ``tree_traversal_ctes``."""
    return f"{encoding_ctes(records_sql)},{tree_traversal_ctes(model_name)}"


def cell_items(columns: tuple[str, ...]) -> str:
    """Return SQL for a row's ``column=value`` items, prefixed with a digit to keep column order."""
    items = ", ".join(
        f"'{index}{name}=' || {name}" for index, name in enumerate(columns)
    )
    return f"list_filter([{items}], lambda item: item IS NOT NULL)"


def cell_items_text(items: str) -> str:
    """Return SQL that strips the ``cell_items`` sort prefixes and joins the items with ``&``."""
    return f"array_to_string(list_transform({items}, lambda item: item[2:]), ' & ')"
