"""DuckDB reference queries for ``basketwood.plans.loading``."""

from basketwood import census
from basketwood.plans.shared_sql import (
    COLUMN_LIST,
    FEATURE_COLUMNS,
    LINE_RECORDS,
    NUMERIC_EXAMPLES,
    RECORDS,
    encoding_ctes,
    number,
    in_train_split,
)

FILE_SCHEMAS = """
WITH lines AS (
    SELECT *, len(string_split(line, ','))::INT AS width,
           first(line) OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS header
    FROM census_lines WHERE line IS NOT NULL)
SELECT file_name, len(string_split(header, ','))::INT AS header_width,
       string_split(header, ',')[-1] AS label_name,
       arg_min(width, line_no) FILTER (line <> header) AS data_width,
       count(*) FILTER (line = header) - 1 AS header_copies,
       count(*) FILTER (line <> header AND width = len(string_split(header, ','))) AS good_lines,
       count(*) FILTER (width <> len(string_split(header, ','))) AS ragged_lines
FROM lines GROUP BY file_name, header"""

PLAIN_RECORDS = f"SELECT {COLUMN_LIST} FROM ({LINE_RECORDS})"

_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'
_UNQUOTED_COLUMNS = ", ".join(
    f"CASE WHEN accepted THEN nullif(fields[{position}], '') END AS {name}"
    for position, name in enumerate(census.COLUMNS, start=1)
)

QUOTED_RECORDS = f"""
SELECT line_id, accepted, {_UNQUOTED_COLUMNS}
FROM (SELECT line_id, regexp_full_match(line || ',', '({_FIELD_PATTERN}){{15}}') AS accepted,
             list_transform(regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1),
                            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
      FROM census_lines WHERE line <> '{census.HEADER}')"""

NUMERIC_RECORDS = f"""
WITH {NUMERIC_EXAMPLES} SELECT id AS line_id, label, {FEATURE_COLUMNS} FROM encoded"""

_WITH_PARSED_SPARSE = f"""
WITH tokenized AS (
    SELECT line_id, list_filter(string_split(line, ' '), lambda t: t <> '') AS tokens
    FROM sparse_lines),
parsed AS (
    SELECT line_id, {number("tokens[1]")} AS label,
           list_transform(tokens[2:],
               lambda t: TRY_CAST(regexp_extract(t, '^([0-9]{{1,9}}):', 1) AS INT)) AS indices,
           list_transform(tokens[2:], lambda t: {number("t[strpos(t, ':') + 1:]")}) AS numbers
    FROM tokenized WHERE len(tokens) > 0 AND NOT starts_with(tokens[1], '#')),
judged AS (
    SELECT *, CASE
        WHEN label IS NULL THEN 'bad_label'
        WHEN least(list_count(indices), list_count(numbers)) < len(indices) THEN 'bad_entry'
        WHEN list_contains(indices, 0) THEN 'zero_index'
        WHEN indices <> list_sort(list_distinct(indices)) THEN 'not_rising'
        WHEN label NOT IN (0, 1) THEN 'bad_class' END AS reason
    FROM parsed)"""

SPARSE_ENTRIES = f"""{_WITH_PARSED_SPARSE}
SELECT line_id, label, unnest(if(len(indices) = 0, [0], indices)) - 1 AS feature,
       unnest(numbers) AS feature_value, coalesce(max(list_max(indices)) OVER (), 0) AS width
FROM judged WHERE coalesce(reason, 'bad_class') = 'bad_class'"""

SPARSE_REJECTS = (
    f"{_WITH_PARSED_SPARSE} SELECT line_id, reason FROM judged WHERE reason IS NOT NULL"
)

SPARSE_EXPORT_TOTALS = f"""
WITH {encoding_ctes(RECORDS)}
SELECT label::INT AS label, feature_index, count(*) AS entries, sum(value) AS total, label_lines
FROM (SELECT label, count(*) OVER (PARTITION BY label) AS label_lines,
             unnest(range(1, 15))::INT AS feature_index, unnest(features) AS value
      FROM encoded WHERE label IS NOT NULL)
WHERE value <> 0 GROUP BY ALL"""

KEYED_TRAIN_TEST_SPLIT = f"""
SELECT record_id, if({in_train_split("record_id")}, 'train', 'test') AS side, income FROM census_records"""
