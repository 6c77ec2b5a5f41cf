"""Synthetic edge-case rows for the input formats. Many are intentionally malformed."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketwood import census

NUMBERS = [
    " 40",
    "+40",
    "040",
    "4.0E1",
    ".5",
    "5.",
    "-0",
    "1e-400",
    "1234567890123456789012",
]
NOT_NUMBERS = [
    *("", " ", "?", ".", "NaN", "Infinity", "1e999"),
    *("1d", "0x1p3", "1_0", "\u0664", "4\t", "4\n"),
]
TRICKY_STRINGS = [
    "\xe9",
    "e\u0301",
    "\xc9",
    "\uff5e",
    "\U0001f600",
    "a_b_",
    "a|b",
    "%s",
    "it's",
    "a\\b",
]

RECORD = (
    "37,Company,2468,Trade-cert,8,Wedded,Fitter,Head,Group-A,M,0,0,46,Veldrania,low"
)
RECORD_FIELDS = RECORD.split(",")
NUMERIC_FIELDS = "38,8,80906,9,8,0,2,2,1,1,0,0,25,19,1".split(",")
MONDAY = datetime(2025, 3, 3)


def _replace_field(fields: list, index: int, value: str | None) -> list:
    return [*fields[:index], value, *fields[index + 1 :]]


def _with_negative_ids(rows: list) -> list[tuple]:
    """Prepend a negative ID to each row to avoid collisions with IDs in the source tables."""
    return [(-number, *row) for number, row in enumerate(rows, start=1)]


def _census_cells() -> list[list]:
    values = [*NUMBERS, *NOT_NUMBERS, *TRICKY_STRINGS, None]
    return [
        _replace_field(RECORD_FIELDS, index, value)
        for index in (0, 1, 12, 14)
        for value in values
    ] + [[None] * 15]


def _baskets() -> list[tuple]:
    week = timedelta(hours=168)
    lines = ["", "   ", " a  a b ", "a\tb", None, *[" ".join(TRICKY_STRINGS[:5])] * 70]
    rows = [(7, MONDAY, MONDAY, line) for line in lines] + [
        (None, None, MONDAY, "a b"),
        (7, MONDAY, MONDAY + week, "on time"),
        (7, MONDAY, MONDAY + week + timedelta(microseconds=1), "just late"),
        (7, MONDAY - timedelta(microseconds=1), MONDAY, "sunday night"),
        (
            8,
            datetime(2025, 9, 1),
            datetime(2025, 9, 1),
            " ".join(f"i{n}" for n in range(300)),
        ),
    ]
    rows_with_ids = _with_negative_ids(rows)
    return rows_with_ids + rows_with_ids[-3:] * 2


def _census_lines() -> list[tuple]:
    quoted_values = [
        '"a,b"',
        '"a""b"',
        '""',
        '""""',
        '"open',
        '"a"b',
        'a"b',
        ' "a"',
        '"a" ',
        '","',
    ]
    lines = [
        census.HEADER,
        *(
            ",".join(fields)
            for fields in _census_cells()
            if None not in fields and "4\n" not in fields
        ),
        *(
            ",".join(_replace_field(RECORD_FIELDS, index, value))
            for index in (0, 6, 14)
            for value in quoted_values
        ),
        *(
            "",
            None,
            "," * 14,
            "," * 15,
            census.HEADER,
            census.HEADER.upper(),
            census.HEADER + " ",
        ),
    ]
    rows = [("odd.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    other_file_rows = [
        ("null.csv", 1, None),
        ("b.csv", 1, None),
        ("b.csv", 2, "x,y,"),
        ("b.csv", 3, "1,2"),
    ]
    return _with_negative_ids(rows + other_file_rows)


def _requests() -> list[tuple]:
    models = ["income_live", "income_flat", "income_deep", "INCOME_LIVE", "", None]
    rows = [
        (
            index % 3 or None,
            MONDAY if index % 5 else None,
            MONDAY,
            models[index % len(models)],
            *fields,
        )
        for index, fields in enumerate(_census_cells())
    ]
    rows_with_ids = _with_negative_ids(rows)
    return rows_with_ids + rows_with_ids[::4]


def _numeric_lines() -> list[tuple]:
    values = [
        value
        for value in (*NUMBERS, *NOT_NUMBERS, "1.0", "-1", "2")
        if "\n" not in value
    ]
    lines = [
        ",".join(_replace_field(NUMERIC_FIELDS, index, value))
        for index in (0, 1, 14)
        for value in values
    ]
    return _with_negative_ids(
        [(line,) for line in (*lines, None, "", "1", ",".join(NUMERIC_FIELDS) + ",")]
    )


def _sparse_lines() -> list[tuple]:
    lines = [
        *(
            None,
            "",
            "  ",
            " # note",
            "#",
            "1",
            " 0  1:0  007:-.5e1 ",
            "+1.0 2:1",
            "-0 3:1",
        ),
        *(
            "x 1:1",
            "1:1 2:1",
            "1e999 1:1",
            "1 1:1e999",
            "1 1:",
            "1 :1",
            "1 1:1:1",
            "1 +1:1",
        ),
        *(
            "1 1234567890:1",
            "1 0:1",
            "1 2:1 0:1",
            "1 2:1 2:1",
            "1 3:1 2:1",
            "3 0:1 x",
            "1\t1:1",
        ),
        *("2 1:1", "1 999999999:1"),
    ]
    return _with_negative_ids([(line,) for line in lines])


def _stored_itemsets() -> list[tuple]:
    return [
        (-1, ["b", "a"], 5, 20),
        (-1, ["a", "b"], 10, 30),
        (-1, ["c", "a", "b"], 6, 20),
        (-1, TRICKY_STRINGS[3:5], 2**40, 20),
        (-1, TRICKY_STRINGS[4:5], 2**40 + 1, 20),
        (-2, ["a"], 3, 4),
    ]


def _embeddings() -> list[tuple]:
    invalid_vectors = [[0.5] * 63 + [value] for value in (None, math.nan, math.inf)]
    rows = [(vector, 1) for vector in (*invalid_vectors, None, [], [0.5] * 65)]
    return _with_negative_ids([*rows, ([0.5] * 64, None), ([0.5] * 64, -7)])


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the Parquet tables from ``source`` to ``target``, appending their edge-case rows."""
    edge_cases = {
        "basket_lines": _baskets(),
        "census_lines": _census_lines(),
        "census_records": _with_negative_ids(_census_cells()),
        "scoring_requests": _requests(),
        "numeric_lines": _numeric_lines(),
        "sparse_lines": _sparse_lines(),
        "stored_itemsets": _stored_itemsets(),
        "embeddings": _embeddings(),
        "customer": _with_negative_ids(
            [(value, 0, 0.0, value) for value in (*NUMBERS, *TRICKY_STRINGS, "", None)]
        ),
    }
    for path in source.glob("*.parquet"):
        table = pq.read_table(path)
        records = [
            dict(zip(table.column_names, row)) for row in edge_cases.get(path.stem, [])
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(pa.concat_tables([table, edge_case_table]), target / path.name)
