"""Parse delimited text with a header row.

Lines are split with column expressions because Spark's CSV reader skips blank lines, repairs
malformed quotes and only drops a header at the start of a file. Here, every non-header line is
either parsed as a record or rejected.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import with_columns_evaluated_once
from basketwood.functions.items import split_exactly
from basketwood.operators.joins import lookup_join
from basketwood.sources.lines import read_first_line

_RESERVED_NAMES = frozenset(
    {"", "line_id", "file_name", "line_no", "line", "reason", "_fields"}
)


@dataclass(frozen=True)
class CsvLayout:
    """The header line and field separator shared by a set of CSV files."""

    header: str
    separator: str = ","

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        path: str,
        header: str | None = None,
        separator: str = ",",
    ) -> "CsvLayout":
        """Create a layout for the files at ``path``, reading the header if none is provided."""
        return cls(
            read_first_line(spark, path) if header is None else header, separator
        )

    @cached_property
    def columns(self) -> tuple[str, ...]:
        """Header column names. Empty, duplicate and reserved names get their index as a suffix."""
        names, used_names = [], set(_RESERVED_NAMES)
        for position, name in enumerate(self.header.split(self.separator)):
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
            names.append(name)
        return tuple(names)

    @property
    def label(self) -> str:
        """The name of the label column, which is the last column."""
        return self.columns[-1]


def parse_csv(lines: DataFrame, layout: CsvLayout, quoted: bool = False) -> DataFrame:
    """Drop header lines, then add one string column per field and a rejection ``reason``.

    Fields are not trimmed, and empty fields become null. With ``quoted``, a field that starts with
    a double quote extends to its closing quote, and a doubled quote inside it is an escaped quote.
    Rejection reasons are ``unreadable`` (null line), ``bad_quoting`` and ``wrong_width``.
    """
    line, fields = F.col("line"), F.col("_fields")
    split_fn = _split_quoted if quoted else split_exactly
    data_lines = lines.filter(~line.eqNullSafe(layout.header))
    reason = (
        F.when(line.isNull(), "unreadable")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(layout.columns), "wrong_width")
    )
    field_cols = [
        F.expr(f"nullif(get(_fields, {position}), '')").alias(name)
        for position, name in enumerate(layout.columns)
    ]
    return with_columns_evaluated_once(
        data_lines, _fields=split_fn(line, layout.separator)
    ).select(*lines.columns, reason.alias("reason"), *field_cols)


def _split_quoted(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'"(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+'
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({field_pattern}){sep_pattern}")
    )
    return F.when(~line.contains('"'), split_exactly(line, separator)).when(
        terminated_line.rlike(rf"\A(?:(?:{field_pattern}){sep_pattern})++\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def describe_files(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Profile each file in ``lines``, always treating its first non-null line as the header.

    Returns the header's field count and last column name, the first data line's field count, and
    counts of repeated headers and of data lines that do and don't match the header's field count.
    """
    non_null_lines = lines.filter(F.isnotnull("line"))
    headers = non_null_lines.groupBy("file_name").agg(
        F.min_by("line", F.struct("line_no", "line_id")).alias("header")
    )
    is_header = F.col("line") == F.col("header")
    width = F.when(~is_header, F.size(split_exactly(F.col("line"), separator)))
    counts_by_width = (
        lookup_join(non_null_lines, headers, ["file_name"])
        .groupBy("file_name", "header", width.alias("width"))
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
    )
    header_fields = split_exactly(F.col("header"), separator)
    is_data = F.isnotnull("width")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    grouped_by_file = counts_by_width.groupBy(
        "file_name",
        F.size(header_fields).alias("header_width"),
        F.element_at(header_fields, -1).alias("label_name"),
    )
    return grouped_by_file.agg(
        F.min_by("width", F.when(is_data, F.col("first_line"))).alias("data_width"),
        (count_lines_where(~is_data) - 1).alias("header_copies"),
        count_lines_where(F.col("width") == F.size(header_fields)).alias("good_lines"),
        count_lines_where(F.col("width") != F.size(header_fields)).alias(
            "ragged_lines"
        ),
    )
