"""Jobs that extract a table's categorical values and encode its rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.functions.vectors import with_dense_vectors
from basketwood.operators.encoding.cells import unpivot_categories, count_categories
from basketwood.operators.encoding.dictionary import (
    ENTRY_COLUMNS,
    ENTRY_SCHEMA,
    build_new_entries,
)
from basketwood.operators.encoding.encoder import Encoder
from basketwood.sources.delimited import CsvLayout, parse_csv
from basketwood.sources.lines import (
    get_accepted_lines,
    read_lines,
    read_lines_without_ids,
    get_rejected_lines,
)
from basketwood.sources.tables import create_local_df, read_parquet
from basketwood.sources.tokens import category_tokens
from basketwood.storage.runs import Output, Run, as_table, as_text, publish
from basketwood.storage.scratch import materialize
from basketwood.storage.versioned import VersionedTable


def list_categories(
    spark: SparkSession,
    source: str,
    output: str,
    header: str | None = None,
    separator: str = ",",
) -> Run:
    """Write the categorical values in CSV files as ``index_value`` lines.

    The last column is the class label. Writes the text outputs ``occurrences`` (one line per
    occurrence) and ``categories`` (deduplicated), and the table ``quarantine``.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    parsed_df = parse_csv(read_lines_without_ids(spark, source), layout)
    occurrences_df = unpivot_categories(
        get_accepted_lines(parsed_df), layout.columns, [layout.label]
    )
    with publish(spark, output) as run:
        run.write(
            occurrences=as_text(category_tokens(occurrences_df)),
            categories=as_text(category_tokens(occurrences_df).distinct()),
            quarantine=as_table(get_rejected_lines(parsed_df)),
        )
    return run


def encode_csv(
    spark: SparkSession,
    source: str,
    output: str,
    header: str | None = None,
    separator: str = ",",
    label: str | None = None,
    regression: bool = False,
) -> Run:
    """Encode mixed-type CSV as labelled feature vectors, using dictionaries built from the data.

    The label defaults to the last column. Writes the tables ``examples``, ``dictionary``,
    ``feature_names`` and ``quarantine``.
    """
    layout = CsvLayout.of(spark, source, header, separator)
    parsed_df = parse_csv(read_lines(spark, source), layout)
    valid_df = get_accepted_lines(parsed_df)
    encoder = Encoder.by_cell(
        valid_df, layout.columns, label or layout.label, regression
    )
    with publish(spark, output) as run:
        run.write(
            quarantine=as_table(get_rejected_lines(parsed_df)),
            **_build_encoded_outputs(valid_df, "line_id", encoder),
        )
    return run


def encode_table(
    spark: SparkSession,
    source: str,
    output: str,
    key: str,
    label: str,
    regression: bool = False,
) -> Run:
    """Encode a table as labelled feature vectors.

    All columns except the key and the label are features. Writes the tables ``examples``,
    ``dictionary`` and ``feature_names``.
    """
    df = read_parquet(spark, source)
    columns = [name for name in df.columns if name != key]
    with publish(spark, output) as run:
        run.write(
            **_build_encoded_outputs(
                df, key, Encoder.by_cell(df, columns, label, regression)
            )
        )
    return run


def _build_encoded_outputs(
    df: DataFrame, key: str, encoder: Encoder
) -> dict[str, Output]:
    labelled_df = df.filter(named(encoder.label).isNotNull())
    examples_df = encoder.encode(labelled_df, named(key), with_label=True)
    names_df = create_local_df(
        df.sparkSession, enumerate(encoder.features), "position int, name string"
    )
    return {
        "examples": as_table(with_dense_vectors(examples_df)),
        "dictionary": as_table(encoder.dictionary.table),
        "feature_names": as_table(names_df.coalesce(1)),
    }


class StoredDictionary:
    """An append-only dictionary on disk. Codes never change, so existing models stay valid.

    Each entry's ``added_in`` column holds the version that added it, starting at 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, f"{ENTRY_SCHEMA}, added_in int")

    def entries(self) -> DataFrame:
        """Return the entries from all committed merges."""
        return self._table.read()

    def start_from(self, codes_df: DataFrame) -> None:
        """Initialize from an existing dictionary. Does nothing if already initialized."""
        self._table.append(0, codes_df.withColumn("added_in", F.lit(0)))

    def merge(self, df: DataFrame, columns: Sequence[str], label: str) -> None:
        """Atomically append the categories in ``df`` that are not yet in the dictionary."""
        counts_df = count_categories(df, columns, [label])
        new_entries_df = materialize(
            build_new_entries(self.entries(), counts_df).select(*ENTRY_COLUMNS)
        )
        if not new_entries_df.isEmpty():
            version = self._table.version + 1
            self._table.append(
                version, new_entries_df.withColumn("added_in", F.lit(version))
            )


def merge_dictionary(
    spark: SparkSession,
    source: str,
    output: str,
    columns: tuple[str, ...],
    start_from: str | None = None,
) -> StoredDictionary:
    """Append a table's new categories to a stored dictionary, preserving existing codes.

    The last of ``columns`` is the class label. On first use, the dictionary is initialized from
    the table at ``start_from`` if given, and otherwise starts empty.
    """
    dictionary = StoredDictionary(spark, output)
    if start_from:
        dictionary.start_from(spark.read.parquet(start_from))
    dictionary.merge(read_parquet(spark, source), columns, columns[-1])
    return dictionary
