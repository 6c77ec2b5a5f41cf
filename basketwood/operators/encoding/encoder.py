"""Encoding of string columns into numeric feature arrays and labels."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any, Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import (
    named,
    add_codegen_barrier,
    with_columns_evaluated_once,
)
from basketwood.functions.numbers import as_number
from basketwood.operators.encoding.cells import count_categories, fill_nulls
from basketwood.operators.encoding.dictionary import Dictionary, assign_category_codes
from basketwood.storage.scratch import materialize

OnUnknown = Literal["zero", "null", "drop", "error"]


@dataclass(frozen=True)
class Encoder:
    """Encodes numeric cells as their values and categorical cells as their dictionary codes.

    Attributes:
        dictionary: The category-to-code mapping.
        features: The feature columns, in feature array order.
        label: The label column, if any.
        text_columns: Columns treated as categorical even when their values look numeric. Include
            classification labels, but not regression labels.
        null_category: The category that replaces null features in ``text_columns``, if any.
    """

    dictionary: Dictionary
    features: tuple[str, ...]
    label: str | None = None
    text_columns: tuple[str, ...] = ()
    null_category: str | None = None

    @classmethod
    def from_saved(cls, dictionary: Dictionary, columns: Sequence[str]) -> "Encoder":
        """Create an encoder from an existing dictionary, with the last column as class label."""
        *features, label = columns
        return cls(dictionary, tuple(features), label, (label,))

    @classmethod
    def by_cell(
        cls, df: DataFrame, columns: Sequence[str], label: str, regression: bool = False
    ) -> "Encoder":
        """Fit an encoder that infers types per cell, so a column may mix numbers and codes."""
        text_columns = () if regression else (label,)
        dictionary = Dictionary.discover(df, columns, text_columns)
        return cls(dictionary, _exclude_label(columns, label), label, text_columns)

    @classmethod
    def by_column(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label: str,
        text_columns: Collection[str],
        null_category: str | None = None,
    ) -> "Encoder":
        """Fit an encoder that treats ``text_columns`` as categorical and the rest as continuous."""
        if unknown_columns := sorted(set(text_columns) - set(columns)):
            raise ValueError(
                f"the text columns {unknown_columns} are not among the columns"
            )
        text_columns = tuple(name for name in columns if name in text_columns)
        if null_category is not None:
            df = fill_nulls(df, set(text_columns) - {label}, null_category)
        masked_columns = {
            name: F.lit(None) for name in columns if name not in text_columns
        }
        categories_df = count_categories(
            df.withColumns(masked_columns), columns, text_columns
        )
        dictionary = Dictionary(materialize(assign_category_codes(categories_df)))
        return cls(
            dictionary,
            _exclude_label(columns, label),
            label,
            text_columns,
            null_category,
        )

    def category_counts(self) -> dict[int, int]:
        """Return the cardinality of each fully categorical feature, keyed by feature index."""
        return {
            index: self.dictionary.size(name)
            for index, name in enumerate(self.features)
            if name in self.text_columns
        }

    def settings(self) -> dict[str, Any]:
        """Return all fields except ``dictionary`` in JSON-serializable form."""
        return {
            name: value for name, value in vars(self).items() if name != "dictionary"
        }

    def encode(
        self,
        df: DataFrame,
        *passthrough: Column | str,
        with_label: bool = False,
        on_unknown: OnUnknown = "zero",
        only: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the ``passthrough`` columns, the ``features`` array and optionally the ``label``.

        ``on_unknown`` controls how null or unknown features are handled: fill with 0, leave null,
        drop the row or fail the job. Null or unknown labels stay null. ``only`` selects the feature
        indices to encode; the others are set to 0, and their columns are never scanned.
        """
        if on_unknown not in get_args(OnUnknown):
            raise ValueError(f"on_unknown must be one of {get_args(OnUnknown)}")
        selected = [
            name for i, name in enumerate(self.features) if only is None or i in only
        ]
        df, values = self.values(
            df, [*selected, self.label] if with_label else selected
        )

        def encode_feature(name: str) -> Column:
            if name not in selected:
                return F.lit(0.0)
            if on_unknown == "zero":
                return F.coalesce(values[name], F.lit(0.0))
            if on_unknown == "error":
                message = F.format_string(
                    "can't encode %s in column %s", named(name), F.lit(name)
                )
                return F.coalesce(values[name], F.raise_error(message))
            return values[name]

        features = F.array(*map(encode_feature, self.features))
        if on_unknown == "drop":
            df = with_columns_evaluated_once(df, _features=features)
            features = F.col("_features")
            df = df.filter(F.forall(features, F.isnotnull))
        label_cols = [values[self.label].alias("label")] if with_label else []
        return add_codegen_barrier(
            df.select(*passthrough, features.alias("features"), *label_cols)
        )

    def values(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the updated DataFrame and each column's encoded expression, null if unknown."""
        cells = {name: named(name).cast("string") for name in columns}
        if self.null_category is not None:
            for name in cells.keys() & set(self.text_columns) - {self.label}:
                cells[name] = F.coalesce(cells[name], F.lit(self.null_category))
        df, codes = self.dictionary.codes(df, cells)
        return df, {
            name: (
                code
                if name in self.text_columns
                else F.coalesce(as_number(cells[name]), code)
            )
            for name, code in codes.items()
        }


def _exclude_label(columns: Sequence[str], label: str) -> tuple[str, ...]:
    if label not in columns:
        raise ValueError(f"the label {label!r} is not one of the columns")
    return tuple(name for name in columns if name != label)
