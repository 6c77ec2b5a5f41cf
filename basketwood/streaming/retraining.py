"""Monthly decision tree retraining on a stream of requests."""

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.concurrency import run_concurrently
from basketwood.functions.columns import named
from basketwood.operators.encoding.dictionary import Dictionary, build_new_entries
from basketwood.operators.encoding.encoder import Encoder
from basketwood.operators.trees.model import (
    TreeModel,
    load_published_model,
    save_in_run,
)
from basketwood.operators.trees.settings import TreeSettings
from basketwood.operators.trees.training import (
    explode_category_codes,
    fit_tree,
    leading_codes,
)
from basketwood.operators.trees.tree import ROOT
from basketwood.storage.runs import has_complete_run, publish
from basketwood.storage.scratch import materialize
from basketwood.storage.versioned import KeyedTable, VersionedTable
from basketwood.streaming.ledger import Ledger


class MonthlyRetrainingJob:
    """Scores each month of ``received_at`` with a tree trained on all earlier months.

    Months must arrive in order. A month's model is trained and saved when its first request
    arrives, and never changes afterwards. A month with no earlier labelled data is not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        encoder: Encoder,
        categorical: tuple[str, ...],
        settings: TreeSettings = TreeSettings(),
    ):
        self.folder = folder
        self._spark = spark
        self._encoder = encoder
        self._settings = settings
        self._categorical = [encoder.features.index(name) for name in categorical]
        # Numeric values in string columns bypass the dictionary, so it doesn't list every code.
        # This table tracks all codes and classes seen in labelled requests so far.
        seen_schema = "feature int, code bigint, actual string, first_day date"
        self._seen = KeyedTable(
            spark, f"{folder}/seen", seen_schema, _aggregate_first_seen
        )
        example_schema = "request_id bigint, received_at timestamp_ntz, actual string, features array<double>"
        self._ledger = Ledger(
            spark, f"{folder}/examples", example_schema, key="request_id"
        )
        self._table = VersionedTable(
            spark,
            f"{folder}/predictions",
            "request_id bigint, model_month date, train_rows bigint, leaf int, predicted string",
            partition="model_month",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store new requests, train models for new months and append the predictions."""
        actual = named(self._encoder.label).alias("actual")
        examples_df = self._encoder.encode(
            batch_df, "request_id", "received_at", actual
        )
        new_df = self._ledger.admit(batch_id, examples_df)
        received_day = F.to_date("received_at").alias("first_day")
        labelled_df = new_df.filter(F.isnotnull("actual"))
        codes_df = explode_category_codes(labelled_df, self._categorical, received_day)
        classes_df = labelled_df.select("actual", received_day)
        self._seen.upsert(
            batch_id, codes_df.unionByName(classes_df, allowMissingColumns=True)
        )
        new_df = new_df.select(
            "request_id",
            F.trunc("received_at", "month").alias("model_month"),
            "features",
        )
        months = self._ledger.months_of(batch_id)

        def score_month(month: date, model: TreeModel) -> DataFrame:
            train_rows = F.lit(sum(model.tree.nodes[ROOT].class_counts)).cast("long")
            requests_df = new_df.filter(F.col("model_month") == month).withColumn(
                "train_rows", train_rows
            )
            return model.score_examples(requests_df)

        scored_dfs = [
            score_month(month, model) for month, model in self._models(months).items()
        ]
        if scored_dfs:
            self._table.append(batch_id, reduce(DataFrame.union, scored_dfs))

    def predictions(self) -> DataFrame:
        """Return the stored predictions, each with its model's month and training row count."""
        return self._table.read()

    def model_folder(self, month: date) -> str:
        """Return the output folder of a month's model, which ``score_table`` also accepts."""
        return f"{self.folder}/models/{month:%Y-%m}"

    def _models(self, months: list[date]) -> dict[date, TreeModel]:
        """Load or train a model for each month that has earlier labelled requests."""
        saved_months = [
            month
            for month in months
            if has_complete_run(self._spark, self.model_folder(month))
        ]
        models = {
            month: load_published_model(self._spark, self.model_folder(month))
            for month in saved_months
        }
        if len(saved_months) == len(months):
            return models
        seen_df = self._seen.read()
        first_day = seen_df.agg(F.min("first_day")).first()[0] or date.max
        pending_months = [
            month for month in months if month not in saved_months and month > first_day
        ]
        if pending_months:
            get_codes = partial(
                leading_codes, seen_df.dropna(subset="code"), self._categorical
            )
            build_encoder = partial(
                self._with_classes_of, seen_df.dropna(subset="actual")
            )
            train = partial(
                self._learn, *run_concurrently(self._spark, [build_encoder, get_codes])
            )
            models |= zip(
                pending_months,
                run_concurrently(
                    self._spark, [partial(train, month) for month in pending_months]
                ),
            )
        return models

    def _with_classes_of(self, labelled_df: DataFrame) -> Encoder:
        """Return a copy of the encoder with any missing class labels added to its dictionary."""
        encoder = self._encoder
        existing_df = self._encoder.dictionary.table
        classes_df = labelled_df.select(
            F.lit(len(encoder.features)).alias("column_index"),
            F.lit(encoder.label).alias("column_name"),
            F.col("actual").alias("category"),
        )
        extended_df = existing_df.unionByName(
            build_new_entries(existing_df, classes_df.distinct())
        )
        return replace(encoder, dictionary=Dictionary(materialize(extended_df)))

    def _learn(
        self, encoder: Encoder, categorical: dict[int, list[int]], month: date
    ) -> TreeModel:
        history_df = self._ledger.rows().filter(
            F.isnotnull("actual") & (F.col("received_at") < month)
        )
        history_df, codes = encoder.dictionary.codes(
            history_df, {encoder.label: F.col("actual")}
        )
        train_df = history_df.select(codes[encoder.label].alias("label"), "features")
        num_features = len(encoder.features)
        num_classes = encoder.dictionary.size(encoder.label)
        tree = fit_tree(
            train_df, num_features, num_classes, self._settings, categorical
        )
        model = TreeModel(tree, encoder)
        with publish(self._spark, self.model_folder(month)) as run:
            save_in_run(run, model)
        return model


def _aggregate_first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feature", "code", "actual").agg(
        F.min("first_day").alias("first_day")
    )
