"""Jobs that score a stream of requests. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood.functions.columns import named
from basketwood.operators.trees.evaluation import is_misclassified
from basketwood.operators.trees.model import TreeModel
from basketwood.storage.versioned import KeyedTable
from basketwood.streaming.ledger import Ledger

_REQUEST_COLUMNS_DDL = "request_id bigint, received_at timestamp_ntz"


class PredictionsJob:
    """Appends one prediction per request to a table."""

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel):
        self.folder = folder
        self._model = model
        schema = (
            f"{_REQUEST_COLUMNS_DDL}, leaf int, predicted string, probability double"
        )
        self._ledger = Ledger(spark, f"{folder}/predictions", schema, key="request_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the batch and append predictions for requests that don't have one yet."""
        self._ledger.admit(
            batch_id, self._model.score(batch_df, "request_id", "received_at")
        )

    def predictions(self) -> DataFrame:
        """Return the stored predictions."""
        return self._ledger.rows()


class LatestPredictionsJob:
    """Maintains each person's latest prediction, ordered by ``sent_at`` and then ``request_id``."""

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel):
        self.folder = folder
        self._model = model
        schema = (
            "person_id bigint, sent_at timestamp_ntz, request_id bigint, predicted string, "
            "probability double"
        )
        self._table = KeyedTable(
            spark, f"{folder}/predictions", schema, _get_latest_per_person
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the batch and upsert it by ``person_id``."""
        valid_df = batch_df.dropna(subset=["person_id", "sent_at"])
        scored_df = self._model.score(valid_df, "person_id", "sent_at", "request_id")
        self._table.upsert(batch_id, scored_df.drop("leaf"))

    def predictions(self) -> DataFrame:
        """Return the latest prediction for each person."""
        return self._table.current()


def _get_latest_per_person(rows: DataFrame) -> DataFrame:
    """Return the latest row for each person.

    Using ``max`` allows map-side aggregation and is unaffected by late or duplicate requests.
    """
    latest = F.max(F.struct("sent_at", "request_id", "predicted", "probability"))
    return (
        rows.groupBy("person_id")
        .agg(latest.alias("latest"))
        .select("person_id", "latest.*")
    )


class DailyErrorsJob:
    """Counts requests, labelled requests and misclassifications per ``sent_at`` date."""

    def __init__(self, spark: SparkSession, folder: str, model: TreeModel):
        self.folder = folder
        self._model = model
        outcome_schema = f"{_REQUEST_COLUMNS_DDL}, sent_day date, is_wrong boolean"
        self._ledger = Ledger(
            spark, f"{folder}/outcomes", outcome_schema, key="request_id"
        )
        metrics_schema = "sent_day date, requests bigint, labelled bigint, wrong bigint"
        self._table = KeyedTable(spark, f"{folder}/days", metrics_schema, _sum_per_day)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score the batch and add new requests to the daily metrics."""
        scored_df = self._model.score(
            batch_df.filter(F.isnotnull("sent_at")),
            "request_id",
            "received_at",
            F.to_date("sent_at").alias("sent_day"),
            named(self._model.encoder.label).alias("actual"),
        )
        new_df = self._ledger.admit(
            batch_id, scored_df.withColumn("is_wrong", is_misclassified())
        )
        updates_df = new_df.groupBy("sent_day").agg(
            F.count("*").alias("requests"),
            F.count("is_wrong").alias("labelled"),
            F.count_if("is_wrong").alias("wrong"),
        )
        self._table.upsert(batch_id, updates_df)

    def days(self) -> DataFrame:
        """Return daily metrics with ``error_rate``, which is null for days without labels."""
        return self._table.current().withColumn(
            "error_rate", F.try_divide("wrong", "labelled")
        )


def _sum_per_day(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("requests", "labelled", "wrong"))
    return rows.groupBy("sent_day").agg(*sums)
