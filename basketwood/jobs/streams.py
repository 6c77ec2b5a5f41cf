"""Entry points for the streaming jobs.

Each job reads Parquet files as they arrive in ``source`` and stores its tables and checkpoints in
``output``. With a trigger ``interval`` such as ``5 minutes``, it runs until stopped. Without one,
it processes the available data and returns, which suits scheduled runs. In both modes, a restarted
job resumes from its checkpoint.
"""

from typing import Literal

from pyspark.sql import SparkSession

from basketwood import census
from basketwood.operators.patterns.mining import SupportThreshold
from basketwood.operators.trees.model import ModelStore, open_model
from basketwood.operators.trees.settings import TreeSettings
from basketwood.sources.tables import SCHEMAS
from basketwood.streaming.baskets import (
    CurrentRulesJob,
    DailyItemCountsJob,
    SlidingItemsetsJob,
)
from basketwood.streaming.records import CategoryDiscoveryJob, CsvIngestJob
from basketwood.streaming.retraining import MonthlyRetrainingJob
from basketwood.streaming.runner import StreamJob, read_parquet_stream, start
from basketwood.streaming.scoring import (
    DailyErrorsJob,
    LatestPredictionsJob,
    PredictionsJob,
)

_SCORING_JOBS = {
    "each": PredictionsJob,
    "latest": LatestPredictionsJob,
    "daily-error": DailyErrorsJob,
}


def _run_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    job: StreamJob,
    interval: str | None,
) -> None:
    start(
        read_parquet_stream(spark, source, SCHEMAS[table_name]), job, interval
    ).awaitTermination()


def stream_rules(
    spark: SparkSession,
    source: str,
    output: str,
    support: float = 0.05,
    confidence: float = 0.6,
    interval: str | None = None,
) -> None:
    """Update association rules as baskets arrive."""
    _run_stream(
        spark,
        source,
        "basket_lines",
        CurrentRulesJob(spark, output, support, confidence),
        interval,
    )


def stream_item_counts(
    spark: SparkSession,
    source: str,
    output: str,
    max_delay_hours: int = 168,
    interval: str | None = None,
) -> None:
    """Count the items in incoming baskets by sale date."""
    _run_stream(
        spark,
        source,
        "basket_lines",
        DailyItemCountsJob(spark, output, max_delay_hours),
        interval,
    )


def stream_windows(
    spark: SparkSession,
    source: str,
    output: str,
    support: float = 0.05,
    min_count: int = 10,
    weeks: int = 4,
    interval: str | None = None,
) -> None:
    """Maintain frequent itemsets over sliding windows of incoming baskets."""
    job = SlidingItemsetsJob(spark, output, SupportThreshold(support, min_count), weeks)
    _run_stream(spark, source, "basket_lines", job, interval)


def stream_records(
    spark: SparkSession,
    source: str,
    output: str,
    header: str = census.HEADER,
    separator: str = ",",
    interval: str | None = None,
) -> None:
    """Parse incoming CSV lines and append the valid records to a table."""
    _run_stream(
        spark,
        source,
        "census_lines",
        CsvIngestJob(spark, output, header, separator),
        interval,
    )


def stream_categories(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Add new categories from incoming requests to a category dictionary."""
    _run_stream(
        spark, source, "scoring_requests", CategoryDiscoveryJob(spark, output), interval
    )


def stream_predictions(
    spark: SparkSession,
    source: str,
    output: str,
    models: str,
    model_name: str,
    keep: Literal["each", "latest", "daily-error"] = "each",
    interval: str | None = None,
) -> PredictionsJob | LatestPredictionsJob | DailyErrorsJob:
    """Score incoming requests, storing all predictions, the latest per person or the daily error."""
    model = open_model(spark, models, model_name, census.COLUMNS)
    job = _SCORING_JOBS[keep](spark, output, model)
    _run_stream(spark, source, "scoring_requests", job, interval)
    return job


def stream_retraining(
    spark: SparkSession,
    source: str,
    output: str,
    models: str,
    settings: TreeSettings = TreeSettings(),
    interval: str | None = None,
) -> None:
    """Score incoming requests with a decision tree that is retrained monthly."""
    encoder = ModelStore.open(spark, models, census.COLUMNS).encoder
    job = MonthlyRetrainingJob(spark, output, encoder, census.TEXT_FEATURES, settings)
    _run_stream(spark, source, "scoring_requests", job, interval)
