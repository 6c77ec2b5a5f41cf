"""Queries that run the streaming jobs until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwood import census
from basketwood.functions.items import format_itemset
from basketwood.operators.trees.model import TreeModel
from basketwood.plans.inputs import LIVE_MODEL, open_model_store
from basketwood.sources.tables import SCHEMAS, read_table, table_path
from basketwood.storage.scratch import scratch_path
from basketwood.streaming.baskets import (
    CurrentRulesJob,
    DailyItemCountsJob,
    SlidingItemsetsJob,
)
from basketwood.streaming.records import CategoryDiscoveryJob, CsvIngestJob
from basketwood.streaming.retraining import MonthlyRetrainingJob
from basketwood.streaming.runner import (
    read_parquet_stream,
    backfill_in_order,
    process_available,
)
from basketwood.streaming.scoring import (
    DailyErrorsJob,
    LatestPredictionsJob,
    PredictionsJob,
)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, table), SCHEMAS[table])


def _load_live_model(spark: SparkSession, data_dir: str) -> TreeModel:
    return open_model_store(spark, data_dir).model(LIVE_MODEL)


def stream_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the high-confidence rules at 5% support as baskets arrive."""
    job = CurrentRulesJob(
        spark, scratch_path(spark, "rules"), support=0.05, confidence=0.6
    )
    process_available(_read_table_stream(spark, data_dir, "basket_lines"), job)
    return job.rules().withColumn("antecedent", format_itemset("antecedent"))


def stream_daily_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily frequent items at 5% support, excluding baskets that arrive over a week late."""
    job = DailyItemCountsJob(spark, scratch_path(spark, "counts"))
    process_available(_read_table_stream(spark, data_dir, "basket_lines"), job)
    return job.frequent_items(support=0.05)


def stream_sliding_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain frequent itemsets per four-week sliding window (5% support, minimum count 10)."""
    job = SlidingItemsetsJob(spark, scratch_path(spark, "windows"))
    process_available(_read_table_stream(spark, data_dir, "basket_lines"), job)
    itemsets = job.itemsets().withColumn("items", format_itemset("items"))
    return itemsets.withColumnsRenamed(
        {"items": "itemset", "baskets": "window_baskets"}
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming census lines to a record table and return class counts per source file."""
    job = CsvIngestJob(spark, scratch_path(spark, "records"))
    process_available(_read_table_stream(spark, data_dir, "census_lines"), job)
    return job.class_counts()


def stream_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally populate an initially empty category dictionary from incoming requests."""
    job = CategoryDiscoveryJob(spark, scratch_path(spark, "dictionary"))
    process_available(_read_table_stream(spark, data_dir, "scoring_requests"), job)
    return (
        job.entries().drop("column_name").withColumn("code", F.col("code").cast("int"))
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once with the live model."""
    job = PredictionsJob(
        spark, scratch_path(spark, "scored"), _load_live_model(spark, data_dir)
    )
    process_available(_read_table_stream(spark, data_dir, "scoring_requests"), job)
    return job.predictions().drop("received_at")


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live model's prediction for each person's latest request by ``sent_at``."""
    job = LatestPredictionsJob(
        spark, scratch_path(spark, "latest"), _load_live_model(spark, data_dir)
    )
    process_available(_read_table_stream(spark, data_dir, "scoring_requests"), job)
    return job.predictions().drop("sent_at")


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the live model's daily error rate on labelled requests."""
    job = DailyErrorsJob(
        spark, scratch_path(spark, "errors"), _load_live_model(spark, data_dir)
    )
    process_available(_read_table_stream(spark, data_dir, "scoring_requests"), job)
    return job.days()


def stream_tree_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's requests with a tree trained on labelled requests from earlier months."""
    encoder = open_model_store(spark, data_dir).encoder
    job = MonthlyRetrainingJob(
        spark, scratch_path(spark, "monthly"), encoder, census.TEXT_FEATURES
    )
    requests = read_table(spark, data_dir, "scoring_requests")
    backfill_in_order(requests, F.trunc("received_at", "quarter"), job)
    return job.predictions()
