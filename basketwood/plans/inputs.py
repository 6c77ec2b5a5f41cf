"""Input readers and settings shared by the query modules."""

from pyspark.sql import Column, DataFrame, SparkSession

from basketwood import census
from basketwood.operators.trees.model import ModelStore
from basketwood.sources.baskets import parse_baskets
from basketwood.sources.tables import read_repartitioned

MIN_CONFIDENCE = 0.6

# Saved model names: the production tree, its planned replacement, and an overly deep tree.
LIVE_MODEL = "income_live"
NEXT_MODEL = "income_next"
DEEP_MODEL = "income_deep"


def read_baskets(
    spark: SparkSession, data_dir: str, *passthrough_cols: Column | str
) -> DataFrame:
    """Read all baskets, including duplicate rows and blank lines."""
    return parse_baskets(
        read_repartitioned(spark, data_dir, "basket_lines"), *passthrough_cols
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census records."""
    return read_repartitioned(spark, data_dir, "census_records")


def open_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Open the model store containing the saved income trees and their dictionary."""
    return ModelStore.open(spark, data_dir, census.COLUMNS)
