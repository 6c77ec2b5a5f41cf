"""Tests for streaming jobs under out-of-order arrival, redelivery, and mid-batch failures."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketwood import census, cli
from basketwood.functions.items import format_itemset
from basketwood.operators.patterns.mining import SupportThreshold
from basketwood.plans import streams_sql
from basketwood.plans.inputs import LIVE_MODEL, open_model_store
from basketwood.sources.tables import SCHEMAS, create_local_df, table_path
from basketwood.storage import files
from basketwood.storage.runs import get_latest_run
from basketwood.streaming.baskets import (
    CurrentRulesJob,
    DailyItemCountsJob,
    SlidingItemsetsJob,
)
from basketwood.streaming.records import CategoryDiscoveryJob, CsvIngestJob
from basketwood.streaming.retraining import MonthlyRetrainingJob
from basketwood.streaming.runner import read_parquet_stream, process_available
from basketwood.streaming.scoring import (
    DailyErrorsJob,
    LatestPredictionsJob,
    PredictionsJob,
)
from tests.support import assert_matches_sql, column


class StreamHarness:
    """Writes a table's rows to a streaming source directory and runs jobs against it."""

    def __init__(self, spark, data_dir, table, folder):
        self.rows = pq.read_table(table_path(data_dir, table))
        self.inbox = folder / "inbox"
        self.state = str(folder / "state")
        self.inbox.mkdir()
        self._spark, self._schema = spark, SCHEMAS[table]

    def deliver(self, rows):
        pq.write_table(rows, self.inbox / f"{files.unique_name('drop')}.parquet")

    def run(self, job):
        process_available(
            read_parquet_stream(
                self._spark, str(self.inbox), self._schema, files_per_batch=1
            ),
            job,
        )
        return job

    def run_until_commit_of(self, job, table):
        """Run the job, injecting a failure after the table's new files are written but before commit."""
        create_json = files.create_json

        def create_json_or_fail(spark, path, document):
            if path.startswith(f"{self.state}/{table}/"):
                raise InterruptedError("stopped by the test")
            create_json(spark, path, document)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "create_json", create_json_or_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.run(job)

    def run_unkindly(
        self, make_job, last_table, redeliver=True, between=lambda job: None
    ):
        """Process all rows in two shuffled batches, failing and restarting the job during the second."""
        shuffled_indices = np.random.default_rng(0).permutation(len(self.rows))
        midpoint = len(shuffled_indices) // 2
        self.deliver(self.rows.take(shuffled_indices[:midpoint]))
        between(self.run(make_job(self.state)))
        self.deliver(
            self.rows.take(shuffled_indices[midpoint // 2 if redeliver else midpoint :])
        )
        self.run_until_commit_of(make_job(self.state), last_table)
        return self.run(make_job(self.state))


@pytest.fixture
def baskets(spark, awkward_tables, tmp_path):
    return StreamHarness(spark, awkward_tables, "basket_lines", tmp_path)


@pytest.fixture
def requests(spark, awkward_tables, tmp_path):
    return StreamHarness(spark, awkward_tables, "scoring_requests", tmp_path)


@pytest.fixture(scope="module")
def model(spark, awkward_tables):
    return open_model_store(spark, awkward_tables).model(LIVE_MODEL)


def test_current_rules(spark, awkward_tables, baskets):
    job = baskets.run_unkindly(
        lambda folder: CurrentRulesJob(spark, folder), "itemsets"
    )
    rules_df = job.rules().withColumn("antecedent", format_itemset("antecedent"))
    assert_matches_sql(rules_df, awkward_tables, streams_sql.CURRENT_RULES)


def test_current_rules_handles_long_basket_in_small_early_batches(spark, tmp_path):
    lines = [" ".join(["a", *map(str, range(603))])] + ["a b"] * 23
    rows = [(i, 1, None, datetime(2025, 1, 1), line) for i, line in enumerate(lines)]
    job = CurrentRulesJob(spark, str(tmp_path))
    job.process(create_local_df(spark, rows[1:3], SCHEMAS["basket_lines"]), 0)
    assert sorted(job.rules().collect()) == [(["a"], "b", 2, 1), (["b"], "a", 2, 1)]
    for batch_id, batch_rows in enumerate([rows[:1], rows], start=1):
        job.process(
            create_local_df(spark, batch_rows, SCHEMAS["basket_lines"]), batch_id
        )
    assert sorted(job.rules().collect()) == [
        (["a"], "b", 23, 23 / 24),
        (["b"], "a", 23, 1),
    ]


def test_daily_item_counts(spark, awkward_tables, baskets):
    job = baskets.run_unkindly(
        lambda folder: DailyItemCountsJob(spark, folder), "counts"
    )
    assert_matches_sql(
        job.frequent_items(0.05), awkward_tables, streams_sql.DAILY_ITEMS
    )
    quarantined_df = job.set_aside().select("basket_id", "reason")
    assert_matches_sql(quarantined_df, awkward_tables, streams_sql.QUARANTINED_BASKETS)


def test_sliding_itemsets_rewrites_only_affected_windows(
    spark, awkward_tables, baskets
):
    job = baskets.run_unkindly(
        lambda folder: SlidingItemsetsJob(spark, folder), "itemsets"
    )
    columns = ("window_start", "itemset", "freq", "window_baskets")
    itemsets_df = (
        job.itemsets().withColumn("items", format_itemset("items")).toDF(*columns)
    )
    assert_matches_sql(itemsets_df, awkward_tables, streams_sql.WINDOW_ITEMSETS)

    # Corrupt the files that must not be read for the late basket: old lines and weeks outside its windows.
    for path in Path(baskets.state).glob("[bw]*/*/*=*/*.parquet"):
        week = path.parent.name.partition("=")[2]
        if path.parts[-4] == "baskets" or not "2025-01-13" <= week <= "2025-02-24":
            path.write_bytes(b"made unreadable by the test")
    late_basket = (1, 1, datetime(2025, 2, 9, 23), datetime(2026, 1, 1), "a")
    job.process(create_local_df(spark, [late_basket], SCHEMAS["basket_lines"]), 2)
    rewritten_files = set(job.itemsets().inputFiles()) - set(itemsets_df.inputFiles())
    window_starts = set(
        column(spark.read.parquet(*rewritten_files).select("window_start"))
    )
    assert window_starts == {
        date(2025, 1, 13),
        date(2025, 1, 20),
        date(2025, 1, 27),
        date(2025, 2, 3),
    }


def test_sliding_itemsets_keeps_item_exactly_at_min_support_every_week(spark, tmp_path):
    # In double precision, 7% of 100 and 400 is slightly above 7 and 28, while 7% of 500 is exactly 35.
    timestamps = [datetime(2025, 3, 3)] * 100 + [datetime(2025, 3, 24)] * 400
    rows = [
        (i, 1, ts, ts, "a" if i % 100 < 7 else "") for i, ts in enumerate(timestamps)
    ]
    job = SlidingItemsetsJob(spark, str(tmp_path), SupportThreshold(0.07))
    job.process(create_local_df(spark, rows, SCHEMAS["basket_lines"]), 0)
    assert job.itemsets().collect() == [(date(2025, 3, 3), ["a"], 35, 500)]


def test_csv_ingest(spark, awkward_tables, tmp_path):
    harness = StreamHarness(spark, awkward_tables, "census_lines", tmp_path)
    job = harness.run_unkindly(
        lambda folder: CsvIngestJob(spark, folder), "quarantine", redeliver=False
    )
    assert_matches_sql(
        job.class_counts(), awkward_tables, streams_sql.FILE_CLASS_COUNTS
    )
    header_count = harness.rows["line"].to_pylist().count(census.HEADER)
    assert job.records().count() + job.quarantine().count() + header_count == len(
        harness.rows
    )


def test_category_discovery_preserves_existing_codes(spark, awkward_tables, requests):
    def collect_codes(job):
        return set(job.entries().select("column_index", "code", "category").collect())

    initial_codes = set()
    job = requests.run_unkindly(
        lambda folder: CategoryDiscoveryJob(spark, folder),
        "dictionary",
        between=lambda job: initial_codes.update(collect_codes(job)),
    )
    final_codes = collect_codes(job)
    assert initial_codes < final_codes
    for index in range(len(census.COLUMNS)):
        codes = sorted(
            code for column_index, code, _ in final_codes if column_index == index
        )
        assert codes == list(range(len(codes)))
    entries_df = job.entries().drop("column_name", "code")
    assert_matches_sql(entries_df, awkward_tables, streams_sql.DISCOVERED_CATEGORIES)


def test_predictions(spark, awkward_tables, requests, model):
    job = requests.run_unkindly(
        lambda folder: PredictionsJob(spark, folder, model), "predictions"
    )
    predictions_df = job.predictions().drop("received_at")
    assert_matches_sql(predictions_df, awkward_tables, streams_sql.PREDICTIONS)


def test_latest_predictions(spark, awkward_tables, requests, model):
    job = requests.run_unkindly(
        lambda folder: LatestPredictionsJob(spark, folder, model), "predictions"
    )
    predictions_df = job.predictions().drop("sent_at")
    assert_matches_sql(predictions_df, awkward_tables, streams_sql.LATEST_PREDICTIONS)


def test_daily_errors(spark, awkward_tables, requests, model):
    job = requests.run_unkindly(
        lambda folder: DailyErrorsJob(spark, folder, model), "days"
    )
    assert_matches_sql(job.days(), awkward_tables, streams_sql.DAILY_ERRORS)


def test_retraining_reuses_saved_model_after_restart(spark, requests, model):
    def make_job():
        return MonthlyRetrainingJob(
            spark, requests.state, model.encoder, census.TEXT_FEATURES
        )

    def get_requests_between(start, end):
        received_at = pc.field("received_at")
        return requests.rows.filter((received_at >= start) & (received_at < end))

    february = datetime(2025, 2, 1)
    mid_february = datetime(2025, 2, 15)
    march = datetime(2025, 3, 1)
    requests.deliver(get_requests_between(datetime.min, mid_february))
    requests.run_until_commit_of(make_job(), "predictions")
    saved_run_dir = get_latest_run(spark, make_job().model_folder(february)).folder
    requests.deliver(get_requests_between(february, march))
    job = requests.run(make_job())

    assert get_latest_run(spark, job.model_folder(february)).folder == saved_run_dir
    expected_ids = sorted(
        set(get_requests_between(february, march)["request_id"].to_pylist())
    )
    assert sorted(column(job.predictions().select("request_id"))) == expected_ids


def test_cli_processes_available_data_and_exits(spark, awkward_tables, requests, model):
    requests.deliver(requests.rows.slice(0, 1))
    path_args = ["--source", str(requests.inbox), "--output", requests.state]
    model_args = ["--models", awkward_tables, "--model-name", LIVE_MODEL]
    cli.main(["stream-predictions", *path_args, *model_args])
    assert PredictionsJob(spark, requests.state, model).predictions().count() == 1
