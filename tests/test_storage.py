"""Tests for scratch storage, published runs and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketwood.sources.tables import create_local_df
from basketwood.storage import files
from basketwood.storage.runs import as_table, get_latest_run, publish
from basketwood.storage.scratch import scratch_path, get_shared_folder
from basketwood.storage.versioned import MAX_LAYERS, KeyedTable, VersionedTable
from tests.support import column

COUNTS_SCHEMA = "key int, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "test")


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "new" / "a.json")
    files.create_json(spark, path, {"é": [1]})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": [1]}


def test_only_completed_run_replaces_published_output(spark, tmp_path):
    output = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_run(spark, output)
    with publish(spark, output) as run:
        run.write(ids=as_table(spark.range(1)))
    with pytest.raises(InterruptedError), publish(spark, output) as run:
        run.write(ids=as_table(spark.range(2)))
        raise InterruptedError
    assert column(get_latest_run(spark, output).read("ids")) == [0]

    with publish(spark, output) as run:
        run.write(ids=as_table(spark.range(0).withColumn("part", F.col("id")), "part"))
        run.report["rows"] = 0
    assert get_latest_run(spark, output).read("ids").isEmpty()
    assert get_latest_run(spark, output).report == {"rows": 0}


def test_upserts_are_idempotent_and_compact_only_partitions_at_layer_limit(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, add_up, partition="key % 2", max_layers=2
    )
    table.upsert(0, create_local_df(spark, [(1, 1), (2, 1), (3, 1)], COUNTS_SCHEMA))
    for batch_id in (4, 4, 5):
        table.upsert(batch_id, create_local_df(spark, [(1, 10)], COUNTS_SCHEMA))
        assert dict(table.current().collect()) == {
            1: 11 if batch_id == 4 else 21,
            2: 1,
            3: 1,
        }
    assert dict(table.written_by(4).collect()) == {1: 10}
    assert dict(table.written_by(5).collect()) == {1: 21, 3: 1}
    assert dict(table.read_before(4).collect()) == {1: 1, 2: 1, 3: 1}

    superseded = spark.read.parquet(*table.superseded_folders())
    assert sorted(superseded.collect()) == [(1, 1), (1, 10), (3, 1)]


def test_compaction_bounds_file_count_without_rewriting_large_file(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(-100_000, 1, numPartitions=1))
    (large_file,) = table.read().inputFiles()
    for batch_id in range(1, 51):
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert len(table.read().inputFiles()) <= MAX_LAYERS
    assert large_file in table.read().inputFiles()
    assert sorted(column(table.read().filter("id > 0"))) == list(range(1, 51))
    assert column(table.written_by(MAX_LAYERS)) == [MAX_LAYERS]


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.append(
            1, spark.range(8).filter(F.assert_true(F.col("id") < 7, "stopped").isNull())
        )
    assert column(table.read()) == [0]
    table.append(1, spark.range(1, 3))
    assert sorted(column(table.read())) == [0, 1, 2]
