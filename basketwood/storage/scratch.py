"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from basketwood.storage.files import unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's part of the folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder. On a cluster the setting is
    required, because no other folder is known to be visible to every executor.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="basketwood-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which suits datasets as large as the job's input.

    Subsequent reads benefit from column pruning and size statistics. Upstream shuffle files are
    released as soon as the table is written.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
