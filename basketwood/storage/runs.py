"""Publish all outputs of a job atomically.

A job writes to a new numbered run directory under its output directory and commits by writing a
manifest. The latest run with a manifest is the job's result. A rerun therefore replaces the result
atomically, an incomplete run leaves it unchanged, and no existing file is overwritten or deleted.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwood.concurrency import run_concurrently
from basketwood.sources.tables import create_local_df
from basketwood.storage import files

MANIFEST = "manifest.json"

_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-\w+")
_log = logging.getLogger(__name__)


class Output(NamedTuple):
    """A DataFrame with its output format and partition columns."""

    rows: DataFrame
    format: str
    partition_by: tuple[str, ...]


def as_table(df: DataFrame, *partition_by: str) -> Output:
    """Define a Parquet output, partitioned by the ``partition_by`` columns."""
    return Output(df, "parquet", partition_by)


def as_text(lines: DataFrame, *partition_by: str) -> Output:
    """Define a text output for a single string column, partitioned as in ``as_table``."""
    return Output(lines, "text", partition_by)


@dataclass
class Run:
    """The outputs and summary metrics of a single job run."""

    spark: SparkSession
    folder: str
    report: dict[str, Any] = field(default_factory=dict)
    outputs: dict[str, dict[str, Any]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.folder}/{name}"

    def write(self, **outputs: Output) -> None:
        """Write independent outputs concurrently, each to a directory named after it."""
        run_concurrently(
            self.spark, [partial(self._write, *item) for item in outputs.items()]
        )

    def read(self, name: str) -> DataFrame:
        """Read an output using the schema it was written with."""
        metadata = self.outputs[name]
        path = self.path(name)
        schema = StructType.fromJson(metadata["schema"])
        # An empty output has no partition directories for Spark to infer partition columns from.
        if metadata["partitioned"] and "=" not in "".join(
            files.list_names(self.spark, path)
        ):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.format(metadata["format"]).schema(schema).load(path)

    def _write(self, name: str, output: Output) -> None:
        writer = output.rows.write.format(output.format).partitionBy(
            *output.partition_by
        )
        writer.save(self.path(name))
        self.outputs[name] = {
            "format": output.format,
            "partitioned": bool(output.partition_by),
            "schema": output.rows.schema.jsonValue(),
        }


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[Run]:
    """Start a new run and commit it as the latest result if the block exits without an error."""
    run_number = 1 + max((number for number, _ in _list_runs(spark, output)), default=0)
    run = Run(spark, f"{output}/{files.unique_name(f'run-{run_number:06d}')}")
    yield run
    files.create_json(
        spark, run.path(MANIFEST), {"report": run.report, "outputs": run.outputs}
    )
    _log.info("published %s: %s", run.folder, run.report)


def has_complete_run(spark: SparkSession, output: str) -> bool:
    """Return whether an output directory contains a complete run."""
    return _find_latest_complete_run(spark, output) is not None


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest complete run in an output directory."""
    run_dir = _find_latest_complete_run(spark, output)
    if run_dir is None:
        raise FileNotFoundError(f"{output} has no complete run")
    return Run(spark, run_dir, **files.read_json(spark, f"{run_dir}/{MANIFEST}"))


def _find_latest_complete_run(spark: SparkSession, output: str) -> str | None:
    run_dirs = (
        run_dir for _, run_dir in sorted(_list_runs(spark, output), reverse=True)
    )
    return next(
        (
            run_dir
            for run_dir in run_dirs
            if files.exists(spark, f"{run_dir}/{MANIFEST}")
        ),
        None,
    )


def _list_runs(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    matches = map(_RUN_NAME_PATTERN.fullmatch, files.list_names(spark, output))
    return [(int(match[1]), f"{output}/{match[0]}") for match in matches if match]
