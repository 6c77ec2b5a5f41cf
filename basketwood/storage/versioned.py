"""A versioned Parquet table with atomic, idempotent writes keyed by batch ID.

Each batch writes its rows to a new folder and then adds a commit file that lists the folders of
every partition. Readers use the latest commit, so they never see a partial batch, and replaying
a committed batch after a restart is a no-op. A table supports only a single writer.

When a partition reaches ``max_layers`` folders, its newest folders are compacted into one. An older
folder is rewritten only once the newer ones together are at least as large. This keeps commits
small and makes write cost scale with batch size rather than table size.
"""

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketwood.functions.columns import named
from basketwood.sources.tables import create_local_df
from basketwood.storage import files

MAX_LAYERS = 16

_PARTITION_COLUMN = "table_partition"


def month_partition(column: str) -> str:
    """Return a SQL partition expression for the calendar month of a date or timestamp column."""
    return f"trunc({column}, 'month')"


class _Commit(NamedTuple):
    batch: int
    partitions: dict[str, list[str]]
    written: list[str]
    notes: Mapping[str, Any]


class VersionedTable:
    """A versioned table stored in ``folder``, with columns defined by the DDL string ``schema``.

    ``partition`` is a SQL expression that evaluates to a bounded set of non-null dates or integers,
    such as the result of ``month_partition``. A batch rewrites only the partitions it changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: str = "0",
        max_layers: int = MAX_LAYERS,
    ):
        self._spark = spark
        self._max_layers = max_layers
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._partition = F.expr(partition).cast("string").alias(_PARTITION_COLUMN)
        self._commits_seen = 0

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self._schema.names

    @property
    def version(self) -> int:
        """The ID of the last committed batch, or -1 if there are no commits."""
        return self._last_commit().batch

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata stored with the latest commit."""
        return self._last_commit().notes

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            name for (name,) in rows.select(self._partition).distinct().collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally restricted to the given partitions."""
        manifest = self._last_commit().partitions
        selected = manifest if partitions is None else partitions
        return self._scan(
            folder for name in selected for folder in manifest.get(name, [])
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the snapshot that preceded the given batch."""
        return self._scan(
            chain.from_iterable(self._last_commit(batch_id - 1).partitions.values())
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._scan(self._folders_written_by(batch_id))

    def partitions_written_by(self, batch_id: int) -> list[str]:
        """Return the partition values written by the given batch."""
        return [
            folder.rpartition("=")[2] for folder in self._folders_written_by(batch_id)
        ]

    def superseded_folders(self) -> list[str]:
        """List the folders referenced only by earlier versions, for a retention job to remove."""
        commits = list(self._commits())
        current = set(chain.from_iterable(commits[0].partitions.values()))
        referenced = {
            path
            for commit in commits
            for paths in commit.partitions.values()
            for path in paths
        }
        return [f"{self._folder}/{folder}" for folder in sorted(referenced - current)]

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append rows, compacting any partitions that have reached ``max_layers`` folders."""
        to_compact = self._layers_to_fold()
        self._commit(
            batch_id,
            rows,
            to_compact,
            carried=self._scan(to_compact) if to_compact else None,
        )

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``."""
        manifest = self._last_commit().partitions
        replaced = manifest if partitions is None else partitions
        self._commit(
            batch_id,
            rows,
            [path for name in replaced for path in manifest.get(name, [])],
            notes,
        )

    def _commit(
        self,
        batch_id: int,
        rows: DataFrame,
        removed_folders: Collection[str],
        notes: Mapping[str, Any] | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Atomically replace ``removed_folders`` with ``rows`` and any older ``carried`` rows."""
        previous = self._last_commit()
        if batch_id <= previous.batch:
            return
        path = self._commit_path(self._commits_seen + 1)
        existing = [
            (name, folder)
            for name, folders in previous.partitions.items()
            for folder in folders
        ]
        rewritten = (
            {} if carried is None else self._write(batch_id, carried.hint("rebalance"))
        )
        written = self._write(batch_id, rows)
        manifest = {}
        for name, folder in chain(existing, rewritten.items(), written.items()):
            if folder not in removed_folders:
                manifest.setdefault(name, []).append(folder)
        commit = _Commit(batch_id, manifest, list(written.values()), notes or {})
        files.create_json(self._spark, path, commit._asdict())

    def _folders_written_by(self, batch_id: int) -> list[str]:
        commit = self._last_commit(batch_id)
        return commit.written if commit.batch == batch_id else []

    def _layers_to_fold(self) -> list[str]:
        """Select the folders to compact in each partition that has reached ``max_layers``.

        Takes the two newest, then older ones until one exceeds the total size selected so far.
        """
        to_compact = []
        for layers in self._last_commit().partitions.values():
            newer_bytes = 0
            for index, folder in enumerate(
                layers[::-1] if len(layers) >= self._max_layers else []
            ):
                size = sum(
                    files.iter_file_sizes(self._spark, f"{self._folder}/{folder}")
                )
                if index >= 2 and size > newer_bytes:
                    break
                newer_bytes += size
                to_compact.append(folder)
        return to_compact

    def _write(self, batch_id: int, rows: DataFrame) -> dict[str, str]:
        """Write rows to a unique folder and return a mapping of partition value to subfolder."""
        attempt_folder = files.unique_name(f"batch-{batch_id}")
        partitioned_df = rows.select(*map(named, self.columns), self._partition)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._folder}/{attempt_folder}"
        )
        return {
            name.partition("=")[2]: f"{attempt_folder}/{name}"
            for name in files.list_names(
                self._spark, f"{self._folder}/{attempt_folder}"
            )
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder}/{folder}" for folder in folders]
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _last_commit(self, max_batch_id: float = math.inf) -> _Commit:
        return next(
            commit for commit in self._commits() if commit.batch <= max_batch_id
        )

    def _commits(self) -> Iterator[_Commit]:
        """Yield commits newest first, followed by a sentinel for the initial empty table."""
        for number in range(self._count_commits(), 0, -1):
            yield _Commit(**files.read_json(self._spark, self._commit_path(number)))
        yield _Commit(-1, {}, [], {})

    def _count_commits(self) -> int:
        """Count commits by exponential search to avoid a directory listing.

        Relies on commits being numbered consecutively from 1.
        """
        step = 1
        while step:
            if files.exists(self._spark, self._commit_path(self._commits_seen + step)):
                self._commits_seen += step
                step *= 2
            else:
                step //= 2
        return self._commits_seen

    def _commit_path(self, number: int) -> str:
        return f"{self._folder}/commits/{number:09d}.json"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one logical row per key, updated by upserts.

    ``merge`` reduces any subset of the table's rows to one per key. It must be associative and
    commutative, like sum or max. Rewriting a large table for every small batch would cause heavy
    write amplification, so each partition accumulates deltas that are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition: str = "0",
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, folder, schema, partition, max_layers)
        self._merge = merge

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Insert rows with new keys and merge the rest into the existing rows."""
        to_compact = self._layers_to_fold()
        self._commit(
            batch_id,
            self._merge(self._scan(to_compact).unionByName(updates_df)),
            to_compact,
        )

    def current(self) -> DataFrame:
        """Return the latest snapshot, merged to one row per key."""
        df = self.read()
        return self._merge(df) if self._count_commits() > 1 else df
