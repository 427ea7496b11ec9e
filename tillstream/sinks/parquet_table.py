"""Merge-on-read upserts into plain Parquet, for clusters without a table format.

Transaction IDs are random, so with copy-on-write even a small batch would rewrite every file.
Instead, each write appends a folder containing only its own rows, and reads deduplicate to the
latest row per key. A folder is committed once Spark writes its `_SUCCESS` marker, which makes
writes atomic without renames or deletes. When too many folders accumulate, the newer ones are
compacted into one.

A table supports one writer process at a time and any number of readers. Folders superseded by a
compaction or overwrite are retained for `spark.tillstream.keepCoveredSeconds`, so a read can safely
run for that long. After that, the run that wrote them deletes them.
"""

import json
import threading
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.operators.frames import empty
from tillstream.operators.joins import join_summary
from tillstream.operators.ranking import latest_per_key
from tillstream.schemas import BOOLEAN, LONG, build_schema, get_column_types
from tillstream.sinks.tables import TableSpec
from tillstream.storage import HadoopPath, resolve_output_dir, generate_unique_name

RETENTION_SETTING = "spark.tillstream.keepCoveredSeconds"

_DEFAULT_RETENTION_SECONDS = "600"
_WRITE_ID_COLUMN = "_write"
_DELETED_COLUMN = "_deleted"
_NO_BATCH = "none"


@dataclass(frozen=True)
class _Folder:
    """A data folder with the merged result of write IDs `first` to `last`, one row per key."""

    first: int
    last: int
    batch: str
    token: str

    @classmethod
    def named(cls, name: str) -> "_Folder":
        first, last, batch, token = name.split("-")
        return cls(int(first), int(last), batch, token)

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.batch}-{self.token}"


class ParquetTable:
    """A keyed table defined by `spec`, stored under `parent_dir` and created if missing."""

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        spec: TableSpec,
        max_folders: int = 16,
    ):
        self.spec = spec
        self.path = f"{parent_dir}/{spec.name}"
        self._spark = spark
        self._max_folders = max_folders
        self._stored = build_schema(
            **get_column_types(spec.written),
            **{_WRITE_ID_COLUMN: LONG, _DELETED_COLUMN: BOOLEAN},
        )
        self._written_here: set[_Folder] = set()
        self._covered_since: dict[_Folder, float] = {}
        self._writing = threading.Lock()
        definition = json.dumps(
            {"columns": spec.written.simpleString(), "key": spec.key}
        )
        HadoopPath(spark, f"{self.path}/_table.json").pin_text(definition)

    def upsert(
        self,
        rows: DataFrame,
        delete_if: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert `rows`, deleting the keys of those that match `delete_if`.

        If given, `batch_id` is committed atomically with the rows for use by `ends_with_batch`.
        """
        batch = _NO_BATCH if batch_id is None else str(batch_id)
        with self._writing:
            folders = self._live_folders()
            self._remove_expired(folders)
            if len(folders) >= self._max_folders:
                self._merge_newest(folders)
            write_id = _next_write_id(folders)
            output_df = self._stamped(rows, write_id, delete_if).sortWithinPartitions(
                *self.spec.key
            )
            self._write(output_df, write_id, write_id, batch)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads them back."""
        with self._writing:
            folders = self._live_folders()
            self._remove_expired(folders)
            write_id = _next_write_id(folders)
            self._write(self._stamped(rows, write_id), 0, write_id, _NO_BATCH)
        return self.read_versioned()

    def is_empty(self) -> bool:
        return not self._live_folders() or self.read().isEmpty()

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` only if it has never been written to."""
        if not self._live_folders():
            self.replace(rows)

    def ends_with_batch(self, batch_id: int) -> bool:
        """Return whether the last write committed `batch_id`, indicating a replay after restart."""
        folders = self._live_folders()
        last_batch = folders[-1].batch if folders else _NO_BATCH
        if last_batch != _NO_BATCH and int(last_batch) > batch_id:
            raise ValueError(
                f"{self.path} is ahead of the checkpoint, which must have been lost"
            )
        return last_batch == str(batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self.read_versioned().select(*self.spec.columns.names)

    def read_versioned(self, matching: DataFrame | None = None) -> DataFrame:
        """Read rows with their version columns, optionally filtered to the keys in `matching`."""
        return self._visible(self._winners(self._live_folders(), matching))

    def read_last_write(self) -> DataFrame:
        """Read the rows from the most recent write, with their version columns."""
        return self._visible(self._winners(self._live_folders()[-1:]))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col(_DELETED_COLUMN)).select(*self.spec.written.names)

    def _live_folders(self) -> list[_Folder]:
        """List the committed folders that have not been superseded, oldest first."""
        markers = HadoopPath(self._spark, f"{self.path}/*/_SUCCESS").matches()
        committed = [_Folder.named(marker.split("/")[-2]) for marker in markers]
        live_folders: list[_Folder] = []
        for folder in sorted(committed, key=lambda f: (f.first, -f.last)):
            if not live_folders or folder.last > live_folders[-1].last:
                live_folders.append(folder)
        return live_folders

    def _winners(
        self, folders: Sequence[_Folder], matching: DataFrame | None = None
    ) -> DataFrame:
        if not folders:
            return empty(self._spark, self._stored)
        rows = self._spark.read.schema(self._stored).parquet(
            *map(self._path_of, folders)
        )
        if matching is not None:
            rows = join_summary(rows, matching, matching.columns, "left_semi")
        if len(folders) == 1:
            return rows
        return latest_per_key(
            rows, self.spec.key, [*self.spec.version.names, _WRITE_ID_COLUMN]
        )

    def _remove_expired(self, live_folders: Sequence[_Folder]) -> None:
        """Delete superseded folders written by this run once their retention period expires."""
        now = time.monotonic()
        retention_seconds = float(
            self._spark.conf.get(RETENTION_SETTING, _DEFAULT_RETENTION_SECONDS)
        )
        for folder in self._written_here.difference(live_folders):
            if now - self._covered_since.setdefault(folder, now) >= retention_seconds:
                HadoopPath(self._spark, self._path_of(folder)).remove()
                self._written_here.remove(folder)
                del self._covered_since[folder]

    def _merge_newest(self, folders: list[_Folder]) -> None:
        """Compact folders, starting at the oldest that is no larger than all newer ones combined.

        This limits write amplification: a large folder is rewritten only after at least as much
        newer data has accumulated.
        """
        sizes = [
            HadoopPath(self._spark, self._path_of(folder)).size() for folder in folders
        ]
        candidate_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        to_compact = (
            folders[candidate_indices[0] :] if candidate_indices else folders[-2:]
        )
        compacted_df = self._winners(to_compact)
        if to_compact == folders and not self.spec.version.names:
            compacted_df = compacted_df.filter(~col(_DELETED_COLUMN))
        self._write(
            compacted_df, to_compact[0].first, to_compact[-1].last, to_compact[-1].batch
        )

    def _stamped(
        self, rows: DataFrame, write_id: int, delete_if: Column | None = None
    ) -> DataFrame:
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        return rows.withColumns(
            {_WRITE_ID_COLUMN: lit(write_id), _DELETED_COLUMN: is_deleted}
        ).to(self._stored)

    def _write(
        self, rows: DataFrame, first_write_id: int, last_write_id: int, batch: str
    ) -> None:
        folder = _Folder(first_write_id, last_write_id, batch, generate_unique_name())
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path_of(folder))
        self._written_here.add(folder)

    def _path_of(self, folder: _Folder) -> str:
        return f"{self.path}/{folder.name}"


def save_table(
    rows: DataFrame, parent_dir: str | None, name: str, key: Sequence[str]
) -> DataFrame:
    """Overwrite the table `name` with `rows` and read it back. Uses a new directory by default."""
    spark = rows.sparkSession
    spec = TableSpec(name, build_schema(**get_column_types(rows.schema)), tuple(key))
    return ParquetTable(spark, resolve_output_dir(spark, parent_dir), spec).replace(
        rows
    )


def _next_write_id(folders: Sequence[_Folder]) -> int:
    return folders[-1].last + 1 if folders else 0
