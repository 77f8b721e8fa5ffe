"""Atomic multi-table publishing: readers see either all of a run's results or none of them.

Each write goes to its own directory, ``<root>/<table>/<time>-<random>``. Once all of a run's writes
have finished, a small commit marker in ``<root>/_commits`` lists the directories of every table. Readers use the
latest marker, so an interrupted run leaves the previous results in place, and nothing is ever overwritten
or deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgauge.scale.background import BackgroundTasks
from rowgauge.session import TUNING_CONFIG, lent_settings
from rowgauge.sources.catalog import ensure_database, create_or_replace_views
from rowgauge.sources.csv_files import read_csv, write_csv
from rowgauge.sources.json_files import write_json
from rowgauge.sources.storage import Folder, literal

PARQUET, CSV, JSON = "parquet", "csv", "json"

# Number of similarly sized segments compacted into one, so a row is rewritten once per eightfold growth of its table.
MERGED_TOGETHER = 8
_MERGED_FILE_BYTES = 2**26


def _write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet with the session's codec, or zstd if unset: tables are retained, and zstd is smaller than Snappy."""
    df.write.parquet(
        path,
        compression=df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        ),
    )


_WRITERS = {PARQUET: _write_parquet, CSV: write_csv, JSON: write_json}

# Writes a DataFrame to directories with the given path prefix, and returns each path with its layout metadata.
Store = Callable[[DataFrame, str], dict[str, dict]]


@dataclass(frozen=True)
class Segment:
    """One data directory of a table, with its size in bytes."""

    name: str
    size: int
    layout: dict


@dataclass(frozen=True)
class Table:
    """A snapshot of a table's metadata as of one commit."""

    tag: str
    file_format: str
    schema: dict
    pieces: Sequence[Segment] = ()


class OutputFolder:
    """The tables published under one root directory. Supports only one writer process at a time.

    If ``database`` is set, each table also gets a view of the same name there, which is updated on commit.
    The database is created if missing, and persists as long as the session's catalog does.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._database = database
        self._markers = Folder(spark, f"{self.root}/_commits")
        self._count, self._tables = 0, {}
        self._lock = threading.RLock()
        if database:
            ensure_database(spark, database, f"{self.root}/_catalog")
            self._point_views(self.tables())

    @contextmanager
    def commit(self, tag: str = "") -> Iterator[Commit]:
        """Atomically publish the tables written in the block, if the block and all writes succeed.

        Any :data:`~rowgauge.session.TUNING_CONFIG` settings that the session has left unset apply within the block.
        """
        with lent_settings(self.spark, TUNING_CONFIG), BackgroundTasks(
            self.spark
        ) as background:
            commit = Commit(self, background, tag)
            yield commit
        with self._lock:
            tables = dict(self._current())
            for write in commit.writes:
                tables[write.name] = write.applied_to(tables.get(write.name))
            self._markers.create(
                _commit_marker_name(self._count), json.dumps(tables, default=asdict)
            )
            if self._database:
                self._point_views({write.name for write in commit.writes})

    def publish(
        self, table: str, df: DataFrame, file_format: str = PARQUET
    ) -> DataFrame:
        """Replace a single table and read it back."""
        with self.commit() as commit:
            commit.replace(table, df, file_format)
        return self.read(table)

    def read(self, table: str, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read the current table, or only the given segments, with the schema it was written with."""
        paths = self.paths(table, segments)
        return _read(self.spark, self._current()[table], paths)

    def pieces(self, table: str) -> Sequence[Segment]:
        """Return the table's current segments, covering its last replacement and all later appends."""
        if not self.has(table):
            raise FileNotFoundError(
                f"no table {table!r} has been published in {self.root}"
            )
        return self._tables[table].pieces

    def paths(self, table: str, segments: Sequence[Segment] | None = None) -> list[str]:
        """Return the directories of the given segments, defaulting to those from :meth:`pieces`."""
        return [
            f"{self.root}/{table}/{segment.name}"
            for segment in segments or self.pieces(table)
        ]

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(self._current())

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return table in self._current()

    def tag(self, table: str) -> str | None:
        """Return the tag of the last commit that wrote ``table``, or None if there is no such commit."""
        return self._tables[table].tag if self.has(table) else None

    def commits(self) -> int:
        """Return the number of commits so far."""
        self._current()
        return self._count

    def superseded(self) -> list[str]:
        """List published directories that are no longer referenced, for use by a retention policy. Reads all commits."""
        history = (
            entry
            for commit_id in range(self.commits())
            for entry in self._committed(commit_id).items()
        )
        published_paths = {
            path for name, table in history for path in self.paths(name, table.pieces)
        }
        return sorted(published_paths.difference(*map(self.paths, self.tables())))

    def _current(self) -> dict[str, Table]:
        """Return the tables in the latest commit. Commit IDs are contiguous, so an exponential search finds it."""
        with self._lock:
            step = 1
            while self._markers.has(_commit_marker_name(self._count + step - 1)):
                step *= 2
            if step > 1:
                candidates = range(self._count + step // 2, self._count + step - 1)
                num_found = bisect_left(
                    candidates,
                    True,
                    key=lambda i: not self._markers.has(_commit_marker_name(i)),
                )
                self._count = candidates.start + num_found
                self._tables = self._committed(self._count - 1)
            return self._tables

    def _committed(self, commit_id: int) -> dict[str, Table]:
        return {
            name: Table(
                **table
                | {"pieces": [Segment(**segment) for segment in table["pieces"]]}
            )
            for name, table in json.loads(
                self._markers.read(_commit_marker_name(commit_id))
            ).items()
        }

    def _point_views(self, table_names: Iterable[str]) -> None:
        for name in table_names:
            table = self._current()[name]
            schema = StructType.fromJson(table.schema)
            create_or_replace_views(
                self.spark,
                self._database,
                name,
                table.file_format,
                schema,
                self.paths(name),
            )


class Commit:
    """The writes of one :meth:`OutputFolder.commit`. Writes start immediately and run concurrently."""

    def __init__(
        self, output: OutputFolder, background: BackgroundTasks, tag: str
    ) -> None:
        self.writes: list[PendingWrite] = []
        self._output = output
        self._background = background
        self._tag = tag

    def replace(
        self, table: str, df: DataFrame, file_format: str = PARQUET
    ) -> PendingWrite:
        """Replace the table's contents with ``df``."""
        return self._start(table, df, file_format, None, instead_of=None)

    def append(
        self,
        table: str,
        df: DataFrame,
        store: Store | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> PendingWrite:
        """Append ``df`` to a Parquet table.

        If enough similarly sized segments have accumulated, they are compacted concurrently, applying ``compact``.
        """
        if to_compact := _select_segments_to_compact(
            self._output.pieces(table) if self._output.has(table) else []
        ):
            num_files = (
                sum(segment.size for segment in to_compact) // _MERGED_FILE_BYTES + 1
            )
            compacted_df = compact(self._output.read(table, to_compact)).coalesce(
                num_files
            )
            self._start(table, compacted_df, PARQUET, store, instead_of=to_compact)
        return self._start(table, df, PARQUET, store, instead_of=[])

    def _start(
        self,
        table: str,
        df: DataFrame,
        file_format: str,
        store: Store | None,
        instead_of: list[Segment] | None,
    ) -> PendingWrite:
        spark = self._output.spark
        table_dir = f"{self._output.root}/{table}/"
        path = f"{table_dir}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

        def write_segments() -> list[Segment]:
            layouts = (store or _WRITERS[file_format])(df, path) or {path: {}}
            return [
                Segment(p.removeprefix(table_dir), Folder(spark, p).size(), layout)
                for p, layout in layouts.items()
            ]

        metadata = Table(self._tag, file_format, df.schema.jsonValue())
        pending_write = PendingWrite(
            self._output,
            table,
            metadata,
            instead_of,
            self._background.submit(write_segments),
        )
        self.writes.append(pending_write)
        return pending_write


@dataclass(frozen=True)
class PendingWrite:
    """A write in progress. Its segments replace those in ``instead_of``, or all existing ones if that is None."""

    output: OutputFolder
    name: str
    table: Table
    instead_of: list[Segment] | None
    running: Future[list[Segment]]

    def result(self) -> DataFrame:
        """Wait for the write to finish and read its rows back."""
        return _read(
            self.output.spark,
            self.table,
            self.output.paths(self.name, self.running.result()),
        )

    def applied_to(self, previous: Table | None) -> Table:
        """Return the table snapshot after applying this write."""
        existing_segments = (
            () if previous is None or self.instead_of is None else previous.pieces
        )
        retained_segments = [
            segment for segment in existing_segments if segment not in self.instead_of
        ]
        return replace(self.table, pieces=retained_segments + self.running.result())


def _commit_marker_name(commit_id: int) -> str:
    return f"{commit_id:010d}.json"


def _select_segments_to_compact(segments: Sequence[Segment]) -> list[Segment]:
    """Return the smallest :data:`MERGED_TOGETHER` segments whose sizes are within that factor of each other, if any."""
    by_size = sorted(segments, key=lambda segment: segment.size)
    groups = (
        by_size[start : start + MERGED_TOGETHER]
        for start in range(len(by_size) - MERGED_TOGETHER + 1)
    )
    return next(
        (
            group
            for group in groups
            if group[-1].size <= MERGED_TOGETHER * group[0].size
        ),
        [],
    )


def _read(spark: SparkSession, table: Table, paths: list[str]) -> DataFrame:
    schema = StructType.fromJson(table.schema)
    if table.file_format == CSV:
        return read_csv(spark, paths, schema, missing=("",))
    return (
        spark.read.schema(schema)
        .format(table.file_format)
        .load([literal(path) for path in paths])
    )
