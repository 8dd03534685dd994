"""Atomic commits for output that is written in multiple loads.

Each load writes to its own folder and then adds a numbered commit file. Readers follow the commit log, so
an interrupted load is invisible and safe to retry, and nothing is overwritten::

    <root>/<area>/ledger-load=<random id>/...    the data of one load
    <root>/_notes/0000000007.json                the commit file, with the load id and any job metadata

A ledger supports one writer at a time. If two jobs start from the same state, the second to commit fails.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatkin import storage
from flatkin.functions.control import create_literal_df
from flatkin.sinks.folders import FOLDER_COLUMN
from flatkin.sinks.parquet import prune_to_table, write_by_table

TABLES_AREA = "tables"

# The hyphen prevents collisions with stored column names.
_LOAD_COLUMN = "ledger-load"
# An append-only ledger compacts this many loads with equal commit counts, unless they exceed the size limit.
_LOADS_PER_COMPACTION = 8
_MAX_COMPACTED_BYTES = 8 << 30


class Ledger:
    """The commit log and committed loads under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __len__(self) -> int:
        """Return the commit count. Versions are contiguous, so an exponential search avoids listing all files."""
        low, high = 0, 1
        while self._has_note(high - 1):
            low, high = high, 2 * high
        return low + bisect_left(
            range(low, high - 1), True, key=lambda version: not self._has_note(version)
        )

    def notes(self) -> list[dict]:
        """Return the metadata of all commits, oldest first."""
        return [
            storage.read_json(self.spark, self._note_path(version))
            for version in range(len(self))
        ]

    def last_note(self) -> dict | None:
        """Return the metadata of the latest commit, or None if there are no commits."""
        n_commits = len(self)
        return (
            storage.read_json(self.spark, self._note_path(n_commits - 1))
            if n_commits
            else None
        )

    def loads(self) -> list[str]:
        """Return the ids of the loads that together contain all committed data."""
        return [commit["load"] for commit in self.notes()]

    def last_loads(self) -> list[str]:
        """Return a list with only the latest load id, if any, for areas where each load replaces the previous one."""
        commit = self.last_note()
        return [commit["load"]] if commit else []

    def begin(self) -> "Load":
        """Start a new load."""
        return Load(self, self._note_path(len(self)))

    def read(
        self, area: str, schema: str, loads: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an area's Parquet data for the given loads, defaulting to all committed loads."""
        loads = self.loads() if loads is None else loads
        if not loads:
            return create_literal_df(self.spark, [], schema)
        folders = [storage.literal(self.folder(area, load_id)) for load_id in loads]
        reader = self.spark.read.schema(
            StructType.fromDDL(schema).add(_LOAD_COLUMN, "string")
        )
        return (
            reader.option("basePath", storage.join(self.root, area))
            .parquet(*folders)
            .drop(_LOAD_COLUMN)
        )

    def read_tables(
        self,
        schema: str,
        table_name: str | None = None,
        loads: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`read` for data partitioned by table; if ``table_name`` is given, scan only its files."""
        return prune_to_table(
            self.read(TABLES_AREA, f"{schema}, `{FOLDER_COLUMN}` string", loads),
            table_name,
        )

    def folder(self, area: str, load_id: str) -> str:
        """Return the path of a load's folder within an area."""
        return storage.join(self.root, area, f"{_LOAD_COLUMN}={load_id}")

    def other_folders(self, area: str, loads: Collection[str]) -> list[str]:
        """List an area's load folders, committed or not, excluding those of ``loads``."""
        stored_ids = [
            name.partition("=")[2]
            for name in storage.list_names(self.spark, storage.join(self.root, area))
        ]
        return [
            self.folder(area, load_id)
            for load_id in stored_ids
            if load_id and load_id not in loads
        ]

    def _has_note(self, version: int) -> bool:
        return storage.exists(self.spark, self._note_path(version))

    def _note_path(self, version: int) -> str:
        return storage.join(self.root, "_notes", f"{version:010d}.json")


class Load:
    """An in-progress write to a ledger."""

    def __init__(self, ledger: Ledger, commit_path: str):
        self.id = uuid.uuid4().hex
        self._ledger = ledger
        self._note_path = commit_path

    def folder(self, area: str = TABLES_AREA) -> str:
        """Return this load's output path within an area."""
        return self._ledger.folder(area, self.id)

    def commit(self, **metadata) -> None:
        """Atomically publish everything this load wrote, storing ``metadata`` in the commit file."""
        storage.write_json(
            self._ledger.spark, self._note_path, {"load": self.id, **metadata}
        )


class AppendOnlyLedger(Ledger):
    """An append-only ledger that uses compaction to keep reads fast as the number of commits grows.

    The latest commit lists all live loads, and small loads are compacted as they accumulate. After ``n``
    small commits there are about ``log n`` folders to read, and a row has been rewritten as many times.
    """

    def loads(self) -> list[str]:
        return [load["id"] for load in (self.last_note() or {}).get("live", [])]

    def begin(self) -> "Entry":
        return Entry(self, self._note_path(len(self)))


class Entry(Load):
    """An in-progress write to an :class:`AppendOnlyLedger`. Every entry must append to the same areas."""

    def __init__(self, ledger: AppendOnlyLedger, commit_path: str):
        super().__init__(ledger, commit_path)
        self._schemas: dict[str, str] = {}

    def append(self, area: str, df: DataFrame) -> None:
        """Append rows to an area. Rows in the tables area are partitioned by ``table_name``."""
        self._schemas[area] = ", ".join(
            f"`{name}` {data_type}" for name, data_type in df.dtypes
        )
        self._write(area, df, self.id)

    def commit(self, **metadata) -> None:
        live_loads = [
            *(self._ledger.last_note() or {}).get("live", []),
            {"id": self.id, "n_steps": 1},
        ]
        while compacted := self._combine(live_loads[-_LOADS_PER_COMPACTION:]):
            live_loads[-_LOADS_PER_COMPACTION:] = [compacted]
        super().commit(live=live_loads, **metadata)

    def _combine(self, loads: list[dict]) -> dict | None:
        if [load["n_steps"] for load in loads] != [
            loads[-1]["n_steps"]
        ] * _LOADS_PER_COMPACTION:
            return None
        area_dfs = {
            area: self._read(area, [load["id"] for load in loads])
            for area in self._schemas
        }
        if any(
            df.inputFiles() and not storage.input_size_within(df, _MAX_COMPACTED_BYTES)
            for df in area_dfs.values()
        ):
            return None
        compacted = {
            "id": uuid.uuid4().hex,
            "n_steps": sum(load["n_steps"] for load in loads),
        }
        for area, df in area_dfs.items():
            self._write(area, df, compacted["id"])
        return compacted

    def _read(self, area: str, loads: list[str]) -> DataFrame:
        if area == TABLES_AREA:
            return self._ledger.read_tables(self._schemas[area], loads=loads)
        return self._ledger.read(area, self._schemas[area], loads)

    def _write(self, area: str, df: DataFrame, load_id: str) -> None:
        if area == TABLES_AREA:
            write_by_table(df, self._ledger.folder(area, load_id))
        else:
            df.hint("rebalance").write.parquet(self._ledger.folder(area, load_id))
