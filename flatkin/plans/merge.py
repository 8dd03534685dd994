"""Flat tables maintained by merging document-level upserts and deletes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions.control import create_literal_df, union_all
from flatkin.operators.records import split_records
from flatkin.operators.skew import (
    fits_broadcast,
    get_latest_by_key,
    prefilter_by_batch_keys,
    split_by_key_membership,
)
from flatkin.operators.versions import (
    VERSION_TYPE,
    change_rejection_reason,
    changes_to_versions,
    exports_to_versions,
)
from flatkin.sinks.ledger import TABLES_AREA, AppendOnlyLedger, Ledger
from flatkin.sinks.parquet import write_by_table
from flatkin.sources.lines import judge_lines
from flatkin.workspace import cached

_RECORD_SCHEMA = (
    f"table_name string, doc_id string, version {VERSION_TYPE}, record string"
)
_HEAD_SCHEMA = f"doc_id string, version {VERSION_TYPE}, bucket int"
_REJECTED_SCHEMA = "change_id bigint, change_kind string, changed_at timestamp_ntz, raw_line string, reason string"
# Size-tiered compaction: wait for this many similarly sized loads to limit write amplification.
_LOADS_PER_COMPACTION = 8


class VersionedTableSet:
    """Merge-on-read flat tables with the records of each id's latest version, or none if that version is a delete.

    A merge writes only the changed documents, plus index entries of their ids and versions (*heads*). Readers
    filter out records superseded by a later head, and compaction removes them permanently. Heads of deleted
    ids are retained as tombstones, so a late-arriving older change cannot restore them.

    Heads are hash-partitioned into buckets of about ``ids_per_bucket`` ids. A merge reads only the buckets of
    the incoming ids and, if those ids are small enough to broadcast, shuffles only their heads. Merges are
    idempotent and restartable.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, ids_per_bucket: int = 1 << 20
    ):
        self._ledger = Ledger(spark, root)
        self._quarantine = AppendOnlyLedger(spark, storage.join(root, "quarantine"))
        self._feed = feed
        self._ids_per_bucket = ids_per_bucket

    def merge_export(self, documents: DataFrame) -> int:
        """Upsert exported documents; return the number of ids inserted or updated."""
        return self._merge(exports_to_versions(documents))

    def merge_changes(self, changes: DataFrame) -> int:
        """Merge a change feed and quarantine its invalid rows; return the number of ids changed."""
        with cached(
            judge_lines(changes, self._feed).withColumn(
                "reason", change_rejection_reason()
            )
        ) as validated_df:
            self._refuse(validated_df.where(F.col("reason").isNotNull()))
            return self._merge(
                changes_to_versions(validated_df.where(F.col("reason").isNull()))
            )

    def records(self, table_name: str | None = None) -> DataFrame:
        """Return current records (``table_name``, ``doc_id``, ``version``, ``record``), optionally for one table."""
        return self._records_in(self._live_loads(), table_name)

    def stored_records(self) -> DataFrame:
        """Like :meth:`records`, but include superseded records that have not been compacted yet."""
        return self._ledger.read_tables(
            _RECORD_SCHEMA, loads=_get_load_ids(self._live_loads())
        )

    def refused_changes(self) -> DataFrame:
        """Return the deduplicated quarantined changes with their rejection ``reason``."""
        return self._quarantine.read("changes", _REJECTED_SCHEMA)

    def compact(self) -> None:
        """Rewrite all tables without their superseded and deleted records."""
        live_loads = self._live_loads()
        if len(live_loads) > 1:
            self._combine(live_loads, 0)

    def unneeded_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of data files replaced by compaction or orphaned by an interrupted write.

        Call this only while no merge is running, and delete the files only after in-flight readers have finished.
        """
        spark = self._ledger.spark
        live_load_ids = _get_load_ids(self._live_loads())
        folders = [
            folder
            for area in (TABLES_AREA, "heads")
            for folder in self._ledger.other_folders(area, live_load_ids)
        ]
        folders += self._quarantine.other_folders("changes", self._quarantine.loads())
        if not folders:
            return create_literal_df(spark, [], "path string, length bigint")
        files = spark.read.format("binaryFile").load(
            list(map(storage.literal, folders)), recursiveFileLookup=True
        )
        return files.select("path", "length")

    def _merge(self, versions: DataFrame) -> int:
        live_loads = self._live_loads()
        with cached(
            get_latest_by_key(versions, "doc_id", ["version"])
        ) as latest_df, cached(self._winners(latest_df, live_loads)) as changed_df:
            n_ids = changed_df.count()
            if n_ids:
                records = split_records(
                    changed_df.where(F.col("doc").isNotNull()), self._feed
                )
                live_loads = self._add_load(live_loads, records, changed_df, n_ids)
        start = _find_compaction_start([load["n_ids"] for load in live_loads])
        if len(live_loads) - start >= _LOADS_PER_COMPACTION:
            self._combine(live_loads, start)
        return n_ids

    def _winners(self, latest_df: DataFrame, live_loads: list[dict]) -> DataFrame:
        """Return the incoming versions that are newer than their stored head or have no head yet."""
        if not live_loads:
            return latest_df
        # Bucket counts are powers of two, so every load's buckets can be derived from the largest load's by modulo.
        max_buckets = max(load["n_buckets"] for load in live_loads)
        affected_buckets = [
            row[0]
            for row in latest_df.select(_bucket(max_buckets)).distinct().collect()
        ]
        heads = [
            self._heads_in([load]).where(
                F.col("bucket").isin(
                    {bucket % load["n_buckets"] for bucket in affected_buckets}
                )
            )
            for load in live_loads
        ]
        return _drop_superseded(
            latest_df,
            prefilter_by_batch_keys(union_all(heads), latest_df, "doc_id"),
            or_equal=True,
        )

    def _combine(self, live_loads: list[dict], start: int) -> None:
        heads = (
            self._heads_in(live_loads[start:])
            .groupBy("doc_id")
            .agg(F.max("version").alias("version"))
        )
        with cached(heads):
            self._add_load(
                live_loads[:start],
                self._records_in(live_loads[start:]),
                heads,
                heads.count(),
            )

    def _add_load(
        self,
        earlier_loads: list[dict],
        records: DataFrame,
        heads: DataFrame,
        n_ids: int,
    ) -> list[dict]:
        load = self._ledger.begin()
        n_buckets = 1 << (n_ids // self._ids_per_bucket).bit_length()
        write_by_table(
            records.select("table_name", "doc_id", "version", "record"), load.folder()
        )
        bucketed_df = heads.select("doc_id", "version", _bucket(n_buckets)).repartition(
            "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(load.folder("heads"))
        live_loads = [
            *earlier_loads,
            {"id": load.id, "n_ids": n_ids, "n_buckets": n_buckets},
        ]
        load.commit(live=live_loads)
        return live_loads

    def _refuse(self, rejected_df: DataFrame) -> None:
        quarantined_df = self.refused_changes()
        existing_df = prefilter_by_batch_keys(quarantined_df, rejected_df, "change_id")
        with cached(
            rejected_df.select(quarantined_df.columns)
            .distinct()
            .join(existing_df, "change_id", "left_anti")
        ) as new_df:
            if new_df.count():
                load = self._quarantine.begin()
                load.append("changes", new_df)
                load.commit()

    def _live_loads(self) -> list[dict]:
        commit_metadata = self._ledger.last_note()
        return commit_metadata["live"] if commit_metadata else []

    def _heads_in(self, loads: list[dict]) -> DataFrame:
        return self._ledger.read("heads", _HEAD_SCHEMA, _get_load_ids(loads))

    def _records_in(
        self, loads: list[dict], table_name: str | None = None
    ) -> DataFrame:
        """Read the records of ``loads``, excluding superseded ones.

        If the later heads are too large to broadcast, only the records they might supersede are shuffled.
        """
        stored_df = self._ledger.read_tables(
            _RECORD_SCHEMA, table_name, _get_load_ids(loads)
        )
        later_loads = loads[1:]
        if not later_loads:
            return stored_df
        heads = self._heads_in(later_loads)
        if fits_broadcast(heads):
            return _drop_superseded(stored_df, heads, or_equal=False)
        maybe_superseded_df, current_df = split_by_key_membership(
            stored_df, heads, "doc_id", sum(load["n_ids"] for load in later_loads)
        )
        return current_df.union(
            _drop_superseded(maybe_superseded_df, heads, or_equal=False)
        )


def _get_load_ids(loads: list[dict]) -> list[str]:
    return [load["id"] for load in loads]


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).cast("int").alias("bucket")


def _drop_superseded(df: DataFrame, heads: DataFrame, or_equal: bool) -> DataFrame:
    version = F.col("version")
    head_version = F.col("head_version")
    is_superseded = (F.col("doc_id") == F.col("head_id")) & (
        head_version >= version if or_equal else head_version > version
    )
    return df.join(
        heads.selectExpr("doc_id AS head_id", "version AS head_version"),
        is_superseded,
        "left_anti",
    )


def _find_compaction_start(sizes: list[int]) -> int:
    """Return the index of the first load no larger than all later loads combined, or ``len(sizes)`` if none is."""
    return next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(sizes),
    )
