"""Forward and apply a change feed with at-least-once, out-of-order delivery.

Jobs that deduplicate keep every ``change_id`` in state, since a duplicate may arrive at any time. That state
is stored on disk in RocksDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatkin.feed import Feed
from flatkin.operators.nested import unwrap
from flatkin.operators.skew import join_lookup
from flatkin.operators.versions import REMOVE, parse_valid_changes
from flatkin.plans.merge import VersionedTableSet
from flatkin.sinks.ledger import Entry, AppendOnlyLedger
from flatkin.streaming.runner import (
    build_checkpointed_writer,
    start_with_ledger,
    deduplicate_stream,
)
from flatkin.workspace import cached


class UnwrappingStream:
    """Forwards each valid change exactly once, with its document as plain JSON."""

    _SCHEMA = "change_id bigint, change_kind string, changed_at timestamp_ntz, doc_id string, document string"

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._journal = AppendOnlyLedger(spark, root)
        self._feed = feed

    def start(
        self, changes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query. Rows are unwrapped before the shuffle, so bursts of duplicates do not skew that work."""
        unwrapped_df = unwrap(parse_valid_changes(changes, self._feed), self._feed)
        projected_df = unwrapped_df.select(
            "change_id", "change_kind", "changed_at", "doc_id", "document"
        )
        deduplicated_df = deduplicate_stream(projected_df, ["change_id"])
        return [
            start_with_ledger(
                deduplicated_df,
                self._journal,
                lambda batch_df, entry: entry.append("changes", batch_df),
                interval,
            )
        ]

    def changes(self) -> DataFrame:
        """Return the changes forwarded so far."""
        return self._journal.read("changes", self._SCHEMA)


class UpsertingStream:
    """Merges each micro-batch of changes into a :class:`~flatkin.plans.merge.VersionedTableSet`."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._root = root
        self.family = VersionedTableSet(spark, root, feed)

    def start(
        self, changes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query. It is stateless: the stored version takes precedence over replayed or stale changes."""
        writer = build_checkpointed_writer(changes, self._root, interval)
        return [
            writer.foreachBatch(
                lambda batch_df, _: self.family.merge_changes(batch_df)
            ).start()
        ]


class EnrichingStream:
    """Explodes an array in each new document version, joins it to a static lookup table and appends the result."""

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._journal = AppendOnlyLedger(spark, root)
        self._feed = feed

    def start(
        self,
        changes: DataFrame,
        elements: Column,
        lookup_df: DataFrame,
        join_key: str,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the query.

        Args:
            elements: An array of structs extracted from ``doc``, with ``join_key`` as one of their fields.
            lookup_df: A stored table with one row per ``join_key``. Unmatched elements are retained.
        """

        def enrich_batch(batch_df: DataFrame, entry: Entry) -> None:
            with cached(batch_df):
                exploded_df = batch_df.select(
                    "change_id",
                    "doc_id",
                    F.posexplode("elements").alias("position", "element"),
                )
                flattened_df = exploded_df.select(
                    "change_id", "doc_id", "position", "element.*"
                )
                entry.append(
                    "rows",
                    join_lookup(
                        flattened_df, lookup_df, join_key, spread_by=["change_id"]
                    ),
                )

        versions_df = parse_valid_changes(
            changes.where(F.col("change_kind") != REMOVE), self._feed
        )
        deduplicated_df = deduplicate_stream(
            versions_df.select("change_id", "doc_id", elements.alias("elements")),
            ["change_id"],
        )
        return [
            start_with_ledger(deduplicated_df, self._journal, enrich_batch, interval)
        ]

    def rows(self, schema: str) -> DataFrame:
        """Read the rows appended so far, selecting the columns in ``schema``."""
        return self._journal.read("rows", schema)
