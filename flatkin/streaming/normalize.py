"""Normalize export lines as they arrive."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatkin.feed import Feed
from flatkin.operators.quality import diagnose_invalid_lines
from flatkin.operators.records import split_records
from flatkin.sinks.ledger import TABLES_AREA, Entry, AppendOnlyLedger
from flatkin.sinks.parquet import RECORD_SCHEMA
from flatkin.sources.lines import (
    LineCounts,
    count_lines,
    judge_lines,
    filter_valid_lines,
)
from flatkin.streaming.runner import start_with_ledger
from flatkin.workspace import cached


class NormalizingStream:
    """Appends records to one directory per table, quarantines invalid lines and keeps running line counts.

    Args:
        passthrough_columns: Names and SQL types of the input columns to store with every record and invalid line.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        passthrough_columns: Mapping[str, str] | None = None,
    ):
        self._journal = AppendOnlyLedger(spark, root)
        self._feed = feed
        self._kept = dict(passthrough_columns or {})

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start a stateless query that parses each line once and commits each batch's outputs atomically."""
        return [start_with_ledger(lines, self._journal, self._store, interval)]

    def records(self, table_name: str | None = None) -> DataFrame:
        """Return the records from all committed batches, optionally filtered to one table."""
        return self._journal.read_tables(self._schema(RECORD_SCHEMA), table_name)

    def wrong_lines(self) -> DataFrame:
        """Return the quarantined lines from all committed batches."""
        return self._journal.read(
            "quarantine", self._schema("raw_line string, reason string, id_hint string")
        )

    def line_counts(self) -> LineCounts:
        """Return the cumulative line counts across all committed batches."""
        commit_metadata = self._journal.last_note()
        return (
            LineCounts(**commit_metadata["lines"]) if commit_metadata else LineCounts()
        )

    def _store(self, lines: DataFrame, entry: Entry) -> dict:
        with cached(judge_lines(lines, self._feed)) as classified_df:
            records = split_records(filter_valid_lines(classified_df), self._feed)
            entry.append(
                TABLES_AREA, records.select(*self._kept, "table_name", "record")
            )
            entry.append(
                "quarantine", diagnose_invalid_lines(classified_df, self._feed)
            )
            return {
                "lines": asdict(
                    self.line_counts() + count_lines(classified_df, self._feed)
                )
            }

    def _schema(self, base_schema: str) -> str:
        return ", ".join(
            [
                *(f"`{name}` {data_type}" for name, data_type in self._kept.items()),
                base_schema,
            ]
        )
