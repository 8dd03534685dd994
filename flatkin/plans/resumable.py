"""Normalize a folder of export files in batches, so an interrupted run can resume from its last commit."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.operators.records import split_records
from flatkin.session import SCAN_PARTITIONS_KEY, short_tasks
from flatkin.sinks.ledger import Ledger, Load
from flatkin.sinks.parquet import write_by_table
from flatkin.sources.files import list_files, read_listed_files
from flatkin.sources.lines import parse_documents

logger = logging.getLogger(__name__)


class ResumableTableSet:
    """Flat tables with a durable checkpoint of the input files already processed.

    With ``in_parts``, each input file is a folder of part files that are processed as a unit.
    """

    _SCHEMA = "file_name string, table_name string, doc_id string, record string"

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, in_parts: bool = False
    ):
        self._spark = spark
        self._ledger = Ledger(spark, root)
        self._feed = feed
        self._in_parts = in_parts

    def pending_files(self, input_folder: str) -> list[str]:
        """List the files under ``input_folder`` that are not part of any committed batch."""
        processed_files = {
            name
            for commit_metadata in self._ledger.notes()
            for name in commit_metadata["files"]
        }
        return [
            name
            for name in list_files(self._spark, input_folder, self._in_parts)
            if name not in processed_files
        ]

    def catch_up(self, input_folder: str, files_per_step: int = 10_000) -> int:
        """Normalize all pending files and return their count. An interruption loses at most one batch of work."""
        pending = self.pending_files(input_folder)
        for start in range(0, len(pending), files_per_step):
            files = pending[start : start + files_per_step]
            self.write_step(input_folder, files).commit(files=files)
            logger.info(
                "finished %d of %d pending files", start + len(files), len(pending)
            )
        return len(pending)

    def write_step(self, input_folder: str, files: Sequence[str]) -> Load:
        """Write the records of ``files``. They are not visible to readers until the returned load is committed."""
        load = self._ledger.begin()
        documents = parse_documents(
            read_listed_files(self._spark, input_folder, files, self._in_parts),
            self._feed,
        )
        records = split_records(documents, self._feed)
        with short_tasks(self._spark, SCAN_PARTITIONS_KEY):
            write_by_table(
                records.select("file_name", "table_name", "doc_id", "record"),
                load.folder(),
            )
        return load

    def records(self, table_name: str | None = None) -> DataFrame:
        """Return the records of all committed files, optionally for one table."""
        return self._ledger.read_tables(self._SCHEMA, table_name)

    def count_by_file(self) -> DataFrame:
        """Count records (``n_records``) and distinct ids (``n_ids``) per committed ``file_name`` and ``table_name``."""
        groups = self.records().groupBy("file_name", "table_name")
        return groups.agg(
            F.count("*").alias("n_records"), F.count_distinct("doc_id").alias("n_ids")
        )
