"""Full-refresh snapshots of flat tables that hold only the latest version of each document."""

from pyspark.sql import DataFrame, SparkSession

from flatkin.feed import Feed
from flatkin.operators.records import split_records
from flatkin.operators.versions import get_latest_documents
from flatkin.session import SHUFFLE_PARTITIONS_KEY, short_tasks
from flatkin.sinks.ledger import Ledger
from flatkin.sinks.parquet import write_by_table

_SCHEMA = "table_name string, doc_id string, record string"


def publish_snapshot(documents: DataFrame, feed: Feed, root: str) -> int:
    """Write the records of the latest documents as a new snapshot, then atomically switch readers to it.

    Returns the number of records. Earlier snapshots are not used for new reads, but are left to the storage
    retention policy because in-flight readers may still need them.
    """
    load = Ledger(documents.sparkSession, root).begin()
    records = split_records(get_latest_documents(documents), feed)
    with short_tasks(documents.sparkSession, SHUFFLE_PARTITIONS_KEY):
        n_records = write_by_table(
            records.select("table_name", "doc_id", "record"), load.folder()
        )
    load.commit(n_records=n_records)
    return n_records


def read_snapshot(
    spark: SparkSession, root: str, table_name: str | None = None
) -> DataFrame:
    """Read the records of the latest snapshot, optionally for one table."""
    ledger = Ledger(spark, root)
    return ledger.read_tables(_SCHEMA, table_name, ledger.last_loads())
