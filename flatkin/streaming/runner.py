"""Shared streaming utilities: the file source, triggers and exactly-once batch handling."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flatkin import storage
from flatkin.sinks.ledger import Ledger, Load

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files under ``input_path`` as Parquet if ``schema`` is given, otherwise as text in ``raw_line``."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default the source ignores files that are a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.text(input_path).toDF("raw_line")
        if schema is None
        else reader.schema(schema).parquet(input_path)
    )


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Keys are never evicted from state, so this configures the session to use RocksDB unless a provider is already set.
    """
    conf = stream_df.sparkSession.conf
    if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        for name, value in _ROCKSDB_SETTINGS.items():
            conf.set(name, conf.get(name, value))
    return stream_df.dropDuplicates(keys)


def build_checkpointed_writer(
    stream_df: DataFrame, root: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` or, if unset, processes the available data and stops."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", storage.join(root, "_checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_with_ledger(
    stream_df: DataFrame,
    ledger: Ledger,
    write_batch: Callable[[DataFrame, Load], dict | None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with one ledger commit per batch, storing the result of ``write_batch`` as commit metadata.

    A batch that Spark replays after a restart is detected by its batch id and is not written again.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_commit = ledger.last_note()
        if last_commit and last_commit["batch_id"] == batch_id:
            # A replayed batch must still be computed, or its state store updates are lost.
            batch_df.write.format("noop").mode("append").save()
            return
        load = ledger.begin()
        load.commit(batch_id=batch_id, **(write_batch(batch_df, load) or {}))

    return (
        build_checkpointed_writer(stream_df, ledger.root, interval)
        .outputMode(output_mode)
        .foreachBatch(write_idempotently)
        .start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
