"""Monitor a change feed with hourly data quality metrics and schema drift alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatkin.feed import Feed
from flatkin.operators.nodes import explode_layout
from flatkin.operators.skew import fits_broadcast
from flatkin.sinks.ledger import Entry, AppendOnlyLedger, Ledger, Load
from flatkin.sources.lines import judge_lines, parse_documents, state_count_aggregates
from flatkin.streaming.runner import start_with_ledger, deduplicate_stream
from flatkin.workspace import write_and_read

_PATH_KIND_COLUMNS = ["path", "kind"]
_N_SALTS = 16


class HourlyCounters:
    """Counts valid, invalid, blank and late lines in hourly tumbling windows on ``received_at``.

    The state is only one row per hour, so all counts are rewritten after each batch.
    """

    _SCHEMA = "hour_start timestamp_ntz, n_right bigint, n_wrong bigint, n_blank bigint, n_late bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed,
        late_after: timedelta = timedelta(hours=1),
    ):
        self._ledger = Ledger(spark, root)
        self._feed = feed
        self._late_after = late_after

    def start(
        self, changes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query."""
        grace_period = F.make_dt_interval(secs=F.lit(self._late_after.total_seconds()))
        is_late = F.col("received_at") > F.col("changed_at") + grace_period
        by_hour = judge_lines(changes, self._feed).groupBy(
            F.window("received_at", "1 hour")["start"].alias("hour_start")
        )
        counts_df = by_hour.agg(
            *state_count_aggregates(), F.count_if(is_late).alias("n_late")
        )
        return [
            start_with_ledger(
                counts_df, self._ledger, self._store, interval, "complete"
            )
        ]

    def counts(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self._ledger.read("counts", self._SCHEMA, self._ledger.last_loads())

    @staticmethod
    def _store(counts_df: DataFrame, load: Load) -> None:
        counts_df.write.parquet(load.folder("counts"))


class NewPathAlerts:
    """Emits one alert for each (path, kind) pair in a feed that is not among the known pairs."""

    _SCHEMA = "path string, kind string, n_changes bigint, first_change_id bigint, first_received_at timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._ledger = AppendOnlyLedger(spark, root)
        self._feed = feed

    def known_pairs(self, documents: DataFrame) -> DataFrame:
        """Return the distinct ``path`` and ``kind`` pairs of the non-null values in an export."""
        return explode_layout(documents, self._feed).select("path", "kind").distinct()

    def start(
        self, changes: DataFrame, known_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the query. Pairs in the stored ``known_df`` are filtered out first, so only new ones enter state."""
        observed_df = explode_layout(parse_documents(changes, self._feed), self._feed)
        unknown_df = _filter_unknown_pairs(
            observed_df.select("change_id", "received_at", *_PATH_KIND_COLUMNS),
            known_df,
        )
        first_seen = F.min(F.struct("received_at", "change_id"))
        pair_stats_df = (
            deduplicate_stream(unknown_df, ["change_id", *_PATH_KIND_COLUMNS])
            .groupBy(_PATH_KIND_COLUMNS)
            .agg(
                F.count("*").alias("n_changes"),
                first_seen["change_id"].alias("first_change_id"),
                first_seen["received_at"].alias("first_received_at"),
            )
        )

        def write_batch(totals_df: DataFrame, entry: Entry) -> None:
            stored_df = write_and_read(totals_df, entry.folder("totals"))
            entry.append(
                "alerts", stored_df.join(self.totals(), _PATH_KIND_COLUMNS, "left_anti")
            )

        return [
            start_with_ledger(
                pair_stats_df, self._ledger, write_batch, interval, "complete"
            )
        ]

    def alerts(self) -> DataFrame:
        """Return all alerts, each with its statistics as of the batch that raised it."""
        return self._ledger.read("alerts", self._SCHEMA)

    def totals(self) -> DataFrame:
        """Return all new pairs with their statistics as of the last committed batch."""
        return self._ledger.read("totals", self._SCHEMA, self._ledger.last_loads())


def _filter_unknown_pairs(observed_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Anti-join against the known pairs. Common pairs are hot keys, so salt the join if too large to broadcast."""
    if fits_broadcast(known_df):
        return observed_df.join(F.broadcast(known_df), _PATH_KIND_COLUMNS, "left_anti")
    replicated_df = known_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    salted_df = observed_df.withColumn(
        "salt", F.pmod(F.hash("change_id"), F.lit(_N_SALTS))
    )
    return salted_df.join(
        replicated_df, [*_PATH_KIND_COLUMNS, "salt"], "left_anti"
    ).drop("salt")
