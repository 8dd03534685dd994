"""Enrich the assignees in streaming trademark changes with each owner's canonical name and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatkin.functions.control import named_struct
from flatkin.operators.versions import get_latest_documents
from flatkin.queries.register import OWNERS, TRADEMARKS
from flatkin.streaming.changes import EnrichingStream
from flatkin.workspace import stage


class AssigneeStream:
    """Join assignees to the latest ``owners`` using an :class:`~flatkin.streaming.changes.EnrichingStream`."""

    _SCHEMA = (
        "change_id bigint, doc_id string, position int, ans_id string, given_name string, "
        "is_known boolean, owner_name string, owner_country string"
    )

    def __init__(self, spark: SparkSession, root: str, owners: DataFrame):
        self._stream = EnrichingStream(spark, root, TRADEMARKS)
        owner_columns = {
            f"owner_{name}": OWNERS.root[name].string() for name in ("name", "country")
        }
        latest_owners = get_latest_documents(owners, **owner_columns)
        self._owners = stage(
            latest_owners.select(
                OWNERS.id_column, F.lit(True).alias("is_known"), *owner_columns
            )
        )

    def start(
        self, changes: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming query."""
        assignees = TRADEMARKS.root["assignee"].each(
            lambda entry: named_struct(
                ans_id=entry["ans_id"].string(), given_name=entry["name"].string()
            )
        )
        return self._stream.start(changes, assignees, self._owners, "ans_id", interval)

    def assignees(self) -> DataFrame:
        """Return the enriched assignee rows appended so far."""
        rows = self._stream.rows(self._SCHEMA).fillna({"is_known": False})
        return rows.withColumnsRenamed(
            {"doc_id": TRADEMARKS.id_field, "position": "assignee_row"}
        )
