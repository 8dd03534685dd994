"""Document versioning: latest versions, change data capture (CDC) feeds, and diffs between versions.

A change feed has ``change_id``, ``change_kind``, ``changed_at`` and a ``raw_line`` with the full new
document, or just its id for a removal. Rows with the same ``change_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.control import named_struct
from flatkin.operators.nodes import explode_values
from flatkin.operators.records import split_records
from flatkin.operators.skew import (
    get_latest_by_key,
    prefilter_by_batch_keys,
    with_previous_value,
)
from flatkin.sources.lines import parse_documents
from flatkin.workspace import stage

REMOVE = "REMOVE"
CHANGE_KINDS = ["INSERT", "MODIFY", REMOVE]
EXPORT_ORDER = ["exported_at", "line_id"]
CHANGE_ORDER = ["changed_at", "change_id"]

VERSION_TYPE = "struct<time: timestamp_ntz, is_change: boolean, number: bigint>"


def get_latest_documents(documents: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest export of each document: ``doc_id``, ``exported_at``, ``line_id`` and ``doc``.

    If ``columns`` are given, they are projected before the shuffle and replace ``doc``.
    """
    payload = [column.alias(name) for name, column in columns.items()] or ["doc"]
    return get_latest_by_key(
        documents.select("doc_id", *EXPORT_ORDER, *payload), "doc_id", EXPORT_ORDER
    )


def change_rejection_reason() -> Column:
    """Return the reason a classified change feed row cannot be applied, or null if it is valid."""
    return (
        F.when(F.col("line_state") != "right", F.concat("line_state", F.lit("_line")))
        .when(F.col("changed_at").isNull(), "no_time")
        .when(
            F.col("change_kind").isNull() | ~F.col("change_kind").isin(CHANGE_KINDS),
            "unknown_kind",
        )
    )


def parse_valid_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Parse the changes that have a document, a timestamp and a known kind. Does not deduplicate."""
    is_complete = F.col("changed_at").isNotNull() & F.col("change_kind").isin(
        CHANGE_KINDS
    )
    return parse_documents(changes.where(is_complete), feed)


def split_into_time_batches(
    df: DataFrame, time_column: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into chronological batches of roughly equal size. Null timestamps go in the first batch."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time_column
    )
    quantiles = [index / n_batches for index in range(1, n_batches + 1)]
    boundaries = (
        df.agg(F.percentile_approx(epoch_seconds, quantiles)).first()[0] or []
    )[:-1]
    batch_index = sum(
        (F.when(epoch_seconds > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
    return [df.where(batch_index == index) for index in range(n_batches)]


def exports_to_versions(documents: DataFrame) -> DataFrame:
    """Convert exported documents to ``doc_id``, a sortable ``version`` and ``doc``."""
    return documents.select(
        "doc_id", _build_version("exported_at", False, "line_id"), "doc"
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to the schema of :func:`exports_to_versions`; a removal has a null ``doc``.

    A change sorts after an export with the same timestamp.
    """
    doc = _null_if_removed(F.col("doc")).alias("doc")
    return changes.select(
        "doc_id", _build_version("changed_at", True, "change_id"), doc
    )


def diff_records(exports: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """Compute the inserts, updates and deletes from the versions in ``exports`` to later ones in ``changes``.

    Records are matched by ``table_name`` and ``pointer``. Only changed documents are split. If their
    ids are small enough to broadcast, unchanged documents are also filtered out before the shuffle.
    """
    new = stage(get_latest_by_key(changes, "doc_id", ["version"]))
    old = get_latest_by_key(
        prefilter_by_batch_keys(exports, new, "doc_id"), "doc_id", ["version"]
    ).toDF("doc_id", "old_version", "old_doc")
    joined = new.join(old, "doc_id", "left")
    newer_changes = joined.where(
        F.col("old_version").isNull() | (F.col("version") > F.col("old_version"))
    )
    records = split_records(
        _unpivot_old_and_new(newer_changes, "old_doc", "doc", "doc_id"), feed
    )
    differences = _diff_old_and_new(
        records, ["doc_id", "table_name", "pointer"], "record"
    )
    action = (
        F.when(F.isnull("old_record"), "insert")
        .when(F.isnull("new_record"), "delete")
        .otherwise("update")
    )
    return differences.withColumn("action", action)


def find_value_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the scalars whose text differs from the previous change, skipping each document's first change."""
    # Serialize to JSON to compare whole documents, so unchanged ones are never exploded.
    state = named_struct(json=_null_if_removed(F.to_json("doc")))
    states = changes.select("doc_id", *CHANGE_ORDER, state.alias("state"))
    transitions = with_previous_value(
        states.dropDuplicates(["change_id"]), ["doc_id"], CHANGE_ORDER, "state"
    )
    changed_docs = transitions.where(F.col("previous") != F.col("state")).withColumns(
        {
            "old_doc": F.parse_json("previous.json"),
            "new_doc": F.parse_json("state.json"),
        }
    )
    values = explode_values(
        _unpivot_old_and_new(changed_docs, "old_doc", "new_doc", "change_id", "doc_id"),
        feed,
    )
    return _diff_old_and_new(values, ["change_id", "doc_id", "pointer"], "text")


def compute_membership_periods(changes: DataFrame, members: Column) -> DataFrame:
    """Compute the validity periods (SCD Type 2) of each ``member`` of a document's ``members`` array.

    A period is opened by the change that adds the member and closed by the next change without it.
    ``closed_by`` and ``valid_to`` are null for open periods.
    """
    empty_array = F.array().cast("array<string>")
    current_members = F.coalesce(
        _null_if_removed(F.array_compact(members)), empty_array
    )
    states = changes.select(
        "doc_id", *CHANGE_ORDER, current_members.alias("members")
    ).dropDuplicates(["change_id"])
    transitions = with_previous_value(states, ["doc_id"], CHANGE_ORDER, "members")

    previous_members = F.coalesce("previous", empty_array)
    changed_members = F.concat(
        F.array_except("members", previous_members),
        F.array_except(previous_members, "members"),
    )
    events = transitions.select(
        "doc_id",
        F.struct(*CHANGE_ORDER).alias("change"),
        F.size(F.array_except("members", previous_members)).alias("n_joined"),
        F.posexplode(changed_members).alias("number", "member"),
    )
    # A member's additions and removals alternate, so the event before a removal is the one that opened its period.
    paired = with_previous_value(events, ["doc_id", "member"], ["change"], "change")
    is_addition = F.col("number") < F.col("n_joined")
    opening_change = F.when(is_addition, F.col("change")).otherwise(F.col("previous"))
    periods = paired.groupBy("doc_id", "member", opening_change.alias("opening")).agg(
        F.max(F.when(~is_addition, F.col("change"))).alias("closing")
    )
    return periods.select(
        "doc_id",
        "member",
        F.col("opening.change_id").alias("opened_by"),
        F.col("closing.change_id").alias("closed_by"),
        F.col("opening.changed_at").alias("valid_from"),
        F.col("closing.changed_at").alias("valid_to"),
    )


def _build_version(time_column: str, is_change: bool, sequence_column: str) -> Column:
    return (
        F.struct(time_column, F.lit(is_change), sequence_column)
        .cast(VERSION_TYPE)
        .alias("version")
    )


def _null_if_removed(column: Column) -> Column:
    return F.when(F.col("change_kind") != REMOVE, column)


def _unpivot_old_and_new(
    pairs: DataFrame, old_column: str, new_column: str, *keep: str
) -> DataFrame:
    """Unpivot the old and new documents into separate rows, so one traversal handles both."""
    versions = F.array(
        named_struct(is_new=F.lit(False), doc=F.col(old_column)),
        named_struct(is_new=F.lit(True), doc=F.col(new_column)),
    )
    return pairs.select(*keep, F.inline(versions)).where(F.col("doc").isNotNull())


def _diff_old_and_new(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    old_column = f"old_{column}"
    new_column = f"new_{column}"
    is_new = F.col("is_new")
    paired = df.groupBy(keys).agg(
        F.max(F.when(~is_new, F.col(column))).alias(old_column),
        F.max(F.when(is_new, F.col(column))).alias(new_column),
    )
    return paired.where(~F.col(old_column).eqNullSafe(F.col(new_column)))
