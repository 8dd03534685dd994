"""Data quality checks for a feed: invalid lines and values, duplicate ids, and fields that keys would overwrite."""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.json_text import find_lossy_tokens
from flatkin.functions.values import PlainValue, TaggedValue
from flatkin.operators.nested import unwrap
from flatkin.operators.nodes import explode_values
from flatkin.operators.records import is_key_name, get_key_value, extract_keyed_nodes
from flatkin.sources.lines import strip_envelope, is_over_limit, state_count_aggregates


def count_states_by_file(classified_lines: DataFrame) -> DataFrame:
    """Count the total (``n_lines``), valid, invalid and blank lines for each ``file_name``."""
    return classified_lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), *state_count_aggregates()
    )


def diagnose_invalid_lines(classified_lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid lines with their source columns, a ``reason``, and an ``id_hint`` if an id can be extracted.

    The reason is ``too_short`` if stripping the envelope leaves no payload, ``over_limit`` if the payload exceeds
    Spark's JSON parser limits, ``not_object`` if it is not exactly one JSON object, and ``no_id`` otherwise.
    """
    reason = (
        F.when(
            F.length("raw_line") <= feed.envelope.prefix + feed.envelope.suffix,
            "too_short",
        )
        .when(is_over_limit(feed), "over_limit")
        .when(~PlainValue(F.col("doc")).is_map(), "not_object")
        .otherwise("no_id")
    )
    id_prefix = json.dumps(feed.id_field, ensure_ascii=False) + (
        ':{"s":"' if feed.tagged else ':"'
    )
    id_hint = F.get(
        F.regexp_extract_all("raw_line", F.lit(re.escape(id_prefix) + '([^"]*+)"')), 0
    )
    invalid_lines = classified_lines.where(F.col("line_state") == "wrong")
    return invalid_lines.withColumns({"reason": reason, "id_hint": id_hint}).drop(
        "doc", "doc_id", "line_state"
    )


def find_invalid_values(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per invalid tagged value, with its ``pointer`` and ``reason``. Its children are not checked."""
    if not feed.tagged:
        raise ValueError("only tagged feeds have bad values")
    values_df = explode_values(documents, feed).withColumn(
        "reason", TaggedValue(F.col("cell")).defect()
    )
    return values_df.where(F.col("reason").isNotNull()).drop(
        "path", "kind", "text", "cell"
    )


def find_altered_tokens(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per raw ``token`` that Spark cannot parse losslessly, along with its line's other columns.

    An unquoted number with over 38 digits is parsed as a double, so ``1e400`` becomes infinity and ``1e-400`` zero.
    An unpaired surrogate in a field name or string is parsed as ``?``, which can make distinct ids collide.
    """
    return documents.withColumn(
        "token", F.explode(find_lossy_tokens(strip_envelope(feed)))
    ).drop("doc", "raw_line")


def find_duplicate_ids(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the ids that appear on multiple lines, with their line, file and version counts and the latest line.

    Versions are compared by a hash of their canonical JSON to avoid shuffling the documents.
    """
    versions = unwrap(documents, feed).withColumn(
        "version", F.unhex(F.sha2("document", 256))
    )
    id_stats = versions.groupBy("doc_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("version").alias("n_versions"),
        F.max(F.struct("exported_at", "line_id"))["line_id"].alias("current_line_id"),
    )
    return id_stats.where(F.col("n_lines") > 1)


def find_overridden_fields(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the child record fields that are overwritten by a key of the same name, with their original values."""
    child_nodes = extract_keyed_nodes(documents, feed).where(F.col("trail") != "")
    overridden_entries = F.filter(
        "entries", lambda entry: is_key_name(entry["key"], feed)
    )
    fields = child_nodes.select(
        "*", F.inline(overridden_entries).alias("key_name", "_lost")
    ).withColumns(
        {
            "pointer": trails.append_field(F.col("pointer"), F.col("key_name")),
            "key_value": get_key_value(F.col("key_name"), feed),
        }
    )
    original_value = feed.value("_lost")
    return with_canonical_json(fields, "lost_json", original_value).select(
        *[name for name in documents.columns if name != "doc"],
        "pointer",
        "table_name",
        "key_name",
        "key_value",
        "lost_json",
        original_value.text().eqNullSafe(F.col("key_value")).alias("is_same"),
    )
