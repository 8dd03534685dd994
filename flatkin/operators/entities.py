"""Assign ids to nested maps and extract them as entities that documents reference by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.control import let, named_struct, with_pushdown_barrier
from flatkin.functions.json_text import STRING_TOKEN, parse_trusted_json, quote
from flatkin.functions.values import PlainValue
from flatkin.operators.nested import KEY_FIELD, extract_list, unwrap

ROWID_FIELD = "rowid"

_UUID_DIGITS = 32
# Enough hex digits to index every map in the largest document that fits in a VARIANT after ids are added.
_NUMBER_DIGITS = 6
UUID_PATTERN = f"[0-9a-f]{{{_UUID_DIGITS}}}"


def add_entity_ids(documents: DataFrame, feed: Feed, rowid_source: str) -> DataFrame:
    """Unwrap ``doc`` into a plain document and add a ``uuid`` and a ``rowid`` to every nested map.

    The ``rowid`` is copied from the top-level field ``rowid_source``. Each ``uuid`` is the new ``uuid_stem``
    column (a hash of the line's id and content) followed by the map's index, so it is unique across duplicate
    lines and deterministic across task retries. Existing fields with these names are overwritten.
    """
    df = unwrap(
        documents.withColumn("_rowid", quote(feed.root[rowid_source].string())), feed
    )
    uuid_stem = F.substring(
        F.md5(F.concat_ws("/", "line_id", "document")), 1, _UUID_DIGITS - _NUMBER_DIGITS
    )
    df = df.withColumn("uuid_stem", uuid_stem)
    id_fields_prefix = F.concat(
        F.lit(f'"{ROWID_FIELD}":'), "_rowid", F.lit(f',"{KEY_FIELD}":"'), "uuid_stem"
    )
    json_with_ids = let(
        id_fields_prefix, lambda prefix: _inject_id_fields(F.col("document"), prefix)
    )
    return with_pushdown_barrier(df, "doc", parse_trusted_json(json_with_ids)).drop(
        "document", "_rowid"
    )


def _inject_id_fields(document: Column, id_fields_prefix: Column) -> Column:
    """Append the id fields to every nested map. They go last so they override same-named fields when parsed."""
    delimited_json = F.regexp_replace(
        document, rf'\G((?:[^"}}]++|{STRING_TOKEN})*+)\}}(?!\z)', '$1,\n"}'
    )
    segments = F.split(F.replace(delimited_json, F.lit("{,\n"), F.lit("{\n")), "\n")

    def prepend_id_fields(segment: Column, index: Column) -> Column:
        hex_index = F.lpad(
            F.translate(F.hex(index), "ABCDEF", "abcdef"), _NUMBER_DIGITS, "0"
        )
        return F.when(index == 0, segment).otherwise(
            F.concat(id_fields_prefix, hex_index, segment)
        )

    return F.concat_ws("", F.transform(segments, prepend_id_fields))


def with_stamped_json(documents_with_ids: DataFrame) -> DataFrame:
    """Add ``stamped`` (canonical JSON with entity ids), ``without_uuids`` (the same minus uuids) and ``n_uuids``."""
    df = with_canonical_json(documents_with_ids, "stamped", PlainValue(F.col("doc")))
    # A document cannot contain its own hash, so uuid_stem distinguishes generated uuids from source fields.
    marked_json = F.replace("stamped", "uuid_stem", F.lit("\n"))
    uuid_field_pattern = f',"{KEY_FIELD}":"\n([0-9a-f]+)"'
    n_uuids = F.size(
        F.array_distinct(F.regexp_extract_all(marked_json, F.lit(uuid_field_pattern)))
    )
    return df.withColumns(
        {
            "without_uuids": F.regexp_replace(marked_json, uuid_field_pattern, ""),
            "n_uuids": n_uuids,
        }
    )


def strip_uuids(entity: Column) -> Column:
    """Remove the ``uuid`` fields from an entity's canonical JSON, including those of its nested maps."""
    return F.regexp_replace(entity, f',"{KEY_FIELD}":"{UUID_PATTERN}"', "")


def entity_slots(
    doc: Column, list_names: Sequence[str], map_names: Sequence[str]
) -> Column:
    """Return a plain document's candidate entity locations as ``array<struct<set_name, position, cell>>``."""
    root = PlainValue(doc)

    def build_slots(name: str, cells: Column) -> Column:
        return F.transform(
            cells,
            lambda cell, index: named_struct(
                set_name=F.lit(name), position=index, cell=cell
            ),
        )

    list_slots = [build_slots(name, root[name].elements()) for name in list_names]
    return F.concat(
        *list_slots,
        *[build_slots(name, F.array(root[name].cell)) for name in map_names],
    )


def shared_entity_links(documents: DataFrame, feed: Feed, list_name: str) -> DataFrame:
    """Return one row per map in a top-level list: ``doc_id``, ``position``, ``entity`` (JSON) and ``entity_key``.

    The key is a hash of the canonical JSON, so it is stable across runs.
    """
    elements_df = extract_list(documents, feed, list_name)
    entity_key = F.sha2("element", 256).alias("entity_key")
    return elements_df.select(
        "doc_id", "position", F.col("element").alias("entity"), entity_key
    )


def distinct_entities(links: DataFrame) -> DataFrame:
    """Deduplicate the entities from :func:`shared_entity_links`, adding ``n_links`` and ``n_documents`` counts."""
    return links.groupBy("entity", "entity_key").agg(
        F.count("*").alias("n_links"), F.count_distinct("doc_id").alias("n_documents")
    )
