"""Document-level jobs: unwrap, add type tags or surrogate keys, split entities, narrow types and re-nest."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.control import named_struct, with_pushdown_barrier
from flatkin.functions.json_text import parse_trusted_json
from flatkin.functions.values import PlainValue
from flatkin.operators.entities import (
    UUID_PATTERN,
    distinct_entities,
    entity_slots,
    shared_entity_links,
    add_entity_ids,
    strip_uuids,
    with_stamped_json,
)
from flatkin.operators.narrowing import narrowed_json, with_narrowed_fields
from flatkin.operators.nested import (
    KEY_FIELD,
    add_type_tags,
    unwrap,
    with_lists_as_keys,
    with_maps_as_keys,
)
from flatkin.operators.records import split_records
from flatkin.operators.renest import renest, table_path_pattern
from flatkin.operators.versions import get_latest_documents
from flatkin.sinks.folders import read_table_lines, write_table_lines
from flatkin.sinks.parquet import read_by_table, write_by_table
from flatkin.sinks.text import read_json, write_json
from flatkin.sources.files import read_lines, scan_text
from flatkin.sources.lines import LineCounter, LineCounts, filter_valid_lines
from flatkin.workspace import staged, write_and_read

logger = logging.getLogger(__name__)

MAIN_SET_NAME = "main"

_FILE_COLUMN = "source"


def unwrap_files(
    spark: SparkSession,
    input_folder: str,
    feed: Feed,
    output_path: str,
    in_parts: bool = False,
) -> LineCounts:
    """Write each valid line as plain nested JSON to the partition ``source=<input file>``, without a shuffle."""
    counter = LineCounter(scan_text(spark, input_folder, in_parts=in_parts), feed)
    unwrapped_df = unwrap(filter_valid_lines(counter.lines), feed).withColumnRenamed(
        "file_name", "table_name"
    )
    write_table_lines(unwrapped_df, F.col("document"), output_path, _FILE_COLUMN)
    logger.info("unwrapped %s into %s: %s", input_folder, output_path, counter.counts())
    return counter.counts()


def read_unwrapped(
    spark: SparkSession, path: str, file_name: str | None = None
) -> DataFrame:
    """Read ``file_name`` and ``document`` from the output of :func:`unwrap_files`, optionally for one input file."""
    lines = read_table_lines(spark, path, file_name, _FILE_COLUMN)
    return lines.select(
        F.col("table_name").alias("file_name"), F.col("line").alias("document")
    )


def write_tagged(documents: DataFrame, feed: Feed, output_path: str) -> None:
    """Write the latest document for each id of a plain feed as a line of type-tagged JSON without an envelope."""
    add_type_tags(get_latest_documents(documents), feed).select(
        "tagged_line"
    ).write.text(output_path)


def write_with_surrogate_keys(
    spark: SparkSession,
    input_path: str,
    feed: Feed,
    output_path: str,
    rowid_source: str,
    input_format: str = "text",
    table_path: str | None = None,
) -> LineCounts:
    """Write each valid line as plain nested JSON, adding a uuid and a rowid to every nested map.

    If ``table_path`` is set, the same pass also writes a Parquet table linking each document to its source line:
    ``line_id``, ``doc_id``, ``stamped``, ``without_uuids`` and ``n_uuids``.
    """
    counter = LineCounter(read_lines(spark, input_path, input_format), feed)
    keyed_df = with_stamped_json(
        add_entity_ids(filter_valid_lines(counter.lines), feed, rowid_source)
    )
    if table_path:
        keyed_df = write_and_read(
            keyed_df.select("line_id", "doc_id", "stamped", "without_uuids", "n_uuids"),
            table_path,
        )
    keyed_df.select("stamped").write.text(output_path)
    return counter.counts()


def write_entity_sets(
    documents: DataFrame,
    feed: Feed,
    output_path: str,
    list_names: Sequence[str],
    map_names: Sequence[str],
    rowid_source: str,
) -> int:
    """Write one JSON Lines entity set per given top-level list or map, and a ``main`` set that references them.

    Each line of the main set has the ``line_id`` and the ``document``, in which top-level maps and the maps
    in top-level lists are replaced by their uuids. Keys are generated once and all sets are written in a single
    pass, so uuids are consistent across sets. Returns the number of lines written.
    """
    set_names = [*list_names, *map_names]
    if (
        not set_names
        or MAIN_SET_NAME in set_names
        or len(set(set_names)) < len(set_names)
    ):
        raise ValueError(
            f"name at least one entity set, each once, and none {MAIN_SET_NAME!r}"
        )
    doc = F.col("doc")
    keyed_df = add_entity_ids(documents, feed, rowid_source)
    entities = F.transform(
        F.filter(
            entity_slots(doc, list_names, map_names),
            lambda slot: PlainValue(slot["cell"]).is_map(),
        ),
        lambda slot: named_struct(
            table_name=slot["set_name"], record=F.to_json(slot["cell"])
        ),
    )
    main_record = F.to_json(
        named_struct(
            line_id=F.col("line_id"),
            document=with_lists_as_keys(with_maps_as_keys(doc)),
        )
    )
    lines = F.array_append(
        entities, named_struct(table_name=F.lit(MAIN_SET_NAME), record=main_record)
    )
    return write_json(keyed_df.select(F.inline(lines)), output_path)


def read_linked_entities(
    spark: SparkSession,
    path: str,
    feed: Feed,
    list_names: Sequence[str],
    map_names: Sequence[str],
) -> DataFrame:
    """Read the main set and join it to the entity sets on set name and uuid.

    Returns ``line_id``, ``doc_id``, ``set_name``, ``position``, ``uuid``, and the ``entity`` as canonical
    JSON without uuids.
    """
    sets_df = read_json(spark, path)
    is_main = F.col("table_name") == MAIN_SET_NAME
    document = F.col("document")
    main_record = F.parse_json("record").cast(
        "struct<line_id: bigint, document: variant>"
    )
    main_df = sets_df.where(is_main).select(F.inline(F.array(main_record)))
    slots = main_df.withColumn(
        "doc_id", PlainValue(document)[feed.id_field].string()
    ).select(
        "line_id", "doc_id", F.inline(entity_slots(document, list_names, map_names))
    )
    # Filter out non-uuid join keys: they never match, but could be frequent enough to skew the join.
    candidate_refs = slots.withColumn(KEY_FIELD, PlainValue(F.col("cell")).text()).drop(
        "cell"
    )
    references = candidate_refs.where(F.col(KEY_FIELD).rlike(f"^{UUID_PATTERN}$"))
    parsed_df = with_pushdown_barrier(
        sets_df.where(~is_main), "doc", parse_trusted_json(F.col("record"))
    )
    entity = PlainValue(F.col("doc"))
    entities = with_canonical_json(parsed_df, "entity", entity).select(
        F.col("table_name").alias("set_name"),
        entity[KEY_FIELD].scalar_text().alias(KEY_FIELD),
        strip_uuids(F.col("entity")).alias("entity"),
    )
    return references.join(entities, ["set_name", KEY_FIELD])


def write_shared_entities(
    documents: DataFrame, feed: Feed, list_name: str, output_path: str
) -> DataFrame:
    """Deduplicate the maps of a top-level list into ``entities`` and write the bridge table to ``links``.

    Returns the entity table.
    """
    with staged(shared_entity_links(documents, feed, list_name)) as links:
        link_table = links.select(
            F.col("doc_id").alias(feed.id_field), "position", "entity_key"
        )
        link_table.write.parquet(storage.join(output_path, "links"))
        return write_and_read(
            distinct_entities(links), storage.join(output_path, "entities")
        )


def write_narrowed(
    lines: DataFrame, feed: Feed, output_path: str, table_path: str | None = None
) -> LineCounts:
    """Write each valid line of a tagged feed as flat JSON with narrowed numeric types; return the line counts.

    If ``table_path`` is set, the same pass also writes a Parquet table of ``line_id`` and the ``narrowed`` fields.
    """
    counter = LineCounter(lines, feed)
    narrowed_df = with_narrowed_fields(filter_valid_lines(counter.lines))
    if table_path:
        narrowed_df = write_and_read(
            narrowed_df.select("line_id", "narrowed"), table_path
        )
    narrowed_df.select(narrowed_json(F.col("narrowed"))).write.text(output_path)
    counts = counter.counts()
    logger.info(
        "narrowed %d of %d input lines into %s", counts.right, counts.total, output_path
    )
    return counts


def write_with_path_patterns(
    documents: DataFrame, feed: Feed, output_path: str
) -> None:
    """Write the latest documents as flat ``tables``, and each table's document path patterns to ``places``.

    A table has multiple path patterns if a field occurs as both a map and a list, or if table names collide,
    so every record also stores its own path pattern.
    """
    records = split_records(get_latest_documents(documents), feed).withColumn(
        "place", table_path_pattern(F.col("trail"))
    )
    tables_path = storage.join(output_path, "tables")
    write_by_table(records.select("table_name", "place", "record"), tables_path)
    path_patterns = read_by_table(
        documents.sparkSession, tables_path, schema="table_name string, place string"
    ).distinct()
    path_patterns.write.parquet(storage.join(output_path, "places"))


def read_renested(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Rebuild the nested documents from the output of :func:`write_with_path_patterns`."""
    return renest(
        read_by_table(
            spark, storage.join(path, "tables"), schema="place string, record string"
        ),
        feed,
    )
