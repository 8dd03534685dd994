"""Nested JSON queries on the register: unwrapping, surrogate keys, entity extraction and re-nesting."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Envelope, Feed
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.values import PlainValue
from flatkin.operators import nested
from flatkin.operators.versions import get_latest_documents
from flatkin.plans import documents as jobs
from flatkin.queries import register
from flatkin.queries.register import OWNERS, TRADEMARKS
from flatkin.sources.columns import explode_array_text
from flatkin.sources.lines import parse_documents
from flatkin.workspace import new_output_path

# Trademark fields stored as entity sets, and the field copied into nested maps alongside each surrogate key.
ENTITY_LISTS = [
    "assignee",
    "correspondence",
    "localNcl",
    "ncl",
    "representative",
    "uscl",
    "vcl",
]
ENTITY_MAPS = ["trademark_source_id"]
ROWID_SOURCE = "country"


def unwrap_plain_documents(
    spark: SparkSession, data_dir: str, prefix_len: int = 32, suffix_len: int = 3
) -> DataFrame:
    """Return each trademark as plain JSON, stripping type tags and the envelope's prefix and suffix."""
    feed = replace(TRADEMARKS, envelope=Envelope(prefix_len, suffix_len))
    documents = parse_documents(register.load(spark, data_dir, "trademark_lines"), feed)
    return nested.unwrap(documents, feed).select("line_id", feed.id_column, "document")


def tag_plain_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current owners and dossiers as type-tagged load files, one directory per feed, and return the lines."""
    root = output or new_output_path(spark, "tagged")

    def write_tagged_feed(lines: DataFrame, feed: Feed) -> DataFrame:
        path = storage.join(root, feed.root_table)
        jobs.write_tagged(parse_documents(lines, feed), feed, path)
        root_id = F.variant_get(
            F.parse_json("value"), f"$.{feed.id_field}.s", "string"
        ).alias("root_id")
        return spark.read.text(storage.literal(path), lineSep="\n").select(
            root_id, F.col("value").alias("tagged_line")
        )

    return register.union_table_reports(
        spark, data_dir, ["ans_lines", "dossier_lines"], write_tagged_feed
    )


def unwrap_stamped_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each trademark as plain JSON, adding a UUID and its country to every nested map."""
    source = register.table_path(data_dir, "trademark_lines")
    root = output or new_output_path(spark, "stamped")
    lines_path = storage.join(root, "lines")
    table_path = storage.join(root, "table")
    jobs.write_with_surrogate_keys(
        spark, source, TRADEMARKS, lines_path, ROWID_SOURCE, "parquet", table_path
    )
    return spark.read.parquet(table_path).withColumnRenamed(
        "doc_id", TRADEMARKS.id_field
    )


def split_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the trademarks' entity sets and main set, and return the entities the main set references."""
    path = output or new_output_path(spark, "entities")
    documents = register.trademarks(spark, data_dir)
    jobs.write_entity_sets(
        documents, TRADEMARKS, path, ENTITY_LISTS, ENTITY_MAPS, ROWID_SOURCE
    )
    entities = jobs.read_linked_entities(
        spark, path, TRADEMARKS, ENTITY_LISTS, ENTITY_MAPS
    )
    return entities.select(
        "line_id", TRADEMARKS.id_column, "set_name", "position", "uuid", "entity"
    )


def shared_entity_table(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "representative",
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the current trademarks' ``list_name`` entries into an entity table and a link table."""
    latest = get_latest_documents(
        register.trademarks(spark, data_dir),
        doc=nested.project_field(F.col("doc"), list_name),
    )
    entities = jobs.write_shared_entities(
        latest, TRADEMARKS, list_name, output or new_output_path(spark, "shared")
    )
    return entities.withColumnRenamed("n_documents", "n_trademarks")


def extract_named_list(
    spark: SparkSession, data_dir: str, list_name: str = "ncl"
) -> DataFrame:
    """Return one row per map in each owner's ``list_name`` list."""
    maps = nested.extract_list(register.owners(spark, data_dir), OWNERS, list_name)
    return maps.select("line_id", OWNERS.id_column, "position", "element")


def extract_named_map(
    spark: SparkSession, data_dir: str, map_name: str = "address"
) -> DataFrame:
    """Extract the ``map_name`` map from each owner."""
    maps = nested.extract_map(register.owners(spark, data_dir), OWNERS, map_name)
    return maps.select("line_id", OWNERS.id_column, "entity")


def lists_to_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each owner's lists of maps with lists of foreign keys."""
    doc = F.col("doc")
    keyed_doc = PlainValue(nested.with_lists_as_keys(doc))
    owners = with_canonical_json(
        register.owners(spark, data_dir), "document", keyed_doc
    )
    return owners.select(
        "line_id", "document", nested.count_maps_in_lists(doc).alias("n_replaced")
    )


def maps_to_keys(
    spark: SparkSession, data_dir: str, map_name: str = "address"
) -> DataFrame:
    """Replace each owner's top-level maps with foreign keys: only ``map_name`` in one column, all in another."""
    owners = register.owners(spark, data_dir)
    for column, target_map in {
        "named_replaced": map_name,
        "all_replaced": None,
    }.items():
        owners = with_canonical_json(
            owners,
            column,
            PlainValue(nested.with_maps_as_keys(F.col("doc"), target_map)),
        )
    return owners.select("line_id", "named_replaced", "all_replaced")


def array_text_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the archive into one row per event, whether it was stored alone or in a JSON array."""
    exploded = explode_array_text(
        register.load(spark, data_dir, "archive_records"), "raw_json"
    )
    elements = with_canonical_json(exploded, "element", PlainValue(F.col("cell")))
    return elements.select("record_id", "child_table", "position", "element")


def renest_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current owners as flat tables and rebuild their documents using only those tables."""
    path = output or new_output_path(spark, "renest")
    jobs.write_with_path_patterns(register.owners(spark, data_dir), OWNERS, path)
    return jobs.read_renested(spark, path, OWNERS).withColumnRenamed(
        "doc_id", OWNERS.id_field
    )
