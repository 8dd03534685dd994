"""Extract leaves from documents that exceed the nesting limit of Spark's JSON parser.

Each such line is split at its brackets into *chunks* of a few hundred levels. An extracted chunk is replaced
in its parent by a placeholder string that identifies it. Spark parses and validates each chunk, and the JSON
pointers of the placeholders locate each chunk's leaves in the original document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.control import named_struct, with_pushdown_barrier
from flatkin.functions.json_text import STRING_TOKEN, is_too_deep
from flatkin.operators.nodes import explode_leaves
from flatkin.sources.lines import (
    strip_envelope,
    document_id,
    parse_documents,
    with_parsed_json,
)
from flatkin.workspace import stage

LEAF_COLUMNS = ["line_id", "pointer", "path", "depth", "kind", "text"]

# Must be even so that each chunk of a tagged document starts at a tag rather than at its payload.
_LEVELS_PER_CHUNK = 200
_BRACKET_OR_CONTENT = rf'(?s)(?:[^"{{}}\[\]]++|{STRING_TOKEN})++|.'


def leaves_at_any_depth(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the :data:`LEAF_COLUMNS` for every leaf of each valid document, regardless of nesting depth."""
    leaves = explode_leaves(parse_documents(lines, feed), feed).select(LEAF_COLUMNS)
    deep_lines = lines.select("line_id", strip_envelope(feed).alias("json")).where(
        is_too_deep(F.col("json"))
    )
    return (
        leaves if deep_lines.isEmpty() else leaves.union(_deep_leaves(deep_lines, feed))
    )


def _deep_leaves(lines: DataFrame, feed: Feed) -> DataFrame:
    is_root = F.col("part") == 0
    line_window = Window.partitionBy("line_id")
    wrapped_json = F.when(is_root, F.col("json")).otherwise(
        F.concat(F.lit('{"":'), "json", F.lit("}"))
    )
    chunks = with_pushdown_barrier(
        with_parsed_json(_split_into_chunks(lines, feed), wrapped_json),
        "doc_id",
        document_id(feed),
    )
    is_valid = F.when(is_root, F.col("doc_id").isNotNull()).otherwise(
        F.col("doc").isNotNull()
    )
    valid_chunks = chunks.withColumn(
        "is_sound", F.bool_and(is_valid).over(line_window)
    ).where("is_sound")

    child_chunk_id = F.when(
        F.col("text").startswith(F.col("seal")), F.replace("text", "seal").cast("int")
    )
    exploded = explode_leaves(valid_chunks, feed).withColumns(
        {
            name: F.substr(name, F.when(is_root, 1).otherwise(2))
            for name in ("pointer", "path")
        }
    )
    exploded = stage(
        exploded.select(
            "line_id",
            "part",
            "pointer",
            "path",
            "kind",
            "text",
            child_chunk_id.alias("inner"),
        )
    )
    placeholders = (
        exploded.where(F.col("inner").isNotNull())
        .groupBy("line_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("inner", "part", "pointer", "path"))
            ).alias("cuts")
        )
    )
    chunk_paths = placeholders.select(
        "line_id", F.explode(_resolve_chunk_paths(F.col("cuts"))).alias("part", "place")
    )
    joined = exploded.where(F.col("inner").isNull()).join(
        chunk_paths, ["line_id", "part"], "left"
    )
    absolute_paths = {
        name: F.concat_ws("", F.col("place")[name], name)
        for name in ("pointer", "path")
    }
    leaves = joined.where(is_root | F.col("place.pointer").isNotNull()).withColumns(
        absolute_paths
    )
    return leaves.withColumn("depth", trails.depth(F.col("pointer"))).select(
        LEAF_COLUMNS
    )


def _split_into_chunks(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``json`` of each chunk. Placeholders start with the line's hash (``seal``) to avoid collisions."""
    token, layer = F.col("token"), F.col("layer")
    tokens = F.posexplode(
        F.regexp_extract_all("json", F.lit(_BRACKET_OR_CONTENT), 0)
    ).alias("number", "token")
    is_open = token.isin("{", "[")
    is_close = token.isin("}", "]").cast("int")
    depth = (
        F.sum(is_open.cast("int") - is_close).over(
            Window.partitionBy("line_id").orderBy("number")
        )
        + is_close
    )
    tokenized = (
        with_pushdown_barrier(lines, "seal", F.md5("json"))
        .select("line_id", "seal", tokens)
        .withColumns(
            {
                "layer": F.floor(depth / _LEVELS_PER_CHUNK),
                "starts_part": is_open & (depth % _LEVELS_PER_CHUNK == 0),
            }
        )
    )

    placeholder = F.format_string(
        '{"s":"%s%d"}' if feed.tagged else '"%s%d"', "seal", "number"
    )
    token_row = named_struct(
        layer=layer, token=token, start=F.when(F.col("starts_part"), F.col("number"))
    )
    parent_row = F.when(
        F.col("starts_part"),
        named_struct(layer=layer - 1, token=placeholder, start=F.lit(None).cast("int")),
    )
    chunk_id = F.coalesce(
        F.max("start").over(Window.partitionBy("line_id", "layer").orderBy("number")),
        F.lit(0),
    )
    return (
        tokenized.select(
            "line_id",
            "seal",
            "number",
            F.inline(F.array_compact(F.array(token_row, parent_row))),
        )
        .withColumn("part", chunk_id)
        .groupBy("line_id", "seal", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("number", "token")))["token"], ""
            ).alias("json")
        )
    )


def _resolve_chunk_paths(placeholders: Column) -> Column:
    """Map each chunk id to its absolute pointer and path, both null under a field overwritten by a duplicate key."""

    def add_chunk_path(acc: Column, entry: Column) -> Column:
        prefix = named_struct(
            **{
                name: F.concat(acc[entry["part"]][name], entry[name])
                for name in ("pointer", "path")
            }
        )
        return F.map_concat(acc, F.create_map(entry["inner"], prefix))

    root = F.create_map(F.lit(0), named_struct(pointer=F.lit(""), path=F.lit("")))
    return F.aggregate(
        placeholders,
        root.cast("map<int, struct<pointer: string, path: string>>"),
        add_chunk_path,
    )
