"""Schema inference and profiling for a feed: tables, columns, types, and name and type conflicts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.canonical import with_canonical_json
from flatkin.functions.control import let, named_struct
from flatkin.functions.json_text import to_plain_decimal
from flatkin.functions.values import KINDS
from flatkin.operators.nodes import explode_containers, explode_values
from flatkin.operators.records import ID_KEY, POSITION_KEY, explode_fields
from flatkin.operators.skew import join_lookup
from flatkin.workspace import stage


class TableNameCollisionError(ValueError):
    """Raised when different nested fields map to one table name. ``routes`` holds each ``table_name`` and ``route``."""

    def __init__(self, message: str, routes: DataFrame):
        super().__init__(message)
        self.routes = routes


def catalog_tables(records: DataFrame) -> DataFrame:
    """Count each table's records (total, list-element and other), source lines and distinct ids."""
    per_line = records.groupBy("table_name", "doc_id", "line_id").agg(
        F.count("*").alias("n_records"),
        F.count_if("is_element").alias("n_list_records"),
    )
    return per_line.groupBy("table_name").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_list_records").alias("n_list_records"),
        F.sum(F.col("n_records") - F.col("n_list_records")).alias("n_other_records"),
        F.count("*").alias("n_lines"),
        F.count_distinct("doc_id").alias("n_ids"),
    )


def get_first_records(records: DataFrame, n_records: int) -> DataFrame:
    """Return the first ``n_records`` of each table by ``line_id`` and record text, with the row number in ``place``.

    Spark applies the limit inside each task, so only that many records per table and task are shuffled.
    """
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy("line_id", "record")
    )
    ranked = records.select(
        "table_name", row_number.alias("place"), "line_id", "record"
    )
    return ranked.where(F.col("place") <= n_records)


def infer_columns(records: DataFrame, wide_integers: bool = True) -> DataFrame:
    """Infer ``column_no``, ``data_type``, ``is_key`` and ``is_nullable`` for each column of each table.

    The id is a string and positions are ints. Any other column gets the first type that fits all its
    values: bigint, decimal(38,0) if ``wide_integers`` allows it, double, boolean, string.
    """
    kind = F.col("kind")
    fields = explode_fields(records).withColumn(
        "number", F.when(kind == "number", to_plain_decimal(F.col("text")))
    )
    data_type = (
        F.when(F.bool_or(kind == ID_KEY), "string")
        .when(F.bool_or(kind == POSITION_KEY), "int")
        .otherwise(infer_narrowest_type(kind, F.col("number"), wide_integers))
    )
    columns = fields.groupBy("table_name", "column_name").agg(
        data_type.alias("data_type"),
        F.bool_or("is_key").alias("is_key"),
        F.count("*").alias("n_values"),
    )
    # Every record has an id, so a table's maximum value count per column equals its record count.
    table_window = Window.partitionBy("table_name")
    return columns.select(
        "table_name",
        "column_name",
        (F.row_number().over(table_window.orderBy("column_name")) - 1).alias(
            "column_no"
        ),
        "data_type",
        "is_key",
        (F.col("n_values") < F.max("n_values").over(table_window)).alias("is_nullable"),
    )


def infer_narrowest_type(
    kind: Column, number: Column, wide_integers: bool = True
) -> Column:
    """Aggregate to the narrowest type that fits all values with a non-null ``kind``; ``number`` is plain decimal text."""
    integer_value = F.when(
        number.rlike(r"^-?[0-9]{1,38}\z"), number.cast("decimal(38,0)")
    )

    def all_match(condition: Column) -> Column:
        return F.bool_and(F.when(kind.isNotNull(), condition))

    return (
        F.when(all_match(integer_value.try_cast("bigint").isNotNull()), "bigint")
        .when(
            all_match(integer_value.isNotNull()) & F.lit(wide_integers), "decimal(38,0)"
        )
        .when(all_match(kind == "number"), "double")
        .when(all_match(kind == "boolean"), "boolean")
        .otherwise("string")
    )


def count_top_level_fields(documents: DataFrame, feed: Feed) -> DataFrame:
    """Count the lines where each top-level ``field_name`` is present (``n_lines``) and null or malformed (``n_null``)."""
    fields = documents.select(
        F.explode(feed.value_type.fields_in(F.col("doc"))).alias("field_name", "cell")
    )
    return fields.groupBy("field_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(feed.value("cell").kind() == "null").alias("n_null"),
    )


def name_clashes(records: DataFrame) -> DataFrame:
    """Return the routes whose table names collide, such as ``/costs/paid`` and ``/costs_paid``."""
    routes = records.groupBy("table_name", "route").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("line_id").alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
    )
    return _filter_colliding_routes(routes)


def check_name_collisions(records: DataFrame, n_named: int = 100) -> None:
    """Raise :class:`TableNameCollisionError` if any table names collide.

    The error holds every route that :func:`name_clashes` finds; its message lists at most ``n_named``.
    """
    routes = stage(
        _filter_colliding_routes(records.select("table_name", "route").distinct())
    )
    n_routes = routes.count()
    if n_routes:
        examples = [
            f"{route} -> {table}"
            for table, route in routes.orderBy("table_name", "route").take(n_named)
        ]
        if n_routes > n_named:
            examples.append(f"and {n_routes - n_named} more, which name_clashes lists")
        raise TableNameCollisionError(
            f"{n_routes} different fields would share a table: {', '.join(examples)}",
            routes,
        )


def _filter_colliding_routes(routes: DataFrame) -> DataFrame:
    with_counts = routes.withColumn(
        "n_routes", F.count("*").over(Window.partitionBy("table_name"))
    )
    return with_counts.where(F.col("n_routes") > 1).drop("n_routes")


def find_type_conflicts(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the paths with more than one non-null value kind, with value counts per kind."""
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    paths = explode_values(documents, feed).groupBy("path").agg(*counts)
    n_kinds = sum(
        (F.col(f"n_{kind}") > 0).cast("int") for kind in KINDS if kind != "null"
    )
    return paths.where(n_kinds > 1).withColumn(
        "is_structural", F.col("n_map") + F.col("n_list") > 0
    )


def find_case_variants(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the field names that differ only in case from another name under the same parent path.

    ``n_maps`` counts the maps containing the name, and ``n_together`` those that also contain another
    variant. ``is_commonest`` flags the most frequent variant, with ties broken by ascending name.
    """
    maps = explode_containers(documents, feed).select(
        "path", F.inline(_names_with_case_variants(F.map_keys("map_fields")))
    )
    name_counts = maps.groupBy(
        F.col("path").alias("parent_path"), "field_name", "folded_name"
    ).agg(F.count("*").alias("n_maps"), F.count_if("has_twin").alias("n_together"))
    variant_window = Window.partitionBy("parent_path", "folded_name")
    ranked = name_counts.withColumns(
        {
            "is_commonest": F.row_number().over(
                variant_window.orderBy(F.desc("n_maps"), "field_name")
            )
            == 1,
            "n_variants": F.count("*").over(variant_window),
        }
    )
    return ranked.where(F.col("n_variants") > 1).drop("n_variants")


def _names_with_case_variants(names: Column) -> Column:
    """Flag the names that have a case variant in the same array.

    Sorting by lowercase name makes variants adjacent, which avoids pairwise comparisons in wide maps.
    """

    def flag_variants(sorted_names: Column) -> Column:
        def has_case_variant(name: Column, index: Column) -> Column:
            neighbours = [
                F.get(sorted_names, index + offset)["folded_name"] for offset in (-1, 1)
            ]
            return name["folded_name"].isin(neighbours)

        return F.transform(
            sorted_names,
            lambda name, index: name.withField(
                "has_twin", has_case_variant(name, index)
            ),
        )

    normalized = F.transform(
        names, lambda name: named_struct(folded_name=F.lower(name), field_name=name)
    )
    return let(F.sort_array(normalized), flag_variants)


def find_dynamic_paths(documents: DataFrame, feed: Feed, max_names: int) -> DataFrame:
    """Return each non-root ``path`` with more than ``max_names`` distinct field names across its maps."""
    maps = explode_containers(documents, feed).where(F.col("trail") != "")
    names = maps.select(
        "path", F.explode(F.map_keys("map_fields")).alias("name")
    ).distinct()
    return (
        names.groupBy("path").count().where(F.col("count") > max_names).select("path")
    )


def dynamic_map_entries(documents: DataFrame, feed: Feed, max_names: int) -> DataFrame:
    """Explode the maps at :func:`find_dynamic_paths` into rows of ``map_pointer``, ``entry_name`` and ``entry_json``."""
    paths = stage(find_dynamic_paths(documents, feed, max_names))
    maps = join_lookup(
        explode_containers(documents, feed),
        paths,
        "path",
        spread_by=["line_id"],
        how="left_semi",
    )
    entries = maps.select(
        "line_id",
        "doc_id",
        trails.pointer(F.col("trail")).alias("map_pointer"),
        F.explode("map_fields").alias("entry_name", "cell"),
    )
    return with_canonical_json(entries, "entry_json", feed.value("cell")).drop("cell")
