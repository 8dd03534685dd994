"""Parse JSON stored in a column of an existing table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.values import PlainValue
from flatkin.sources.lines import with_parsed_json


def parse_column_documents(
    df: DataFrame, json_column: str, id_column: str
) -> DataFrame:
    """Parse rows whose ``json_column`` is exactly one JSON object into documents keyed by ``id_column``."""
    parsed_df = with_parsed_json(df, F.col(json_column)).withColumn(
        "doc_id", F.col(id_column).cast("string")
    )
    return parsed_df.where(
        PlainValue(F.col("doc")).is_map() & F.col("doc_id").isNotNull()
    )


def as_element_array(doc: Column) -> Column:
    """Return a parsed array's elements, a single-element array for an object, or null for anything else."""
    return F.coalesce(
        PlainValue.elements_in(doc), F.when(PlainValue(doc).is_map(), F.array(doc))
    )


def explode_array_text(df: DataFrame, json_column: str) -> DataFrame:
    """Explode a JSON array string into one row per element, with ``position`` and the VARIANT ``cell``.

    An object produces one row with a null position. Malformed JSON and scalars produce no rows.
    """
    doc = F.col("doc")
    parsed_df = with_parsed_json(df, F.col(json_column)).withColumn(
        "_is_array", ~PlainValue(doc).is_map()
    )
    exploded_df = parsed_df.select(
        "*", F.posexplode(as_element_array(doc)).alias("position", "cell")
    )
    return exploded_df.withColumn(
        "position", F.when(F.col("_is_array"), F.col("position"))
    ).drop("doc", "_is_array")
