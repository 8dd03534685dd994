"""Models trained on the current trademarks, with 20% of the labelled documents held out for testing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin.functions.control import named_struct
from flatkin.functions.values import Value
from flatkin.learning.codes import predict_codes
from flatkin.learning.holdout import report_accuracy, assign_split
from flatkin.learning.layouts import cluster_layouts
from flatkin.learning.linking import link_mentions
from flatkin.operators.skew import join_lookup
from flatkin.operators.versions import get_latest_documents
from flatkin.queries import register
from flatkin.queries.register import OWNERS, TRADEMARKS
from flatkin.workspace import new_output_path, stage


def cluster_document_layouts(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 8,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Cluster trademarks by layout and write, per cluster, the fraction of documents containing each path."""
    clusters = cluster_layouts(
        get_latest_documents(register.trademarks(spark, data_dir)),
        TRADEMARKS,
        n_clusters,
        seed,
    )
    clusters.profiles.write.parquet(output or new_output_path(spark, "layouts"))
    return clusters.members.select(
        TRADEMARKS.id_column, "n_paths", "cluster_id", "distance"
    )


def predict_missing_class_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict an ``ncl`` code for every class entry using only its goods, and write an accuracy report."""

    def parse_class_entry(entry: Value) -> Column:
        goods = entry["goods"].each(lambda item: item.text_if("string"))
        return named_struct(given=entry["code"].string(), texts=F.array_compact(goods))

    entries = _load_current_elements(
        spark, data_dir, TRADEMARKS.root["ncl"].each(parse_class_entry)
    ).where(F.size("texts") > 0)
    codes = register.load(spark, data_dir, "class_codes").where(
        F.col("scheme") == "ncl"
    )
    predictions = predict_codes(_with_label_and_split(entries, codes, "code"))
    report_accuracy(predictions, output or new_output_path(spark, "class-codes"))
    return _format_predictions(predictions, "ncl_row", "known_code", "predicted_code")


def link_assignees_to_owners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match every named assignee to an owner using only name and address, and write an accuracy report."""

    def extract_match_columns(party: Value, country: Value) -> dict[str, Column]:
        address = {
            name: party["address"][name].string() for name in ("city", "postcode")
        }
        return {"name": party["name"].string(), **address, "country": country.string()}

    def parse_assignee(entry: Value) -> Column:
        return named_struct(
            given=entry["ans_id"].string(),
            **extract_match_columns(entry, entry["address"]["country"])
        )

    owners = get_latest_documents(
        register.owners(spark, data_dir),
        **extract_match_columns(OWNERS.root, OWNERS.root["country"])
    )
    parties = stage(owners.withColumnRenamed("doc_id", "party_id"))
    assignees = _load_current_elements(
        spark, data_dir, TRADEMARKS.root["assignee"].each(parse_assignee)
    )
    predictions = link_mentions(
        _with_label_and_split(
            assignees.where(F.col("name").isNotNull()), parties, "party_id"
        ),
        parties,
    )
    report_accuracy(predictions, output or new_output_path(spark, "owner-links"))
    return _format_predictions(predictions, "assignee_row", "known_id", "predicted_id")


def _load_current_elements(
    spark: SparkSession, data_dir: str, elements: Column
) -> DataFrame:
    trademarks = get_latest_documents(
        register.trademarks(spark, data_dir), elements=elements
    )
    exploded = trademarks.select(
        "doc_id", "line_id", F.posexplode("elements").alias("position", "element")
    )
    return exploded.select("doc_id", "line_id", "position", "element.*")


def _with_label_and_split(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add ``split`` and ``label`` and stage the result. The label is ``given`` if it is a key in ``lookup``."""
    labels = lookup.select(F.col(key).alias("given"), F.col(key).alias("label"))
    labelled = join_lookup(df, labels, "given", spread_by=["doc_id"], costly=True).drop(
        "given"
    )
    return stage(
        labelled.withColumn("split", assign_split(F.col("label"), F.col("line_id")))
    )


def _format_predictions(
    predictions: DataFrame, position_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    selected = predictions.select("doc_id", "position", "label", "split", "predicted")
    return selected.toDF(
        TRADEMARKS.id_field, position_col, label_col, "split", prediction_col
    )
