"""Build training batches from raw documents: quality filtering, line and near deduplication, mixing and batching.

Each stage has the signature ``f(spark, docs, sf_dir)`` and consumes the full output of the previous stage.
All stages except the last preserve the input columns. See :mod:`flatkin.llm` for how nulls, duplicate rows,
empty tables and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.llm.divergence import drop_divergent
from flatkin.llm.frames import (
    ScratchTables,
    passthrough_columns,
    passthrough_column,
    keep,
    restore_columns,
)
from flatkin.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from flatkin.llm.line_templates import drop_template_lines
from flatkin.llm.mixing import mix_sources
from flatkin.llm.queries import MIXTURE, assign_document_batches
from flatkin.llm.text import WORD
from flatkin.sources.files import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null text), repetitive or outliers for their language."""
    return drop_divergent(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep boilerplate lines only in their first document, and drop documents that lose all words as a result.

    ``n_chars`` is recomputed for documents whose text changes.
    """
    cleaned_df = drop_template_lines(
        docs.select("doc_id", "text", *passthrough_columns(docs))
    )
    is_unchanged = F.col("n_dropped_lines") == 0
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            is_unchanged, passthrough_column(docs, "n_chars")
        ).otherwise(F.length("text"))
    return restore_columns(
        cleaned_df.where(is_unchanged | F.col("text").rlike(WORD)),
        docs,
        **updated_columns
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, JaccardJoinConfig(shingle_words=5, threshold=0.8))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens of every input row to padded batches, returning one row per sequence."""
    return assign_document_batches(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, storage.join(sf_dir, "documents.parquet"))
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, apply_stage in upstream_stages:
            docs = scratch.stage(apply_stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
