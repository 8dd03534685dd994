"""Queries that run each operator on a full table in a corpus directory, with the signature ``f(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.llm.context_tree import score_by_context_tree
from flatkin.llm.divergence import evaluate_documents
from flatkin.llm.embedding_dedup import LshConfig, group_near_duplicates
from flatkin.llm.frames import ROW_KEY
from flatkin.llm.jaccard_join import JaccardJoinConfig, group_similar
from flatkin.llm.length_buckets import assign_batches
from flatkin.llm.line_templates import drop_template_lines
from flatkin.llm.mixing import MixtureConfig, plan_mix
from flatkin.llm.substring_dedup import remove_repeated_windows
from flatkin.llm.text import words
from flatkin.llm.token_counts import count_tokens
from flatkin.llm.token_records import read_token_records, write_token_records
from flatkin.llm.tokenizing import tokenizer_path
from flatkin.llm.unigrams import score_by_unigrams
from flatkin.sources.files import read_table
from flatkin.workspace import new_output_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
TOKEN_LIMIT = 512
MIXTURE = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template appears in five or more documents, except in the first such document."""
    return drop_template_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def framed_token_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write token records to ``output_path``, read them back, and return each record's offset, length and checksum."""
    output_path = output_path or new_output_path(spark, "token-records")
    write_token_records(
        _read_documents(spark, data_dir), output_path, tokenizer_path(TOKENIZER), END_ID
    )
    return read_token_records(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def pivotal_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``) for a 150% mix with round-robin source weights 5, 2 and 1."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(_read_documents(spark, data_dir), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def whole_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than 512 tokens."""
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def binary_code_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings, linking those with the same label and a cosine similarity of at least 0.98."""
    embeddings = spark.read.parquet(storage.join(data_dir, "embeddings.parquet"))
    return group_near_duplicates(embeddings, LshConfig(threshold=0.98))


def anchored_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in repeated 35-word windows and a digest of the remaining words."""
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias("kept_sha256")
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir), window=35)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to every sequence of up to 2,048 tokens."""
    return assign_document_batches(_read_documents(spark, data_dir))


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and a unigram model, with a 1/7 holdout."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)
    )
    baseline = score_by_unigrams(docs, ~is_held_out).withColumnRenamed(
        "score", "base_score"
    )
    scores = (
        score_by_context_tree(docs, ~is_held_out, fold_case=True)
        .drop("doc_id")
        .dropDuplicates(ROW_KEY)
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return baseline.join(scores, ROW_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte"
    )


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using reference distributions from the corpus itself."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_documents(
        _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def prefix_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking those whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    groups = group_similar(
        _read_documents(spark, data_dir),
        JaccardJoinConfig(shingle_words=3, threshold=0.9),
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def assign_document_batches(docs: DataFrame) -> DataFrame:
    """Assign documents to batches by token count, including one EOS token per document."""
    counts = count_tokens(docs, tokenizer_path(TOKENIZER))
    return assign_batches(counts.withColumn("n_tokens", F.col("n_tokens") + 1))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, storage.join(data_dir, "documents.parquet"))
