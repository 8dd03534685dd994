"""Data quality jobs that quarantine invalid lines, documents and whole files."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin import storage
from flatkin.feed import Feed
from flatkin.operators.quality import count_states_by_file, diagnose_invalid_lines
from flatkin.operators.records import split_records
from flatkin.operators.rules import MAX_RULES, load_rules, with_rule_violations
from flatkin.operators.skew import join_lookup
from flatkin.sinks.parquet import read_by_table, write_by_table
from flatkin.sources.lines import judge_lines, parse_documents
from flatkin.workspace import write_and_read


def quarantine_invalid_lines(
    lines: DataFrame, feed: Feed, quarantine_path: str
) -> DataFrame:
    """Write every invalid line, unchanged, with its ``reason`` and ``id_hint``; return the written rows."""
    return write_and_read(
        diagnose_invalid_lines(judge_lines(lines, feed), feed), quarantine_path
    )


def validate_and_route_lines(
    lines: DataFrame,
    feed: Feed,
    rules: DataFrame,
    output_path: str,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Apply ``rules`` to the valid lines and write each to ``verdict=accepted`` or ``verdict=quarantine``.

    Runs in one pass without a shuffle. Returns one row per rule violation, read back from the quarantined output.
    """
    validated_df = with_rule_violations(
        parse_documents(lines, feed), feed, load_rules(rules, max_rules)
    ).drop("doc")
    routed_df = validated_df.withColumn(
        "verdict", F.when(F.size("problems") > 0, "quarantine").otherwise("accepted")
    )
    routed_df.write.partitionBy("verdict").parquet(output_path)
    stored_df = lines.sparkSession.read.schema(routed_df.schema).parquet(
        storage.literal(output_path)
    )
    return stored_df.where(F.col("verdict") == "quarantine").select(
        *lines.columns, "doc_id", F.inline("problems")
    )


def publish_accepted_files(
    lines: DataFrame, feed: Feed, output_path: str, max_invalid_ratio: float = 0.1
) -> DataFrame:
    """Publish all or none of each file's records, depending on its ratio of invalid lines.

    All files are validated first and the results written to ``verdicts``. Records of accepted files go to
    ``published`` and all lines of rejected files to ``quarantine``. Blank lines are excluded from the ratio, and
    a file with no valid lines is rejected. Returns each file's validation result with ``n_published``, counted
    from the published tables.
    """
    threshold = Fraction(max_invalid_ratio).limit_denominator()
    n_valid = F.col("n_right")
    n_invalid = F.col("n_wrong")
    is_accepted = (n_valid > 0) & (
        n_invalid * threshold.denominator <= (n_valid + n_invalid) * threshold.numerator
    )
    counts = count_states_by_file(judge_lines(lines, feed)).drop("n_lines")
    validation_results = write_and_read(
        counts.withColumn("is_accepted", is_accepted),
        storage.join(output_path, "verdicts"),
    )

    rejected_files = validation_results.where(~F.col("is_accepted")).select("file_name")
    rejected_df, accepted_df = (
        join_lookup(lines, rejected_files, "file_name", ["line_id"], how)
        for how in ("left_semi", "left_anti")
    )
    rejected_df.write.parquet(storage.join(output_path, "quarantine"))
    published_path = storage.join(output_path, "published")
    records = split_records(parse_documents(accepted_df, feed), feed)
    write_by_table(records.select("file_name", "table_name", "record"), published_path)

    published_df = read_by_table(
        lines.sparkSession, published_path, schema="file_name string"
    )
    published_counts = published_df.groupBy("file_name").agg(
        F.count("*").alias("n_published")
    )
    return validation_results.join(published_counts, "file_name", "left").fillna(
        {"n_published": 0}
    )
