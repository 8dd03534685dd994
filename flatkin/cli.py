"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from flatkin.feed import Envelope, Feed
from flatkin.operators.schema import TableNameCollisionError
from flatkin.plans.adjacency import write_adjacency_tables
from flatkin.plans.documents import (
    unwrap_files,
    write_entity_sets,
    write_with_surrogate_keys,
    write_tagged,
)
from flatkin.plans.normalize import (
    OUTPUT_FORMATS,
    normalize_files,
    register_records_view,
)
from flatkin.plans.requests import InvalidRequestError, partition_count, required
from flatkin.plans.resumable import ResumableTableSet
from flatkin.plans.snapshot import publish_snapshot
from flatkin.session import build_session
from flatkin.sinks.columns import MAX_FAMILY_COLUMNS
from flatkin.sinks.nested import write_nested_table
from flatkin.sources.files import read_lines, scan_text
from flatkin.sources.lines import parse_documents
from flatkin.streaming.normalize import NormalizingStream
from flatkin.streaming.runner import await_all, read_file_stream

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its report to stdout. Arguments are validated before Spark starts."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatkin").setLevel(logging.INFO)
    try:
        report = options.command(
            build_session(options.app_name, options.master), _feed(options), options
        )
    except (
        PySparkException,
        Py4JJavaError,
        FileExistsError,
        TableNameCollisionError,
    ) as exc:
        logger.error("%s", exc)
        return 1
    print(json.dumps(report))
    return 0


def _run_normalize(
    spark: SparkSession, feed: Feed, options: argparse.Namespace
) -> dict:
    """write one folder per flat table"""
    normalize_args = (
        options.format,
        options.partitions,
        options.strict,
        options.max_columns,
    )
    return asdict(
        normalize_files(spark, options.input, feed, options.output, *normalize_args)
    )


def _run_adjacency(
    spark: SparkSession, feed: Feed, options: argparse.Namespace
) -> dict:
    """write one folder per flat table, linked by row_id and pid"""
    return {
        "lines": asdict(
            write_adjacency_tables(spark, options.input, feed, options.output)
        )
    }


def _run_unwrap(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """write ordinary nested JSON, one folder per input file"""
    return {"lines": asdict(unwrap_files(spark, options.input, feed, options.output))}


def _run_tag(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """write the latest plain document of each id as tagged JSON"""
    write_tagged(
        parse_documents(read_lines(spark, options.input), feed), feed, options.output
    )
    return {"output": options.output}


def _nested(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """write one Parquet table with typed nested columns"""
    documents = parse_documents(scan_text(spark, options.input), feed)
    write_nested_table(documents, feed, options.output, options.max_columns)
    return {"output": options.output}


def _run_snapshot(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """replace the stored tables by those of the latest document of each id"""
    documents = parse_documents(read_lines(spark, options.input), feed)
    return {"n_records": publish_snapshot(documents, feed, options.output)}


def _run_catch_up(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """normalise the files of a folder that earlier runs have not finished"""
    return {
        "n_files": ResumableTableSet(spark, options.output, feed).catch_up(
            options.input
        )
    }


def _stream(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """normalise files as they arrive in a folder"""
    job = NormalizingStream(spark, options.output, feed)
    await_all(job.start(read_file_stream(spark, options.input), options.interval))
    return {"lines": asdict(job.line_counts())}


def _run_stamp(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """write ordinary nested JSON with a uuid and a rowid in every inner map"""
    return {
        "lines": asdict(
            write_with_surrogate_keys(
                spark, options.input, feed, options.output, options.rowid_from
            )
        )
    }


def _run_split(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """write nested maps as entity sets, and a main set that refers to them"""
    documents = parse_documents(read_lines(spark, options.input), feed)
    n_lines = write_entity_sets(
        documents, feed, options.output, options.lists, options.maps, options.rowid_from
    )
    return {"n_lines": n_lines}


def _sql(spark: SparkSession, feed: Feed, options: argparse.Namespace) -> dict:
    """query the view records(fileName, record) and show the first rows"""
    view = register_records_view(scan_text(spark, options.input), feed, "records")
    result = spark.sql(options.query) if options.query else view.preview(options.rows)
    result.show(options.rows, truncate=False)
    return {"lines": asdict(view.lines)}


def _feed(options: argparse.Namespace) -> Feed:
    envelope_lengths = options.envelope or ((0, 0) if options.plain else ())
    id_field = options.id_field.lower() if options.ignore_case else options.id_field
    return Feed(
        options.root_table,
        id_field,
        not options.plain,
        Envelope(*envelope_lengths),
        not options.ignore_case,
    )


def _make_argument_type(validator: Callable[[str], object]) -> Callable[[str], object]:
    def convert(text: str) -> object:
        try:
            return validator(text)
        except InvalidRequestError as exc:
            raise argparse.ArgumentTypeError(str(exc)) from exc

    return convert


def _parse_length(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of zero or more"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatkin", description="Turn nested JSON lines into flat tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    required_str = _make_argument_type(partial(required, what="the value"))

    def add_command(
        name: str, command: Callable, has_output: bool = True, has_tables: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, root_table="document")
        subparser.add_argument(
            "input", type=required_str, help="text file or folder, on any file system"
        )
        if has_tables:
            subparser.add_argument(
                "root_table",
                type=required_str,
                help="name of the table with one record per document",
            )
        subparser.add_argument(
            "id_field",
            type=required_str,
            help="top-level field that identifies a document",
        )
        if has_output:
            subparser.add_argument("output", type=required_str, help="output folder")
        subparser.add_argument(
            "--plain",
            action="store_true",
            help="lines hold ordinary JSON without type tags",
        )
        subparser.add_argument(
            "--envelope",
            nargs=2,
            type=_parse_length,
            metavar=("BEFORE", "AFTER"),
            help="characters around the JSON of each line (default: 32 3, or 0 0 with --plain)",
        )
        subparser.add_argument(
            "--ignore-case",
            action="store_true",
            help="put each line in lower case first",
        )
        subparser.add_argument("--app-name", help="Spark application name")
        subparser.add_argument("--master", help="Spark master URL")
        return subparser

    normalize_parser = add_command("normalize", _run_normalize)
    normalize_parser.add_argument(
        "partitions",
        nargs="?",
        type=_make_argument_type(partition_count),
        help="default: one per input split",
    )
    normalize_parser.add_argument(
        "--format", type=str.lower, choices=OUTPUT_FORMATS, default="json"
    )
    normalize_parser.add_argument(
        "--strict", action="store_true", help="refuse fields that would share a table"
    )
    for subparser in (
        normalize_parser,
        add_command("nested", _nested, has_tables=False),
    ):
        subparser.add_argument(
            "--max-columns",
            type=_parse_length,
            default=MAX_FAMILY_COLUMNS,
            help="refuse a wider schema",
        )

    add_command("adjacency", _run_adjacency)
    add_command("unwrap", _run_unwrap, has_tables=False)
    add_command("tag", _run_tag, has_tables=False).set_defaults(plain=True)
    add_command("snapshot", _run_snapshot)
    add_command("catch-up", _run_catch_up)
    add_command("stream", _stream).add_argument(
        "--interval", help="such as '1 minute' (default: take what is there and stop)"
    )

    stamp_parser = add_command("stamp", _run_stamp)
    split_parser = add_command("split", _run_split)
    for subparser in (stamp_parser, split_parser):
        subparser.add_argument(
            "--rowid-from",
            default="country",
            help="field that rowid repeats (default: country)",
        )
    split_parser.add_argument(
        "--lists",
        nargs="+",
        required=True,
        help="top-level lists whose maps are entities",
    )
    split_parser.add_argument(
        "--maps", nargs="+", default=[], help="top-level maps that are entities"
    )

    sql_parser = add_command("sql", _sql, has_output=False)
    sql_parser.add_argument("--query", help="default: a preview of the view")
    sql_parser.add_argument(
        "--rows", type=_parse_length, default=20, help="rows to show (default: 20)"
    )
    return parser
