"""Normalization jobs driven by a request table whose rows hold raw, user-supplied arguments."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, Row

from flatkin import storage
from flatkin.feed import Feed
from flatkin.functions.control import create_literal_df
from flatkin.plans.normalize import normalize_lines
from flatkin.session import run_concurrently

logger = logging.getLogger(__name__)

# Maximum number of partitions that Spark's sort-based shuffle can address.
_MAX_PARTITIONS = 1 << 24

_OUTCOME_SCHEMA = (
    "request_id bigint, outcome string, used_format string, "
    "n_right bigint, n_wrong bigint, n_blank bigint, n_tables int, n_records bigint"
)


class InvalidRequestError(ValueError):
    """Raised when a job's arguments are missing or invalid."""


@dataclass(frozen=True)
class Source:
    """Input lines that a request can reference, and the feed that describes their format."""

    lines: DataFrame
    feed: Feed


def required(text: str | None, what: str) -> str:
    """Return ``text``, or raise :class:`InvalidRequestError` if it is missing or empty."""
    if not text:
        raise InvalidRequestError(f"{what} is missing")
    return text


def partition_count(text: str | None) -> int:
    """Parse ``text`` as a positive 32-bit integer, accepting digits only."""
    digits = re.fullmatch(r"0*([1-9][0-9]{0,9})", text or "")
    if not digits or int(digits[1]) >= 2**31:
        raise InvalidRequestError(
            f"the partition count must be a positive 32-bit integer, not {text!r}"
        )
    return int(digits[1])


def run_requests(
    requests: DataFrame,
    sources: Mapping[str, Source],
    output_root: str,
    concurrency: int = 4,
    max_requests: int = 10_000,
) -> DataFrame:
    """Validate and run each request; return its ``outcome`` (``done`` or ``rejected``) and counts.

    A request has ``request_id``, ``source_table``, ``root_table``, ``id_field``, ``out_folder``,
    ``partition_count`` and ``out_format``. Each request writes to its own folder under ``output_root``;
    rejected requests write nothing. A partition count above the shuffle limit is ignored with a warning.
    """
    request_rows = requests.take(max_requests + 1)
    if len(request_rows) > max_requests:
        raise ValueError(
            f"more than {max_requests} requests; submit them in several runs"
        )

    def process_request(request: Row) -> dict:
        try:
            return {
                "request_id": request.request_id,
                "outcome": "done",
                **_run_request(request, sources, output_root),
            }
        except InvalidRequestError as error:
            logger.warning("request %s is rejected: %s", request.request_id, error)
            return {"request_id": request.request_id, "outcome": "rejected"}

    spark = requests.sparkSession
    return create_literal_df(
        spark,
        run_concurrently(spark, process_request, request_rows, concurrency),
        _OUTCOME_SCHEMA,
    )


def _run_request(request: Row, sources: Mapping[str, Source], output_root: str) -> dict:
    if request.source_table not in sources:
        raise InvalidRequestError(
            f"the source must be one of {list(sources)}, not {request.source_table!r}"
        )
    source = sources[request.source_table]
    feed = replace(
        source.feed,
        root_table=required(request.root_table, "the root table"),
        id_field=required(request.id_field, "the id field"),
    )
    path_segments = _split_safe_path(required(request.out_folder, "the output folder"))
    partitions = partition_count(request.partition_count)
    if partitions > _MAX_PARTITIONS:
        logger.warning(
            "request %s: %d partitions are too many; using the input's",
            request.request_id,
            partitions,
        )
        partitions = None
    output_format = "csv" if (request.out_format or "").lower() == "csv" else "json"

    output_path = storage.join(
        output_root, f"request-{request.request_id}", *path_segments
    )
    report = normalize_lines(source.lines, feed, output_path, output_format, partitions)
    return {
        "used_format": output_format,
        "n_right": report.lines.right,
        "n_wrong": report.lines.wrong,
        "n_blank": report.lines.blank,
        "n_tables": report.n_tables,
        "n_records": report.n_records,
    }


def _split_safe_path(folder: str) -> list[str]:
    """Split a user-supplied path into URL-encoded segments, dropping ``.`` and ``..`` to prevent path traversal."""
    return [
        quote(segment)
        for segment in folder.split("/")
        if segment not in ("", ".", "..")
    ]
