"""Normalize nested JSON exports into related flat tables with Apache Spark."""

from flatkin.feed import Envelope, Feed
from flatkin.operators.nested import unwrap
from flatkin.operators.records import split_records
from flatkin.operators.typed import typed_table
from flatkin.plans.normalize import (
    NormalizeReport,
    normalize_files,
    normalize_lines,
    open_table,
    register_records_view,
)
from flatkin.session import build_session
from flatkin.sources.files import read_lines
from flatkin.sources.lines import LineCounts, judge_lines, parse_documents

__all__ = [
    "Envelope",
    "Feed",
    "LineCounts",
    "NormalizeReport",
    "build_session",
    "judge_lines",
    "normalize_files",
    "normalize_lines",
    "open_table",
    "parse_documents",
    "read_lines",
    "register_records_view",
    "split_records",
    "typed_table",
    "unwrap",
]
