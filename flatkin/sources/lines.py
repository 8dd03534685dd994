"""Validate raw lines and parse them into documents.

A line is ``blank`` if it is null or contains only characters up to U+0020. It is valid (``right``) if its payload,
the line without its envelope, is exactly one valid JSON object with an id. Any other line is invalid (``wrong``).
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache
from operator import add

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flatkin.feed import NO_ENVELOPE, Feed
from flatkin.functions.control import let, with_pushdown_barrier
from flatkin.functions.json_text import exceeds_parser, has_inexact_token, parse_strict
from flatkin.session import allow_duplicate_json_keys

LINE_STATES = ["right", "wrong", "blank"]


@dataclass(frozen=True)
class LineCounts:
    """Counts of valid (``right``), invalid (``wrong``) and blank lines.

    ``over_limit`` counts invalid lines that may be well-formed but exceed the limits of Spark's JSON parser.
    ``altered`` counts valid lines containing a number of over 38 digits or an unpaired surrogate, which the
    parser does not preserve; :func:`flatkin.operators.quality.find_altered_tokens` lists them.
    """

    right: int = 0
    wrong: int = 0
    blank: int = 0
    over_limit: int = 0
    altered: int = 0

    @property
    def failed(self) -> int:
        """The number of lines that did not produce a document."""
        return self.wrong + self.blank

    @property
    def total(self) -> int:
        """The total number of lines."""
        return self.right + self.failed

    def __str__(self) -> str:
        invalid_summary = f"{self.wrong} wrong" + (
            f", {self.over_limit} of them too deep or long" if self.over_limit else ""
        )
        altered_summary = (
            f" ({self.altered} with a value that parsing altered)"
            if self.altered
            else ""
        )
        return f"{self.right} lines succeeded{altered_summary} and {self.failed} failed ({invalid_summary}, {self.blank} blank)"

    def __add__(self, other: LineCounts) -> LineCounts:
        return LineCounts(*map(add, astuple(self), astuple(other)))


class LineCounter:
    """Validates lines and collects their counts as observed metrics of the action that consumes ``lines``.

    Avoid shuffles between the counter and that action: Spark counts each task in a job's final stage
    exactly once regardless of retries, but does not guarantee this for earlier stages.
    """

    def __init__(self, lines: DataFrame, feed: Feed):
        self._observation = Observation()
        self.lines = judge_lines(lines, feed).observe(
            self._observation, *_line_count_aggregates(feed)
        )

    def counts(self) -> LineCounts:
        """Return the counts, blocking until an action on ``lines`` has completed."""
        metrics = self._observation.get
        return LineCounts(
            *(
                metrics[f"n_{state}"]
                for state in [*LINE_STATES, "over_limit", "altered"]
            )
        )


def state_count_aggregates() -> list[Column]:
    """Build the ``n_right``, ``n_wrong`` and ``n_blank`` aggregates for the output of :func:`judge_lines`."""
    return [
        F.count(F.when(F.col("line_state") == state, 1)).alias(f"n_{state}")
        for state in LINE_STATES
    ]


def count_lines(classified_df: DataFrame, feed: Feed) -> LineCounts:
    """Count lines by state in a separate pass."""
    return LineCounts(*classified_df.agg(*_line_count_aggregates(feed)).first())


@cache
def is_over_limit(feed: Feed) -> Column:
    """Check whether a classified line failed to parse due to the nesting depth, key length or string length limit."""
    return F.col("doc").isNull() & let(strip_envelope(feed), exceeds_parser)


def with_parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a VARIANT column ``doc``, which is null unless it is exactly one valid JSON value."""
    allow_duplicate_json_keys(df.sparkSession)
    return with_pushdown_barrier(
        df.withColumn("_text", text), "doc", _parsed_text()
    ).drop("_text")


def judge_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``raw_line`` once and add ``doc``, ``doc_id`` and ``line_state``. Never fails on malformed input."""
    parsed_df = with_parsed_json(lines, strip_envelope(feed))
    keyed_df = with_pushdown_barrier(parsed_df, "doc_id", document_id(feed))
    has_text = F.col("raw_line").rlike(r"[^\x00-\x20]")
    state = (
        F.when(F.col("doc_id").isNotNull(), "right")
        .when(has_text, "wrong")
        .otherwise("blank")
    )
    return keyed_df.withColumn("line_state", state)


def filter_valid_lines(classified_df: DataFrame) -> DataFrame:
    """Keep only the classified lines that contain a valid document."""
    return classified_df.where(F.col("doc_id").isNotNull()).drop("line_state")


def parse_documents(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid lines with their input columns, the parsed ``doc`` and its ``doc_id``."""
    return filter_valid_lines(judge_lines(lines, feed))


@cache
def document_id(feed: Feed) -> Column:
    """Extract the id from ``doc``: a string tagged ``s`` in a tagged feed, or a string or number in a plain feed."""
    id_value = feed.root[feed.id_field]
    if feed.tagged:
        return id_value.bound(lambda tagged: F.when(tagged.tag() == "s", tagged.text()))
    return id_value.text_if("string", "number")


def strip_envelope(feed: Feed) -> Column:
    """Return ``raw_line`` with its envelope removed."""
    line = F.col("raw_line") if feed.case_sensitive else F.lower("raw_line")
    if feed.envelope == NO_ENVELOPE:
        return line
    prefix_length = feed.envelope.prefix
    suffix_length = feed.envelope.suffix
    return F.substring(
        line, prefix_length + 1, F.length(line) - (prefix_length + suffix_length)
    )


def _line_count_aggregates(feed: Feed) -> list[Column]:
    conditions = {
        "n_over_limit": is_over_limit(feed),
        "n_altered": _is_lossy_parse(feed),
    }
    return [
        *state_count_aggregates(),
        *[
            F.count(F.when(condition, 1)).alias(name)
            for name, condition in conditions.items()
        ],
    ]


@cache
def _is_lossy_parse(feed: Feed) -> Column:
    return F.col("doc_id").isNotNull() & let(strip_envelope(feed), has_inexact_token)


@cache
def _parsed_text() -> Column:
    return parse_strict(F.col("_text"))
