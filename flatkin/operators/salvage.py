"""Recover the complete leading fields of tagged documents from truncated lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.control import (
    nested_literal,
    let,
    named_struct,
    with_pushdown_barrier,
)
from flatkin.functions.json_text import STRING_TOKEN, parse_strict
from flatkin.functions.values import PlainValue
from flatkin.sources.lines import document_id, with_parsed_json

# Matches text up to and including the next bracket or comma that is not inside a string.
_FRAGMENT_PATTERN = rf'(?s)\G(?:[^"{{}}\[\],]++|{STRING_TOKEN})*+[{{}}\[\],]'
# Suffixes that may complete a truncated token, most likely first: a string, nothing, a number, an escape, a keyword.
_TOKEN_COMPLETIONS = [
    '0000"',
    "",
    "0",
    'n"',
    "rue",
    "ue",
    "e",
    "alse",
    "lse",
    "se",
    "ull",
    "ll",
    "l",
]
# Suffixes that may then complete the field or element: nothing, a value, or a name and a value.
_MEMBER_COMPLETIONS = ["", ":0", '"":0']


def salvage_documents(classified_lines: DataFrame, feed: Feed) -> DataFrame:
    """Rebuild documents from the intact fields of truncated lines, with the field count in ``n_fields``.

    An invalid line counts as truncated if the text after the envelope prefix is an incomplete JSON object.
    Top-level fields with a complete tagged value are kept, provided the id is among them. Missing data
    is never inferred: a truncated map or list is dropped entirely.
    """
    if not feed.tagged:
        raise ValueError(
            "only in a tagged feed does every complete value end in a brace"
        )
    payload, scan = F.col("_tail"), F.col("_scan")
    invalid_lines = classified_lines.where(F.col("line_state") == "wrong").drop(
        "doc", "doc_id", "line_state"
    )
    after_prefix = F.substr("raw_line", F.lit(feed.envelope.prefix + 1))
    candidates = invalid_lines.withColumn("_tail", after_prefix).where(
        payload.startswith("{")
    )
    candidates = candidates.withColumn(
        "_pieces", F.regexp_extract_all(payload, F.lit(_FRAGMENT_PATTERN), 0)
    )
    truncated = with_pushdown_barrier(
        candidates, "_scan", _scan(F.col("_pieces"))
    ).where(_is_truncated_object(payload, scan["closers"]))

    complete_fields = F.transform(
        scan["kept"],
        lambda span: F.array_join(
            F.slice("_pieces", span["start"], span["length"]), ""
        ),
    )
    parsed = with_parsed_json(
        truncated, F.concat(F.lit("{"), F.array_join(complete_fields, ","), F.lit("}"))
    )
    recovered = with_pushdown_barrier(parsed, "doc_id", document_id(feed)).where(
        F.col("doc_id").isNotNull()
    )
    n_fields = F.size(PlainValue.fields_in(F.col("doc")))
    return recovered.withColumn("n_fields", n_fields).drop("_tail", "_pieces", "_scan")


def _scan(fragments: Column) -> Column:
    """Find the missing closing brackets (``closers``) and the fragment spans of complete top-level fields (``kept``)."""

    def update_state(state: Column, position: Column, delimiter: Column) -> Column:
        closers = state["closers"]
        start = state["start"]
        spans = state["kept"]
        span = named_struct(start=start, length=position - start + 1)
        return named_struct(
            closers=F.when(delimiter == ",", closers)
            .when(
                delimiter.isin("{", "["),
                F.concat(F.translate(delimiter, "{[", "}]"), closers),
            )
            .otherwise(F.substr(closers, F.lit(2))),
            start=F.when((delimiter == ",") & (closers == "}"), position + 1).otherwise(
                start
            ),
            kept=F.when(
                (delimiter == "}") & (closers == "}}"), F.array_append(spans, span)
            ).otherwise(spans),
        )

    delimiters = F.transform(
        fragments,
        lambda fragment, index: named_struct(
            number=index + 1, mark=F.substring(fragment, -1, 1)
        ),
    )
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = named_struct(closers=F.lit(""), start=F.lit(2), kept=empty_spans)
    return F.aggregate(
        delimiters,
        initial_state,
        lambda state, entry: update_state(state, entry["number"], entry["mark"]),
    )


def _is_truncated_object(payload: Column, closers: Column) -> Column:
    """Check whether the text is an unclosed object that parses as JSON with one of the candidate completions."""
    completions = nested_literal(
        [
            token + member
            for token in _TOKEN_COMPLETIONS
            for member in _MEMBER_COMPLETIONS
        ],
        "array<string>",
    )
    return (closers != "") & F.exists(
        completions,
        lambda completion: let(
            F.concat(payload, completion, closers), parse_strict
        ).isNotNull(),
    )
