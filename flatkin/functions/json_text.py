"""JSON text helpers: strict parsing, quoting and number canonicalization.

*Canonical JSON* has no whitespace, sorts keys by code point, writes numbers as plain decimals without redundant
zeros, and escapes only ``"``, ``\\`` and control characters. Equal values have identical canonical text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatkin.functions.control import let, named_struct

# Tokens of the JSON grammar (RFC 8259) as Java regular expressions.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"

# Captures the sign, integer digits, fractional digits and exponent. Exponents beyond 399 are not expanded.
_SCIENTIFIC_NOTATION = r"^(-?)([0-9]+)\.?([0-9]*)[eE]([-+]?0*[0-3]?[0-9]{1,2})\z"
# Matches the sign of zero, leading zeros, an all-zero fraction, and trailing zeros (group 1 keeps the fraction).
_REDUNDANT_NUMBER_CHARS = (
    r"^-(?=[0.]+\z)|(?<![^-])0+(?=[0-9])|\.0*\z|(\.[0-9]*[1-9])0+\z"
)
# Unquoted numbers that Spark's parser would round to a double: those with an exponent or zero padding.
_ROUNDED_BY_PARSER = r"[0-9](?:[eE][-+]?[0-9]++\s*+[,}\]]|[0-9.]{39})"
# An unquoted number can exceed 38 digits only if it has at least 30 characters or a multi-digit exponent.
_MAY_BE_TOO_LONG = r"[0-9](?:[eE][-+]?[0-9]{2,}+\s*+[,}\]]|[0-9.]{29})"
# Matches a number over the parser's length limit (group 2) and the text before it (group 1).
_OVERLONG_NUMBER = (
    rf'\G((?:{STRING_TOKEN}|[^-+.\w"]++|[-+.\w]{{1,999}}+(?![-+.\w]))*+)([-+.\w]++)'
)
# High and low surrogate escapes. _LONE_SURROGATE matches an unpaired one and the text before it (group 1).
_HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_HALF = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = f"(?:{_HIGH_HALF}|{_LOW_HALF})"
_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_HIGH_HALF}{_LOW_HALF}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)

# Limits of Spark's JSON parser: nesting depth, and key and string length in characters.
MAX_LEVELS = 1000
MAX_NAME_LENGTH = 50_000
MAX_STRING_LENGTH = 20_000_000
# Maximum numeric precision that the parser preserves exactly.
MAX_DIGITS = 38


def escape(text: Column) -> Column:
    """Escape ``text`` for a canonical JSON string, without adding the surrounding quotes."""
    escaped = F.regexp_extract(F.to_json(F.array(text)), r'(?s)^\["(.*)"\]\z', 1)
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(text)


def quote(text: Column) -> Column:
    """Serialize ``text`` as a canonical JSON string, or as JSON ``null`` if it is null."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def scalar_member(name: Column, text: Column, is_unquoted: Column) -> Column:
    """Build ``"name":"text"``, omitting the value's quotes if ``is_unquoted`` (e.g. for a number)."""
    return F.when(is_unquoted, json_member(name, text)).otherwise(
        string_member(name, let(text, escape))
    )


def string_member(name: Column, escaped: Column) -> Column:
    """Build ``"name":"escaped"`` from an already escaped value."""
    return F.concat(F.lit('"'), escape(name), F.lit('":"'), escaped, F.lit('"'))


def json_member(name: Column, json: Column) -> Column:
    """Build ``"name":json``, or return null if ``name`` is null."""
    return F.concat(F.lit('"'), escape(name), F.lit('":'), json)


def json_object(names: Column, members: Column) -> Column:
    """Build a JSON object from the non-null ``members``, sorted by ``names``."""
    sorted_members = F.sort_array(
        F.arrays_zip(names.alias("name"), members.alias("member"))
    )["member"]
    return F.concat(F.lit("{"), F.concat_ws(",", sorted_members), F.lit("}"))


def json_array(elements: Column) -> Column:
    """Build a JSON array from already serialized elements."""
    return F.concat(F.lit("["), F.concat_ws(",", elements), F.lit("]"))


def to_plain_decimal(number: Column) -> Column:
    """Format a JSON number as a plain decimal, stripping redundant zeros without rounding."""
    expanded = let(
        number,
        lambda text: F.when(
            text.rlike(_SCIENTIFIC_NOTATION), _shift_decimal_point(text)
        ).otherwise(text),
    )
    return F.regexp_replace(expanded, _REDUNDANT_NUMBER_CHARS, "$1")


def _shift_decimal_point(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, _SCIENTIFIC_NOTATION, group) for group in (1, 2, 3, 4)
    )
    zero, shift = F.lit("0"), exponent.cast("int")
    digits = F.concat(F.repeat(zero, -shift), integer, fraction, F.repeat(zero, shift))
    point_index = F.length(integer) + F.greatest(shift, F.lit(0))
    return F.concat(sign, F.overlay(digits, F.lit("."), point_index + 1, 0))


def parse_strict(text: Column) -> Column:
    """Parse ``text`` into a VARIANT with exact numbers. Return null unless it is exactly one valid JSON value."""
    # Spark replaces lone surrogates with "?" only after its duplicate key check, then fails on resulting duplicates.
    sanitized = F.when(
        text.contains("\\u"), F.regexp_replace(text, _LONE_SURROGATE, "$1?")
    ).otherwise(text)
    expanded = F.when(
        text.rlike(_ROUNDED_BY_PARSER), _expand_scientific_notation(sanitized)
    ).otherwise(sanitized)
    return F.when(_is_single_value(text), F.try_parse_json(expanded))


def find_lossy_tokens(text: Column) -> Column:
    """Return the raw tokens of valid JSON that parsing alters: overlong numbers and strings with lone surrogates."""

    def is_lossy(token: Column) -> Column:
        digits = F.regexp_replace(to_plain_decimal(token), r"^-?0?|\.", "")
        exceeds_precision = ~digits.rlike(rf"^[0-9]{{0,{MAX_DIGITS}}}\z")
        return F.when(token.startswith('"'), token.rlike(_LONE_SURROGATE)).otherwise(
            exceeds_precision
        )

    return F.filter(
        F.regexp_extract_all(text, F.lit(rf"(?s){STRING_TOKEN}|{NUMBER_TOKEN}"), 0),
        is_lossy,
    )


def has_inexact_token(text: Column) -> Column:
    """Check a valid JSON object with :func:`find_lossy_tokens`. A regex prefilter avoids tokenizing most rows."""
    is_candidate = text.rlike(_MAY_BE_TOO_LONG) | text.contains("\\u") & text.rlike(
        _LONE_SURROGATE
    )
    return is_candidate & (F.size(find_lossy_tokens(text)) > 0)


def is_too_deep(text: Column) -> Column:
    """Return whether the brackets in ``text`` are balanced but exceed the parser's nesting limit."""

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["level"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return named_struct(level=depth, deepest=F.greatest(state["deepest"], depth))

    def exceeds_max_depth(brackets: Column) -> Column:
        final_state = F.aggregate(
            F.split(brackets, ""),
            named_struct(level=F.lit(0), deepest=F.lit(0)),
            update_depth,
        )
        too_deep = let(
            final_state,
            lambda state: (state["level"] == 0) & (state["deepest"] >= MAX_LEVELS),
        )
        return (F.octet_length(brackets) >= 2 * MAX_LEVELS) & too_deep

    only_brackets = F.regexp_replace(text, rf'(?s){STRING_TOKEN}|[^"{{}}\[\]]++', "")
    return (F.octet_length(text) >= 2 * MAX_LEVELS) & let(
        only_brackets, exceeds_max_depth
    )


def exceeds_parser(text: Column) -> Column:
    """Return whether ``text`` looks like a complete object but exceeds the parser's depth, key or string limits."""

    def is_too_long(token: Column) -> Column:
        return (
            F.length(token)
            > F.when(token.endswith(":"), MAX_NAME_LENGTH).otherwise(MAX_STRING_LENGTH)
            + 2
        )

    has_long_token = F.exists(
        F.regexp_extract_all(text, F.lit(rf"(?s){STRING_TOKEN}(?:\s*+:)?"), 0),
        is_too_long,
    )
    looks_complete = text.rlike(r"(?s)^\s*+\{.*\}\s*+\z")
    return looks_complete & (
        is_too_deep(text) | (F.octet_length(text) > MAX_NAME_LENGTH) & has_long_token
    )


def parse_trusted_json(json: Column) -> Column:
    """Parse JSON written by this library into a VARIANT. Numbers too long for the parser become strings."""

    def parse(text: Column) -> Column:
        return F.coalesce(
            F.try_parse_json(text),
            F.parse_json(F.regexp_replace(text, _OVERLONG_NUMBER, '$1"$2"')),
        )

    return let(json, parse)


def _is_single_value(text: Column) -> Column:
    """Detect trailing content, which Spark's parsers ignore, by checking that an appended sentinel key is parsed.

    The sentinel is a hash of the input, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"":'), text, F.lit(',"'), sentinel, F.lit('":0}'))
    return F.json_object_keys(wrapped) == F.array(F.lit(""), sentinel)


def _expand_scientific_notation(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(rf"(?s){STRING_TOKEN}|[-+.\w]++|."), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(
                t.rlike(rf"^{NUMBER_TOKEN}\z"), to_plain_decimal(t)
            ).otherwise(t),
        ),
        "",
    )
