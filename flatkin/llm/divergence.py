"""Quality filters that compare each document with reference distributions for its language.

Each document has two histograms: one over a few character classes, and one over the language's most frequent
words plus an "other" bin. Each is compared with the language's reference using Jensen-Shannon distance.
Only built-in expressions are used, and no text is shuffled as long as the references can be broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.functions.control import let, named_struct, with_pushdown_barrier
from flatkin.llm.frames import (
    ScratchTables,
    passthrough_columns,
    passthrough_column,
    keep,
    restore_columns,
)
from flatkin.llm.text import SPACES, WORD, text_or_empty, words
from flatkin.operators.skew import join_lookup

# Character classes besides lowercase letters, whitespace and "other": uppercase letters, uncased letters and
# combining marks, digits, common prose punctuation, and exclamation and question marks.
_RARE_CHAR_CLASSES = [
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，",
    "!?",
]
_WHITE_SPACE_CLASS = 1
_SYMBOLS = "#*$%&|<>"
_UNKNOWN_LANGUAGE = ""
_START_BITS = 32
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "char_distance",
    "word_distance",
]


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated trigrams. A histogram of ``n`` items fails if its distance exceeds the configured
    maximum plus ``sampling_slack / sqrt(n)``. Histograms below their minimum sample size are not checked.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.14
    sampling_slack: float = 1.5
    min_chars_to_judge: int = 200
    min_words_to_judge: int = 100


def fit_references(
    docs: DataFrame, n_common_words: int = 16, min_documents: int = 5
) -> DataFrame:
    """Fit one reference row per ``language`` (from ``lang``) with at least ``min_documents`` non-empty documents.

    ``char_shares`` holds each class's median share per document, which is robust to a minority of junk documents.
    ``common_words`` holds the most frequent alphabetic words, with ties broken by code point. ``word_shares`` holds
    their shares of all words, followed by the remaining share. Both are null if there are no such words. Documents
    with a null or empty ``lang`` are grouped under ``""``, which has no common words because it mixes languages.
    """
    texts = docs.select(
        _language_or_unknown(F.col("lang")).alias("language"), text_or_empty()
    ).where(F.col("text") != "")
    counts = let(
        _extract_rare_chars(F.col("text")),
        lambda rare_chars: _count_char_classes(F.col("text"), rare_chars),
    )
    shares = with_pushdown_barrier(texts, "shares", _normalize_counts(counts))
    medians = [
        F.median(F.round(F.col("shares")[i], 3))
        for i in range(len(_RARE_CHAR_CLASSES) + 3)
    ]
    char_references = (
        shares.groupBy("language")
        .agg(F.count("*").alias("n_documents"), F.array(*medians).alias("medians"))
        .where(F.col("n_documents") >= min_documents)
        .select(
            _language_key(),
            "language",
            "n_documents",
            _normalize_counts(F.col("medians")).alias("char_shares"),
        )
    )
    labeled_texts = texts.where(F.col("language") != _UNKNOWN_LANGUAGE)
    with ScratchTables() as scratch:
        word_references = _common_words(labeled_texts, n_common_words, scratch)
        return keep(
            char_references.join(word_references, "language_key", "left").drop(
                "language_key"
            )
        )


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    ``references`` is a stored result of :func:`fit_references`; by default it is fitted on ``docs``. Adds
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line), ``n_repeat_words``, ``base_failed``, ``char_distance`` and
    ``word_distance``. Distances range from 0 to 1. A distance is null, and never causes a rejection, if the
    document's histogram is empty or its language has no reference. Null and empty texts fail the base rules.
    """
    metrics_df = _with_metrics(docs, references)
    return restore_columns(
        metrics_df,
        docs,
        **{name: F.col(name) for name in _METRIC_COLUMNS},
        **_quality_flags(rules),
    )


def drop_divergent(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return the documents that :func:`evaluate_documents` flags as ``kept``, with their columns unchanged."""
    return restore_columns(
        _with_metrics(docs, references).where(_quality_flags(rules)["kept"]), docs
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance (0 to 1) between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.abs(_array_sum(terms)))


def _language_or_unknown(lang: Column) -> Column:
    return F.coalesce(lang.cast("string"), F.lit(_UNKNOWN_LANGUAGE))


def _language_key() -> Column:
    """Return a numeric language key for word counts, which is faster to hash and compare than the language name."""
    return F.xxhash64("language").alias("language_key")


def _common_words(
    texts: DataFrame, n_common_words: int, scratch: ScratchTables
) -> DataFrame:
    """Find the top words per language. All words are counted, but only those that reach the cutoff are sorted."""
    tokens = texts.select(_language_key(), "text").select(
        "language_key", F.explode(words(F.col("text"))).alias("word")
    )
    alphabetic_word = F.when(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"), F.col("word"))
    counts = scratch.stage(
        tokens.groupBy("language_key", "word")
        .count()
        .withColumn("word", alphabetic_word)
    )
    totals = scratch.stage(_word_totals(counts, n_common_words))
    joined = join_lookup(
        counts.where(F.col("word").isNotNull()),
        totals,
        "language_key",
        ["word"],
        how="inner",
    )

    rank = F.row_number().over(
        Window.partitionBy("language_key").orderBy(F.desc("count"), "word")
    )
    ranked = joined.where(F.col("count") >= F.col("least_top_count")).withColumn(
        "rank", rank
    )
    top_words = ranked.where(F.col("rank") <= n_common_words).groupBy(
        "language_key", "n_words"
    )
    return top_words.agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    ).select(
        "language_key",
        F.col("top.word").alias("common_words"),
        _normalize_counts(
            _append_remainder(F.col("top.count"), F.col("n_words"))
        ).alias("word_shares"),
    )


def _word_totals(counts: DataFrame, n_common_words: int) -> DataFrame:
    """Compute each language's total word count (``n_words``) and top-word cutoff (``least_top_count``).

    Both are derived from the number of words with each count; ``n`` words have fewer than ``sqrt(2 n)`` distinct counts.
    """
    histogram = counts.groupBy("language_key", "count").agg(
        F.sum("count").alias("mass"), F.count("word").alias("n_tied")
    )
    n_at_least = F.sum("n_tied").over(
        Window.partitionBy("language_key").orderBy(F.desc("count"))
    )
    with_top_counts = histogram.withColumn(
        "top_count",
        F.when(n_at_least - F.col("n_tied") < n_common_words, F.col("count")),
    )
    return with_top_counts.groupBy("language_key").agg(
        F.sum("mass").alias("n_words"), F.min("top_count").alias("least_top_count")
    )


def _quality_flags(rules: DivergenceRules) -> dict[str, Column]:
    def exceeds_threshold(
        distance_col: str, max_distance: float, n_items: Column, min_items: int
    ) -> Column:
        threshold = max_distance + F.try_divide(
            F.lit(rules.sampling_slack), F.sqrt(n_items)
        )
        return (n_items >= min_items) & F.coalesce(
            F.col(distance_col) > threshold, F.lit(False)
        )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    chars_diverge = exceeds_threshold(
        "char_distance",
        rules.max_char_distance,
        F.col("n_chars"),
        rules.min_chars_to_judge,
    )
    words_diverge = exceeds_threshold(
        "word_distance", rules.max_word_distance, n_words, rules.min_words_to_judge
    )
    return {
        "base_failed": base_failed,
        "kept": ~(base_failed | chars_diverge | words_diverge),
    }


def _with_metrics(docs: DataFrame, references: DataFrame | None) -> DataFrame:
    """Add the metrics through a generator expression, so that filtering on them does not recompute them.

    Shared subexpressions are projected first, because Spark's projection codegen sorts unboxed primitives.
    """
    rows = docs.select(
        "doc_id",
        _language_or_unknown(F.col("lang")).alias("language"),
        *passthrough_columns(docs),
    )
    joined = join_lookup(
        rows,
        fit_references(docs) if references is None else references,
        "language",
        spread_by=["doc_id"],
    )
    text = F.coalesce(passthrough_column(docs, "text"), F.lit(""))
    tokens = F.col("found")
    rare_chars = F.col("rarer")
    tokenized = joined.withColumns(
        {"found": words(text), "rarer": _extract_rare_chars(text)}
    )
    features = tokenized.withColumns(
        {
            "window_keys": _window_keys(tokens),
            "classes": _count_char_classes(text, rare_chars),
        }
    )
    return features.select(
        "*",
        F.inline(
            F.array(
                _compute_text_metrics(
                    text, tokens, rare_chars, F.col("classes"), F.col("window_keys")
                )
            )
        ),
    )


def _compute_text_metrics(
    text: Column,
    tokens: Column,
    rare_chars: Column,
    class_counts: Column,
    window_keys: Column,
) -> Column:
    n_words = F.size(tokens).cast("long")
    n_chars = _array_sum(class_counts)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    word_counts = _append_remainder(
        _count_word_occurrences(tokens, F.col("common_words")), n_words
    )
    return named_struct(
        n_words=n_words,
        n_chars=n_chars,
        word_chars=(n_chars - class_counts[_WHITE_SPACE_CLASS]).cast("long"),
        n_symbols=_count_matching(rare_chars, _SYMBOLS).cast("long"),
        n_dup_lines=let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ).cast("long"),
        n_repeat_words=_count_repeat_words(tokens, window_keys).cast("long"),
        char_distance=jensen_shannon_distance(
            _normalize_counts(class_counts), F.col("char_shares")
        ),
        word_distance=jensen_shannon_distance(
            _normalize_counts(word_counts), F.col("word_shares")
        ),
    )


def _count_word_occurrences(tokens: Column, vocabulary: Column) -> Column:
    """Count each vocabulary word in ``tokens``. A single substring check filters out most tokens before counting."""
    candidates = let(
        F.concat_ws(" ", vocabulary),
        lambda joined: F.filter(tokens, lambda word: joined.contains(word)),
    )
    return let(
        candidates,
        lambda arr: F.transform(
            vocabulary, lambda word: F.size(arr) - F.size(F.array_remove(arr, word))
        ),
    )


def _window_keys(tokens: Column) -> Column:
    """Return one long per trigram, sorted ascending, with its hash in the high bits and start index in the low bits."""

    def pack_key(word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, tokens[start + 1], tokens[start + 2]), _START_BITS
        ).bitwiseOR(start)

    return F.sort_array(
        F.transform(
            F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))), pack_key
        )
    )


def _count_repeat_words(tokens: Column, window_keys: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes duplicates adjacent, avoiding quadratic time on long texts.

    Only trigrams that share a hash are decoded and sorted again as text, so hash collisions do not affect the count.
    Each entry holds the words and start index in one string, because Spark sorts strings much faster than structs.
    """

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.concat_ws(
            " ",
            tokens[start],
            tokens[start + 1],
            tokens[start + 2],
            start.cast("string"),
        )

    candidates = F.sort_array(
        F.transform(
            _filter_adjacent_duplicates(
                window_keys, lambda key: F.shiftright(key, _START_BITS)
            ),
            decode_key,
        )
    )
    repeated = let(
        candidates,
        lambda entries: _filter_adjacent_duplicates(
            entries, lambda entry: F.substring_index(entry, " ", 3)
        ),
    )
    starts = F.transform(
        repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array that have the same ``key_fn`` value as an adjacent entry."""

    def matches_neighbor(entry: Column, index: Column) -> Column:
        return key_fn(entry).isin(
            key_fn(F.get(sorted_array, index - 1)),
            key_fn(F.get(sorted_array, index + 1)),
        )

    return F.filter(sorted_array, matches_neighbor)


def _extract_rare_chars(text: Column) -> Column:
    """Remove a-z and spaces, which make up most of a text, so that later searches only scan the remainder."""
    # Java matches explicitly listed characters with a lookup table, but tests ranges one by one.
    return F.regexp_replace(text, f"[{ascii_lowercase} ]+", "")


def _count_char_classes(text: Column, rare_chars: Column) -> Column:
    def build_histogram(n_chars: Column) -> Column:
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        n_lower_or_space = (
            n_chars - F.length(rare_chars) + _count_matching(rare_chars, r"\p{Ll}")
        )
        common_counts = let(
            n_spaces,
            lambda n: F.array(
                n_lower_or_space - n, n + _count_matching(rare_chars, SPACES)
            ),
        )
        rare_counts = F.array(
            *[
                _count_matching(rare_chars, char_class)
                for char_class in _RARE_CHAR_CLASSES
            ]
        )
        return _append_remainder(F.concat(common_counts, rare_counts), n_chars)

    return let(F.length(text), build_histogram)


def _count_matching(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _append_remainder(counts: Column, n_items: Column) -> Column:
    return let(
        counts.cast("array<double>"),
        lambda arr: F.array_append(arr, n_items - _array_sum(arr)),
    )


def _normalize_counts(counts: Column) -> Column:
    """Normalize the counts to sum to 1, or return null if they are all zero."""
    return let(
        counts,
        lambda arr: let(
            _array_sum(arr), lambda n: F.when(n > 0, F.transform(arr, lambda x: x / n))
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
