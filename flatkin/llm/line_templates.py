"""Dropping lines whose template recurs across documents, found with a fixed-depth tree as log parsers do.

Words that hold a digit are masked as ``<*>``. A line then descends by its number of words and its leading
words to a leaf, and is only ever compared with the lines of that leaf (He et al., "Drain", 2017). The rest of
the line is its fields. Within a leaf, lines vote on each field: those that few of a line's kin share are
variable, and what remains is its template. Unlike the sequential parser, the vote does not depend on the
order of the lines. Everything is a built-in expression, and lines travel as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import let, with_pushdown_barrier
from flatkin.llm.frames import (
    ROW_KEY,
    ScratchTables,
    passthrough_columns,
    passthrough_column,
    skew_aware_join,
    join_without_broadcast,
    keep,
    restore_columns,
    row_key,
)
from flatkin.llm.text import SPACES, words
from flatkin.operators.skew import with_group_total

_WORD_WITH_DIGIT = f"(?<![^{SPACES}])[^{SPACES}0-9]*+[0-9][^{SPACES}]*+"


@dataclass(frozen=True)
class TemplateConfig:
    """How lines are parsed, and which templates recur.

    ``n_leading`` words route a line. Each further word is a field; a line with more than ``n_fields`` of them
    has ``n_fields`` runs of words as its fields. At least ``min_constant_share`` of a line's fields stay constant
    in its template. A template recurs if ``min_documents`` documents hold it.
    """

    n_leading: int = 2
    n_fields: int = 16
    min_constant_share: float = 0.6
    min_documents: int = 5

    def __post_init__(self):
        if (
            self.n_leading < 0
            or self.n_fields < 1
            or not 0 < self.min_constant_share <= 1
            or self.min_documents < 2
        ):
            raise ValueError(f"no lines can be parsed with {self}")


def recurring_lines(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """One row per line whose template recurs, with the row key of its document and its zero-based ``line_no``.

    ``template`` is a 64-bit hash, ``n_documents`` counts the documents that hold it, and ``in_first_document``
    marks the one with the least ``doc_id``, null last. Rows equal in id and text count as one document.
    """
    place = [*ROW_KEY, "line_no"]
    document = F.struct("lacks_id", *ROW_KEY)
    with ScratchTables() as scratch:
        lines = scratch.stage(_parse_lines(docs, tree))
        leaves = lines.groupBy("leaf").agg(F.count("*").alias("n_lines"))
        busy_leaves = scratch.stage(
            leaves.where(F.col("n_lines") >= tree.min_documents)
        )
        routed = scratch.stage(
            skew_aware_join(lines, busy_leaves, "leaf", "n_lines", place).drop(
                "n_lines"
            )
        )

        first_of = [F.first(name).alias(name) for name in ("leaf", "fields")]
        forms = scratch.stage(
            routed.groupBy("form").agg(F.count("*").alias("n_lines"), *first_of)
        )
        templated = skew_aware_join(
            routed,
            scratch.stage(_infer_templates(forms, tree)),
            "form",
            "n_lines",
            place,
        )
        templated = scratch.stage(templated.select("lacks_id", *place, "template"))

        per_document = templated.groupBy("template", "lacks_id", *ROW_KEY).count()
        templates = per_document.groupBy("template").agg(
            F.sum("count").alias("n_lines"),
            F.count("*").alias("n_documents"),
            F.min(document).alias("first"),
        )
        recurring = scratch.stage(
            templates.where(F.col("n_documents") >= tree.min_documents)
        )
        found = skew_aware_join(templated, recurring, "template", "n_lines", place)
        in_first_document = (document == F.col("first")).alias("in_first_document")
        return keep(found.select(*place, "template", "n_documents", in_first_document))


def drop_template_lines(
    docs: DataFrame, tree: TemplateConfig = TemplateConfig(), keep_first: bool = True
) -> DataFrame:
    """The documents without their :func:`recurring_lines`, and with the count ``n_dropped_lines``.

    With ``keep_first``, a template's first document keeps its lines, so that nothing vanishes from the corpus
    altogether. Lines end at U+000A. Lines without a word always stay, a text that loses no line is unchanged
    (null included), and one that loses all is empty.
    """
    lines = recurring_lines(docs, tree)
    dropped = lines.where(~F.col("in_first_document")) if keep_first else lines
    by_document = keep(
        dropped.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("dropped"))
    )

    def remaining(every_line: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(every_line) - 1), F.col("dropped")
        )
        return F.array_join(
            F.transform(numbers, lambda number: every_line[number]), "\n"
        )

    text = passthrough_column(docs, "text")
    untouched = F.col("dropped").isNull()
    return restore_columns(
        join_without_broadcast(
            docs.select(*row_key(), *passthrough_columns(docs)),
            by_document,
            ROW_KEY,
            "left",
        ),
        docs,
        text=F.when(untouched, text).otherwise(let(F.split(text, "\n"), remaining)),
        n_dropped_lines=F.when(untouched, 0).otherwise(F.size("dropped")).cast("long"),
    )


def _parse_lines(docs: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Per line with a word: hashes of its ``leaf``, of its whole masked ``form`` and of each of its ``fields``."""
    keyed = docs.select(*row_key(), F.col("doc_id").isNull().alias("lacks_id"), "text")
    lines = keyed.select(
        *ROW_KEY,
        "lacks_id",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    line, tokens = F.col("line"), F.col("tokens")
    masked = F.when(
        line.rlike("[0-9]"), F.regexp_replace(line, _WORD_WITH_DIGIT, "<*>")
    ).otherwise(line)

    n_further = F.greatest(F.size(tokens) - tree.n_leading, F.lit(0)).cast("long")
    cuts = [
        F.floor(n_further * number / tree.n_fields).cast("int")
        for number in range(tree.n_fields + 1)
    ]
    fields = [
        F.when(
            end > start,
            F.hash(F.slice(tokens, tree.n_leading + start + 1, end - start)),
        )
        for start, end in zip(cuts, cuts[1:])
    ]
    return (
        with_pushdown_barrier(lines, "tokens", words(masked))
        .where(F.size(tokens) > 0)
        .select(
            *ROW_KEY,
            "lacks_id",
            "line_no",
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, tree.n_leading)).alias(
                "leaf"
            ),
            F.xxhash64(tokens).alias("form"),
            F.array_compact(F.array(*fields)).alias("fields"),
        )
    )


def _infer_templates(forms: DataFrame, tree: TemplateConfig) -> DataFrame:
    """Each form's ``template``.

    A field's support is the number of lines of the leaf that have the same value in the same place. The quorum
    is the support that ``min_constant_share`` of the form's fields reach, and a field with no more than half of
    it is variable.
    """
    cells = forms.select(
        "form", "n_lines", "leaf", F.posexplode_outer("fields").alias("place", "value")
    ).select("form", "n_lines", F.xxhash64("leaf", "place", "value").alias("cell"))
    supported = with_group_total(
        cells, "cell", "support", F.sum, F.col("n_lines"), spread_by=["form"]
    )
    ballots = supported.groupBy("form", "n_lines").agg(
        F.sort_array(F.collect_list(F.struct("support", "cell")), asc=False).alias(
            "cells"
        )
    )
    quorum = F.element_at(
        "cells", F.ceil(F.size("cells") * tree.min_constant_share).cast("int")
    )["support"]
    constants = F.filter("cells", lambda cell: 2 * cell["support"] > quorum)
    return ballots.select(
        "form", "n_lines", F.xxhash64(F.sort_array(constants["cell"])).alias("template")
    )
