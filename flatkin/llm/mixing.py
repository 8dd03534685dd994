"""Mixing sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target over its size is how often each of its documents should be copied. The whole part is
certain. For the fraction, two documents at a time pass mass to one another at random, keeping both their
expectations and their sum of words, until one of them is full or empty. The other meets the next document.
Each node of a reduction tree holds a few documents and passes its one undecided document up, so a source
of any size ends within one document of its target. Everything is a built-in expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import nested_literal, named_struct, union_all
from flatkin.llm.frames import (
    ROW_KEY,
    ScratchTables,
    passthrough_columns,
    doc_id,
    skew_aware_join,
    join_without_broadcast,
    keep,
    restore_columns,
    row_key,
    with_exclusive_prefix_sum,
)
from flatkin.llm.text import count_words, text_or_empty

_SAMPLING_UNIT_KEY = ["stratum", *ROW_KEY]


@dataclass(frozen=True)
class MixtureConfig:
    """What the mix should hold.

    ``weights`` maps sources to their weights (0 if not named), or is a sequence that is dealt round and round
    to the sources in code point order, null last. The sources share ``volume`` times the words of the corpus.
    No target exceeds ``max_copies`` times its source's size; the excess is shared out again by weight.
    ``fan_in`` is the mean number of documents that meet in a node of the tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            min(weights, default=-1) < 0
            or self.volume < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"nothing can be mixed with {self}")


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, its source's ``target`` and ``copies``.

    A null source is a source like any other. A document without words has no copies. Rows equal in id, text
    and source are rounded together. The draw depends only on the rows and the seed, not on their order or
    partitioning.
    """
    return _build_sampling_plan(docs, mixture).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Each row of ``docs``, unchanged, as many times as :func:`plan_mix` says."""
    chosen = keep(
        _build_sampling_plan(docs, mixture)
        .where(F.col("copies") > 0)
        .select(*_SAMPLING_UNIT_KEY, "copies")
        .distinct()
    )
    rows = docs.select(
        *row_key(),
        _stratum(F.col("source")).alias("stratum"),
        *passthrough_columns(docs),
    )
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return restore_columns(
        join_without_broadcast(rows, chosen, _SAMPLING_UNIT_KEY, "inner").withColumn(
            "copy", copy
        ),
        docs,
    )


def _build_sampling_plan(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    size = count_words(text_or_empty()).alias("size")
    stratum = _stratum(F.col("source")).alias("stratum")
    with ScratchTables() as scratch:
        sized = scratch.stage(
            docs.select(doc_id(), "source", stratum, *row_key(), size)
        )
        sources = sized.groupBy("stratum").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        targets = scratch.stage(
            _with_targets(
                _with_weights(scratch.stage(sources), mixture.weights), mixture
            )
        )
        rows = keep(skew_aware_join(sized, targets, "stratum", "n_rows", ROW_KEY))

        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        undecided = rows.withColumn("fraction", rate - F.floor(rate)).where(
            F.col("fraction") > 0
        )
        units = undecided.groupBy(*_SAMPLING_UNIT_KEY, "n_rows", "fraction").agg(
            F.sum("size").cast("double").alias("room")
        )
        most_rows = targets.agg(F.max("n_rows")).first()[0] or 0
        rounded_up = keep(
            _select_units_to_round_up(units, most_rows, mixture, scratch).withColumn(
                "extra", F.lit(1)
            )
        )
    return rows.join(rounded_up, _SAMPLING_UNIT_KEY, "left").withColumn(
        "copies", F.floor(rate) + F.coalesce("extra", F.lit(0))
    )


def _stratum(source: Column) -> Column:
    """The source as a key that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        strata = F.transform(nested_literal(list(weights), "array<string>"), _stratum)
        by_stratum = F.map_from_arrays(
            strata, nested_literal(list(weights.values()), "array<double>")
        )
        return sources.withColumn(
            "weight", F.coalesce(by_stratum[F.col("stratum")], F.lit(0.0))
        )
    turn = (F.col("rank") % len(weights)).cast("int")
    ranked = with_exclusive_prefix_sum(sources, "rank", F.lit(1), ["stratum"])
    return ranked.withColumn(
        "weight", nested_literal(list(weights), "array<double>")[turn]
    ).drop("rank")


def _with_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Raise the words per unit of weight until no further source meets its ceiling. Each pass collects one row."""
    weight = F.col("weight")
    ceiling = F.col("source_size") * mixture.max_copies
    wanted = mixture.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_full = weight * level > ceiling
        given, open_weight = sources.agg(
            F.sum(F.when(is_full, ceiling)), F.sum(F.when(~is_full, weight))
        ).first()
        raised = (wanted - (given or 0)) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn(
                "target", F.least(weight * level, ceiling.cast("double"))
            ).drop("weight")
        level = raised


def _select_units_to_round_up(
    units: DataFrame, most_rows: int, mixture: MixtureConfig, scratch: ScratchTables
) -> DataFrame:
    """The units whose fraction becomes a whole copy."""

    def luck(unit: Column, level: int) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(mixture.seed), F.lit(level), unit), 11
        ) / float(1 << 53)

    unit = F.struct(*_SAMPLING_UNIT_KEY)
    held = F.col("held")
    undecided = units.select(
        "stratum",
        F.floor(luck(unit, -1) * F.ceil(F.col("n_rows") / mixture.fan_in)).alias(
            "node"
        ),
        named_struct(
            unit=unit, room=F.col("room"), mass=F.col("room") * F.col("fraction")
        ).alias("held"),
    )
    filled, level = [], 0
    while not filled or mixture.fan_in**level < most_rows:
        entrant = named_struct(
            turn=luck(held["unit"], -2), held=held, luck=luck(held["unit"], level)
        )
        nodes = undecided.groupBy("stratum", "node").agg(
            F.sort_array(F.collect_list(entrant)).alias("entrants")
        )
        outcomes = scratch.stage(
            nodes.select(
                "stratum", "node", F.inline(F.array(_pivotal_sample(F.col("entrants"))))
            )
        )
        filled.append(outcomes.select(F.inline("filled")))
        undecided = outcomes.select(
            "stratum", F.floor(F.col("node") / mixture.fan_in).alias("node"), "held"
        )
        level += 1
    at_roots = undecided.where(
        luck(held["unit"], level) * held["room"] < held["mass"]
    ).select("held.unit.*")
    return union_all([*filled, at_roots])


def _pivotal_sample(entrants: Column) -> Column:
    """The units that are ``filled`` when the entrants meet in turn, and the one still ``held`` undecided."""

    def duel(state: Column, entrant: Column) -> Column:
        first, second = state["held"], entrant["held"]
        mass = first["mass"] + second["mass"]
        first_gain, second_gain = (
            F.least(side["room"], mass) - side["mass"] for side in (first, second)
        )

        def pour(giver: Column, taker: Column) -> Column:
            overflow = giver.withField("mass", mass - taker["room"])
            full = named_struct(
                held=overflow, filled=F.array_append(state["filled"], taker["unit"])
            )
            return F.when(mass >= taker["room"], full).otherwise(
                state.withField("held", taker.withField("mass", mass))
            )

        first_takes = entrant["luck"] * (first_gain + second_gain) < second_gain
        return F.when(first_takes, pour(second, first)).otherwise(pour(first, second))

    start = named_struct(
        held=entrants[0]["held"], filled=F.slice(entrants["held"]["unit"], 1, 0)
    )
    return F.aggregate(F.slice(entrants, 2, F.size(entrants)), start, duel)
