"""Schema drift detection and sample-based schema profiling for a feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions.control import let, named_struct
from flatkin.functions.values import SCALAR_KINDS
from flatkin.operators.nodes import explode_layout, explode_values
from flatkin.operators.skew import join_lookup
from flatkin.sources.lines import parse_documents
from flatkin.workspace import stage, stage_measured

_SAMPLE_RESOLUTION = 1 << 40
_MINHASHES_PER_FEATURE_TYPE = 96
# Character bigrams match by chance more often than words. Patterns match so often that they get no LSH bands.
_MINHASHES_PER_BAND = {"word": 2, "pair": 4, "pattern": 0}


def weekly_drift(documents: DataFrame, feed: Feed, time_column: str) -> DataFrame:
    """Return the active weeks and line count for each ``path`` and ``kind``, and whether it was added or dropped.

    Weeks are identified by their Monday. Every document has an id, so the feed's first and last weeks are
    the minimum and maximum over all paths.
    """
    layout = explode_layout(documents, feed).withColumn(
        "week", _week_start(F.col(time_column))
    )
    weekly_counts = layout.groupBy("path", "kind", "week").count()
    spans = weekly_counts.groupBy("path", "kind").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count("*").cast("int").alias("n_weeks"),
        F.sum("count").alias("n_lines"),
    )
    spans, feed_span = stage_measured(
        spans, F.min("first_week").alias("first"), F.max("last_week").alias("last")
    )
    return spans.withColumns(
        {
            "is_added": F.col("first_week") > F.lit(feed_span["first"]),
            "is_dropped": F.col("last_week") < F.lit(feed_span["last"]),
        }
    )


def sampled_layout(
    lines: DataFrame, feed: Feed, probability: float, seed: int
) -> DataFrame:
    """Return the sampled line count (``sample_lines``) and the estimated total for each ``path`` and ``kind``.

    Lines are sampled by a seeded hash of ``line_id`` before parsing, so the sample is independent of
    the input partitioning and skipped lines add almost no cost.
    """
    if not 0 < probability <= 1:
        raise ValueError("the probability must be above 0 and at most 1")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "line_id"), F.lit(_SAMPLE_RESOLUTION))
    sample = parse_documents(
        lines.where(bucket < probability * _SAMPLE_RESOLUTION), feed
    )
    return (
        explode_layout(sample, feed)
        .groupBy("path", "kind")
        .agg(
            F.count("*").alias("sample_lines"),
            F.round(F.count("*") / probability).cast("bigint").alias("est_lines"),
        )
    )


def detect_renamed_fields(
    documents: DataFrame,
    feed: Feed,
    time_column: str,
    max_p_value: float = 1e-3,
    min_score: float = 0.5,
) -> DataFrame:
    """Match each dropped scalar field to the added field it was most likely renamed to.

    Each field is tested on its own lines, however rare it is in the feed. It counts as dropped (or added) if the
    probability of those lines, uniformly distributed, missing all later (or earlier) weeks is at most ``max_p_value``.
    Fields are compared only if they have the same kind and their MinHash signatures share an LSH band. The ``score``
    combines three signals:

    * ``value_similarity``: the overlap, from 0 to 1, of the words, character bigrams and patterns in their values
    * ``same_parent``: whether they belong to the same map
    * ``gap_weeks``: the offset of the new field's first week from the week after the old field's last
    """
    fields = _find_drifting_fields(
        weekly_drift(documents, feed, time_column), max_p_value
    )
    values = explode_values(documents, feed).select(
        "line_id", F.struct("path", "kind").alias("field"), "text"
    )
    signatures = stage(
        _minhash_fields(
            join_lookup(values, fields, "field", spread_by=["line_id"], how="inner")
        )
    )
    bands = signatures.select(
        "field",
        "span",
        F.explode(_lsh_bands(F.col("field.kind"), F.col("draws"))).alias("band"),
    )

    old = bands.where("span.is_dropped").alias("old")
    new = bands.where("span.is_added").alias("new")
    order_conditions = [
        F.col(f"old.span.{bound}") < F.col(f"new.span.{bound}")
        for bound in ("first_week", "last_week")
    ]
    matches = old.join(new, [F.col("old.band") == F.col("new.band"), *order_conditions])
    pairs = matches.select(
        F.col("old.field").alias("old_field"), F.col("new.field").alias("new_field")
    ).distinct()
    for side, other_side in (("old", "new"), ("new", "old")):
        lookup = signatures.select(
            F.col("field").alias(f"{side}_field"), F.struct("span", "draws").alias(side)
        )
        pairs = join_lookup(
            pairs,
            lookup,
            f"{side}_field",
            spread_by=[f"{other_side}_field"],
            costly=True,
        )
    n_shared_hashes = F.size(F.array_intersect("old.draws.trait", "new.draws.trait"))
    candidates = pairs.select(
        F.col("old_field.path").alias("old_path"),
        F.col("new_field.path").alias("new_path"),
        F.col("old_field.kind").alias("kind"),
        F.col("old.span.last_week").alias("old_last_week"),
        F.col("new.span.first_week").alias("new_first_week"),
        F.round(
            n_shared_hashes / (len(_MINHASHES_PER_BAND) * _MINHASHES_PER_FEATURE_TYPE),
            6,
        ).alias("value_similarity"),
    )
    return _best_rename_candidates(candidates, min_score)


def _week_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "week")


def _find_drifting_fields(drift: DataFrame, max_p_value: float) -> DataFrame:
    first = F.col("first_week")
    last = F.col("last_week")
    feed_start, feed_end = (
        F.lit(week).cast("date")
        for week in drift.agg(F.min(first), F.max(last)).first()
    )

    def is_significant(start: Column, end: Column) -> Column:
        active_fraction = (F.datediff(last, first) + 7) / (F.datediff(end, start) + 7)
        return F.pow(active_fraction, F.col("n_lines") - 1) <= max_p_value

    is_added = is_significant(feed_start, last)
    is_dropped = is_significant(first, feed_end)
    span = named_struct(
        first_week=first, last_week=last, is_added=is_added, is_dropped=is_dropped
    )
    drifting_fields = drift.where(
        (is_added | is_dropped) & F.col("kind").isin(SCALAR_KINDS)
    )
    return stage(
        drifting_fields.select(
            F.struct("path", "kind").alias("field"), span.alias("span")
        )
    )


def _minhash_fields(values: DataFrame) -> DataFrame:
    """Compute each field's weighted MinHash signature (``draws``) from its words, character bigrams and patterns.

    A pattern collapses each run of letters or digits in a value to one symbol. All fields use the same hash
    functions, so the probability that two MinHashes match approximates the overlap of the fields' features.
    """
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), r"\p{N}+", "9")
    extractors = {
        "word": F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}]+)")),
        "pair": F.regexp_extract_all("text", F.lit(r"(?=([\p{L}\p{N}]{2}))")),
        "pattern": F.array(pattern),
    }
    features_by_type = F.array(
        *[
            named_struct(sort=F.lit(name), texts=expr)
            for name, expr in extractors.items()
        ]
    )
    features = values.select("field", "span", F.inline(features_by_type)).withColumn(
        "text", F.explode("texts")
    )
    counts = features.groupBy("field", "span", "sort", "text").count()

    feature_hash = F.xxhash64("sort", "draw", "text")
    exp_variate = -F.log(
        (F.shiftrightunsigned(feature_hash, 11) + 1) / float(1 << 53)
    ) / F.col("count")
    replicated = counts.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(_MINHASHES_PER_FEATURE_TYPE)))
    )
    minhashes = replicated.groupBy("field", "span", "sort", "draw").agg(
        F.min_by(feature_hash, exp_variate).alias("trait")
    )
    signature = F.sort_array(F.collect_list(F.struct("sort", "draw", "trait")))
    return minhashes.groupBy("field", "span").agg(signature.alias("draws"))


def _lsh_bands(kind: Column, signature: Column) -> Column:
    def build_bands(feature_type: str, width: int) -> Column:
        def hash_bands(minhashes: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.lit(_MINHASHES_PER_FEATURE_TYPE), F.lit(width)
            )
            valid_starts = F.filter(starts, lambda start: start <= F.size(minhashes))
            return F.transform(
                valid_starts,
                lambda start: F.xxhash64(kind, F.slice(minhashes, start, width)),
            )

        return let(
            F.filter(signature, lambda entry: entry["sort"] == feature_type)["trait"],
            hash_bands,
        )

    return F.concat(
        *[
            build_bands(feature_type, width)
            for feature_type, width in _MINHASHES_PER_BAND.items()
            if width
        ]
    )


def _best_rename_candidates(pairs: DataFrame, min_score: float) -> DataFrame:
    def get_parent(path_column: str) -> Column:
        return F.regexp_replace(path_column, r"/[^/]*\z", "")

    weeks_apart = (F.datediff("new_first_week", "old_last_week") / 7).cast("int")
    signals = pairs.withColumns(
        {
            "same_parent": get_parent("old_path") == get_parent("new_path"),
            "gap_weeks": weeks_apart - 1,
        }
    )
    time_decay = 1 / (1 + F.abs("gap_weeks") / 4)
    score = (
        F.sqrt("value_similarity")
        * time_decay
        * F.when(F.col("same_parent"), 1.0).otherwise(0.75)
    )
    scored = signals.withColumn("score", F.round(score, 6)).where(
        F.col("score") >= min_score
    )
    rank = F.row_number().over(
        Window.partitionBy("old_path", "kind").orderBy(F.desc("score"), "new_path")
    )
    return scored.withColumn("rank", rank).where(F.col("rank") == 1).drop("rank")
