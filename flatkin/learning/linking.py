"""Record linkage between mentions and a table of parties, tolerating misspelt, abbreviated and reordered names.

Candidates are generated from *blocking keys* (the ``signature`` column), such as a name's sorted tokens or
its single-character deletion variants. A key that belongs to exactly one party makes that party a candidate.
A key shared by several parties is refined by country, city, postcode and finally all match columns, and yields
a candidate wherever the refined key is unique. Each mention therefore has only a few candidates per key, with no
pairwise comparison within blocks and no need to cap candidate lists. A logistic regression then learns weights
for each key type and for name and address similarity, and ranks the candidates.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatkin.functions.control import let
from flatkin.learning.holdout import TRAIN
from flatkin.operators.skew import get_latest_by_key, join_lookup, with_group_bounds
from flatkin.workspace import stage, stage_measured

MATCH_COLUMNS = ["name", "city", "postcode", "country"]

_BLOCKING_KEY_TYPES = [
    "words",
    "words_in_city",
    "word",
    "spelling",
    "abbreviation",
    "address",
]
_BLOCKING_REFINEMENTS = [
    ["country"],
    ["city"],
    ["postcode"],
    ["country", "city", "postcode"],
    MATCH_COLUMNS,
]
_FIRST_WORD_ABBREVIATED = r"^(\S{3})\S*"
# With equal weights, a match requires about three agreeing features.
_DEFAULT_INTERCEPT = -2.75


def link_mentions(
    mentions: DataFrame, parties: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Add ``predicted`` to mentions: the ``party_id`` of the best match, or null if none reaches ``min_probability``.

    Both DataFrames need ``name``, ``city``, ``postcode`` and ``country``. ``mentions`` should be materialized and
    also needs ``split`` and ``label`` (the true party, read only for training rows). Duplicate mentions are matched
    once, and parties that are identical on all match columns are deduplicated to the lowest id.
    """
    keyed_df = mentions.withColumn("mention", F.struct(*MATCH_COLUMNS))
    label = F.mode(F.when(F.col("split") == TRAIN, F.col("label")), True)
    candidates = stage(
        _generate_candidates(
            keyed_df.groupBy(MATCH_COLUMNS).agg(label.alias("label")), parties
        )
    )
    scored_df = candidates.withColumn(
        "probability",
        _fit_match_probability(candidates.where(F.col("label").isNotNull())),
    )
    matches = scored_df.where(F.col("probability") >= min_probability).select(
        "mention", "probability", "party_id"
    )
    best_matches = get_latest_by_key(
        matches, "mention", ["probability", "party_id"]
    ).selectExpr("mention", "party_id AS predicted")
    return join_lookup(
        keyed_df, stage(best_matches), "mention", spread_by=mentions.columns
    ).drop("mention")


def _generate_candidates(mentions: DataFrame, parties: DataFrame) -> DataFrame:
    """Return the candidate pairs found by blocking, as ``mention``, ``label``, ``party_id`` and ``features``.

    A name has dozens of blocking keys, so keys are shuffled with a row id (``number``) instead of the match columns.
    """
    unique_parties = (
        parties.dropna(subset="party_id")
        .groupBy(MATCH_COLUMNS)
        .agg(F.min("party_id").alias("party_id"))
    )
    indexed_parties = unique_parties.withColumn(
        "number", F.monotonically_increasing_id()
    )
    party_df = stage(
        indexed_parties.withColumn(
            "party", F.min("number").over(Window.partitionBy("party_id"))
        )
    )
    mention_df = stage(
        mentions.withColumn("number", -1 - F.monotonically_increasing_id())
    )
    hits = _match_blocking_keys(
        party_df.unionByName(mention_df, allowMissingColumns=True).select(
            "number", "party", *MATCH_COLUMNS
        )
    )

    type_filters = [
        F.col("sort") == type_index for type_index in range(len(_BLOCKING_KEY_TYPES))
    ]
    hit_counts = [
        F.count_if(is_type & ~F.col("is_refined")) for is_type in type_filters
    ]
    hit_counts += [
        F.max(is_type & F.col("is_refined")).cast("bigint") for is_type in type_filters
    ]
    # A mention's hits are spread across partitions, so partial aggregation before the shuffle would only widen the rows.
    pairs = (
        hits.repartition("number")
        .groupBy("number", "party")
        .agg(F.array(*hit_counts).alias("n_hits"))
    )
    mention_pairs = pairs.join(
        mention_df.select("number", F.struct(*MATCH_COLUMNS).alias("mention"), "label"),
        "number",
    )
    party_details = party_df.select(
        "party", "party_id", F.struct(*MATCH_COLUMNS).alias("details")
    )
    candidates = join_lookup(
        mention_pairs,
        party_details,
        "party",
        spread_by=["number"],
        how="inner",
        costly=True,
    )
    features = _similarity_features(F.col("mention"), F.col("details"))
    return candidates.select("mention", "label", "party_id", features.alias("features"))


def _match_blocking_keys(df: DataFrame) -> DataFrame:
    """Return ``number``, ``party``, ``sort`` and ``is_refined`` for each mention key that matches exactly one party.

    ``df`` should be materialized. Rows with a null ``party`` are the mentions.
    """
    is_ambiguous = F.col("least") < F.col("greatest")
    is_hit = F.col("party").isNull() & (F.col("least") == F.col("greatest"))

    def with_party_bounds(keys_df: DataFrame) -> DataFrame:
        return with_group_bounds(
            keys_df.drop(*MATCH_COLUMNS), "signature", "party", spread_by=["number"]
        )

    def select_hits(bounds_df: DataFrame, is_refined: bool) -> DataFrame:
        return bounds_df.where(is_hit).selectExpr(
            "number", "least AS party", "sort", f"{is_refined} AS is_refined"
        )

    matched_keys = with_party_bounds(_explode_blocking_keys(df)).where(
        is_hit | is_ambiguous
    )
    staged_keys = stage(
        matched_keys.withColumn("signature", F.when(is_ambiguous, F.col("signature")))
    )
    ambiguous_keys = stage(
        staged_keys.where(is_ambiguous)
        .select("number", "sort", "signature")
        .join(df, "number")
    )
    return select_hits(staged_keys, False).union(
        select_hits(with_party_bounds(_refine_blocking_keys(ambiguous_keys)), True)
    )


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each record into one row per hashed blocking key (``signature``), with its key type index (``sort``)."""
    city = F.col("city")
    words = F.col("words")
    letters = F.col("letters")
    stems = F.col("stems")
    # Up to two trailing words may be a legal suffix, which mentions often omit.
    prefixes = [
        F.slice(words, 1, F.greatest(F.size(words) - n_dropped, F.lit(2)))
        for n_dropped in range(3)
    ]
    tokenized_df = df.withColumn("words", _tokenize_name(F.col("name"))).withColumns(
        {
            "letters": F.array_join(words, ""),
            "stems": F.array_distinct(
                F.array(
                    *[F.array_join(F.sort_array(prefix), " ") for prefix in prefixes]
                )
            ),
        }
    )
    positions = F.sequence(F.lit(1), F.length(letters) + 1)
    keys_by_type = {
        "words": stems,
        "words_in_city": F.transform(
            F.concat(stems, words), lambda text: F.concat(text, F.lit("/"), city)
        ),
        "word": words,
        "spelling": F.transform(
            positions, lambda position: _hash_deletion_variant(letters, position)
        ),
        "abbreviation": F.array(
            F.regexp_replace(F.array_join(words, " "), _FIRST_WORD_ABBREVIATED, "$1")
        ),
        "address": F.array(F.concat(city, F.lit("/"), "postcode")),
    }
    typed_keys = F.posexplode(
        F.array(
            *[
                F.array_distinct(keys_by_type[key_type])
                for key_type in _BLOCKING_KEY_TYPES
            ]
        )
    ).alias("sort", "texts")
    keys_df = tokenized_df.select(*df.columns, typed_keys).select(
        *df.columns, "sort", F.explode("texts").alias("text")
    )
    key_hash = F.xxhash64(F.lit(_BLOCKING_KEY_TYPES)[F.col("sort")], "text")
    return (
        keys_df.where(F.col("text") != "")
        .withColumn("signature", key_hash)
        .drop("text")
    )


def _hash_deletion_variant(letters: Column, position: Column) -> Column:
    """Hash ``letters`` without the character at ``position``. Hashing immediately keeps memory linear in name length."""
    return let(
        F.overlay(letters, F.lit(""), position, 1),
        lambda variant: F.when(variant != "", F.xxhash64(variant).cast("string")),
    )


def _refine_blocking_keys(keys_df: DataFrame) -> DataFrame:
    """Explode each blocking key into one row per refinement, rehashing it with that refinement's columns."""
    refined_keys = [
        F.xxhash64("signature", F.lit(i), *columns)
        for i, columns in enumerate(_BLOCKING_REFINEMENTS)
    ]
    return keys_df.withColumn("signature", F.explode(F.array(*refined_keys)))


def _tokenize_name(name: Column) -> Column:
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)


def _similarity_features(mention: Column, party: Column) -> Column:
    """Build features that increase with similarity: hits per key type, name bigram overlap and address agreement."""

    def extract_bigrams(name: Column) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(F.lower(name), F.lit(r"(?=([\p{L}\p{N}]{2}))"))
        )

    def compute_overlap(bigrams: Column) -> Column:
        n_shared = F.size(F.array_intersect(bigrams[0], bigrams[1]))
        return F.coalesce(F.try_divide(n_shared, F.size(bigrams[0])), F.lit(0.0))

    hit_counts = [
        F.least(F.col("n_hits")[i], F.lit(2))
        for i in range(2 * len(_BLOCKING_KEY_TYPES))
    ]
    name_similarity = let(
        F.array(extract_bigrams(mention["name"]), extract_bigrams(party["name"])),
        compute_overlap,
    )
    agreements = [
        F.when(mention[field] == party[field], 1)
        .when(mention[field] != party[field], -1)
        .otherwise(0)
        for field in MATCH_COLUMNS[1:]
    ]
    return F.array(*hit_counts, name_similarity, *agreements).cast("array<double>")


def _fit_match_probability(labelled_df: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as an expression over ``features``.

    Falls back to equal weights unless the training data has both positive and negative examples.
    """
    is_match = (F.col("party_id") == F.col("label")).cast("double")
    examples, metrics = stage_measured(
        labelled_df.select("features", is_match.alias("label")),
        F.avg("label").alias("share"),
    )
    if metrics["share"] in (None, 0.0, 1.0):
        return _logistic(F.col("features"), _DEFAULT_INTERCEPT)
    train_df = examples.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=20).fit(train_df)
    weights = F.lit(model.coefficients.toArray().tolist())
    weighted_features = F.zip_with(
        "features", weights, lambda value, weight: value * weight
    )
    return _logistic(weighted_features, model.intercept)


def _logistic(terms: Column, intercept: float) -> Column:
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term))
    )
