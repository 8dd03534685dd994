"""Predict classification codes from free text with a bag-of-words multinomial naive Bayes model."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatkin.functions.control import nested_literal
from flatkin.learning.hashing import MAX_DIMENSIONS, choose_num_dimensions
from flatkin.learning.holdout import TRAIN

# Chinese and Japanese are written without spaces, so each of their characters is a separate token.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{N}]+"
# Appended to every text so that the vocabulary is never empty.
_BIAS_TOKEN = ""


def predict_codes(
    df: DataFrame, max_dimensions: int = MAX_DIMENSIONS, smoothing: float = 0.2
) -> DataFrame:
    """Add a ``predicted`` column with the most likely ``label``, based only on the ``texts`` array.

    Predictions are labels from the training set, or null if it is empty. Rare tokens are not filtered out.
    The model has one weight per code and hashed token regardless of row count, and scoring needs no
    shuffle. Training scans ``df`` several times, so it should be materialized first.
    """
    tokens = F.regexp_extract_all(F.lower(F.array_join("texts", " ")), F.lit(_WORD), 0)
    tokenized_df = df.withColumn("words", F.array_append(tokens, _BIAS_TOKEN))
    train_df = tokenized_df.where(F.col("split") == TRAIN)
    if train_df.isEmpty():
        return df.withColumn("predicted", F.lit(None).cast("string"))

    vocab_size = train_df.select(F.explode("words")).distinct().count()
    n_dimensions = choose_num_dimensions(vocab_size, max_dimensions)
    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_number", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="words", outputCol="features", numFeatures=n_dimensions),
        # Smoothing also applies to unused dimensions, so scale it to keep the total at smoothing * vocab_size.
        NaiveBayes(
            labelCol="label_number", smoothing=smoothing * vocab_size / n_dimensions
        ),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    code = nested_literal(list(indexer.labels), "array<string>")[
        F.col("prediction").cast("int")
    ]
    return classifier.transform(hashing_tf.transform(tokenized_df)).select(
        *df.columns, code.alias("predicted")
    )
