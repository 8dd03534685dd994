"""Split labelled rows into train and test sets, and evaluate predictions on the test set."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin import storage

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class Accuracy:
    """Fractions of test rows predicted correctly and incorrectly. Both are ``None`` if the test set is empty."""

    n_test: int
    right_share: float | None
    wrong_share: float | None


def assign_split(label: Column, split_key: Column, test_modulus: int = 5) -> Column:
    """Assign each row a split. Labelled rows go to the test set if ``split_key`` is divisible by ``test_modulus``."""
    return (
        F.when(label.isNull(), UNLABELLED)
        .when(split_key % test_modulus == 0, TEST)
        .otherwise(TRAIN)
    )


def compute_accuracy(df: DataFrame) -> Accuracy:
    """Compare ``predicted`` with ``label`` on the test set. Null predictions count as neither correct nor incorrect."""
    is_correct = F.col("predicted") == F.col("label")
    rates = [
        F.try_divide(F.count_if(condition), F.count("*"))
        for condition in (is_correct, ~is_correct)
    ]
    return Accuracy(*df.where(F.col("split") == TEST).agg(F.count("*"), *rates).first())


def report_accuracy(df: DataFrame, output_dir: str) -> Accuracy:
    """:func:`measure` the rows, and write the figures to ``accuracy.json`` in a folder."""
    accuracy = compute_accuracy(df)
    path = storage.join(output_dir, "accuracy.json")
    storage.write_json(df.sparkSession, path, asdict(accuracy))
    logger.info("%s, written to %s", accuracy, path)
    return accuracy
