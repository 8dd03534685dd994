"""Words of a text, as built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def text_or_empty() -> Column:
    """The ``text`` column with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def words(text: Column) -> Column:
    """The words of a text. Splitting at one fixed character is quicker than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def count_words(text: Column) -> Column:
    """The number of words of a text."""
    return F.size(words(text)).cast("long")
