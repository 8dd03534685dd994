"""Input format configuration for line-delimited JSON exports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatkin.functions.values import PlainValue, TaggedValue, Value


@dataclass(frozen=True)
class Envelope:
    """Number of characters before and after the JSON payload on each line. Their content is ignored."""

    prefix: int = 32
    suffix: int = 3

    def __post_init__(self):
        if self.prefix < 0 or self.suffix < 0:
            raise ValueError("an envelope's lengths cannot be negative")


NO_ENVELOPE = Envelope(0, 0)


@dataclass(frozen=True)
class Feed:
    """A source of JSON documents, one per line.

    Attributes:
        root_table: Name of the table with one record per document; also the prefix for child table names.
        id_field: Top-level field that identifies a document. Included in every record.
        tagged: Whether values are wrapped in type tags, as in ``{"name": {"s": "Acme"}}``.
        envelope: Prefix and suffix lengths around the JSON payload on each line.
        case_sensitive: If false, each line is lowercased before parsing.
    """

    root_table: str
    id_field: str
    tagged: bool = False
    envelope: Envelope = NO_ENVELOPE
    case_sensitive: bool = True

    def __post_init__(self):
        if not self.case_sensitive and self.id_field != self.id_field.lower():
            raise ValueError(
                "without case sensitivity the id field must be given in lower case"
            )

    @property
    def value_type(self) -> type[Value]:
        """The class that reads this feed's values."""
        return TaggedValue if self.tagged else PlainValue

    @property
    def root(self) -> Value:
        """The document root, read from the ``doc`` column of a DataFrame of parsed lines."""
        return self.value_type.of_document(F.col("doc"))

    @property
    def id_column(self) -> Column:
        """The ``doc_id`` column aliased to the feed's ``id_field``."""
        return F.col("doc_id").alias(self.id_field)

    def value(self, column_name: str) -> Value:
        """Wrap the named column in this feed's value type."""
        return self.value_type(F.col(column_name))
