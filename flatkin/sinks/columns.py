"""Column discovery and unique, SQL-safe column names for fixed-schema sinks."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatkin.functions.control import with_pushdown_barrier

MAX_FAMILY_COLUMNS = 100_000

_MAX_NAME_LENGTH = 120


@dataclass(frozen=True)
class NamedTable:
    """A flat table with case-sensitive column lookup by source field name, e.g. ``table["Status"]``.

    Attributes:
        rows: The table's data, with sanitized column names that are unique ignoring case.
        sql_names: Mapping from each source field name to its column name in ``rows``.
    """

    rows: DataFrame
    sql_names: Mapping[str, str]

    @classmethod
    def of_cells(
        cls, df: DataFrame, cells: Column, sql_names: Mapping[str, str]
    ) -> "NamedTable":
        """Build a table by expanding the ``cells`` array, which must be ordered like ``sql_names``, into columns."""
        columns = [
            f"_cells[{index}] AS `{sql_name}`"
            for index, sql_name in enumerate(sql_names.values())
        ]
        return cls(
            with_pushdown_barrier(df, "_cells", cells).selectExpr(*columns), sql_names
        )

    def __getitem__(self, name: str) -> Column:
        return self.rows[self.sql_names[name]]


def collect_schema(
    columns_df: DataFrame, max_columns: int = MAX_FAMILY_COLUMNS
) -> dict[str, list[Row]]:
    """Collect column metadata rows, grouped by ``table_name`` and sorted by ``column_name`` in code point order."""
    by_table = defaultdict(list)
    for row in sorted(
        collect_columns(columns_df, max_columns),
        key=lambda row: (row.table_name, row.column_name),
    ):
        by_table[row.table_name].append(row)
    return dict(by_table)


def collect_columns(columns_df: DataFrame, max_columns: int) -> list[Row]:
    """Collect column metadata to the driver, one row per column.

    Raises:
        ValueError: If there are more than ``max_columns`` columns, which is impractical for fixed-schema formats.
    """
    rows = columns_df.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"the tables have over {max_columns} columns, so some field names are probably data: "
            "write JSON lines instead, turn those maps into rows with dynamic_map_entries, or raise max_columns"
        )
    return rows


def discover_columns(
    records: DataFrame, max_columns: int = MAX_FAMILY_COLUMNS
) -> dict[str, list[str]]:
    """Return each table's distinct column names from its records' ``names`` arrays, in code point order."""
    names_df = records.select(
        "table_name", F.explode("names").alias("column_name")
    ).distinct()
    return {
        table: [row.column_name for row in rows]
        for table, rows in collect_schema(names_df, max_columns).items()
    }


def to_name_value_arrays(records: DataFrame) -> DataFrame:
    """Project each record to its ``table_name`` and the parallel arrays ``names`` and ``texts``."""
    return records.select(
        "table_name",
        F.col("fields.name").alias("names"),
        F.col("fields.text").alias("texts"),
    )


def align_values_to_columns(columns: Column) -> Column:
    """Reorder a record's ``texts`` to match its table's ``columns``, filling missing fields with null.

    The columns are in code point order, so a single sort aligns the values without a lookup per column.
    """
    names = F.concat("names", F.array_except(columns, "names"))
    return F.sort_array(F.arrays_zip(names.alias("names"), "texts"))["texts"]


def sql_names(
    names: Iterable[str], existing: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each name to a sanitized SQL identifier that is unique ignoring case.

    ``existing`` mappings come first and are preserved. Among new names, those that are already valid
    lower-case identifiers take priority on collision.
    """
    identifiers = dict(existing or {})
    used = {identifier.lower() for identifier in identifiers.values()}
    new_names = [name for name in names if name not in identifiers]
    identifiers |= dict.fromkeys(new_names, "")
    for name in sorted(
        new_names, key=lambda name: (name != _sanitize_identifier(name).lower(), name)
    ):
        candidate, suffix = _sanitize_identifier(name), 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{_sanitize_identifier(name)}_{suffix}"
        used.add(candidate.lower())
        identifiers[name] = candidate
    return identifiers


def _sanitize_identifier(name: str) -> str:
    sanitized = "".join(
        c if c.isascii() and c.isalnum() else "_" for c in name[:_MAX_NAME_LENGTH]
    )
    return sanitized if sanitized[:1].isalpha() else f"f_{sanitized}"
