"""Validate documents against consumer-defined rules for value kinds and required fields."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatkin.feed import Feed
from flatkin.functions import trails
from flatkin.functions.control import (
    nested_literal,
    let,
    named_struct,
    with_pushdown_barrier,
)
from flatkin.operators.nodes import containers_of

MAX_RULES = 10_000

_RULES_TYPE = "map<string, array<struct<step: string, field_path: string, field_kind: string, is_required: boolean>>>"


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for the field at ``field_path``, applied to every map at its parent path."""

    field_path: str
    field_kind: str
    is_required: bool


def load_rules(rules: DataFrame, max_rules: int = MAX_RULES) -> list[FieldRule]:
    """Collect rules from a table with :class:`FieldRule` columns. Like a schema, they are embedded in the query plan."""
    rows = rules.select("field_path", "field_kind", "is_required").take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(f"more than {max_rules} rules; check them in several runs")
    return [FieldRule(*row) for row in rows]


def with_rule_violations(
    documents: DataFrame, feed: Feed, rules: Sequence[FieldRule]
) -> DataFrame:
    """Add ``problems``, an array of ``struct<field_path, pointer, problem, found_kind>``.

    The problem is ``missing`` if a required field is absent, null or malformed, and ``wrong_kind`` if a
    field's kind differs from the declared one. Each line is validated within its own row, so valid and
    invalid lines can be separated without a join.
    """
    rules_by_parent = defaultdict(list)
    for rule in rules:
        parent, _, segment = rule.field_path.rpartition("/")
        rules_by_parent[parent].append({"step": segment, **asdict(rule)})
    rule_lookup = nested_literal(rules_by_parent, _RULES_TYPE)
    value_type = feed.value_type

    def build_violation(container: Column, rule: Column, kind: Column) -> Column:
        is_absent = kind == "null"
        return F.when(
            F.when(is_absent, rule["is_required"]).otherwise(
                kind != rule["field_kind"]
            ),
            named_struct(
                field_path=rule["field_path"],
                pointer=F.concat(
                    trails.pointer(container["trail"]), F.lit("/"), rule["step"]
                ),
                problem=F.when(is_absent, "missing").otherwise("wrong_kind"),
                found_kind=F.when(~is_absent, kind),
            ),
        )

    def check_fields(
        container: Column, applicable_rules: Column, fields: Column
    ) -> Column:
        def check_rule(rule: Column) -> Column:
            kind = value_type(fields[trails.unescape_name(rule["step"])]).bound(
                lambda value: value.kind()
            )
            return let(
                kind, lambda actual_kind: build_violation(container, rule, actual_kind)
            )

        return F.when(fields.isNotNull(), F.transform(applicable_rules, check_rule))

    def check_container(container: Column) -> Column:
        def apply_rules(applicable_rules: Column) -> Column:
            fields = F.when(
                applicable_rules.isNotNull(), value_type.fields_in(container["content"])
            )
            return let(
                fields,
                lambda bound_fields: check_fields(
                    container, applicable_rules, bound_fields
                ),
            )

        return let(rule_lookup[trails.path(container["trail"])], apply_rules)

    violations = F.flatten(
        F.array_compact(F.transform(containers_of(value_type), check_container))
    )
    return with_pushdown_barrier(documents, "problems", F.array_compact(violations))
