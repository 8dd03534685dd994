"""Check that every query with an exact result matches its brute-force reference implementation."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

import tests.expected
from tests.support import assert_same_rows

TOPICS = [module.name for module in iter_modules(tests.expected.__path__)]
# These queries join a lookup table or split a key's history, so their query plan changes at scale.
SIZE_DEPENDENT = [
    "dynamic_maps_to_rows",
    "delivery_quality_gate",
    "field_change_log",
    "assignee_history",
    "resolve_archive_roots",
    "related_mark_families",
]


def _iter_reference_pairs():
    for topic in TOPICS:
        queries = import_module(f"flatkin.queries.{topic}")
        expected = import_module(f"tests.expected.{topic}")
        for name, reference in vars(expected).items():
            if getattr(reference, "__module__", None) == expected.__name__ and hasattr(
                queries, name
            ):
                yield name, (getattr(queries, name), reference)


REFERENCE_PAIRS = dict(_iter_reference_pairs())


@pytest.mark.parametrize("name", REFERENCE_PAIRS)
def test_query_matches_reference(spark, register, name):
    query, reference = REFERENCE_PAIRS[name]
    assert_same_rows(query(spark, register.folder), reference(register))


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_reference_without_broadcast_joins(
    spark, built_register, without_broadcasts, name
):
    query, reference = REFERENCE_PAIRS[name]
    assert_same_rows(query(spark, built_register.folder), reference(built_register))


@pytest.mark.parametrize("name", REFERENCE_PAIRS)
def test_reference_result_is_non_empty_on_edge_case_data(built_register, name):
    assert list(REFERENCE_PAIRS[name][1](built_register))
