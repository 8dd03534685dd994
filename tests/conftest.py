"""Shared test fixtures."""

from tests.fixtures import (
    built_register,
    empty_register,
    register,
    spark,
    without_broadcasts,
)

__all__ = [
    "built_register",
    "empty_register",
    "register",
    "spark",
    "without_broadcasts",
]
