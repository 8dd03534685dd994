"""Choose the vector size for feature hashing of words or paths."""

MAX_DIMENSIONS = 1 << 20

_DIMENSIONS_PER_ITEM = 32


def choose_num_dimensions(n_items: int, max_dimensions: int) -> int:
    """Return a power of two that keeps collisions rare. The ``max_dimensions`` cap adds collisions but drops no items."""
    return min(1 << (_DIMENSIONS_PER_ITEM * n_items).bit_length(), max_dimensions)
