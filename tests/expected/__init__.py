"""Expected results for the register queries, computed row by row with the brute-force reference model.

Each module mirrors a module in ``flatkin.queries``, with one function of the same name per query.
"""

from collections import defaultdict


def group_by_key(pairs):
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
