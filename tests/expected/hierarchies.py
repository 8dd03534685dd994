from collections import Counter

from tests import model
from tests.expected.quality import list_archive_nodes


def get_ancestor_chain(node, parents):
    """Return the path from ``node`` to its highest existing ancestor, or ``None`` if there is a cycle."""
    chain = [node]
    while parents[chain[-1]] in parents:
        if parents[chain[-1]] in chain:
            return None
        chain.append(parents[chain[-1]])
    return chain


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted([components[a], components[b]], key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def resolve_archive_roots(register):
    nodes = {
        row_id: (table, parent_id)
        for table, row_id, parent_id in reversed(list(list_archive_nodes(register)))
    }
    parents = {row_id: parent_id for row_id, (_, parent_id) in nodes.items()}
    marks = register.current()
    for row_id, (table, _) in nodes.items():
        chain = get_ancestor_chain(row_id, parents)
        if chain is None:
            yield row_id, table, None, None, "cycle"
        else:
            root_id = parents[chain[-1]]
            yield row_id, table, root_id, len(chain), (
                "rooted" if root_id in marks else "orphan"
            )


def owner_group_roots(register):
    parents = {
        owner_id: model.string(row["doc"], "parent_id")
        for owner_id, row in register.current("ans_lines").items()
    }
    chains = {owner_id: get_ancestor_chain(owner_id, parents) for owner_id in parents}
    group_sizes = Counter(chain[-1] for chain in chains.values() if chain)
    for owner_id, chain in chains.items():
        if chain is None:
            yield owner_id, None, None, "cycle", None
        else:
            root_id = chain[-1]
            yield owner_id, root_id, len(chain) - 1, (
                "top" if parents[root_id] is None else "dangling"
            ), group_sizes[root_id]


def related_mark_families(register):
    docs = {mark_id: row["doc"] for mark_id, row in register.current().items()}
    edges = [
        (mark_id, model.string(entry, "ref_id"))
        for mark_id in docs
        for entry in model.elements(docs[mark_id], "related")
    ]
    components = find_connected_components(
        docs, [edge for edge in edges if edge[1] in docs]
    )
    for family in {id(family): family for family in components.values()}.values():
        family_stats = (
            min(family),
            len(family),
            len(
                {model.string(docs[mark_id], "country") for mark_id in family} - {None}
            ),
        )
        yield from ((mark_id, *family_stats) for mark_id in family)
