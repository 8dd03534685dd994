from collections import Counter
from datetime import date

from tests.expected import group_by_key
from tests.model import bigint, elements, string


def _current_documents(register):
    return [(mark_id, row["doc"]) for mark_id, row in register.current().items()]


def _distinct_list_values(doc, list_name, field_name):
    return {string(element, field_name) for element in elements(doc, list_name)} - {
        None
    }


def trademark_summary(register):
    for mark_id, doc in _current_documents(register):
        first_assignee = next(iter(elements(doc, "assignee")), None)
        yield (
            mark_id,
            string(doc, "country"),
            string(doc, "mark_name"),
            string(doc, "trademark_source_id", "serial"),
            string(first_assignee, "name"),
            string(first_assignee, "address", "city"),
            len(elements(doc, "assignee")),
            len(elements(doc, "representative")),
            sum(len(elements(entry, "goods")) for entry in elements(doc, "ncl")),
            ",".join(sorted(_distinct_list_values(doc, "ncl", "code"))),
        )


def owner_portfolio(register):
    docs_by_owner = group_by_key(
        (owner_id, doc)
        for _, doc in _current_documents(register)
        for owner_id in _distinct_list_values(doc, "assignee", "ans_id")
    )
    for owner_id, row in register.current("ans_lines").items():
        docs = docs_by_owner[owner_id]
        n_registered = sum(string(doc, "status") == "registered" for doc in docs)
        countries = {string(doc, "country") for doc in docs} - {None}
        classes = {
            code for doc in docs for code in _distinct_list_values(doc, "ncl", "code")
        }
        yield owner_id, string(row["doc"], "name"), len(docs), n_registered, len(
            countries
        ), len(classes)


def _filing_year(doc):
    yyyymmdd = bigint(doc.get("application_date")) or 0
    try:
        return (
            date(yyyymmdd // 10_000, yyyymmdd // 100 % 100, yyyymmdd % 100).year
            if 10**7 <= yyyymmdd < 10**8
            else None
        )
    except ValueError:
        return None


def class_filing_totals(register):
    groups = group_by_key(
        (
            (
                level,
                *[string(doc, "country"), code, _filing_year(doc)][:level],
                *[None] * (3 - level),
            ),
            mark_id,
        )
        for mark_id, doc in _current_documents(register)
        for code in _distinct_list_values(doc, "ncl", "code") or [None]
        for level in range(4)
    )
    return [(*group_key, len(set(mark_ids))) for group_key, mark_ids in groups.items()]


def class_concordance(register):
    ncl_sets_by_uscl = group_by_key(
        (uscl, _distinct_list_values(doc, "ncl", "code"))
        for _, doc in _current_documents(register)
        for uscl in _distinct_list_values(doc, "uscl", "code")
    )
    for uscl, ncl_sets in ncl_sets_by_uscl.items():
        counts = Counter(code for codes in ncl_sets for code in codes)
        for code, count in counts.items():
            is_best = code == min(
                counts, key=lambda candidate: (-counts[candidate], candidate)
            )
            yield uscl, code, count, count / sum(map(bool, ncl_sets)), is_best


def top_representatives_per_country(register):
    representatives_by_country = group_by_key(
        (
            string(doc, "country"),
            (string(entry, "licence"), (mark_id, string(entry, "name"))),
        )
        for mark_id, doc in _current_documents(register)
        for entry in elements(doc, "representative")
        if None not in (string(doc, "country"), string(entry, "licence"))
    )
    for country, representatives in representatives_by_country.items():
        totals = [
            (
                -len({mark_id for mark_id, _ in occurrences}),
                licence,
                min({name for _, name in occurrences} - {None}, default=None),
            )
            for licence, occurrences in group_by_key(representatives).items()
        ]
        for rank, (negated_count, licence, name) in enumerate(sorted(totals)[:5], 1):
            yield country, rank, licence, -negated_count, name
