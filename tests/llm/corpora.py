"""Small test corpora. All texts, both clean samples and edge cases, are synthetic."""

import random

import pyarrow as pa

from flatkin.llm.tokenizing import tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Extra columns whose names collide with the operators' intermediate or output columns.
CLASHING_NAMES = [
    *(
        "row",
        "row_id",
        "row_tag",
        "size",
        "count",
        "kept",
        "n_words",
        "copies",
        "node",
        "stratum",
        "dropped",
    ),
    *(
        "language",
        "measures",
        "document",
        "n_dropped_lines",
        "n_tokens",
        "_salt",
        "col",
        "with.dot",
    ),
]

_COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "a", "that"]
_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "vé",
    "dor",
    "pha",
    "ul",
    "zen",
    "ib",
    "wo",
]


def get_tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


def generate_words(seed, n_words):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", "", "", ",", "."]
        )

    return [generate_word() for _ in range(n_words)]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(seed, words, n_edits):
    """Apply random word substitutions, insertions and deletions, and return the resulting text."""
    rng, words = random.Random(seed), list(words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_documents():
    """Return (doc_id, text, lang, source) rows with nulls, duplicates, ties, unusual whitespace and a very long text."""
    duplicate_text = generate_text("twice", 90)
    null_id_text = generate_text("unnamed", 70)
    return [
        (42, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n\r\x0b\x0c ", None, None),
        (4, "One", "en", "B"),
        (5, "one", "", ""),
        (6, duplicate_text, "en", "a"),
        (6, duplicate_text, "en", "a"),
        (7, generate_text("first", 120), "en", "b"),
        (7, generate_text("second", 120), "en", "b"),
        (None, null_id_text, "en", None),
        (None, None, None, None),
        (8, null_id_text.replace(" ", "\t \n"), "xx", "é"),
        (
            -9,
            "no break wide\x1c\x00\x85 É ß İ 漢字 \U0001f600 # a|b\n\n\n# a|b\n# a|b",
            "en",
            "\U0001f600",
        ),
        (10, "spam " * 200, "en", "￿"),
        (11, "x" * 5000, "en", "a"),
        (2**62, generate_text("long", 30_000), "en", "c"),
        *[(20 + i, generate_text(i, 150), "en", "abc"[i % 3]) for i in range(9)],
    ]


def make_document_rows(texts, source="web"):
    return [(doc_id, text, "en", source) for doc_id, text in enumerate(texts)]


def create_documents_df(spark, rows, clashing=True):
    table = pa.table(
        list(zip(*rows)) or [[]] * len(DOCUMENT_SCHEMA), schema=DOCUMENT_SCHEMA
    )
    for name in CLASHING_NAMES if clashing else []:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def with_clashing_values(rows):
    return [(*row, *CLASHING_NAMES) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
