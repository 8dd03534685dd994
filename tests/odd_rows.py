"""A small register dataset of edge cases. All names, ids and malformed lines are synthetic test data."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import CHANGE_SCHEMA, LINE_SCHEMA

PREFIX = '{"src":"test","rows":[{"record":'
SUFFIX = "}]}"

NAMES = [
    *[
        "s",
        "n",
        "m",
        "l",
        "ns",
        "null",
        "elem",
        "elem_row",
        "ncl_row",
        "string_field",
        "number_field",
    ],
    *[
        "trademark_id",
        "ans_id",
        "dossier_id",
        "uuid",
        "rowid",
        "row_id",
        "line_id",
        "name",
        "Name",
        "NAME",
        "code",
    ],
    *[
        "",
        " ",
        "a",
        "a b",
        "a!",
        "a_b",
        "b",
        "a.b",
        "a/b",
        "~",
        "~#0",
        "~1",
        "0",
        "*",
        "`",
        '"',
        "\\",
        "\t",
        "%41",
    ],
    *["größe", "GRÖSSE", "～", "\U0001f600"],
]
TEXTS = [
    *[
        "",
        " ",
        " padded ",
        "null",
        "true",
        "12",
        "007",
        "2.50",
        'say "hi"',
        "a,b",
        "back\\slash",
        "\\u0041",
        "$1",
    ],
    *[
        "line\nbreak",
        "crlf\r\n",
        "\r",
        "\t",
        "\x00\x01\x02\x1f\x7f",
        " ",
        "\x85",
        "商标",
        "\U0001f600",
        "～",
    ],
    *[
        '{"s":"x"}',
        '"}',
        "]}",
        "}}",
        "{}",
        "[",
        '","uuid":"',
        "ΟΔΟΣ",
        "İ",
        "0123456789abcdef0123456789abcdef",
    ],
]
NUMBERS = [
    *[
        "0",
        "-0",
        "-0.0",
        "0.50",
        "-0.5",
        "7",
        "100",
        "300.00",
        "-12.340",
        "0.00000001",
        "1.005",
    ],
    *["20240229", "20230229"],
    *[
        "1e3",
        "1E+2",
        "2.5e-3",
        "2e23",
        "0e5",
        "120e-1",
        "1.2345678901234567890123e10",
        "1." + "0" * 45,
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1234567890123456789012",
        "9" * 38,
    ],
]
BAD_VALUES = [
    *[
        '"untagged"',
        "5",
        "null",
        "true",
        '[{"s":"x"}]',
        "{}",
        '{"x":1}',
        '{"S":"x"}',
        '{"s":"x","n":1}',
        '{"s":5}',
    ],
    *['{"s":null}', '{"s":{"s":"x"}}'],
    *[
        '{"n":"1,5"}',
        '{"n":""}',
        '{"n":"NaN"}',
        '{"n":"01"}',
        '{"n":"1."}',
        '{"n":" 1"}',
    ],
    *[
        '{"n":"1\\n"}',
        '{"n":true}',
        '{"n":[1]}',
        '{"bool":"true"}',
        '{"null":false}',
        '{"null":"true"}',
        '{"m":[]}',
    ],
    *[
        '{"m":"{}"}',
        '{"l":{}}',
        '{"m":{},"x":1}',
        '{"l":[],"m":{}}',
        '{"ss":["a",1]}',
        '{"ss":"a"}',
        '{"ns":[1,"x"]}',
    ],
    *[
        '{"ns":[{"n":1}]}',
        '{"ns":[1,{"n":1}]}',
        '{"ns":[1,null]}',
        '{"ss":[{"s":"a"}]}',
    ],
]
INVALID_LINES = [
    None,
    "",
    " \t ",
    " ",
    "END OF EXPORT",
    "[]",
    "42",
    "{}",
    "x" * 35,
    "x" * 36,
]

SCHEMAS = {
    **dict.fromkeys(
        ["trademark_lines", "ans_lines", "fee_lines", "dossier_lines"], LINE_SCHEMA
    ),
    "trademark_changes": CHANGE_SCHEMA,
    "archive_records": pa.schema(
        {"record_id": pa.int64(), "child_table": pa.string(), "raw_json": pa.string()}
    ),
    "class_codes": pa.schema(dict.fromkeys(["scheme", "code", "title"], pa.string())),
    "field_rules": pa.schema(
        {
            "field_path": pa.string(),
            "field_kind": pa.string(),
            "is_required": pa.bool_(),
        }
    ),
    "events": pa.schema({"event_id": pa.int64(), "props": pa.string()}),
    "job_requests": pa.schema(
        {"request_id": pa.int64()}
        | dict.fromkeys(
            ["source_table", "root_table", "id_field", "out_folder"], pa.string()
        )
        | dict.fromkeys(["partition_count", "out_format"], pa.string())
    ),
}


class RandomJsonWriter:
    """Generates plain or tagged JSON with varied formatting, occasionally substituting a random value."""

    def __init__(self, seed, tagged):
        self.random = random.Random(seed)
        self.tagged = tagged

    def wrap(self, tag, payload):
        return f'{{"{tag}":{payload}}}' if self.tagged else payload

    def quote(self, text):
        return json.dumps(text, ensure_ascii=self.random.random() < 0.3)

    def number(self, digits):
        return f'"{digits}"' if self.tagged and self.random.random() < 0.5 else digits

    def members(self, pairs):
        comma, colon = self.random.choice([(",", ":"), (",", ":"), (" , ", " :\t")])
        return (
            "{"
            + comma.join(self.quote(name) + colon + value for name, value in pairs)
            + "}"
        )

    def anything(self, depth=3):
        choice = self.random.choice
        indices = range(self.random.randrange(4))
        match choice(
            [
                "s",
                "s",
                "n",
                "n",
                "bool",
                "null",
                "odd",
                *(["m", "m", "l", "l"] if depth else []),
            ]
        ):
            case "s":
                return self.wrap(choice("ssb"), self.quote(choice(TEXTS)))
            case "n":
                return self.wrap("n", self.number(choice(NUMBERS)))
            case "bool":
                return self.wrap("bool", choice(["true", "false"]))
            case "m":
                return self.wrap(
                    "m",
                    self.members(
                        [(choice(NAMES), self.anything(depth - 1)) for _ in indices]
                    ),
                )
            case "l":
                return self.wrap(
                    "l", "[" + ",".join(self.anything(depth - 1) for _ in indices) + "]"
                )
            case "odd" if self.tagged:
                string_set = self.wrap(
                    "ss",
                    "[" + ",".join(self.quote(choice(TEXTS)) for _ in indices) + "]",
                )
                number_set = self.wrap(
                    "ns",
                    "[" + ",".join(self.number(choice(NUMBERS)) for _ in indices) + "]",
                )
                return choice([string_set, number_set, choice(BAD_VALUES)])
        return '{"null":true}' if self.tagged else "null"

    def value(self, value):
        if self.random.random() < 0.08:
            return self.anything()
        if isinstance(value, dict):
            return self.wrap("m", self.fields(value))
        if isinstance(value, list):
            return self.wrap("l", "[" + ",".join(map(self.value, value)) + "]")
        if isinstance(value, str):
            return self.wrap("s", self.quote(value))
        return self.wrap("n", self.number(self.random.choice(NUMBERS)))

    def fields(self, fields):
        pairs = [
            (name, self.value(value))
            for name, value in fields.items()
            if self.random.random() < 0.93
        ]
        pairs += [
            (self.random.choice(NAMES), self.anything())
            for _ in range(self.random.choice([0, 0, 0, 1, 3]))
        ]
        self.random.shuffle(pairs)
        return self.members(pairs)

    def line(self, fields, prefix="", suffix=""):
        body = self.fields(fields)
        if self.random.random() < 0.85:
            return prefix + body + suffix
        truncated = prefix + body[: self.random.randrange(len(body))]
        malformed = [
            prefix + text + suffix
            for text in (body + body, body + " x", body[:-1] + ",}", body + "]}")
        ]
        return self.random.choice(
            [
                truncated,
                truncated,
                truncated,
                body,
                self.random.choice(INVALID_LINES),
                self.random.choice(malformed),
            ]
        )


def _generate_trademark(rng, index):
    def random_list(factory):
        return [factory() for _ in range(rng.randrange(4))]

    def random_code():
        return {"code": rng.choice(["01", "02", "09", "9"])}

    address = {
        "city": rng.choice(["Aton", "Beton"]),
        "country": "XA",
        "postcode": "00123",
        "street": ["1 Way"],
    }
    return {
        "trademark_id": f"tm-{index}",
        "country": rng.choice(["XA", "XB"]),
        "mark_name": rng.choice(TEXTS),
        "status": rng.choice(["registered", "filed"]),
        **dict.fromkeys(["application_date", "fee", "image_no"], 0),
        "trademark_source_id": {
            "registry": "r",
            "serial": "007",
            "batch": 0,
            "gazette": {"page": 0},
        },
        "assignee": random_list(
            lambda: {
                "ans_id": str(rng.randrange(45)),
                "name": rng.choice(TEXTS),
                "address": address,
            }
        ),
        "representative": random_list(
            lambda: {
                "licence": f"L{rng.randrange(8)}",
                "name": rng.choice(["Ab", "ab"]),
            }
        ),
        "related": random_list(lambda: {"ref_id": f"tm-{rng.randrange(150)}"}),
        "ncl": random_list(
            lambda: random_code() | {"goods": random_list(lambda: rng.choice(TEXTS))}
        ),
        "uscl": random_list(random_code),
        "keywords": random_list(lambda: rng.choice(["word", 0])),
        "outline": random_list(lambda: random_list(lambda: 0)),
    }


def _generate_owner(rng, index):
    return {
        "ans_id": str(index),
        "name": f"Owner {index} Ltd",
        "country": "XA",
        "parent_id": str(
            rng.choice([index - 1, index - 1, index - 1, rng.randrange(45)])
        ),
        "aliases": ["alias", 0],
        "address": {"uuid": f"a{index}", "city": "Aton", "geo": {"lat": 0}},
        "ncl": [
            {"uuid": f"c{index}", "years": [0, 0]},
            {},
            {"string_field": "x"},
            {"elem": [0]},
        ],
        "filings": [[0, 0], [], [[0], [0, [0]]]],
    }


def _generate_dossier(rng, index):
    reply = {"side": "office"}
    for _ in range(rng.choice([0, 1, 2, 40])):
        reply = {"replies": [reply]}
    exhibits = {
        f"ex-{rng.randrange(1000)}": rng.choice([0, {"page": 0}]) for _ in range(6)
    }
    costs = {"costs": {"paid": [0]}, "costs_paid": [0]}
    return {
        "dossier_id": f"d{index}",
        "filings": [reply],
        **costs,
        "exhibits": exhibits,
    }


def _generate_tables(seed):
    rng = random.Random(seed)
    tagged_writer = RandomJsonWriter(seed, True)
    plain_writer = RandomJsonWriter(seed, False)

    def random_timestamp(n_days):
        return datetime(2024, 1, 1) + timedelta(days=rng.randrange(0, n_days, 10))

    def make_line_rows(texts):
        return [
            (line_id, f"week {rng.randrange(6)}/é+%[1].txt", random_timestamp(80), text)
            for line_id, text in enumerate(texts, 1)
        ]

    def make_trademark_line():
        return tagged_writer.line(
            _generate_trademark(
                rng, rng.choice([0, rng.randrange(90), rng.randrange(90)])
            ),
            PREFIX,
            SUFFIX,
        )

    def make_change_row(change_id):
        kind = rng.choice(["INSERT", *["MODIFY"] * 6, "REMOVE", "modify", None])
        changed_at = random_timestamp(120)
        received_at = changed_at + timedelta(minutes=rng.choice([0, 60, 61, 90_000]))
        return (
            change_id,
            kind,
            changed_at if rng.random() < 0.95 else None,
            received_at,
            make_trademark_line(),
        )

    def make_node(index):
        parent_id = rng.choice(
            [f"n{index - 1}"] * 6
            + [f"n{rng.randrange(70)}", f"tm-{rng.randrange(100)}"]
        )
        return {"row_id": f"n{index}", "pid": parent_id}

    def make_archive_row(record_id):
        array = plain_writer.value([make_node(record_id), make_node(rng.randrange(90))])
        return (
            record_id,
            rng.choice(["event", "step"]),
            rng.choice([plain_writer.line(make_node(record_id)), array]),
        )

    trademarks = [make_trademark_line() for _ in range(130)]
    changes = list(map(make_change_row, range(90)))
    archive = list(map(make_archive_row, range(60)))
    fee = {
        "fee_id": "f",
        "trademark_id": "tm-1",
        "amount": 0,
        "rate": 0,
        "payer": {"ans_id": "1"},
        "instalments": [0],
    }
    chained_dossiers = [
        f'{{"dossier_id":"e{index}","follows":"e{index - 1}"}}' for index in range(12)
    ]
    return {
        "trademark_lines": make_line_rows(trademarks + trademarks[:8] + INVALID_LINES),
        "ans_lines": make_line_rows(
            [plain_writer.line(_generate_owner(rng, index % 40)) for index in range(60)]
        ),
        "fee_lines": make_line_rows([tagged_writer.line(fee) for _ in range(80)]),
        "dossier_lines": make_line_rows(
            [plain_writer.line(_generate_dossier(rng, index)) for index in range(50)]
            + chained_dossiers
        ),
        "trademark_changes": changes + changes[:10],
        "archive_records": archive + archive[:5],
        "class_codes": [
            ("ncl", "01", "One"),
            ("ncl", "09", None),
            ("uscl", "02", "Two"),
        ],
        "field_rules": [
            ("/country", "string", True),
            ("/fee", "number", False),
            ("/a~1b", "map", False),
            ("/ncl", "list", True),
            ("/ncl/*/code", "string", True),
            ("/assignee/*/address/postcode", "string", False),
        ],
        "events": [
            (index // 2, plain_writer.line({"k": 0, "event_id": "own", "tags": ["a"]}))
            for index in range(40)
        ],
        "job_requests": [
            (
                1,
                "trademark_lines",
                "mark",
                "trademark_id",
                "../marks/",
                "2147483647",
                None,
            ),
            (2, "fee_lines", "fee", "trademark_id", "/fees", "02", "CsV"),
            (3, "ans_lines", "ans", "no such id", "owners", "1", "csv"),
            (4, "ans_lines", "ans", "ans_id", "owners", "2147483648", "json"),
            (5, "ans_lines", "ans", "ans_id", "owners", "٣", "json"),
            (6, "dossier_lines", "dossier", "dossier_id", "dossiers", "1", "json"),
            (7, "ans_lines", "", "ans_id", "owners", "1", "json"),
            (8, None, None, None, None, None, None),
        ],
    }


def write_table(path, schema, rows):
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_register(output_dir, seed=7):
    for name, rows in _generate_tables(seed).items():
        write_table(f"{output_dir}/{name}.parquet", SCHEMAS[name], rows)
    return output_dir


def write_empty_register(output_dir):
    for name, schema in SCHEMAS.items():
        write_table(f"{output_dir}/{name}.parquet", schema, [])
    return output_dir
