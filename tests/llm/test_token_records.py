"""Tests for framed token records: file format, round trips and simulated corruption."""

import random
import shutil
import struct
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flatkin.llm.framing import CorruptRecord, crc32c, frame_records, unframe_records
from flatkin.llm.token_records import (
    read_manifest,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpora import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_text,
    get_tokenizer_file,
)

EOS_TOKEN_ID = 2
ROWS = make_edge_case_documents() + [
    (100 + i, f"a<|endoftext|> {generate_text(i, 5)}", "en", "a") for i in range(200)
]


def bitwise_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def compute_masked_crc(message):
    checksum = bitwise_crc32c(message)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "out [1] é"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_records(
        create_documents_df(session, ROWS),
        str(path),
        get_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    return path


def test_crc32c_matches_bitwise_reference():
    messages = [
        b"123456789",
        *(
            random.Random(n).randbytes(n)
            for n in [*range(70), 1019, 1020, 1021, 70_000]
        ),
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c(messages)[0] == 0xE3069283 and crc32c([b""]).tolist() == [0]


def test_detects_corruption_at_every_byte_of_frame():
    (frame,) = frame_records([b"payload"])
    assert frame == struct.pack("<Q", 7) + compute_masked_crc(
        struct.pack("<Q", 7)
    ) + b"payload" + compute_masked_crc(b"payload")
    for offset in range(len(frame)):
        with pytest.raises(CorruptRecord):
            unframe_records(
                [frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]]
            )


def test_records_round_trip_in_doc_id_order(spark, folder):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_file())
    records = sorted(
        read_token_records(spark, str(folder)).collect(),
        key=lambda record: record.start,
    )
    expected = [
        (
            row[0],
            *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        )
        for row in ROWS
    ]
    assert Counter((record.doc_id, *record.ids) for record in records) == Counter(
        expected
    )
    assert [record.doc_id for record in records] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [record.start for record in records] == [
        0,
        *accumulate(len(record.ids) for record in records[:-1]),
    ]
    assert read_manifest(spark, str(folder)).count() > 1


def test_shard_can_be_scanned_using_only_length_prefixes(folder):
    for path in folder.glob("*.records"):
        content, offset = path.read_bytes(), 0
        for indexed_offset, length, _ in struct.iter_unpack(
            "<3q", path.with_suffix(".index").read_bytes()
        ):
            assert (indexed_offset, length) == (
                offset,
                16 + struct.unpack_from("<Q", content, offset)[0],
            )
            offset += length
        assert offset == len(content)


def test_shuffled_reads_are_deterministic_permutations(spark, folder):
    first_read, same_seed_read, other_seed_read = (
        read_shuffled(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    sorted_records = sorted(
        read_token_records(spark, str(folder)).collect(),
        key=lambda record: record.start,
    )
    assert first_read == same_seed_read != other_seed_read
    assert (
        first_read
        != sorted_records
        == sorted(first_read, key=lambda record: record.start)
    )


def test_ignores_orphaned_files_but_rejects_truncated_shards(spark, folder, tmp_path):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    (copy_dir / "shard-000000-lost.records").write_bytes(b"half a frame")
    assert read_token_records(spark, str(copy_dir)).count() == len(ROWS)
    shard_path = (
        copy_dir / f"{read_manifest(spark, str(copy_dir)).first().name}.records"
    )
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(copy_dir)).collect()


def test_supports_token_ids_above_uint16_range(spark, tmp_path):
    write_token_records(
        create_documents_df(spark, make_document_rows(["a"])),
        str(tmp_path / "out"),
        get_tokenizer_file(),
        70_000,
    )
    assert read_token_records(
        spark, str(tmp_path / "out"), packed=True
    ).first().ids == struct.pack("<2I", 64, 70_000)


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path / "out"),
        get_tokenizer_file(),
        EOS_TOKEN_ID,
    )
    write_token_records(*args)
    assert read_token_records(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(*args)
