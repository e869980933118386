"""Test binary record encoding, round trips, shuffled reads and corruption detection."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    create_documents_df,
    reference_token_ids,
    random_text,
    read_table_rows,
)
from worthcast.errors import InputError, NotPublishedError, SettingsError
from worthcast.llm import queries
from worthcast.llm.records import (
    fetch_records,
    encode_frame,
    read_index,
    read_records,
    unframe,
    write_records,
)

ROWS = [(seed * 7 % 61, random_text(seed, seed)) for seed in range(60)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "a set é"
    write_records(create_documents_df(spark, ROWS), str(path), end_id=1, shards=5)
    return path


def test_records_round_trip_in_doc_id_order(spark, folder):
    records = read_records(spark, str(folder)).collect()
    doc_ids, texts = zip(*ROWS, strict=True)
    expected = Counter(
        (doc_id, (*ids, 1))
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True)
    )
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in records) == expected
    assert [row.doc_id for row in records] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in records] == list(
        accumulate((row.n_tokens for row in records[:-1]), initial=0)
    )


def test_shard_files_can_be_scanned_without_index(spark, folder):
    scanned_entries = []
    for shard, path in enumerate(sorted((folder / "records").iterdir())):
        data, offset = path.read_bytes(), 0
        while offset < len(data):
            frame_size = 16 + struct.unpack_from("<Q", data, offset)[0]
            scanned_entries.append(
                (
                    unframe(data[offset : offset + frame_size])[0],
                    shard,
                    offset,
                    frame_size,
                )
            )
            offset += frame_size
    assert Counter(scanned_entries) == row_multiset(
        read_index(spark, str(folder)), "doc_id", "shard", "offset", "n_bytes"
    )


def test_shuffled_order_is_deterministic_per_seed(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_fetches_single_record_by_index_entry(spark, folder):
    (record,) = fetch_records(
        read_index(spark, str(folder)).filter("doc_id = 9004"), str(folder)
    ).collect()
    assert record.token_ids == [*reference_token_ids(["One"])[0], 1]


def test_encoded_frame_has_expected_layout_and_checksums():
    frame = encode_frame(3, np.array([258, 1], "<u2"))
    length_prefix = bytes([14, 0, 0, 0, 0, 0, 0, 0])
    payload = bytes([3, 0, 0, 0, 0, 0, 0, 0, 1, 2, 2, 1, 1, 0])
    assert (frame[:8], frame[12:-4]) == (length_prefix, payload)
    for data, masked_crc in ((length_prefix, frame[8:12]), (payload, frame[-4:])):
        rotated_crc = (int.from_bytes(masked_crc, "little") - 0xA282EAD8) % 2**32
        assert (rotated_crc << 15 | rotated_crc >> 17) % 2**32 == zlib.crc32(data)


def test_corruption_and_truncation_are_detected_at_every_offset():
    frame = encode_frame(None, np.arange(5, dtype="<u4"))
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(InputError):
                unframe(corrupted)


def test_large_token_ids_use_four_bytes(spark, tmp_path):
    write_records(
        create_documents_df(spark, [(1, "!")]), f"{tmp_path}/set", end_id=70_000
    )
    assert read_records(spark, f"{tmp_path}/set").first().token_ids == [256, 70_000]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_records(create_documents_df(spark, []), f"{tmp_path}/set", end_id=1)
    assert read_records(spark, f"{tmp_path}/set").collect() == []


def test_overwrites_and_unpublished_reads_are_rejected(spark, folder, tmp_path):
    with pytest.raises(SettingsError, match="exists already"):
        write_records(create_documents_df(spark, []), str(folder), end_id=1)
    with pytest.raises(NotPublishedError):
        read_index(spark, str(tmp_path))


def test_checksums_match_reference_on_sample_corpus(spark, medium_dir):
    doc_ids, texts = zip(*sorted(read_table_rows(medium_dir)), strict=True)
    token_arrays = [
        np.array([*token_ids, 1], "<u4") for token_ids in reference_token_ids(texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_arrays[:-1]), initial=0),
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
        strict=True,
    )
    assert row_multiset(queries.token_records(spark, medium_dir)) == Counter(expected)
