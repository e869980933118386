"""Tests for decoding, auditing and ingesting xlsx workbooks. All malformed cells and corrupt files are synthetic."""

import math
import os
import zipfile

import pytest

from tests.ledgers import HEADER, RawCellXml, build_workbook
from tests.support import assert_same_rows, parse_datetime, to_indexed_pandas, make_line
from worthcast.execution import create_local_df
from worthcast.incremental.landing import find_changed_files, read_workbook_quarantine
from worthcast.plans.common import open_store
from worthcast.plans.ingestion import ingest_workbooks, workbook_audit
from worthcast.plans.inputs import read_raw_history
from worthcast.plans.live import stream_workbook_ingest
from worthcast.sources.schema import LINE_COLUMNS
from worthcast.sources.workbooks import (
    WORKBOOK_SCHEMA,
    audit_workbooks,
    decode_workbooks,
    discover_workbooks,
)


def _decode_contents(spark, *contents: bytes):
    files = [
        (workbook_id, "ledger.xlsx", content)
        for workbook_id, content in enumerate(contents)
    ]
    return decode_workbooks(create_local_df(spark, files, WORKBOOK_SCHEMA))


def _read_cells(spark, cells, **options) -> list:
    """Decode each (column, cell) pair in an otherwise valid row and return its parsed value or ``rejected``."""
    rows = [
        {**dict(zip(LINE_COLUMNS, make_line(), strict=True)), name: cell}.values()
        for name, cell in cells
    ]
    records = (
        _decode_contents(spark, build_workbook([HEADER, *rows], **options))
        .where("row_no > 1")
        .orderBy("row_no")
        .collect()
    )
    names = [name for name, _ in cells]
    return [
        row["outcome" if row["reason"] == name else name]
        for name, row in zip(names, records, strict=True)
    ]


def test_decodes_all_cell_types(spark):
    cases = [
        ("invoice_no", 536365, "536365"),
        ("invoice_no", RawCellXml("><v>3.0E7</v>"), "30000000"),
        ("invoice_no", "007.0", "007.0"),
        ("stock_code", 1.5, "1.5"),
        (
            "description",
            RawCellXml('t="inlineStr"><is><r><t>Tea </t></r><r><t>cup</t></r></is>'),
            "Tea cup",
        ),
        (
            "description",
            RawCellXml('t="inlineStr"><is><t>茶</t><rPh><t>ちゃ</t></rPh></is>'),
            "茶",
        ),
        ("description", RawCellXml('t="str"><f>A1</f><v>computed</v>'), "computed"),
        (
            "description",
            "a_x000D__x000a_b _x005F_x000D_ _xD83D__xDE00_ _x12_",
            "a\r\nb _x000D_ 😀 _x12_",
        ),
        ("quantity", " 12 ", 12),
        ("quantity", RawCellXml('t="e"><v>#N/A</v>'), None),
        ("quantity", 0.5, "rejected"),
        ("quantity", 2**31, "rejected"),
        ("quantity", RawCellXml('t="b"><v>1</v>'), "rejected"),
        ("unit_price", RawCellXml("><v>2.5E-3</v>"), 0.0025),
        ("unit_price", "NaN", None),
        ("unit_price", "2,50", "rejected"),
        ("customer_id", 17850.0, 17850),
        ("customer_id", "9007199254740993.0", 2**53 + 1),
        ("invoice_date", "2023-03-14 09:20:00", parse_datetime("2023-03-14 09:20")),
        ("invoice_date", 44999.999999, parse_datetime("2023-03-15")),
        (
            "invoice_date",
            RawCellXml('t="d"><v>2023-03-14T09:20:00.6Z</v>'),
            parse_datetime("2023-03-14 09:20:01"),
        ),
        ("invoice_date", 59, parse_datetime("1900-02-28")),
        ("invoice_date", 60, "rejected"),
        ("invoice_date", 1e99, "rejected"),
        ("invoice_date", "45000", "rejected"),
    ]
    assert _read_cells(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_decodes_1904_date_system(spark):
    assert _read_cells(spark, [("invoice_date", 60.5)], from_1904=True) == [
        parse_datetime("1904-03-01 12:00")
    ]


def test_maps_columns_by_header_and_skips_empty_rows(spark):
    rows = [
        [
            "Till",
            "CustomerID",
            "UnitPrice",
            None,
            "InvoiceDate",
            "Quantity",
            "InvoiceNo",
        ],
        [],
        [3],
        [3, 9, 1.25, "note", None, 2, "C7"],
    ]
    lines_df = (
        _decode_contents(spark, build_workbook(rows))
        .where("row_no IS NOT NULL")
        .select("row_no", *LINE_COLUMNS)
    )
    assert lines_df.collect() == [(4, "C7", None, None, 2, None, 1.25, 9, None)]


def test_audit_reports_file_status_and_detects_duplicates(spark):
    valid = build_workbook(
        [HEADER, make_line(), make_line(), make_line(quantity="two")]
    )
    missing_columns = build_workbook(
        [["invoiceno", "Quantity", "InvoiceDate", "UnitPrice "], [1, 2, 3, 4]]
    )
    corrupt = [
        b"",
        valid[:-40],
        b"InvoiceNo,Quantity",
        build_workbook([HEADER, *[make_line()] * 500], cut_sheet=True),
    ]
    audit_df = audit_workbooks(
        _decode_contents(
            spark,
            valid,
            build_workbook([HEADER]),
            valid,
            missing_columns,
            *corrupt,
            b"",
        )
    )
    assert sorted(audit_df.collect()) == [
        (0, "ok", None, 2, 1, None),
        (1, "ok", None, 0, 0, None),
        (2, "ok", None, 2, 1, 0),
        (3, "missing_columns", "InvoiceNo,UnitPrice,CustomerID", 0, 0, None),
        *[(workbook_id, "unreadable", None, 0, 0, None) for workbook_id in range(4, 8)],
        (8, "unreadable", None, 0, 0, 4),
    ]


def test_corrupt_byte_does_not_fail_job_or_partially_load_file(spark):
    methods = (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA)
    valid = [
        build_workbook([HEADER, make_line(), make_line()], compression=method)
        for method in methods
    ]
    corrupt = [
        data[:i] + bytes([data[i] ^ 255]) + data[i + 1 :]
        for data in valid
        for i in range(0, len(data), 5)
    ]
    audit_pdf = to_indexed_pandas(
        audit_workbooks(_decode_contents(spark, *corrupt)), "workbook_id"
    )
    assert len(audit_pdf) == len(corrupt)
    assert set(zip(audit_pdf["status"], audit_pdf["accepted_rows"], strict=True)) == {
        ("ok", 2),
        ("unreadable", 0),
    }


def test_history_round_trips_through_workbooks(spark, small_dir, settings, tmp_path):
    def to_cell(value):
        return (
            None
            if value == "" or (isinstance(value, float) and math.isnan(value))
            else value
        )

    rows = [
        tuple(map(to_cell, row))
        for row in read_raw_history(spark, small_dir, settings).collect()
    ]
    for part in range(3):
        path = tmp_path / "ledgers" / f"branch {part}" / "ledger.xlsx"
        path.parent.mkdir(parents=True)
        path.write_bytes(build_workbook([HEADER, *rows[part::3]], from_1904=part == 1))
    assert_same_rows(
        ingest_workbooks(spark, str(tmp_path / "ledgers"), settings).select(
            *LINE_COLUMNS
        ),
        rows,
    )


def test_rerun_ingests_only_new_files_and_preserves_quarantine(
    spark, settings, tmp_path
):
    def write_file(name: str, content: bytes, mtime_days: int) -> None:
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, mtime_days * 86_400))

    write_file(
        "first.xlsx",
        build_workbook([HEADER, make_line(1), make_line(2, price="free")]),
        mtime_days=1,
    )
    write_file("broken.xlsx", b"PK", mtime_days=3)
    ingest_workbooks(spark, str(tmp_path), settings)
    write_file("second one.XLSX", build_workbook([HEADER, make_line(3)]), mtime_days=2)

    files_df = discover_workbooks(spark, str(tmp_path), except_in=settings.output_dir)
    assert (
        find_changed_files(
            open_store(spark, settings, "landed_workbooks"), files_df
        ).count()
        == 1
    )
    for _ in range(2):
        assert list(
            to_indexed_pandas(ingest_workbooks(spark, str(tmp_path), settings)).index
        ) == [1, 3]
    corrupt, rejected = (
        read_workbook_quarantine(open_store(spark, settings, "landed_workbooks"))
        .orderBy("row_no")
        .collect()
    )
    assert corrupt["file_name"].endswith("broken.xlsx")
    assert (rejected["row_no"], rejected["reason"], rejected["raw_cells"][5]) == (
        3,
        "unit_price",
        "free",
    )


def _write_mixed_folder(folder) -> str:
    contents = {
        "_north.xlsx": build_workbook([HEADER, make_line(1)]),
        "_sub folder/.south é%20.XlSx": build_workbook([HEADER, make_line(2)]),
        "cut.xlsx": build_workbook([HEADER, make_line(3)])[:-40],
        "empty.xlsx": b"",
        "old.xls": b"\xd0\xcf\x11\xe0",
    }
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (ingest_workbooks, "landed_workbooks"),
        (stream_workbook_ingest, "live_workbooks"),
    ],
)
def test_ingests_or_quarantines_every_file_and_replaces_modified_files(
    spark, settings, tmp_path, job, output
):
    def run_ingestion() -> tuple[int, list[str]]:
        ingested_count = job(spark, folder, settings).count()
        quarantine_rows = read_workbook_quarantine(
            open_store(spark, settings, output)
        ).collect()
        return ingested_count, sorted(
            row["file_name"].rpartition("/")[2] for row in quarantine_rows
        )

    folder = _write_mixed_folder(tmp_path / "drop")
    assert run_ingestion() == (2, ["cut.xlsx", "empty.xlsx", "old.xls"])
    for name in ("cut.xlsx", "_north.xlsx"):
        (tmp_path / "drop" / name).write_bytes(build_workbook([HEADER, make_line(333)]))
    assert run_ingestion() == run_ingestion() == (3, ["empty.xlsx", "old.xls"])


def test_audit_has_one_row_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("worthcast.sources.workbooks.MAX_FILE_BYTES", 9999)
    (tmp_path / "film.mp4").write_bytes(bytes(10_000))
    audit_df = workbook_audit(spark, _write_mixed_folder(tmp_path))
    assert (
        sorted(row["status"] for row in audit_df.collect())
        == ["ok"] * 2 + ["unreadable"] * 4
    )


def test_audit_counts_match_ingested_sample_data(spark, medium_dir):
    audit_df = workbook_audit(spark, medium_dir)
    ingested_counts_df = (
        ingest_workbooks(spark, medium_dir).groupBy("workbook_id").count()
    )
    assert_same_rows(
        ingested_counts_df,
        audit_df.where("accepted_rows > 0").select("workbook_id", "accepted_rows"),
    )
    assert audit_df.count() == discover_workbooks(spark, medium_dir).count()
