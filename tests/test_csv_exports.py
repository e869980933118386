"""Test parsing and ingestion of CSV exports. The malformed lines are synthetic test data."""

import csv
import gzip
import math
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    parse_datetime,
    to_indexed_pandas,
    stopped_before_commit,
    write_part,
)
from worthcast.execution import create_local_df
from worthcast.incremental.landing import read_export_quarantine
from worthcast.plans.common import open_store
from worthcast.plans.ingestion import csv_export_rejects, ingest_csv_exports
from worthcast.sources.csv_exports import export_lines, parse_exports, discover_exports
from worthcast.sources.schema import LINE_COLUMNS

_VALID_ROW = dict(
    zip(
        LINE_COLUMNS,
        ["100", "A", "Mug", "1", "2023-03-14 09:20:00", "2.5", "7", "Ixandria"],
        strict=True,
    )
)


def _make_csv_line(**overrides: str) -> str:
    return ",".join({**_VALID_ROW, **overrides}.values())


def _parse_csv_lines(spark, lines, date_format: str | None = None) -> list:
    rows = [(f"{index:03}", line) for index, line in enumerate(lines)]
    return sorted(
        parse_exports(
            create_local_df(spark, rows, "file_name string, raw_text string"),
            date_format,
        ).collect()
    )


def test_valid_fields_are_parsed(spark):
    cases = [
        ("description", '"Tray, 8"" \\"', 'Tray, 8" \\'),
        ("description", " padded ", " padded "),
        ("description", '""', None),
        ("country", "", None),
        ("quantity", " -3 ", -3),
        ("quantity", '"+1.50e2"', 150),
        ("quantity", "-2147483648.000", -(2**31)),
        ("quantity", "0e99", 0),
        ("quantity", "NaN", None),
        ("unit_price", ".5", 0.5),
        ("unit_price", "5.", 5.0),
        ("customer_id", "9007199254740993.0", 2**53 + 1),
        ("invoice_date", " 2024-03-10 02:30:00 ", parse_datetime("2024-03-10 02:30")),
    ]
    records = _parse_csv_lines(
        spark, [_make_csv_line(**{name: field}) for name, field, _ in cases]
    )
    assert {record["outcome"] for record in records} == {"accepted"}
    assert [record[case[0]] for case, record in zip(cases, records, strict=True)] == [
        case[2] for case in cases
    ]


def test_invalid_fields_are_rejected(spark):
    dates = [
        "2023-02-29 10:00:00",
        "2023-03-14",
        "14.03.2023 09:20",
        "2023-03-14 24:00:00",
        "2023-03-14 09:20:00Z",
    ]
    cases = [
        *[
            ("quantity", field)
            for field in (
                "two",
                " ",
                "0.5",
                "2147483648",
                "1.00000000000000000001",
                "1e",
                "١",
            )
        ],
        *[("invoice_date", field) for field in (*dates, "NaN")],
        *[
            ("unit_price", field)
            for field in ('"2,50"', "Infinity", "1e999", "1d", "0x10", "nan", ".")
        ],
        *[("customer_id", field) for field in ("7.5", "9223372036854775808", "1e400")],
    ]
    records = _parse_csv_lines(
        spark, [_make_csv_line(**{name: field}) for name, field in cases]
    )
    assert [record["reason"] for record in records] == [name for name, _ in cases]


def test_custom_date_format_is_accepted_alongside_default(spark):
    dates = ["10/3/2024 2:30", "2023-03-14 09:20:00", "30/2/2024 8:00"]
    records = _parse_csv_lines(
        spark,
        [_make_csv_line(invoice_date=text) for text in dates],
        date_format="d/M/yyyy H:mm",
    )
    expected = [
        parse_datetime("2024-03-10 02:30"),
        parse_datetime("2023-03-14 09:20"),
        "rejected",
    ]
    assert [
        record["invoice_date"] or record["outcome"] for record in records
    ] == expected


def test_every_line_is_accepted_rejected_or_skipped(spark):
    cases = {
        "": ("skipped", None),
        "InvoiceNo,StockCode": ("skipped", None),
        ",,,,,,,": ("accepted", None),
        " ": ("rejected", "malformed"),
        _make_csv_line() + ",": ("rejected", "malformed"),
        _make_csv_line(country='"Ixandria'): ("rejected", "malformed"),
        _make_csv_line(quantity="x", description='"a""'): ("rejected", "malformed"),
        _make_csv_line(unit_price="x", invoice_date="y"): ("rejected", "invoice_date"),
        _make_csv_line(description='"' + 'long, "" ' * 20_000 + '"'): (
            "accepted",
            None,
        ),
    }
    assert [
        (record["outcome"], record["reason"])
        for record in _parse_csv_lines(spark, cases)
    ] == list(cases.values())


def _parse_number(field: str, bits: int | None = None):
    value = Decimal(field)
    if value.is_nan():
        return None
    if not math.isfinite(value) or (
        bits and (value != int(value) or not -(2**bits) <= value < 2**bits)
    ):
        raise ValueError(field)
    return int(value) if bits else float(value)


_FIELD_PARSERS = {
    "quantity": lambda field: _parse_number(field, 31),
    "invoice_date": lambda field: datetime.strptime(field.strip(), "%Y-%m-%d %H:%M:%S"),
    "unit_price": _parse_number,
    "customer_id": lambda field: _parse_number(field, 63),
}


def _reference_parse_line(line: str) -> list | str:
    """Parse a CSV line with the standard library and return its values or the rejection reason."""
    reason, values = "malformed", []
    try:
        for reason, field in list(
            zip(LINE_COLUMNS, next(csv.reader([line], strict=True)), strict=True)
        ):
            values.append(_FIELD_PARSERS.get(reason, str)(field) if field else None)
    except (csv.Error, ValueError, ArithmeticError):
        return reason
    return values


def test_sample_exports_match_reference_parser(spark, medium_dir):
    raw_rows = (
        discover_exports(spark, medium_dir).select("file_name", "raw_text").collect()
    )
    data_rows = [row for row in raw_rows if row[1] and row[1][:9] != "InvoiceNo"]
    parsed_rows = [
        (name, text, _reference_parse_line(text)) for name, text in data_rows
    ]
    accepted_rows = [
        (name, *parsed) for name, _, parsed in parsed_rows if isinstance(parsed, list)
    ]
    assert_same_rows(ingest_csv_exports(spark, medium_dir), accepted_rows)
    assert_same_rows(
        csv_export_rejects(spark, medium_dir),
        [row for row in parsed_rows if isinstance(row[2], str)],
    )


def test_exports_are_ingested_exactly_once_across_failures_and_reruns(
    spark, settings, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "march.csv").write_text(
        "\r\n".join(["InvoiceNo", _make_csv_line(customer_id="1"), "", "oops"]),
        "utf-8-sig",
    )
    (export_dir / "readme.txt").write_text("not an export")
    with stopped_before_commit():
        ingest_csv_exports(spark, str(export_dir), settings)
    ingest_csv_exports(spark, str(export_dir), settings)
    (export_dir / "april.csv.gz").write_bytes(
        gzip.compress(_make_csv_line(customer_id="2").encode())
    )

    assert list(
        to_indexed_pandas(ingest_csv_exports(spark, str(export_dir), settings)).index
    ) == [1, 2]
    quarantine_df = read_export_quarantine(
        open_store(spark, settings, "landed_exports")
    )
    assert_same_rows(
        quarantine_df.drop("file_name"),
        [("oops", "malformed"), ("not an export", "malformed")],
    )


def test_files_are_ingested_or_quarantined_and_modified_files_replace_old_rows(
    spark, settings, tmp_path
):
    def make_export(*customer_ids: int) -> bytes:
        return "".join(
            f"{_make_csv_line(customer_id=str(customer_id))}\n"
            for customer_id in customer_ids
        ).encode()

    def write_and_ingest(
        file_contents: dict[str, bytes],
    ) -> tuple[list[int], list[str]]:
        for name, content in file_contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
        ingested_ids = to_indexed_pandas(
            ingest_csv_exports(spark, str(tmp_path), settings)
        ).index
        quarantine_df = read_export_quarantine(
            open_store(spark, settings, "landed_exports")
        )
        unreadable_df = quarantine_df.where("reason = 'unreadable_file'")
        return list(ingested_ids), sorted(
            row["file_name"].rpartition("/")[2] for row in unreadable_df.collect()
        )

    readable_files = {
        name: make_export(n)
        for n, name in enumerate(["a.csv", "b.Csv", "c.txt", "march/d.csv", "_e.csv"])
    }
    unreadable_files = {
        "empty.csv": b"",
        "ledger.xlsx": b"PK\x03\x04\x14\x00",
        "cut.gz": gzip.compress(make_export(5))[:-6],
    }
    assert write_and_ingest(readable_files | unreadable_files) == (
        [0, 1, 2, 3, 4, 5],
        ["cut.gz", "empty.csv", "ledger.xlsx"],
    )
    modified_files = {
        "a.csv": make_export(0, 6),
        "b.Csv": make_export(77),
        "empty.csv": make_export(8),
        "cut.gz": gzip.compress(make_export(5)),
    }
    assert (
        write_and_ingest(modified_files)
        == write_and_ingest({})
        == ([0, 2, 3, 4, 5, 6, 8, 77], ["ledger.xlsx"])
    )


def test_late_arriving_lines_of_existing_export_are_ingested(spark, settings, tmp_path):
    for line_no in (2, 1):
        rows = [("a.csv", line_no, _make_csv_line())]
        write_part(
            tmp_path,
            "export_lines",
            rows,
            "file_name string, line_no int, raw_text string",
            line_no,
        )
        ingested_df = ingest_csv_exports(spark, str(tmp_path), settings)
    assert ingested_df.count() == 2


@pytest.mark.parametrize("piece_bytes", [1, 3, 7])
def test_chunked_read_returns_each_line_exactly_once(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr("worthcast.sources.csv_exports.PIECE_BYTES", piece_bytes)
    content = "é1\r\n\r\n\na longer line\rb\n\nlast".encode("utf-8-sig")
    (tmp_path / "plain").write_bytes(content)
    (tmp_path / "packed").write_bytes(gzip.compress(content))
    lines = (
        export_lines(discover_exports(spark, str(tmp_path)))
        .orderBy("file_name", "position")
        .collect()
    )
    assert [row["raw_text"] for row in lines] == [
        "é1",
        "",
        "",
        "a longer line",
        "b",
        "",
        "last",
    ] * 2
