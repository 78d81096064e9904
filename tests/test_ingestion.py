from __future__ import annotations

import csv
import io
from datetime import date

import pytest

from nightrate.errors import SchemaError
from nightrate.functions.parsing import MISSING_MARKERS
from nightrate.plans.ingestion.jobs import ingest_calendar_files, ingest_listing_files
from nightrate.sources.inputs import read_stream, read_table
from nightrate.sources.schemas import LISTINGS
from nightrate.sources.workspace import Workspace
from tests.builders import append_input_file, make_listing, read_input_records
from tests.compare import assert_rows_equal

HEADER = "listing_id,date,available,price"

# Synthetic free-text values that cover CSV parsing edge cases.
CSV_EDGE_CASES = [
    'a, "b"\n\nc',
    "back\\slash\\",
    '\\"',
    '"',
    " padded ",
    "#hash",
    "🌙" * 40_000,
]


def make_csv_export(file_id: int, text: str) -> dict:
    return {"file_id": file_id, "file_name": f"export-{file_id}.csv", "csv_text": text}


def to_csv_text(
    listings: list[dict], line_terminator: str = "\n", columns=tuple(LISTINGS)
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, lineterminator=line_terminator)
    writer.writeheader()
    writer.writerows(listings)
    return buffer.getvalue()


def as_row(record: dict) -> tuple:
    return tuple(record.get(name) for name in LISTINGS)


def test_calendar_ingestion_parses_or_quarantines_records_idempotently(spark, tmp_path):
    # The malformed records are synthetic test data.
    lines = [
        HEADER,
        '1,2016-01-04,t,"$1,250.00"',
        "",
        "1,2016-01-05,N/A,nan",
        "1,2016-01-05,N/A,nan",
        "2,2016-01-04,f,",
        "2,2016-01-04,f",
        "2,2016-01-04,f,,",
        "x2,2016-01-04,t,$1",
        f"{2**63},2016-01-04,t,$1",
        "2,2016-02-30,t,$1",
    ]
    output_dir = str(tmp_path / "out")
    data_dir = append_input_file(
        tmp_path,
        "calendar_files",
        [make_csv_export(1, "\r\n".join(lines)), make_csv_export(2, HEADER)],
    )
    expected = [(1, date(2016, 1, 4), 1, 1250.0), (2, date(2016, 1, 4), 0, None)]
    expected += [(1, date(2016, 1, 5), 0, None)] * 2
    assert_rows_equal(ingest_calendar_files(spark, data_dir, output_dir), expected)
    assert_rows_equal(ingest_calendar_files(spark, data_dir, output_dir), expected)

    append_input_file(
        tmp_path,
        "calendar_files",
        [make_csv_export(3, f"{HEADER}\n3,2016-01-06,t,free\n")],
    )
    expected.append((3, date(2016, 1, 6), 1, None))
    assert_rows_equal(ingest_calendar_files(spark, data_dir, output_dir), expected)

    quarantine_df = (
        Workspace(spark, output_dir).table("quarantine/calendar_files").read()
    )
    expected_counts = [
        ("wrong_field_count", 2),
        ("unreadable_id", 2),
        ("unreadable_date", 1),
    ]
    assert_rows_equal(quarantine_df.groupBy("reason").count(), expected_counts)


def test_header_mismatch_fails_without_committing_data(spark, tmp_path):
    exports = [
        make_csv_export(1, f"{HEADER}\n"),
        make_csv_export(2, f"{HEADER},note\n1,2016-01-04,f,,x\n"),
    ]
    data_dir = append_input_file(tmp_path, "calendar_files", exports)
    output_dir = str(tmp_path / "out")
    with pytest.raises(SchemaError, match="export-2.csv"):
        ingest_calendar_files(spark, data_dir, output_dir)
    assert (
        not Workspace(spark, output_dir).versions("landing/calendar_files").finished()
    )


def test_listings_round_trip_through_csv_exports(spark, tmp_path):
    listings = [
        make_listing(n, notes=text, latitude=1e-05)
        for n, text in enumerate(CSV_EDGE_CASES)
    ]
    outdated = make_listing(0, last_scraped="2015-01-01")
    exports = [
        make_csv_export(
            1,
            to_csv_text([outdated, *listings[:4], make_listing(None)])
            + "\n7,too short\n",
        ),
        make_csv_export(2, to_csv_text(listings[2:], "\r\n")),
    ]
    loaded_df = ingest_listing_files(
        spark, append_input_file(tmp_path, "listing_files", exports)
    )
    assert loaded_df.dtypes == list(LISTINGS.items())
    assert_rows_equal(loaded_df, map(as_row, listings))


def test_listing_ingestion_matches_stdlib_csv_reader(spark, small_data):
    parsers = {"string": str, "bigint": int, "double": float}
    expected = set()
    for file in read_input_records(small_data, "listing_files"):
        for fields in csv.reader(io.StringIO(file["csv_text"], newline="")):
            if len(fields) == len(LISTINGS) and fields[0].isdigit():
                fields_with_parsers = zip(
                    fields, (parsers[data_type] for data_type in LISTINGS.values())
                )
                expected.add(
                    tuple(
                        None if x in MISSING_MARKERS else parse(x)
                        for x, parse in fields_with_parsers
                    )
                )
    assert_rows_equal(ingest_listing_files(spark, small_data), expected)


def test_read_table_accepts_csv_with_extra_and_reordered_columns(spark, tmp_path):
    listings = [
        make_listing(1, zipcode="99\n98122", amenities='{TV,"Cable TV"}'),
        make_listing(2),
    ]
    text = to_csv_text(
        [{**row, "notes": "N/A"} for row in listings],
        columns=["x", *reversed(LISTINGS)],
    )
    (tmp_path / "listings.csv").write_text(text)
    (tmp_path / "calendar.csv").write_text(f'{HEADER}\n1,2016-01-04,t,"$1,000.00"\n')
    assert_rows_equal(
        read_table(spark, str(tmp_path), "listings"), map(as_row, listings)
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "calendar"),
        [(1, "2016-01-04", "t", "$1,000.00")],
    )


def test_csv_is_reparsed_only_when_source_files_change(spark, tmp_path):
    def get_cached_files() -> list[str]:
        return read_table(spark, str(tmp_path), "calendar").inputFiles()

    (tmp_path / "calendar.csv").write_text(f"{HEADER}\n1,2016-01-04,f,\n")
    [initial_file] = get_cached_files()
    assert initial_file.endswith(".parquet") and get_cached_files() == [initial_file]
    (tmp_path / "calendar.csv").write_text(f"{HEADER}\n22,2016-01-04,f,\n")
    assert get_cached_files() != [initial_file]


@pytest.mark.parametrize("reader", [read_table, read_stream])
def test_missing_table_or_column_raises(spark, tiny_data, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="calendar"):
        reader(spark, str(tmp_path), "calendar")
    calendar_df = read_table(spark, tiny_data, "calendar")
    calendar_df.drop("price").write.parquet(str(tmp_path / "calendar.parquet"))
    with pytest.raises(SchemaError, match="price"):
        reader(spark, str(tmp_path), "calendar")
