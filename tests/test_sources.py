import csv
import io
import itertools
import zipfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from pedalcast import schemas
from pedalcast.errors import MissingInputError
from pedalcast.plans.ingest import (
    ARCHIVE_PROBLEMS,
    LOADED_TRIPS,
    RAW_TRIPS,
    QUARANTINED_FILES,
    ingest_archives,
    load_csv_folders,
    scan_month,
)
from pedalcast.queries import ingest
from pedalcast.runtime import create_local_df
from pedalcast.schemas import REQUIRED_TRIP_COLUMNS, TRIP_COLUMNS
from pedalcast.sources.archives import (
    describe_archives,
    read_zip_files,
    unpack_archives,
)
from pedalcast.sources.datasets import dataset_path
from tests.builders import (
    make_archive_rows,
    make_csv,
    hour,
    stopping_at,
    make_trip,
    collect_sorted_tuples,
    make_zip,
)
from tests.physical_plans import capture_job_plans

TWO_TRIPS_CSV = make_csv([make_trip(hour(0), 1), make_trip(hour(1), 2)])
ONE_TRIP_CSV = make_csv([make_trip(hour(2), 3)])
DOCKS_CSV = "dock,slots\nQuay,4"
UNCOMPRESSED_ZIP = make_zip(
    {"t.csv": TWO_TRIPS_CSV, "n.txt": "hello"}, zipfile.ZIP_STORED
)
# The corrupt archives are synthetic; "flipped" has one corrupted byte in its last member.
ARCHIVES = {
    "202401-two.zip": make_zip(
        {"notes.txt": "", "b.csv": TWO_TRIPS_CSV, "x/a.csv": ONE_TRIP_CSV}
    ),
    "202402-docks.zip": make_zip(
        {"docks.csv": DOCKS_CSV, "empty.csv": "", "t.csv": ONE_TRIP_CSV}
    ),
    "202402-header.zip": make_zip({"t.csv": make_csv([])}),
    "202403-cut.zip": make_zip({"t.csv": TWO_TRIPS_CSV})[:-9],
    "202403-empty.zip": b"",
    "202403-flipped.zip": UNCOMPRESSED_ZIP.replace(b"hello", b"jello"),
    "202403-upper.zip": make_zip({"T.CSV": TWO_TRIPS_CSV}),
}


def make_archives_df(spark, contents):
    return create_local_df(
        spark, make_archive_rows(contents), schemas.TRIP_ARCHIVES_SCHEMA
    )


def test_manifest_reports_status_of_every_archive(spark):
    assert collect_sorted_tuples(
        describe_archives(make_archives_df(spark, ARCHIVES)).drop("size_bytes")
    ) == [
        ("202401-two.zip", "ok", 2, "b.csv", 2, 1),
        ("202402-docks.zip", "bad_header", 3, "docks.csv", 0, 1),
        ("202402-header.zip", "ok", 1, "t.csv", 0, 0),
        ("202403-cut.zip", "unreadable", None, None, None, None),
        ("202403-empty.zip", "unreadable", None, None, None, None),
        ("202403-flipped.zip", "unreadable", None, None, None, None),
        ("202403-upper.zip", "no_csv", 0, None, 0, 0),
    ]


# Fragments for generating mostly malformed CSV; "\udcff" encodes to an invalid UTF-8 byte.
CSV_FRAGMENTS = [
    "a",
    "é",
    " ",
    '"',
    '"',
    ",",
    "\r",
    "\n",
    "\0",
    "\ufeff",
    "\udcff",
    '"x\r\n,""y"',
]
FIELDS = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=3).map("".join)
LINES = st.lists(FIELDS, min_size=3, max_size=3).map(",".join)


def test_unpack_maps_fields_by_header_and_preserves_values(spark):
    long_name = "é" * 200_000
    text = (
        '\ufeff"start_station_id",extra,ended_at,started_at,start_station_name\r\n'
        ' 007 ,x,"",t0,"a ""b"",\r\nc",surplus\r\n'
        "\r\n"
        "8\r\n"
        f"9,,,,{long_name}"
    )
    columns = (
        "start_station_id",
        "started_at",
        "ended_at",
        "start_station_name",
        "ride_id",
    )
    records_df = unpack_archives(
        make_archives_df(spark, {"202401.zip": make_zip({"t.csv": text})}), columns
    )
    assert collect_sorted_tuples(records_df, "record_no", *columns) == [
        (1, " 007 ", "t0", None, 'a "b",\r\nc', None),
        (2, "8", None, None, None, None),
        (3, "9", None, None, long_name, None),
    ]


def test_scan_month_reports_invalid_archives_and_requires_a_valid_one(spark, store):
    archives_df = make_archives_df(spark, ARCHIVES)
    assert scan_month(store, archives_df, "202402").count() == 0
    assert collect_sorted_tuples(
        store.table(ARCHIVE_PROBLEMS).read(), "archive_name"
    ) == [("202402-docks.zip",)]
    for month in ("202403", "203001"):
        with pytest.raises(MissingInputError, match=month):
            scan_month(store, archives_df, month)


def test_ingestion_scans_archives_once(spark, sample_dir):
    plans = capture_job_plans(lambda: ingest.land_trip_archives(spark, sample_dir))
    assert plans.count("zip_bytes:binary") == 1


def test_ingestion_resumes_after_interruption_without_duplicates(spark, store):
    first_batch = {name: ARCHIVES[name] for name in ["202401-two.zip"]}
    ingest_archives(store, make_archives_df(spark, first_batch))
    with stopping_at(RAW_TRIPS.name):
        ingest_archives(store, make_archives_df(spark, ARCHIVES))
    ingested_df = ingest_archives(store, make_archives_df(spark, ARCHIVES))

    assert collect_sorted_tuples(
        ingested_df, "archive_month", "csv_no", "member_name", "record_no"
    ) == [
        ("202401", 1, "b.csv", 1),
        ("202401", 1, "b.csv", 2),
        ("202401", 2, "x/a.csv", 1),
        ("202402", 3, "t.csv", 1),
    ]
    february_df = store.table(RAW_TRIPS).read(["202402"])
    assert february_df.count() == 1
    assert all("archive_month=202402" in path for path in february_df.inputFiles())
    assert collect_sorted_tuples(
        store.table(ARCHIVE_PROBLEMS).read(), "archive_name", "csv_no", "problem"
    ) == [
        ("202402-docks.zip", 1, "bad_header"),
        ("202402-docks.zip", 2, "bad_header"),
        ("202403-cut.zip", 0, "unreadable"),
        ("202403-empty.zip", 0, "unreadable"),
        ("202403-flipped.zip", 0, "unreadable"),
        ("202403-upper.zip", 0, "no_csv"),
    ]


def test_ingested_sample_matches_stdlib_csv_reader_and_manifest(spark, sample_dir):
    expected = []
    for row in pq.read_table(dataset_path(sample_dir, "trip_archives")).to_pylist():
        name, content = row["archive_name"], io.BytesIO(row["zip_bytes"])
        if not zipfile.is_zipfile(content):
            continue
        archive = zipfile.ZipFile(content)
        for csv_no, member in enumerate(
            (m for m in archive.namelist() if m.endswith(".csv")), 1
        ):
            text = io.StringIO(archive.read(member).decode("utf-8-sig"), newline="")
            expected += [
                (
                    name,
                    csv_no,
                    n,
                    member,
                    name[:6],
                    *(record.get(c) or None for c in TRIP_COLUMNS),
                )
                for n, record in enumerate(csv.DictReader(text), 1)
                if "started_at" in record
            ]
    assert collect_sorted_tuples(
        ingest.land_trip_archives(spark, sample_dir)
    ) == sorted(expected)
    march_first_csv_rows = [
        row for row in expected if row[1] == 1 and row[4] == "202403"
    ]
    assert collect_sorted_tuples(
        ingest.scan_previous_month(spark, sample_dir)
    ) == sorted(march_first_csv_rows)
    manifest_df = ingest.archive_manifest(spark, sample_dir)
    assert manifest_df.selectExpr("sum(first_records + other_records)").first()[
        0
    ] == len(expected)


def test_read_zip_files_filters_by_month(spark, tmp_path):
    for name, content in {**ARCHIVES, "202402-notes.txt": b"x"}.items():
        (tmp_path / name).write_bytes(content)
    actual = dict(read_zip_files(spark, str(tmp_path), "202402").collect())
    assert actual == {
        name: ARCHIVES[name] for name in ("202402-docks.zip", "202402-header.zip")
    }


def write_csv(path, rows, line_terminator="\n", encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)


def test_csv_load_uses_per_file_headers_and_is_idempotent_per_month(
    spark, store, tmp_path
):
    start, end = str(hour(0, 5)), str(hour(0, 15))
    header = ["start_station_id", "a,b", "ended_at", "started_at"]
    reordered_rows = [header, ["2.5", "x", end, start, *"surplus"], [], ["7"]]
    write_csv(tmp_path / "202401" / "a.csv", reordered_rows, "\r\n", "utf-8-sig")
    write_csv(
        tmp_path / "202401" / "docks 1+1.csv", [["dock", "started_at"], ["Quay", start]]
    )
    write_csv(tmp_path / "202402" / "empty.csv", [])
    standard_rows = [[], ["ride_id", *REQUIRED_TRIP_COLUMNS], ["r", start, end, "x"]]
    write_csv(tmp_path / "202402" / "a.csv", standard_rows)

    with stopping_at(LOADED_TRIPS.name):
        load_csv_folders(store, str(tmp_path), ["202401"])
    loaded_df = load_csv_folders(store, str(tmp_path))
    columns = "archive_month", "start_station_id", "ride_id", "started_at", "outcome"
    assert collect_sorted_tuples(loaded_df, *columns, *schemas.FEATURE_KEY) == [
        ("202401", "2.5", None, start, "valid", 2, hour(0)),
        ("202401", "7", None, None, "missing_time", None, None),
        ("202402", "x", "r", start, "bad_station", None, None),
    ]
    assert load_csv_folders(store, str(tmp_path), ["202401"]).count() == 2
    assert store.table(LOADED_TRIPS).read().count() == 1
    quarantined_files = collect_sorted_tuples(store.table(QUARANTINED_FILES).read())
    assert quarantined_files == [("202401", "docks 1+1.csv"), ("202402", "empty.csv")]
    with pytest.raises(MissingInputError, match="202403"):
        load_csv_folders(store, str(tmp_path), ["202402", "202403"])
