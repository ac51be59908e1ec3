"""Tests for the CSV, file system and spreadsheet sources."""

import hashlib
import logging
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException

from panewright.plans import bike
from panewright.plans.file_store import export_files
from panewright.plans.fire import layout
from panewright.sources.csv import read_csv
from panewright.sources.files import (
    list_data_files,
    list_entries,
    list_files,
    read_files,
)
from panewright.sources.lines import read_lines, unpack_lines
from panewright.sources.sheets import (
    EmptySheetError,
    read_sheet,
    tabulate_rows,
    write_cells,
)
from panewright.sources.tables import read_path, read_table
from tests.odd_tables import LINE_SCHEMA, make_line_rows, make_rental_line
from tests.support import assert_same_rows, create_df, count_read_and_shuffled_rows


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "data.csv"
    path.write_bytes(
        b'Id,"a.b, c",id,Day\r\n1,"x ""y""",true,2022-01-31\r\n\r\n007,,FALSE\r\n2,z,,,surplus\r\n'
    )
    return str(path)


def test_csv_defaults_to_string_columns_named_by_header(spark, csv_file):
    df = read_csv(spark, csv_file)
    assert df.dtypes == [(name, "string") for name in ("Id", "a.b, c", "_c2", "Day")]
    assert_same_rows(
        df,
        [
            ("1", 'x "y"', "true", "2022-01-31"),
            ("007", None, "FALSE", None),
            ("2", "z", None, None),
        ],
    )


def test_csv_with_inferred_types(spark, csv_file):
    df = read_csv(spark, csv_file, infer=True)
    assert_same_rows(
        df,
        [
            (1, 'x "y"', True, date(2022, 1, 31)),
            (7, None, False, None),
            (2, "z", None, None),
        ],
    )


def test_csv_with_explicit_schema_nulls_only_malformed_fields(spark, csv_file):
    df = read_csv(spark, csv_file, "number BIGINT, broken INT, flag BOOLEAN")
    assert_same_rows(df, [(1, None, True), (7, None, False), (2, None, None)])


def test_large_file_is_split_into_parts_with_headers(spark, tmp_path):
    lines_df = create_df(
        spark,
        LINE_SCHEMA,
        make_line_rows("long.csv", ["n", *map(str, range(95))])[::-1],
    )
    unpack_lines(lines_df, str(tmp_path), ["unused"], lines_per_part=10)
    parts = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert len(parts) == 10 and {part[0] for part in parts} == {"n"}
    assert [int(line) for part in parts for line in part[1:]] == list(range(95))


def test_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "long.csv": [str(n) * (n % 5) for n in range(900)],
        "a b+%/long.csv": ["é", "", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        line for name, lines in files.items() for line in make_line_rows(name, lines)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("landed_at"), expected)
    assert_same_rows(
        read_lines(spark, str(tmp_path / "long.csv")).drop("landed_at"), expected[:900]
    )


def test_rentals_keep_declared_types_and_infer_extra_columns(spark, tmp_path, caplog):
    lines = [
        ",".join([*bike.LAYOUT.names, "docks"]),
        make_rental_line() + ",12",
        make_rental_line(cnt="many") + ",3",
    ]
    (tmp_path / "hours.csv").write_text("\n".join(lines))
    with caplog.at_level(logging.WARNING):
        rentals_df = bike.read_rentals(spark, str(tmp_path))
    assert_same_rows(rentals_df.select("cnt", "docks"), [(1, 12), (None, 3)])
    assert "{'cnt': 'string'}" in caplog.text


def test_extra_rental_columns_are_resolved_from_each_file_header(
    spark, database, tmp_path
):
    suffixes_by_file = {
        "plain.csv": ["", *[",unnamed"] * 20],
        "may [1].csv": [',docks,"rain, in.",,CNT', ",12,0.5,unnamed,9"],
        "june.csv": [',"rain, in.",Docks,docks', ",2,7,99", ",3"],
    }
    (folder := tmp_path / "rentals").mkdir()
    for name, (header_suffix, *suffixes) in suffixes_by_file.items():
        lines = [
            ",".join(bike.LAYOUT.names) + header_suffix,
            *(make_rental_line() + suffix for suffix in suffixes),
        ]
        (folder / name).write_text("\n".join(lines))
    stored_df = bike.refresh_hourly(bike.read_rentals(spark, str(folder)), database)
    extra_columns_df = stored_df.drop(*bike.HOURLY_COLUMNS)
    assert extra_columns_df.dtypes == [("Docks", "int"), ("rain, in.", "double")]
    assert_same_rows(
        extra_columns_df, [*[(None, None)] * 20, (12, 0.5), (7, 2.0), (None, 3.0)]
    )
    assert_same_rows(stored_df.select("cnt").distinct(), [(1,)])


def test_rental_fields_are_parsed_by_position(spark, tmp_path):
    (tmp_path / "hours.csv").write_text(
        "header\n901,12,2022-07-04,3,11,7,17,1,5,0,2,0.61,0.62,0.63,0.64,30,40,70\n"
    )
    assert bike.to_hourly(bike.read_rentals(spark, str(tmp_path))).first().asDict() == {
        **{
            "instant": 901,
            "area": 12,
            "dteday": date(2022, 7, 4),
            "season": 3,
            "yr": 11,
            "mnth": 7,
            "hr": 17,
        },
        **{
            "holiday": 1,
            "weekday": 5,
            "workingday": 0,
            "weathersit": 2,
            "temp": 0.61,
            "atemp": 0.62,
            "hum": 0.63,
        },
        **{
            "windspeed": 0.64,
            "casual": 30,
            "registered": 40,
            "cnt": 70,
            "atempx2": 1.24,
        },
    }


def test_fire_call_fields_are_parsed_by_position(spark, tmp_path):
    # This call record is synthetic.
    (tmp_path / "calls.csv").write_text(
        "header\n101,M5,202,Aid,1/2/2023,01/01/2023,1/2/2023 12:00:01 AM,1/2/2023 1:00:02 AM,1/2/2023 2:00:03 am,"
        "01/02/2023 03:00:04 AM,1/2/2023 12:00:05 PM,1/2/2023 1:00:06 PM,1/2/2023 2:00:07 PM,Moved,"
        "1/2/2023 11:00:08 PM,1 Elm St,Town,30303,B04,05,0606,A,E,3,TRUE,Urgent,2,MEDIC,4,7,8,North,"
        '"(1.5, -2.5)",101-M5\n'
    )
    stages = {
        "received": 0,
        "entry": 1,
        "dispatch": 2,
        "response": 3,
        "on_scene": 12,
        "transport": 13,
        "hospital": 14,
    }
    times = {
        f"{stage}_dt_tm": datetime(2023, 1, 2, hour, 0, n)
        for n, (stage, hour) in enumerate(stages.items(), 1)
    }
    assert read_csv(spark, str(tmp_path), layout.LAYOUT).first().asDict() == {
        **{
            "call_number": 101,
            "unit_id": "M5",
            "incident_number": 202,
            "call_type": "Aid",
            **times,
        },
        **{
            "call_date": datetime(2023, 1, 2),
            "watch_date": datetime(2023, 1, 1),
            "call_final_disposition": "Moved",
        },
        **{
            "available_dt_tm": datetime(2023, 1, 2, 23, 0, 8),
            "address": "1 Elm St",
            "city": "Town",
        },
        **{
            "zipcode_of_incident": 30303,
            "battalion": "B04",
            "station_area": "05",
            "box": "0606",
        },
        **{
            "original_priority": "A",
            "priority": "E",
            "final_priority": 3,
            "als_unit": True,
        },
        **{"call_type_group": "Urgent", "number_of_alarms": 2, "unit_type": "MEDIC"},
        **{
            "unit_sequence_in_call_dispatch": 4,
            "fire_prevention_district": "7",
            "supervisor_district": "8",
        },
        **{
            "neighborhood_district": "North",
            "location": "(1.5, -2.5)",
            "row_id": "101-M5",
        },
    }


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    create_df(
        spark, "time timestamp", [(datetime(2016, 3, 13, 2, 30, 0, 7, timezone.utc),)]
    ).write.orc(f"{tmp_path}/t")
    assert read_path(spark, f"{tmp_path}/t", "orc").first().time == datetime(
        2016, 3, 13, 2, 30, 0, 7
    )


def test_export_preserves_file_names_and_reports_rejected_files(
    spark, odd_dir, tmp_path
):
    files_df = read_table(spark, odd_dir, "stored_files")
    root = tmp_path / "a root with 100% odd name"
    (root / "top.png").mkdir(parents=True)
    manifest = export_files(files_df, str(root)).collect()
    on_disk = {
        str(path.relative_to(root)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    expected = [
        (path, "written", len(data), hashlib.sha256(data).hexdigest())
        for path, data in on_disk.items()
    ]
    assert_same_rows([row for row in manifest if row.status == "written"], expected)
    statuses = {row.file_path: row.status for row in manifest}
    assert len(statuses) == files_df.count() and "store/exports/1/_DONE" in on_disk
    assert statuses["photos/../up.jpg"] == "unsafe_path"
    assert (statuses["photos/red"], statuses["top.png"]) == (
        "names_a_folder",
        "unwritable",
    )
    assert_same_rows(read_files(spark, str(root)).drop("modified_at"), on_disk.items())


def test_non_recursive_listing_does_not_scan_subfolders(spark, tmp_path):
    for i in range(50):
        (tmp_path / "deep" / str(i)).mkdir(parents=True)
    (tmp_path / "_top").write_text("abc")
    entries_df = list_entries(spark, str(tmp_path))
    assert_same_rows(
        entries_df.drop("modified_at"), [("_top", False, 3), ("deep", True, None)]
    )
    assert (
        count_read_and_shuffled_rows(
            spark, lambda: list_files(spark, str(tmp_path), recursive=False).collect()
        )[0]
        < 10
    )


def test_listing_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {"top.txt": 3, "_meta/_DONE": 0, "a b/é/.hidden": 1, "a b/é+%.txt": 2}
    for name, size in sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "empty folder").mkdir()
    listing = list_files(spark, str(tmp_path)).collect()
    assert {row.file_path: row.file_size for row in listing} == sizes
    assert_same_rows(
        list_data_files(spark, str(tmp_path)).drop("modified_at"),
        [("top.txt", 3), ("a b/é+%.txt", 2)],
    )
    for row in listing:
        mtime = row.modified_at.replace(tzinfo=timezone.utc).timestamp()
        assert mtime == pytest.approx(
            (tmp_path / row.file_path).stat().st_mtime, abs=0.001
        )


@pytest.fixture
def sheet_rows(spark):
    rows = [
        (1, 3, ["x"]),
        (1, 2, ["a.b", "c"]),
        (1, 4, ["1", "2", "3"]),
        (1, 5, []),
        (1, 6, [None, "y", ""]),
    ]
    return create_df(
        spark,
        "sheet_id bigint, row_no bigint, cells array<string>",
        [*rows, (2, 1, ["only", "header"])],
    )


def test_read_sheet_pads_short_rows_and_separates_long_rows(sheet_rows):
    table = read_sheet(sheet_rows, 1)
    assert table.rows.columns == ["a.b", "c"]
    assert_same_rows(table.rows, [("x", ""), ("", ""), ("", "y")])
    assert [row.row_no for row in table.long_rows.collect()] == [4]


def test_first_row_of_range_is_used_as_header(sheet_rows):
    table = read_sheet(sheet_rows, 1, "B4:C")
    assert table.rows.columns == ["2", "3"]
    assert_same_rows(table.rows, [("", ""), ("y", "")])


def test_sheets_without_data(sheet_rows):
    header_only_df = read_sheet(sheet_rows, 2).rows
    assert header_only_df.columns == ["only", "header"] and header_only_df.isEmpty()
    with pytest.raises(EmptySheetError):
        read_sheet(sheet_rows, 3)
    with pytest.raises(ValueError, match="range"):
        read_sheet(sheet_rows, 1, "D1:B")


def test_long_rows_raise_in_strict_mode(sheet_rows):
    with pytest.raises(ValueError, match="more than"):
        tabulate_rows(sheet_rows.filter("sheet_id = 1"), strict=True)


def test_write_cells_overwrites_values_and_pads_and_adds_rows(spark, sheet_rows):
    schema = "sheet_id bigint, cell string, value string"
    updates = [
        (1, "A4", "new"),
        (1, "c4", None),
        (1, "C3", "far"),
        (1, "C3", "farther"),
        (3, "B7", "first"),
    ]
    updated_df = write_cells(sheet_rows, create_df(spark, schema, updates))
    changed_rows = [
        (1, 4, ["new", "2", ""]),
        (1, 3, ["x", "", "farther"]),
        (3, 7, ["", "first"]),
    ]
    assert_same_rows(
        updated_df,
        [*changed_rows, *sheet_rows.filter("row_no NOT IN (3, 4)").collect()],
    )
    with pytest.raises(PySparkException, match="not a cell address: A0"):
        write_cells(sheet_rows, create_df(spark, schema, [(1, "A0", "x")])).collect()
