"""Small input tables that cover edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panewright.ml.tracking import RUN_SCHEMA
from panewright.plans import bike
from panewright.plans.fire.layout import CALL_TABLE_SCHEMA, LAYOUT
from panewright.plans.taxi.features import TRIP_SCHEMA
from panewright.sources.files import FILE_SCHEMA
from tests.pictures import make_grey_jpeg, generate_random_pixels, encode_png

LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"
LONG_NAME = "выгрузка за первый квартал " * 6


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_trip(
    trip_id,
    pickup,
    fare=10.0,
    zip_code=1,
    loaded=None,
    dropoff=...,
    dropoff_zip=2,
    distance=2.0,
) -> tuple:
    """Build a trip row. The dropoff and load timestamps default to the pickup timestamp."""
    dropoff = pickup if dropoff is ... else dropoff
    return (
        trip_id,
        parse_timestamp(pickup),
        parse_timestamp(dropoff),
        distance,
        fare,
        zip_code,
        dropoff_zip,
        parse_timestamp(loaded or pickup),
    )


def taxi_trips() -> list[tuple]:
    boundary_timestamps = [
        "2015-12-31 23:59:59.999999",
        "2016-01-01 00:00",
        "2016-01-15 23:50",
        "2016-01-16 00:00",
        "2016-01-30 23:59:59",
        "2016-01-31 00:00",
        "2016-01-31 23:00",
        "2016-02-01 00:00",
        "2016-02-29 23:45",
        "2016-03-01 00:00",
        "2016-03-13 02:30",
        "2016-03-13 06:59",
        "2016-03-14 03:29",
        "2016-03-14 03:30",
        "2016-03-20 00:00",
    ]
    return [
        *(
            make_trip(100 + i, ts, fare=5.0 + i, distance=1.0 + i)
            for i, ts in enumerate(boundary_timestamps)
        ),
        *[make_trip(1, "2016-01-10 10:05")] * 20,
        make_trip(2, "2016-01-10 10:06", fare=1e30),
        make_trip(2, "2016-01-10 10:06", fare=7.0, loaded="2016-02-10"),
        make_trip(3, "2016-01-10 10:20", fare=math.inf),
        make_trip(3, "2016-03-10 10:20", fare=8.0, loaded="2016-03-21"),
        make_trip(4, "2016-02-05 12:00", fare=math.nan, zip_code=3),
        make_trip(4, "2016-02-05 12:00", fare=4.0, zip_code=3),
        make_trip(5, "2009-01-01 00:00", loaded="2016-01-02"),
        make_trip(5, "2016-01-02 00:00", loaded="2016-02-02"),
        make_trip(5, None, fare=None, zip_code=None, loaded="2016-03-02"),
        make_trip(6, "2041-01-01 00:00", loaded="2016-01-03"),
        make_trip(7, "1969-12-31 23:59:59.5", loaded="2016-01-03"),
        make_trip(8, "2016-02-10 08:00", fare=-3.0, zip_code=4),
        make_trip(9, "2016-02-10 09:10", fare=None, zip_code=4),
        make_trip(10, "2016-02-10 11:00", fare=0.0, zip_code=4, dropoff=None),
        make_trip(11, "2016-01-20 08:10", loaded="2016-01-20 10:30"),
        make_trip(12, "2016-01-20 08:10", loaded="2016-01-20 10:30:00.000001"),
        make_trip(
            13, "2016-01-10 10:10", loaded="2016-03-25", zip_code=1, dropoff_zip=None
        ),
        make_trip(14, "2016-01-12 10:10", zip_code=None, dropoff_zip=2**40),
        make_trip(None, "2016-01-10 10:07"),
        make_trip(None, "2016-01-10 10:07"),
        make_trip(None, "2016-01-10 10:08", loaded="2016-03-02"),
        make_trip(None, None, None, None, "2016-01-10", None, None, None),
    ]


def make_line_rows(file_name: str, lines: list[str], first: int = 1) -> list[tuple]:
    return [
        (file_name, line_no, line) for line_no, line in enumerate(lines, start=first)
    ]


def make_rental_line(**fields: str) -> str:
    defaults = (
        dict.fromkeys(bike.LAYOUT.names, "1")
        | dict.fromkeys(bike.WEATHER, "0.5")
        | {"dteday": "2022-03-13"}
    )
    return ",".join((defaults | fields).values())


def bike_csv_lines() -> list[tuple]:
    header = ",".join(bike.LAYOUT.names)
    initial_lines = [
        header,
        *(
            make_rental_line(hr=str(hour), dteday="2022-01-01", cnt=str(hour * 3))
            for hour in range(24)
        ),
        make_rental_line(),
        make_rental_line(cnt="2147483647"),
        make_rental_line(hr="2", cnt="2147483648", temp="1e-1", atemp=""),
        make_rental_line(hr="+3", temp=" 0.5", hum="79", windspeed="NaN"),
        make_rental_line(hr="24", temp=".5", atemp="0.5d", cnt="-1"),
        make_rental_line(dteday="2022-02-30"),
        make_rental_line(dteday="2022-3-13", area='"7"'),
        make_rental_line(hr="5") + ",surplus",
        "9,1,2022-03-14",
        header,
        "",
        "   ",
        "\t",
    ]
    later_lines = [
        make_rental_line(cnt="5"),
        make_rental_line(dteday="2022-11-01"),
        make_rental_line(dteday="", cnt="4"),
        make_rental_line(dteday="2023-01-01"),
    ]
    return [
        *(
            (*row, parse_timestamp("2022-04-01"))
            for row in make_line_rows(f"_a b+c%20=é {LONG_NAME}.csv", initial_lines)
        ),
        *(
            (*row, parse_timestamp("2022-10-15"))
            for row in make_line_rows("no/header.csv", later_lines, first=2)
        ),
        ("only header.csv", 1, header, parse_timestamp("2022-12-01")),
    ]


def people_csv_lines() -> list[tuple]:
    lines = [
        "Name,Age,Location",
        '"A, ""B""",007,NULL',
        ' c ,"", d ,e',
        ",,",
        'f,"unclosed, to the end',
        "#g",
        "  ",
    ]
    lines += ['h"i,\\N,"j\\"', "Name,Age,Location", "é,é," + "x" * 20_000]
    typed_lines = [
        "Name,Age,Location",
        "TRUE,2147483648,1e5",
        "false,-1,99999999999999999999",
    ]
    short_header_lines = ["Name,Age", "k,1," + "y" * 30_000]
    return (
        make_line_rows("people.csv", lines)
        + make_line_rows("007", typed_lines)
        + make_line_rows(LONG_NAME, short_header_lines)
    )


def call(number: int, **fields) -> dict:
    """Build a fire call record. ``number`` selects its month, which falls either in or after the training period."""
    call_date = f"{(1, 3, 11)[number % 3]}/13/2022"
    defaults = {
        "call_number": number // 2,
        "call_type": ("Aid", "Fire")[number % 2],
        "call_date": call_date,
        "received_dt_tm": f"{call_date} 1:59:00 AM",
        "dispatch_dt_tm": f"{call_date} 02:{number % 60:02}:00 am",
        "station_area": f"{number % 7:02}",
        "final_priority": 2,
        "als_unit": number % 7 < 3,
        "number_of_alarms": 1,
        "unit_type": "PUMPER",
        "row_id": f"row-{number}",
    }
    return dict.fromkeys(LAYOUT.names) | defaults | fields


def make_fire_calls() -> list[dict]:
    timestamps = [
        "2/30/2022 1:00:00 PM",
        "1/5/22 1:00:00 PM",
        "1/5/2022 0:00:00 AM",
        "1/5/2022 13:00:00 PM",
        "",
        None,
    ]
    timestamps += [
        "1/5/2022 12:00:00 AM",
        "1/5/2022 12:00:00 PM ",
        "2022-01-05T10:00:00",
        "10/1/2022 12:00:00 AM",
    ]
    return [
        *map(call, range(60)),
        *(call(60, received_dt_tm=ts, watch_date=ts) for ts in timestamps),
        *(
            call(61, station_area=text)
            for text in (" 7 ", "7.5", "B02", "99999999999", "+8", "", None)
        ),
        *(
            call(63, call_type=text)
            for text in ("", "aid", "Aid ", "～", "\U0001f692", 'a "b", c', None)
        ),
        call(62, call_type="Only Later", station_area=None),
        call(65, unit_type="DRONE"),
        call(66, als_unit=None, call_type="Never Labelled"),
        call(68, call_type="Never Labelled"),
        call(67, final_priority=None, call_number=None, row_id=None),
        call(
            69,
            call_number=-4,
            number_of_alarms=None,
            available_dt_tm="1/13/2022 2:00:00 AM",
        ),
        call(70, dispatch_dt_tm="3/12/2022 11:00:00 PM", call_date="03/13/2022"),
        dict.fromkeys(LAYOUT.names),
    ]


def export_line(fields: dict) -> str:
    texts = ["" if value is None else str(value) for value in fields.values()]
    return ",".join(
        '"' + text.replace('"', '""') + '"' if "," in text else text for text in texts
    )


def fire_csv_lines() -> list[tuple]:
    header = ",".join(name.title() for name in LAYOUT.names)
    update_lines = [
        export_line(call(1, call_type=None, received_dt_tm="6/1/2023 9:00:00 AM")),
        export_line(
            call(2, als_unit="1", call_number="2147483648", zipcode_of_incident=" 5")
        ),
        export_line(call(2, final_priority=3)) + ",",
        '5,"unclosed,' + export_line(call(3)),
        "6,short",
        "",
    ]
    update_rows = make_line_rows(f"é (2)+% {LONG_NAME}.csv", [" ", *update_lines])
    return (
        make_line_rows("a.csv", [header, *map(export_line, make_fire_calls())])
        + update_rows
    )


def run(
    run_id,
    parent_run_id=None,
    accuracy=(),
    params=(),
    experiment=1,
    status="FINISHED",
    start="2023-03-12 02:30",
) -> tuple:
    metrics = (
        None
        if accuracy is None
        else [(None, 1.0), *(("accuracy", a) for a in accuracy), ("Accuracy", 1.0)]
    )
    return (
        run_id,
        experiment,
        parent_run_id,
        None,
        status,
        parse_timestamp(start),
        parse_timestamp("2023-03-12 03:30:00.25"),
        params,
        metrics,
    )


def experiment_runs() -> list[tuple]:
    logged_params = [
        ("max_depth", "5"),
        ("seed", "1"),
        ("max_depth", "03"),
        (None, "x"),
        ("seed", None),
    ]
    return [
        run("chain-0", accuracy=[0.5], params=logged_params),
        *(
            run(f"chain-{n}", f"chain-{n - 1}", [0.9, n // 20 / 4])
            for n in range(1, 41)
        ),
        run("self", "self", [1.0]),
        run("cycle-a", "cycle-b"),
        run("cycle-b", "cycle-a"),
        run("under-cycle", "cycle-a"),
        run("orphan", "deleted", [0.9, math.nan], [("max_depth", "3.0")], start=None),
        run("Orphan", "orphan", None, None, status="FAILED", start=None),
        run("～", None, [0.7], [("max_depth", " 3")], experiment=9, start=None),
        run("\U0001f692", None, [0.7], [("max_depth", None)], experiment=9, start=None),
        run("null-last", None, [0.7, None], experiment=2, status="finished"),
    ]


def stored_files() -> list[tuple]:
    rgb_png = encode_png(generate_random_pixels(5, 7, 3))
    thumbnail = make_grey_jpeg(8, 8)
    content_by_path = {
        "photos/red/plain.jpg": make_grey_jpeg(20, 33),
        "photos/red/grey.jpg": make_grey_jpeg(9, 9, channels=1),
        "photos/red/_hidden.jpg": rgb_png,
        "photos/red/.dot [1]+é %41:.jpg": rgb_png,
        "photos/_under/trailer.jpg": make_grey_jpeg(16, 16) + b"appended by a camera",
        "photos/a=b/alpha.jpg": encode_png(generate_random_pixels(4, 4, 4)),
        "photos/Red/cut in the scan.jpg": make_grey_jpeg(200, 200, comment=thumbnail)[
            :-100
        ],
        "photos/Red/cut in the header.jpg": make_grey_jpeg(8, 8)[:50],
        "photos/Red/empty.jpg": b"",
        "photos/Red/text.jpg": b"not a picture",
        "photos/Red/upper.JPG": make_grey_jpeg(8, 8),
        "photos/Red/deeper/down.jpg": make_grey_jpeg(8, 8),
        "photos/Red/cut.png": encode_png(generate_random_pixels(30, 30, 3))[:900],
        "photos/Red/closed early.jpg": make_grey_jpeg(200, 200)[:-300] + b"\xff\xd9",
        "photos/Red/no end marker.jpg": make_grey_jpeg(24, 16)[:-2],
        "photos/Red/see-through colour.jpg": encode_png(
            generate_random_pixels(2, 3, 3), b"tRNS" + bytes(6)
        ),
        "photos/Red/" + "n" * 300 + ".jpg": make_grey_jpeg(8, 8),
        "photos/Red/" + "n" * 300 + ".txt": b"text",
        "photos/../up.jpg": make_grey_jpeg(8, 8),
        "photos/red": b"a file beside the folder of that name",
        "photos/direct.jpg": make_grey_jpeg(8, 8),
        "photos/"
        + "long" * 55
        + "/"
        + "name" * 55
        + ".PNG": encode_png(generate_random_pixels(3, 2, 1)),
        "store/jpeg.png": make_grey_jpeg(8, 16),
        "store/no ending": encode_png(generate_random_pixels(1, 1, 4)),
        "store/exports/1/_DONE": b"",
        "store/old/notes.tar.GZ": b"text",
        "store/Old/.hidden": b"text",
        "storehouse/x.": b"text",
        "top.png": encode_png(generate_random_pixels(2, 2, 1)),
    }
    return [
        (path, datetime(2000 + i, 3, 12, 2, 30), content)
        for i, (path, content) in enumerate(content_by_path.items())
    ]


def file_uploads() -> list[tuple]:
    uploads = [
        (None, encode_png(generate_random_pixels(40, 3, 4))),
        ("top.png", encode_png(generate_random_pixels(17, 50, 3))),
        ("top.png", None),
        ("", b"text"),
    ]
    return [
        (upload_id, path, parse_timestamp("2024-01-01"), None, content)
        for upload_id, (path, content) in enumerate(uploads)
    ]


def make_sheets() -> list[tuple]:
    ranges = [None, "b2:aB4", "A1:AD", "A2:B", "D1:B", "A3:C2", "A1:Z ", "AAAA1:AAAB"]
    ranges += ["A1:C99999999999999999999", "H1:K"]
    return [
        (sheet_id, None, read_range)
        for sheet_id, read_range in enumerate([*ranges, "A1:Z", "A1:Z"], start=1)
    ]


def sheet_rows() -> list[tuple]:
    grid = [
        [" LOCATION", "Age", "name ", "age", None, ""],
        ["x", " 007 ", "y"],
        [],
        [None, "7.5"],
        ["1", "2", "3", "4", "5"],
        [*"abcd", *[""] * 22, "beyond Z"],
        ["", None],
    ]
    rows = [
        (sheet_id, row_no, cells)
        for sheet_id in (*range(1, 11), 99)
        for row_no, cells in enumerate(grid, start=1)
    ]
    return [*rows, (11, 5, ["É", "é"]), (98, 2, []), (98, 7, ["a"]), (98, 9, [])]


def write(folder: Path, empty: bool = False) -> str:
    """Write all tables as Parquet in reverse row order and return the folder. If ``empty``, write only the schemas."""
    tables = {
        "taxi_trips": (TRIP_SCHEMA, taxi_trips()),
        "bike_csv_lines": (f"{LINE_SCHEMA}, landed_at timestamp_ntz", bike_csv_lines()),
        "people_csv_lines": (LINE_SCHEMA, people_csv_lines()),
        "fire_csv_lines": (LINE_SCHEMA, fire_csv_lines()),
        "fire_calls": (
            CALL_TABLE_SCHEMA,
            [
                (record_id, *fields.values())
                for record_id, fields in enumerate(make_fire_calls())
            ],
        ),
        "experiments": (
            "experiment_id bigint, experiment_name string, created_at timestamp_ntz",
            [
                (1, "/shared/als_unit", None),
                (2, "/shared/ALS_unit", None),
                (3, "/unused", None),
            ],
        ),
        "experiment_runs": (RUN_SCHEMA, experiment_runs()),
        "stored_files": (FILE_SCHEMA, stored_files()),
        "file_uploads": (
            "upload_id bigint, file_path string, uploaded_at timestamp_ntz, overwrite boolean, content binary",
            file_uploads(),
        ),
        "sheets": ("sheet_id bigint, title string, read_range string", make_sheets()),
        "sheet_rows": (
            "sheet_id bigint, row_no bigint, cells array<string>",
            sheet_rows(),
        ),
    }
    for name, (ddl, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", ddl, [] if empty else rows[::-1])
    return str(folder)


def write_parquet(path: Path, ddl: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
