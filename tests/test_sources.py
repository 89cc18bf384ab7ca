import csv
import datetime as dt
import io
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import to_multiset, physical_plan, records, to_tuples
from tests.rows import (
    FEB,
    JAN,
    LEGACY_TYPES,
    TABLE_TYPES,
    make_df,
    trip,
    write_parquet,
    write_zone_csv,
)
from tripsieve.errors import InputError
from tripsieve.operators.conform import conform
from tripsieve.schema import CORE_COLUMNS, CORE_TYPES, DROPOFF, PICKUP
from tripsieve.sources.log_files import read_log_lines, read_numbered_log_lines
from tripsieve.sources.scratch import materialize, scratch_folder
from tripsieve.sources.trip_files import (
    list_trip_files,
    read_monthly_files,
    read_trip_files,
)
from tripsieve.sources.versions import VersionedTable
from tripsieve.sources.zone_csv import (
    parse_zone_texts,
    read_zone_file,
    find_invalid_zone_texts,
)

CORE_ROW = tuple(trip()[name] for name in CORE_COLUMNS)
TRICKY_NAMES = [
    "N/A",
    "NA",
    "null",
    "",
    "a, b",
    'say "hi"',
    '"',
    '""',
    "4\\5",
    "end\\",
    " pad ",
    "#1",
    "港",
    "a\nb",
]


def read_folder(spark, folder: Path):
    return read_trip_files(spark, list_trip_files(spark, str(folder)))


def test_files_with_different_schemas_are_unioned(spark, tmp_path):
    uppercase_types = {name.upper(): dtype for name, dtype in LEGACY_TYPES.items()}
    tz_aware_types = CORE_TYPES | {PICKUP: "timestamp", DROPOFF: "timestamp"}
    write_parquet(tmp_path / "a.parquet", [trip()])
    write_parquet(tmp_path / "b [copy].parquet", [trip()])
    write_parquet(tmp_path / "c.parquet" / "part-0.parquet", [trip()])
    write_parquet(
        tmp_path / "d.parquet",
        [{name.upper(): value for name, value in trip().items()}],
        uppercase_types,
    )
    write_parquet(tmp_path / "e.parquet", [trip()], tz_aware_types)
    types_without_vendor = {
        name: dtype for name, dtype in CORE_TYPES.items() if name != "vendorid"
    }
    write_parquet(
        tmp_path / "f.parquet" / "vendorid=1" / "part-0.parquet",
        [trip()],
        types_without_vendor,
    )

    trips = read_folder(spark, tmp_path)
    assert trips.dtypes == list(CORE_TYPES.items())
    assert to_multiset(trips) == {CORE_ROW: 6}
    assert physical_plan(trips).count("FileScan") == 4


def test_lists_only_top_level_parquet_files(spark, tmp_path):
    for name in [
        "b.parquet",
        "a.parquet",
        "deeper/c.parquet",
        "d.parquet.old",
        "._a.parquet",
    ]:
        write_parquet(tmp_path / name, [trip()])
    write_zone_csv(tmp_path / "zones.csv")
    assert [Path(path).name for path in list_trip_files(spark, str(tmp_path))] == [
        "a.parquet",
        "b.parquet",
    ]


@pytest.mark.parametrize("folder", [".", "absent"])
def test_folder_without_trip_files_raises(spark, tmp_path, folder):
    with pytest.raises(InputError, match="no trip files"):
        list_trip_files(spark, str(tmp_path / folder))


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    write_parquet(tmp_path / "good.parquet", [trip()])
    write_parquet(
        tmp_path / "short.parquet",
        [trip()],
        {k: v for k, v in CORE_TYPES.items() if k != "fare_amount"},
    )
    with pytest.raises(InputError, match=r"short\.parquet lacks .*fare_amount"):
        read_folder(spark, tmp_path)


@pytest.mark.parametrize(
    ("kind", "casts"),
    [
        (
            "double",
            [
                (1.9, 1),
                (-1.9, -1),
                (math.nan, 0),
                (math.inf, None),
                (2.0**63, None),
                (-(2.0**63), -(2**63)),
            ],
        ),
        (
            "string",
            [("1.9", 1), ("9007199254740993", 2**53 + 1), ("many", None), (None, None)],
        ),
    ],
)
def test_integer_cast_truncates_or_returns_null(spark, kind, casts):
    df = make_df(spark, [(value,) for value, _ in casts], {"n": kind})
    assert to_tuples(conform(df, {"n": "bigint"})) == [
        (expected,) for _, expected in casts
    ]


def test_file_month_comes_from_column_or_file_name(spark, tmp_path):
    write_parquet(tmp_path / "a_2030-12.parquet", [trip(file_month=JAN)])
    write_parquet(tmp_path / "b_2024-02.parquet", [trip()], CORE_TYPES)
    assert [
        df.first().file_month
        for df in read_monthly_files(spark, str(tmp_path)).values()
    ] == [JAN, FEB]
    write_parquet(tmp_path / "undated.parquet", [trip()], CORE_TYPES)
    with pytest.raises(InputError, match="undated"):
        read_monthly_files(spark, str(tmp_path))


def test_zone_names_round_trip_through_csv(spark, tmp_path):
    zones = [(location_id, name, name) for location_id, name in enumerate(TRICKY_NAMES)]
    assert (
        sorted(
            to_tuples(
                read_zone_file(spark, write_zone_csv(tmp_path / "zones.csv", zones))
            )
        )
        == zones
    )


def test_zone_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "zones.csv"
    header = "\N{BYTE ORDER MARK}ZONE,extra,locationID,Borough"
    path.write_text(
        f"{header}\nPier,x, 7 ,West\n\nNo Id,x,seven,West\nShort,x,8", "utf-8"
    )
    assert to_tuples(read_zone_file(spark, str(path))) == [
        (7, "West", "Pier"),
        (8, "", "Short"),
    ]
    path.write_text("LocationID,Borough\n1,West\n")
    with pytest.raises(InputError, match="lacks .*zone"):
        read_zone_file(spark, str(path))


def test_parse_zone_texts_round_trips_csv_writer_output(spark):
    rng, files, expected = random.Random(3), [], []
    for index in range(40):
        header = rng.sample(["LocationID", "Borough", "Zone", "more"], 4)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv_options = {"lineterminator": rng.choice(["\n", "\r\n"]), "quoting": quoting}
        writer = csv.DictWriter(buffer, header, **csv_options)
        writer.writeheader()
        for row_number in range(1, rng.randrange(12)):
            borough, zone = rng.choices(
                [*TRICKY_NAMES, "a\r\nb", 'long, "name" ' * 3000], k=2
            )
            writer.writerow(
                {"LocationID": row_number % 5, "Borough": borough, "Zone": zone}
            )
            expected.append(
                (f"{index}.csv", JAN, row_number, row_number % 5, borough, zone)
            )
        files.append(
            (
                f"{index}.csv",
                JAN,
                buffer.getvalue().removesuffix(
                    csv_options["lineterminator"] * (index % 2)
                ),
            )
        )
    assert sorted(
        to_tuples(parse_zone_texts(make_df(spark, files, TABLE_TYPES["zone_files"])))
    ) == sorted(expected)


def test_detects_zone_texts_with_missing_header_columns(spark):
    files = [
        ("good", JAN, "zone,borough,locationid"),
        ("short", JAN, "Zone\nPier\n"),
        ("blank", JAN, ""),
    ]
    missing_columns = dict(
        to_tuples(
            find_invalid_zone_texts(make_df(spark, files, TABLE_TYPES["zone_files"]))
        )
    )
    assert missing_columns == {
        "short": "locationid, borough",
        "blank": "locationid, borough, zone",
    }


def test_log_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    logs = {
        "long run+1%.csv": [f"w,{n}%\r" if n % 7 else "" for n in range(1, 2000)],
        "short.csv": ["a\rb"],
    }
    for name, lines in logs.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        (name, line_no, line)
        for name, lines in logs.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        sorted(to_tuples(read_numbered_log_lines(spark, [str(tmp_path)]))) == expected
    )


def test_logs_with_same_name_are_identified_by_full_path(spark, tmp_path):
    paths = [tmp_path / run / "usage.csv" for run in ("first", "second")]
    for path in paths:
        path.parent.mkdir()
        path.write_text("w,1%\n")
    lines = records(read_log_lines(spark, [str(path) for path in paths]))
    assert {line["log_file"] for line in lines} == {f"file:{path}" for path in paths}


def test_readers_see_only_committed_versions(spark, tmp_path, stop_once):
    table = VersionedTable(spark, str(tmp_path / "days"), {"day": "date"})
    assert to_tuples(table.read()) == []
    table.write(make_df(spark, [(JAN,)], table.types))
    stop_once("days")
    with pytest.raises(InterruptedError):
        table.write(make_df(spark, [(dt.date.max,)], table.types))
    assert to_tuples(table.read()) == [(JAN,)]
    table.write(make_df(spark, [(FEB,)], table.types))
    assert (to_tuples(table.read()), to_tuples(table.read(before=1))) == (
        [(FEB,)],
        [(JAN,)],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "any")
